"""Helpers for building test tables and comparing results against DuckDB."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racetrace import schemas
from racetrace.operators.skew import HOT_GROUP_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from racetrace.plans import sql

FORCE_SLICING_CONF = {HOT_GROUP_ROWS_SETTING: 3, SMALL_INPUT_BYTES_SETTING: 0}

TABLE_SCHEMAS = {
    "meetings": schemas.MEETINGS,
    "sessions": schemas.SESSIONS,
    "positions": schemas.POSITIONS,
    "weather": schemas.WEATHER,
    "drivers": schemas.DRIVERS,
    "api_responses": schemas.RESPONSES,
    "teams": schemas.TEAMS,
    "palette": schemas.PALETTE,
}

START = datetime(2023, 4, 1, 14, 0, tzinfo=timezone.utc)
FEED = "https://one.example/"


def timestamp_at(seconds: float) -> str:
    """Return the ISO-8601 timestamp ``seconds`` after ``START``."""
    return (START + timedelta(seconds=seconds)).isoformat()


def position(
    src_seq: int,
    seconds: float | None,
    driver: int | None,
    place: int | None,
    session: int = 1,
) -> dict:
    """Build a row for the positions table."""
    date = None if seconds is None else timestamp_at(seconds)
    return dict(
        session_key=session,
        meeting_key=1,
        driver_number=driver,
        position=place,
        date=date,
        src_seq=src_seq,
    )


def make_position_log(*records: tuple, session: int = 1) -> list[dict]:
    """Build position rows from (seconds, driver, place) tuples, assigning ``src_seq`` in input order."""
    return [
        position(src_seq, *record, session) for src_seq, record in enumerate(records)
    ]


def session(key: int, name: str = "Race", meeting: int = 1, **others: object) -> dict:
    """Build a row for the sessions table in the 2023 season."""
    return dict(
        session_key=key, session_name=name, meeting_key=meeting, year=2023, **others
    )


def call(
    response_id: int,
    request: str,
    body: object,
    status: int | None = 200,
    feed: str = FEED,
) -> dict:
    """Build a row for the API call log. A list body is serialized to JSON; a string is used unchanged."""
    return dict(
        response_id=response_id,
        base_url=feed,
        request=request,
        fetched_at=datetime(2025, 1, 1) + timedelta(seconds=response_id),
        status=status,
        body=json.dumps(body) if isinstance(body, list) else body,
    )


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples (nulls first), converting timestamps to seconds after ``START``."""

    def normalize_value(value: object) -> object:
        return (
            (value.replace(tzinfo=timezone.utc) - START).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    records = [
        tuple(map(normalize_value, row.values())) for row in rows.toArrow().to_pylist()
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def ask(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared relations, and return its rows as tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_sql(data_dir, sql.expand_query(query)).columns
            ),
            strict=True,
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles to nine decimal places."""

    def strip_timezones(table: pa.Table) -> pa.Table:
        fields = [
            (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]
        return table.cast(pa.schema(fields))

    def count_rows(table: pa.Table) -> Counter:
        return Counter(
            tuple(
                f"{value:.9f}" if isinstance(value, float) else value
                for value in row.values()
            )
            for row in table.to_pylist()
        )

    actual = strip_timezones(actual)
    expected = strip_timezones(expected)
    assert actual.schema == expected.schema
    assert (
        count_rows(actual) - count_rows(expected),
        count_rows(expected) - count_rows(actual),
    ) == ({}, {})
