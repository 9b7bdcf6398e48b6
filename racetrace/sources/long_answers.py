"""Select and parse each request's latest valid response when some bodies are too large for a single task.

The calls are evaluated only once, since they may hit a live feed. That pass parses the selected regular-sized bodies
and only splits the long ones into byte ranges, before aggregating. Once the result is stored, :class:`LongCalls`
parses the ranges in parallel, and a valid long response replaces its request's regular response if it is newer.

A response then consists of one or more *chunks*: rows that differ only in ``records`` and in ``first_index``, the
number of records in the preceding chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from racetrace.functions.expressions import join_column_names, alias_exprs
from racetrace.operators.skew import spread
from racetrace.schemas import LONG, build_schema
from racetrace.sources.json_splits import (
    LONG_BODY_BYTES,
    SPLIT_BYTES,
    parse_chunks,
    chunks_from_ranges,
    byte_ranges_sql,
)
from racetrace.sources.responses import REQUEST_KEY, decoded, get_latest_valid_responses
from racetrace.storage.workspace import materialize

LONG_BODY_BYTES_SETTING = "spark.racetrace.longBodyBytes"

# These columns are null except in rows that hold a byte range of a long body.
_RANGE_SCHEMA = build_schema(call_id=LONG, start=LONG, length=LONG, data=BinaryType())
IS_RANGE = "start IS NOT NULL"

_MIN_RANGES_PER_BODY = 8


def response_and_range_schema(schema: StructType) -> StructType:
    """Return the output schema of :func:`get_responses_and_ranges`, excluding the request key and aggregates."""
    response_schema = build_schema(
        response_id=LONG, record_count=LONG, first_index=LONG, records=ArrayType(schema)
    )
    return build_schema(*response_schema, *_RANGE_SCHEMA)


def is_long_body(spark: SparkSession) -> str:
    """Return a non-null SQL predicate for successful calls whose body exceeds ``spark.racetrace.longBodyBytes``."""
    return f"((status = 200 AND octet_length(body) > {_get_long_body_threshold(spark)}) IS TRUE)"


def get_responses_and_ranges(
    calls: DataFrame, schema: StructType, **aggregates: str
) -> DataFrame:
    """Return each request's ``aggregates`` and latest valid regular response, parsed, plus the long bodies' ranges."""
    spark = calls.sparkSession
    group_key = [*REQUEST_KEY, "call_id", "start"]
    is_long = is_long_body(spark)
    split_bytes = min(
        SPLIT_BYTES, _get_long_body_threshold(spark) // _MIN_RANGES_PER_BODY
    )
    other_columns = [name for name in calls.columns if name != "body"]
    # Move long bodies to a separate column so they are not copied into each of their range rows.
    separated_df = calls.selectExpr(
        *other_columns,
        f"IF({is_long}, body, NULL) AS long_body",
        f"IF({is_long}, NULL, body) AS body",
    )
    # Also keep a row with a null body for each long call, since it may be the only call for its request.
    ranges_expr = f"inline_outer(IF(long_body IS NULL, NULL, array_append({byte_ranges_sql('long_body', split_bytes)}, NULL)))"
    exploded_df = separated_df.selectExpr(
        *other_columns, "body", ranges_expr
    ).selectExpr("*", f"IF({IS_RANGE}, response_id, NULL) AS call_id")
    latest_df = get_latest_valid_responses(
        spread(exploded_df, *group_key),
        group_key,
        length="bigint(max(length))",
        data="first(data)",
        **aggregates,
    )
    count_columns = alias_exprs(
        first_index="0L", record_count="bigint(array_size(records))"
    )
    return decoded(latest_df, schema).select("*", *count_columns).drop("status", "body")


class LongCalls:
    """Chunked parsing of the long bodies in stored :func:`get_responses_and_ranges` output. Requires at least one.

    Attributes:
        good: the request key and ``response_id`` of each call whose body is a single well-formed array. A body with
            any malformed chunk contributes no records.
    """

    def __init__(self, rows: DataFrame, schema: StructType) -> None:
        self._ordinary = rows.where(f"NOT {IS_RANGE}")
        call_key_expr = (
            f"to_json(struct({join_column_names(REQUEST_KEY)}, call_id)) AS file"
        )
        ranges_df = rows.where(IS_RANGE).selectExpr(
            *REQUEST_KEY, *_RANGE_SCHEMA.names, call_key_expr
        )
        first_ranges_df = ranges_df.where("start = 0")
        # An earlier run may have stored the ranges with a different split size. A body's first range is always full.
        split_bytes = first_ranges_df.selectExpr("length(data)").first()[0]
        chunks_df = parse_chunks(
            chunks_from_ranges(
                ranges_df.select("file", "start", "length", "data"), split_bytes
            ),
            schema,
        )
        counted_df = chunks_df.selectExpr(
            "file", "first_index", "records", "array_size(records) AS n"
        )
        self._pieces = materialize(counted_df, "pieces")

        totals_df = self._pieces.groupBy("file").agg(
            *alias_exprs(record_count="sum(n)", is_good="count(n) = count(*)")
        )
        self._good = first_ranges_df.select(*REQUEST_KEY, "call_id", "file").join(
            totals_df.where("is_good"), "file"
        )
        self.good = self._good.selectExpr(*REQUEST_KEY, "call_id AS response_id")

    def answers(self) -> DataFrame:
        """Return the non-range rows, substituting a long body's chunks where it is the latest valid response."""
        latest_long_df = self._good.groupBy(*REQUEST_KEY).agg(
            *alias_exprs(rival="max(struct(call_id, record_count, file))")
        )
        candidates_df = self._ordinary.drop(
            "records", "first_index", "record_count"
        ).join(latest_long_df, list(REQUEST_KEY))
        selected_df = candidates_df.where(
            "response_id IS NULL OR rival.call_id > response_id"
        ).drop("response_id")
        # Materialize these few rows so Spark knows their true size and can join without shuffling a body's chunks.
        selected_df = materialize(
            selected_df.selectExpr(
                "*", "rival.call_id AS response_id", "rival.record_count", "rival.file"
            ).drop("rival"),
            "won",
        )
        chunks_df = self._pieces.drop("n").join(selected_df, "file").drop("file")
        return self._ordinary.join(
            selected_df, list(REQUEST_KEY), "left_anti"
        ).unionByName(chunks_df)


def _get_long_body_threshold(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get(LONG_BODY_BYTES_SETTING, str(LONG_BODY_BYTES))),
        _MIN_RANGES_PER_BODY,
    )
