"""Plans that store and publish tables. Each writes to a new work folder and reads its result back from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from racetrace import schemas
from racetrace.functions.expressions import literal, alias_exprs
from racetrace.jobs import stages
from racetrace.jobs.handoff import transfer
from racetrace.jobs.layouts import BucketedLog, PartitionedLog
from racetrace.plans.defaults import YEAR
from racetrace.session import run_concurrently
from racetrace.sources.tables import Tables
from racetrace.storage.catalog import Database
from racetrace.storage.formats import JSON_RECORDS
from racetrace.storage.partitioned import ROWS_PER_PARTITION
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize, new_work_folder

RECORDS_PER_SESSION_SQL = """
    SELECT m.location, s.session_name, s.session_key, count(*) AS records
    FROM positions p
    JOIN sessions s USING (session_key)
    JOIN meetings m ON m.meeting_key = s.meeting_key
    WHERE m.year = :year
    GROUP BY ALL
"""


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four season tables to the catalog and profile their stored columns."""
    tables = Tables(spark, data_dir).season()
    with Database.temporary(spark) as database:
        _overwrite_tables(database, tables)
        return materialize(database.profile(*tables), "profile")


def table_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables, empty, in a catalog that holds only meetings and sessions, then profile all four."""
    tables = Tables(spark, data_dir).season()
    with Database.temporary(spark) as database:
        _overwrite_tables(
            database, {name: tables[name] for name in ("meetings", "sessions")}
        )
        for name, df in tables.items():
            database.create_if_absent(name, df.schema)
        return materialize(database.profile(*tables), "profile")


def table_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = RECORDS_PER_SESSION_SQL,
    year: int = YEAR,
) -> DataFrame:
    """Query the season tables by name without copying them. The default query counts a season's records per session."""
    with Database.temporary(spark) as database:
        Tables(spark, data_dir).attach(database)
        return database.query(sql, year=year)


def partitioned_session_filter(
    spark: SparkSession,
    data_dir: str,
    condition: str = "session_name = 'Race'",
    least_partitions: int = 32,
) -> DataFrame:
    """Write a partitioned log and read the flat rows of sessions matching ``condition``, using partition pruning."""
    tables = Tables(spark, data_dir)
    partitioned_log = PartitionedLog(spark, new_work_folder(spark, "partitioned"))
    partitioned_log.publish(
        tables,
        min(ROWS_PER_PARTITION, tables.positions.count() // least_partitions + 1),
    )
    return partitioned_log.flat(condition).select(*schemas.SESSION_DATA.names)


def bucketed_session_join(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Store the calendar and the log as bucketed catalog tables, and read the flat table without a shuffle."""
    bucketed_log = BucketedLog(spark, new_work_folder(spark, "bucketed"))
    bucketed_log.publish(Tables(spark, data_dir), buckets)
    with Database.temporary(spark) as database:
        bucketed_log.attach(database)
        return database.table("session_data")


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weather readings as JSON objects with named fields."""
    export = VersionedTable(
        spark,
        new_work_folder(spark, "weather"),
        schemas.WEATHER,
        file_format=JSON_RECORDS,
    )
    export.replace(Tables(spark, data_dir).weather)
    return export.read()


def guarded_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat table and copy it downstream. An empty snapshot leaves the target unchanged."""
    upstream = stages.publish_flat(
        Tables(spark, data_dir),
        stages.flat_table(spark, new_work_folder(spark, "flat")),
    )
    target = stages.flat_table(spark, new_work_folder(spark, "transfer"))
    result = transfer(upstream, target)
    return target.read().agg(
        *alias_exprs(
            outcome=literal(result.outcome),
            rows_moved=f"{result.rows_moved}L",
            target_rows="count(*)",
        )
    )


def _overwrite_tables(database: Database, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        database.spark,
        [partial(database.overwrite, name, df) for name, df in tables.items()],
    )
