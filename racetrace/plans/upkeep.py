"""Plans that update stored tables incrementally. Each builds its store in a new work folder and reads it back.

Schedulers provide at-least-once delivery, so the plans apply their update ``deliveries`` times. Updates
are idempotent: any value of one or more produces the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from racetrace import schemas
from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.timestamps import instant
from racetrace.jobs.archive import archive_races, read_archive
from racetrace.jobs.history import ResultHistory
from racetrace.jobs.layouts import BucketedLog, PartitionedLog
from racetrace.jobs.load import SeasonStore, refresh_season
from racetrace.jobs.refresh import (
    PositionStore,
    IncrementalStore,
    SessionStore,
    TimelineStore,
)
from racetrace.plans.defaults import YEAR
from racetrace.sources.tables import GROUP_KEYS, Tables
from racetrace.storage.catalog import Database
from racetrace.storage.workspace import new_work_folder

_DATE_COLUMNS = {
    "meetings": "date_start",
    "sessions": "date_end",
    "positions": "date",
    "weather": "date",
}


def positions_refresh_merge(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Merge the later crawl into the stored positions, replacing re-fetched sessions and inserting new ones."""
    store = PositionStore(spark, new_work_folder(spark, "positions"))
    return _refresh_and_read(store, Tables(spark, data_dir), deliveries).selectExpr(
        *schemas.POSITIONS.names,
        "IF(response_id IS NULL, 'stored', 'fetched') AS origin",
    )


def timeline_incremental_update(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Rebuild the timelines of re-fetched and new sessions, and return all stored timelines."""
    store = TimelineStore(spark, new_work_folder(spark, "timelines"))
    return _refresh_and_read(store, Tables(spark, data_dir), deliveries).selectExpr(
        *schemas.TIMELINE.names, "response_id IS NOT NULL AS rebuilt"
    )


def sessions_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Upsert the later crawl's sessions, and return each stored session with the action applied to it."""
    tables = Tables(spark, data_dir)
    store = SessionStore(spark, new_work_folder(spark, "sessions"))
    store.fill(tables.sessions)
    first_upsert_actions, *_ = [
        store.upsert(tables.responses) for _ in range(deliveries)
    ]
    return (
        store.table.read()
        .select(
            "session_key",
            "meeting_key",
            "session_name",
            "session_type",
            "year",
            "date_start",
            "date_end",
        )
        .join(first_upsert_actions, "session_key", "left")
        .fillna({"action": "kept"})
    )


def season_store_refresh(
    spark: SparkSession, data_dir: str, year: int = YEAR, deliveries: int = 2
) -> DataFrame:
    """Merge the later crawl into all four tables, and count rows per meeting or session before and after."""
    tables = Tables(spark, data_dir)
    store = SeasonStore(spark, new_work_folder(spark, "season"))
    store.fill(tables)
    tables_before = {name: store.table(name) for name in GROUP_KEYS}
    for _ in range(deliveries):
        refresh_season(store, tables.responses, year)

    def summarise_refresh(name: str) -> DataFrame:
        group_key_expr = f"{GROUP_KEYS[name]} AS group_key"
        date_column = _DATE_COLUMNS[name]
        return (
            store.table(name)
            .selectExpr(
                group_key_expr,
                "response_id",
                f"{instant(date_column)} AS instant",
                "true AS is_after",
            )
            .unionByName(
                tables_before[name].selectExpr(group_key_expr, "false AS is_after"),
                allowMissingColumns=True,
            )
            .groupBy(*alias_exprs(table_name=literal(name)), "group_key")
            .agg(
                *alias_exprs(
                    origin="IF(count(response_id) > 0, 'fetched', 'stored')",
                    rows_before="count_if(NOT is_after)",
                    rows_after="count_if(is_after)",
                    latest_at="max(instant)",
                )
            )
        )

    return reduce(DataFrame.union, map(summarise_refresh, GROUP_KEYS))


def partitioned_log_refresh(
    spark: SparkSession,
    data_dir: str,
    condition: str = "session_name = 'Race'",
    year: int = YEAR,
    deliveries: int = 2,
) -> DataFrame:
    """Apply only the later crawl's changes to the partitioned log, and read the flat rows matching ``condition``."""
    partitioned_log = PartitionedLog(spark, new_work_folder(spark, "partitioned"))
    _apply_incremental_refresh(
        partitioned_log, Tables(spark, data_dir), year, deliveries
    )
    return partitioned_log.flat(condition).select(*schemas.SESSION_DATA.names)


def bucketed_log_refresh(
    spark: SparkSession, data_dir: str, year: int = YEAR, deliveries: int = 2
) -> DataFrame:
    """Apply the later crawl's changes to the bucketed log, and read the flat table, still without a shuffle."""
    bucketed_log = BucketedLog(spark, new_work_folder(spark, "bucketed"))
    _apply_incremental_refresh(bucketed_log, Tables(spark, data_dir), year, deliveries)
    with Database.temporary(spark) as database:
        bucketed_log.attach(database)
        return database.table("session_data")


def race_result_history(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return every version of each driver's race results, with the API calls and times that bound its validity."""
    history = ResultHistory(spark, new_work_folder(spark, "result-history"))
    for _ in range(deliveries):
        history.apply(Tables(spark, data_dir).responses)
    return history.table.read()


def race_archive_backfill(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Archive all race records, backfill one season, and return the full archive."""
    tables = Tables(spark, data_dir)
    archive_dir = new_work_folder(spark, "archive")
    archive_races(tables, archive_dir)
    archive_races(tables, archive_dir, [year])
    return read_archive(spark, archive_dir)


def _apply_incremental_refresh(
    stored_log: PartitionedLog | BucketedLog, tables: Tables, year: int, deliveries: int
) -> None:
    store = SeasonStore(tables.spark, new_work_folder(tables.spark, "season"))
    store.fill(tables)
    stored_log.publish(tables)
    previous_version_dir = store.folder()
    refresh_season(store, tables.responses, year)
    for _ in range(deliveries):
        stored_log.refresh(
            Tables(tables.spark, store.folder()), since=previous_version_dir
        )


def _refresh_and_read(
    store: IncrementalStore, tables: Tables, deliveries: int
) -> DataFrame:
    store.fill(tables.positions)
    for _ in range(deliveries):
        store.refresh(tables.responses)
    return store.table.read()
