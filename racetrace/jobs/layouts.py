"""Storage layouts for the position log: partitioned for selective reads, and bucketed for joins over all sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from racetrace import schemas
from racetrace.functions.expressions import join_column_names, alias_exprs
from racetrace.functions.timestamps import instant
from racetrace.schemas import select_fields, build_schema
from racetrace.session import configure
from racetrace.sources.tables import Tables
from racetrace.storage.bucketed import BucketedJoin
from racetrace.storage.catalog import Database
from racetrace.storage.partitioned import ROWS_PER_PARTITION, PartitionedTable

_SESSION_SCHEMA = select_fields(
    schemas.SESSIONS, "session_key", "meeting_key", "session_name", "session_type"
)
_MEETING_SCHEMA = select_fields(schemas.MEETINGS, "location", "year")

CALENDAR_SCHEMA = build_schema(*_SESSION_SCHEMA, *_MEETING_SCHEMA)
RECORDS_SCHEMA = select_fields(
    schemas.POSITIONS, "session_key", "src_seq", "driver_number", "position", "date"
)

_PARTITION_COLUMNS = ("session_name", "location", "year")


def calendar(tables: Tables) -> DataFrame:
    """Inner join sessions to meetings. As in the flat table, duplicate keys fan out and unmatched rows are dropped."""
    meetings = tables.meetings.select("meeting_key", *_MEETING_SCHEMA.names)
    return tables.sessions.select(*_SESSION_SCHEMA.names).join(meetings, "meeting_key")


class PartitionedLog:
    """The position log partitioned by session name, location and year, so that filtered reads can prune partitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = PartitionedTable(
            configure(spark), folder, "session_key", CALENDAR_SCHEMA, RECORDS_SCHEMA
        )

    def publish(
        self, tables: Tables, rows_per_partition: int = ROWS_PER_PARTITION
    ) -> None:
        """Overwrite the stored log from the source tables."""
        self.table.replace(
            calendar(tables), tables.positions, _PARTITION_COLUMNS, rows_per_partition
        )

    def refresh(
        self,
        tables: Tables,
        since: str | None = None,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ) -> bool:
        """Sync with the source tables, writing only the sessions whose records differ. Return whether anything changed.

        Args:
            since: the season store folder that was last synced. If given, only sessions refreshed since are compared.
        """
        refreshed_keys = tables.refreshed_since(since, "positions")
        return self.table.refresh(
            calendar(tables),
            tables.positions,
            _PARTITION_COLUMNS,
            rows_per_partition,
            refreshed_keys,
        )

    def flat(self, condition: Column | str) -> DataFrame:
        """Return the flat rows of the sessions matching ``condition``, which may use any ``CALENDAR_SCHEMA`` column."""
        return self.table.select(condition).select(
            "*", *alias_exprs(datetime=instant("date"))
        )


class BucketedLog:
    """The calendar and position log, bucketed and sorted alike so that reading the flat table needs no shuffle."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = BucketedJoin(
            configure(spark), folder, "session_key", CALENDAR_SCHEMA, RECORDS_SCHEMA
        )

    def publish(self, tables: Tables, buckets: int | None = None) -> None:
        """Overwrite the stored calendar and log from the source tables."""
        self.tables.replace(calendar(tables), tables.positions, buckets)

    def refresh(self, tables: Tables, since: str | None = None) -> bool:
        """Sync with the source tables like :meth:`PartitionedLog.refresh`. The bucket count does not change."""
        return self.tables.refresh(
            calendar(tables),
            tables.positions,
            tables.refreshed_since(since, "positions"),
        )

    def attach(self, database: Database) -> None:
        """Register the views ``calendar``, ``records``, their join ``calendar_records``, and ``session_data``."""
        self.tables.attach(database, "calendar", "records", "calendar_records")
        subquery = f"SELECT *, {instant('date')} AS datetime FROM {database.full_name('calendar_records')}"
        database.define(
            "session_data",
            f"SELECT {join_column_names(schemas.SESSION_DATA.names)} FROM ({subquery})",
        )
