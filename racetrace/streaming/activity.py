"""Session activity metrics from a stream of position records.

Every record with a valid timestamp is counted as delivered, without deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import epoch_period_index, period_start
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.temporal import sessionize
from racetrace.racing.log import with_valid_instant
from racetrace.schemas import INSTANT, LONG, TEXT, build_schema
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import cached
from racetrace.streaming.cohorts import CohortIndex, get_member_history
from racetrace.streaming.job import StreamJob

_WINDOWS_SCHEMA = build_schema(
    session_key=LONG,
    window_start=INSTANT,
    session_name=TEXT,
    records=LONG,
    lead_records=LONG,
    last_record_at=INSTANT,
)
_BURSTS_SCHEMA = build_schema(
    session_key=LONG,
    started_at=INSTANT,
    ended_at=INSTANT,
    records=LONG,
    best_position=LONG,
)


class ChangeRate(StreamJob):
    """Counts records per session in tumbling event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions: DataFrame,
        window_seconds: int = 300,
    ) -> None:
        super().__init__(spark, folder)
        self._names = sessions.select("session_key", "session_name").distinct()
        self._window_seconds = window_seconds
        self.table = VersionedTable(
            spark, f"{folder}/windows", _WINDOWS_SCHEMA, ["session_key", "window_start"]
        )

    def read(self) -> DataFrame:
        """Return one row per session and non-empty window."""
        return self.table.read()

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        windows = (
            with_valid_instant(positions)
            .groupBy(
                "session_key",
                *alias_exprs(
                    window_start=period_start("instant", self._window_seconds)
                ),
            )
            .agg(
                *alias_exprs(
                    records="count(*)",
                    lead_records="count_if(position = 1)",
                    last_record_at="max(instant)",
                )
            )
        )
        return self._per_batch(windows, self._store)

    def _store(self, updated_windows: DataFrame, tag: str) -> None:
        self.table.upsert(updated_windows.join(self._names, "session_key", "left"), tag)


class ActionBursts(StreamJob):
    """Sessionizes records into bursts, in which consecutive records are within ``gap_seconds`` of each other.

    Spark's session windows cannot emit updates without a watermark. Instead, each micro-batch is aggregated into
    partial bursts, which are merged with the stored bursts of the same sessions. Late data may merge two bursts.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 30) -> None:
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._cohorts = CohortIndex(
            spark, f"{folder}/cohorts", _BURSTS_SCHEMA["session_key"]
        )
        table_schema = build_schema(*_BURSTS_SCHEMA, cohort=LONG)
        self.table = VersionedTable(
            spark,
            f"{folder}/bursts",
            table_schema,
            ["session_key"],
            layout=self._cohorts.layout,
        )

    def read(self) -> DataFrame:
        """Return one row per burst, including each session's open burst."""
        return self.table.read().drop("cohort")

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        return self._per_batch(
            with_valid_instant(positions).select("session_key", "instant", "position"),
            self._store,
        )

    def _store(self, batch: DataFrame, tag: str) -> None:
        # Records in the same gap-length period always belong to the same burst, so they can be pre-aggregated.
        period = alias_exprs(period=epoch_period_index("instant", self._gap_seconds))
        time_bounds = alias_exprs(started_at="min(instant)", ended_at="max(instant)")
        per_period = batch.groupBy("session_key", *period).agg(
            *time_bounds,
            *alias_exprs(records="count(*)", best_position="min(position)"),
        )
        with cached(per_period.drop("period")) as partial_bursts:
            affected_sessions = self._cohorts.of_batch(partial_bursts, tag)
            stored_bursts = get_member_history(
                self.table.read(), affected_sessions, "session_key"
            ).drop("cohort")
            self.table.replace_keys(
                affected_sessions,
                self._merged(stored_bursts.union(partial_bursts)).join(
                    affected_sessions, "session_key"
                ),
                tag,
            )

    def _merged(self, partial_bursts: DataFrame) -> DataFrame:
        aggregations = {
            "ended_at": "max(ended_at)",
            "records": "sum(records)",
            "best_position": "min(best_position)",
        }
        ordered = OrderedGroups.of(
            partial_bursts,
            ["session_key"],
            ["started_at"],
            reduce=lambda df: df.groupBy("session_key", "started_at").agg(
                *alias_exprs(**aggregations)
            ),
        )
        return (
            sessionize(
                ordered,
                start="started_at",
                end="ended_at",
                gap_seconds=self._gap_seconds,
            )
            .aggregate("spell", **aggregations)
            .rows()
            .withColumnRenamed("spell", "started_at")
        )
