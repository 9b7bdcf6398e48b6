"""Streaming jobs that incrementally maintain standings and full timelines from position records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.events import LogColumns, count_events
from racetrace.operators.timeline import Timeline
from racetrace.racing.log import (
    filter_complete_records,
    filter_by_sessions_pruned,
    filter_by_sessions,
    with_instant,
)
from racetrace.schemas import INSTANT, LONG, TIMELINE, build_schema
from racetrace.session import run_concurrently
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize
from racetrace.streaming.cohorts import get_member_history
from racetrace.streaming.frontier import carry_forward_standings
from racetrace.streaming.job import StreamJob, parse_batch_number

_RECORD_SCHEMA = build_schema(
    session_key=LONG, driver_number=LONG, position=LONG, src_seq=LONG
)
_TIMED_RECORD_SCHEMA = build_schema(*_RECORD_SCHEMA, instant=INSTANT)
# All of a session's current cells were written between its first_batch and last_batch, inclusive.
_TIMELINE_LENGTHS_SCHEMA = build_schema(
    session_key=LONG, max_event_no=LONG, cohort=LONG, first_batch=LONG, last_batch=LONG
)

# Session attributes are added to the sparse records as grouping columns, which avoids a join on the dense cells.
_SHIFTED_LOG_COLUMNS = LogColumns(group=("session_key", "continues", "shift"))


class LiveStandings(StreamJob):
    """Tracks each driver's latest position by event time, so a late record never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark,
            f"{folder}/standings",
            build_schema(*_RECORD_SCHEMA, as_of=INSTANT),
            ["session_key", "driver_number"],
        )

    def read(self) -> DataFrame:
        """Return the current standings, one row per session and driver."""
        return self.table.read()

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        # The bitwise complement of src_seq makes max() break timestamp ties in favor of the first record.
        standings = (
            filter_complete_records(positions)
            .groupBy(*self.table.key)
            .agg(
                *alias_exprs(
                    latest="max(struct(instant, ~src_seq AS precedence, position))"
                )
            )
            .selectExpr(
                *self.table.key,
                "latest.position",
                "~latest.precedence AS src_seq",
                "latest.instant AS as_of",
            )
        )
        return self._per_batch(standings, self.table.upsert)


class LiveTimelines(StreamJob):
    """Incrementally maintains the timelines of the given sessions.

    In-order records extend a timeline from keyed state: only the new cells are written, and no earlier records or
    cells are read. A single late record can renumber a session's events or change its starters, so the records are
    also stored and used to rebuild any session that receives late data.
    """

    def __init__(self, spark: SparkSession, folder: str, sessions: DataFrame) -> None:
        super().__init__(spark, folder)
        self._sessions = sessions
        records_schema = build_schema(*_TIMED_RECORD_SCHEMA, cohort=LONG)
        self.records = VersionedTable(
            spark, f"{folder}/records", records_schema, layout=["cohort", "session_key"]
        )
        self.lengths = VersionedTable(
            spark, f"{folder}/lengths", _TIMELINE_LENGTHS_SCHEMA, ["session_key"]
        )
        self.table = VersionedTable(
            spark, f"{folder}/timelines", TIMELINE, ["session_key"]
        )

    def read(self) -> DataFrame:
        """Return every starter's position at every event so far."""
        outdated_tags = self._outdated_batches()
        return (
            self.table.read_without(outdated_tags)
            if outdated_tags
            else self.table.read()
        )

    def _outdated_batches(self) -> list[str]:
        """Return the tags of stored batches with no current cells, because all their sessions were later rebuilt."""
        # The latest batch may not have written its lengths yet, and compacted versions have no tag.
        tags = [
            version.tag for version in self.table.versions.current()[:-1] if version.tag
        ]
        if not tags:
            return []
        outdated_exprs = {
            tag: f"bool_and(({parse_batch_number(tag)} BETWEEN first_batch AND last_batch) IS FALSE)"
            for tag in tags
        }
        is_outdated = self.lengths.read().agg(*alias_exprs(**outdated_exprs)).first()
        return [tag for tag in tags if is_outdated[tag]]

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        records = with_instant(filter_by_sessions(positions, self._sessions)).select(
            *_TIMED_RECORD_SCHEMA.names
        )
        previous_standings = carry_forward_standings(records).selectExpr(
            "*", "true AS is_carried"
        )
        return self._per_batch(
            records.selectExpr("*", "false AS is_carried").unionByName(
                previous_standings
            ),
            self._store,
        )

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        # Evaluate the batch exactly once and in full, which is what commits its state.
        batch_df = materialize(batch_df, "batch", self.spark)
        sessions = materialize(
            self._sessions_of(batch_df, parse_batch_number(tag)), "sessions"
        )
        sessions_to_rebuild = sessions.where(
            "NOT continues AND max_event_no IS NOT NULL"
        )

        # A continued session's carried-forward standings are event 1 here, and its last event in the stored table.
        event_log = batch_df.drop("is_carried")
        if not sessions_to_rebuild.isEmpty():
            event_log = event_log.union(
                get_member_history(
                    self.records.read(), sessions_to_rebuild, "session_key"
                ).drop("cohort")
            )
        event_offsets = sessions.selectExpr(
            "*", "IF(continues, max_event_no - 1, 0) AS shift"
        ).drop("max_event_no")
        cells = (
            Timeline(event_log.join(event_offsets, "session_key"), _SHIFTED_LOG_COLUMNS)
            .cells()
            .where("event_no > 1 OR NOT continues")
        )
        event_counts = count_events(event_log).join(event_offsets, "session_key")

        cells = cells.withColumn("event_no", cells.event_no + cells.shift)
        incoming = batch_df.where("NOT is_carried").join(sessions, "session_key")
        writes = [
            partial(self.table.replace_keys, sessions_to_rebuild, cells, tag),
            partial(self.records.append, incoming, tag),
        ]
        run_concurrently(self.spark, writes)
        # Write the lengths last, so a batch replayed after a failure reads the same values.
        self.lengths.upsert(
            event_counts.withColumn(
                "max_event_no", event_counts.max_event_no + event_counts.shift
            ),
            tag,
        )

    def _sessions_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per session in the batch: its ``continues`` flag, stored length, cohort and batch range."""
        batch_sessions = batch_df.groupBy("session_key").agg(
            *alias_exprs(continues="bool_or(is_carried)")
        )
        lengths = self.lengths.read()
        if self.lengths.is_ready():
            # The lookup scans its keys several times, so materialize one row per session to avoid rescanning records.
            batch_sessions = materialize(batch_sessions, "touched")
            lengths = filter_by_sessions_pruned(lengths, batch_sessions)
        batch_range = {
            "first_batch": expr(f"IF(continues, first_batch, {batch_id}L)"),
            "last_batch": expr(f"{batch_id}L"),
        }
        return (
            batch_sessions.join(lengths, "session_key", "left")
            .fillna({"cohort": batch_id})
            .withColumns(batch_range)
        )
