"""Position log transformations shared across jobs.

A *change* is a record with a driver, a position and a parseable date. When a driver has several records
with the same timestamp, only the first to arrive is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import instant
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.pruning import prune_by_keys
from racetrace.operators.skew import SizeHint, hash_join, spread
from racetrace.operators.timeline import Timeline

RACE = "Race"
QUALIFYING = "Qualifying"

BY_SESSION = ("session_key",)
BY_MEETING = ("meeting_key",)

_HAS_DRIVER_AND_POSITION = "driver_number IS NOT NULL AND position IS NOT NULL"


def filter_by_session_name(df: DataFrame, *session_names: str) -> DataFrame:
    """Return the rows whose session name exactly matches one of ``session_names``."""
    return df.where(col("session_name").isin(*session_names))


def races(sessions: DataFrame) -> DataFrame:
    """Return the sessions named ``Race``. Filtering on session type would also match sprints."""
    return filter_by_session_name(sessions, RACE)


def schedule(sessions: DataFrame) -> DataFrame:
    """Return the distinct sessions with their meeting, year, and ``starts`` and ``ends`` timestamps."""
    return sessions.select(
        "session_key",
        "meeting_key",
        "year",
        *alias_exprs(starts=instant("date_start"), ends=instant("date_end")),
    ).distinct()


def filter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the rows that belong to ``sessions``. Uses a semi join, so duplicate sessions do not duplicate rows."""
    return hash_join(df, sessions.select("session_key"), "session_key", "left_semi")


def filter_by_sessions_pruned(stored_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Like :func:`filter_by_sessions`, but also prune the scan by session key when there are few sessions."""
    return filter_by_sessions(
        prune_by_keys(stored_df, sessions, "session_key"), sessions
    )


def with_instant(df: DataFrame, partition_by: Sequence[str] = BY_SESSION) -> DataFrame:
    """Parse ``date`` into ``instant``, null if unparseable. ``partition_by`` is the caller's next grouping key."""
    return spread(df, *partition_by).selectExpr("*", f"{instant('date')} AS instant")


def with_valid_instant(
    df: DataFrame, partition_by: Sequence[str] = BY_SESSION
) -> DataFrame:
    """Add ``instant`` and drop the rows whose ``date`` cannot be parsed."""
    return drop_undated(with_instant(df, partition_by))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop the rows with a null ``instant``."""
    # Predicate pushdown would make a plain filter parse the date twice; the generator blocks the pushdown.
    # The original column is kept so that downstream steps can reuse any partitioning on it.
    return (
        df.selectExpr("*", "explode(array(instant)) AS _dated")
        .where("_dated IS NOT NULL")
        .drop("_dated")
    )


def filter_complete_records(
    positions: DataFrame, partition_by: Sequence[str] = BY_SESSION
) -> DataFrame:
    """Return the records with a driver, a position and a parseable date, including duplicates."""
    return with_valid_instant(positions.where(_HAS_DRIVER_AND_POSITION), partition_by)


def deduplicate_by_arrival(records: DataFrame, *session_columns: str) -> DataFrame:
    """Keep the first complete record to arrive per session, driver and instant, retaining ``session_columns``."""
    return records.groupBy(
        "session_key", "driver_number", "instant", *session_columns
    ).agg(*alias_exprs(position="min_by(position, src_seq)"))


def get_position_changes(
    positions: DataFrame,
    sessions: DataFrame | None = None,
    sized_by: SizeHint | None = None,
) -> OrderedGroups:
    """Return the position changes of the given sessions (all by default) in time order."""
    selected_positions = (
        positions if sessions is None else filter_by_sessions(positions, sessions)
    )
    return OrderedGroups.of(
        with_instant(selected_positions.where(_HAS_DRIVER_AND_POSITION)),
        BY_SESSION,
        ["instant"],
        reduce=lambda df: deduplicate_by_arrival(drop_undated(df)),
        sized_by=sized_by or SizeHint(positions),
    )


def build_session_timelines(
    positions: DataFrame,
    sessions: DataFrame | None = None,
    sized_by: SizeHint | None = None,
) -> Timeline:
    """Build a timeline for each of the given sessions (all by default)."""
    selected_positions = (
        positions if sessions is None else filter_by_sessions(positions, sessions)
    )
    return Timeline(
        with_instant(selected_positions), sized_by=sized_by or SizeHint(positions)
    )
