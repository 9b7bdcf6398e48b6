"""Start and finish positions per car, and their mapping to drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.skew import SizeHint
from racetrace.operators.temporal import as_of_join
from racetrace.racing.log import (
    BY_SESSION,
    QUALIFYING,
    filter_complete_records,
    filter_by_sessions,
    races,
    filter_by_session_name,
)
from racetrace.storage.workspace import materialize


def compute_session_results(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the earliest and latest position, ``changes`` count and ``first_seen`` time per session and car.

    Positions are taken as reported. Skewed sessions are split across tasks to bound the records per task.
    """

    def deduplicate_by_instant(records: DataFrame) -> DataFrame:
        # The bitwise complement reverses the order of src_seq, so max_by also picks the first record to arrive.
        return records.groupBy("session_key", "driver_number", "instant").agg(
            *alias_exprs(
                as_start="min_by(position, struct(src_seq))",
                as_finish="max_by(position, struct(~src_seq))",
            )
        )

    records = filter_complete_records(filter_by_sessions(positions, sessions))
    return (
        OrderedGroups.of(
            records,
            BY_SESSION,
            ["instant"],
            reduce=deduplicate_by_instant,
            sized_by=SizeHint(positions),
        )
        .aggregate(
            "driver_number",
            start_position="min_by(as_start, instant)",
            finish_position="max_by(as_finish, instant)",
            changes="count(*)",
            first_seen="min(instant)",
        )
        .rows()
    )


def personal_finishes(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the ``finish_position`` per session and ``driver_key``, using the driver's lowest-numbered car."""
    driver_cars = (
        drivers.where("driver_key IS NOT NULL")
        .groupBy("session_key", "driver_key")
        .agg(*alias_exprs(driver_number="min(driver_number)"))
    )
    return results.join(driver_cars, ["session_key", "driver_number"]).select(
        "session_key", "driver_key", "finish_position"
    )


def build_teammate_duels(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return one row per session and pair of teammates (``driver_a`` < ``driver_b``) with their finish positions.

    The self-join is on session and team, which normally has only two rows per key.
    """
    driver_cars = (
        drivers.where("driver_key IS NOT NULL AND team_name IS NOT NULL")
        .select("session_key", "driver_number", "driver_key", "team_name")
        .distinct()
    )
    finishes = results.select("session_key", "driver_number", "finish_position")
    finishers = materialize(
        finishes.join(driver_cars, ["session_key", "driver_number"]), "finishers"
    )

    def select_join_side(suffix: str) -> DataFrame:
        return finishers.selectExpr(
            "session_key",
            "team_name",
            f"driver_key AS driver_{suffix}",
            f"finish_position AS finish_{suffix}",
        )

    return (
        select_join_side("a")
        .join(select_join_side("b"), ["session_key", "team_name"])
        .where("driver_a < driver_b")
    )


def find_preceding_qualifyings(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find each race's ``qualifying_key``: the latest qualifying in its meeting to start strictly before the race.

    A session starts at its earliest change. Ties between qualifyings go to the largest session key.
    """
    session_starts = (
        results.groupBy("session_key")
        .agg(*alias_exprs(began="unix_micros(min(first_seen))"))
        .join(
            sessions.select("session_key", "meeting_key", "session_name"), "session_key"
        )
    )
    race_cutoffs = races(session_starts).selectExpr(
        "meeting_key", "session_key", "began - 1 AS began"
    )
    qualifyings = filter_by_session_name(session_starts, QUALIFYING).selectExpr(
        "meeting_key", "began", "session_key", "~session_key AS precedence"
    )
    return (
        as_of_join(
            race_cutoffs,
            qualifyings,
            ["meeting_key"],
            "began",
            "precedence",
            sized_by=SizeHint(sessions),
        )
        .rows()
        .selectExpr("session_key", "observed.session_key AS qualifying_key")
    )
