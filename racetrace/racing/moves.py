"""On-track events and statistics derived from :func:`racetrace.racing.log.get_position_changes`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
)
from racetrace.operators.events import BLOCK_SIZE
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import (
    dense_rank,
    lead,
    max_dense_rank,
    last_non_null,
    group_max,
    group_min,
    lag,
    row_number,
)
from racetrace.operators.temporal import sessionize

_POSITIONS_PER_BUCKET = 32
_MAX_BUCKET = 4096


def with_previous_position(changes: OrderedGroups) -> OrderedGroups:
    """Add ``from_position``, the position of the driver's previous change."""
    return changes.over("driver_number", from_position=lag("position"))


def compute_classification(changes: OrderedGroups) -> DataFrame:
    """Compute each driver's start, finish, best and worst position, places gained and number of actual moves."""
    start_expr = "min_by(position, instant)"
    finish_expr = "max_by(position, instant)"
    return (
        with_previous_position(changes)
        .aggregate(
            "driver_number",
            start_position=start_expr,
            finish_position=finish_expr,
            places_gained=f"{start_expr} - {finish_expr}",
            best_position="min(position)",
            worst_position="max(position)",
            moves="count_if(position != from_position)",
        )
        .rows()
    )


def compute_stints(changes: OrderedGroups) -> DataFrame:
    """Return each interval ``[valid_from, valid_to)`` in which a driver held one position; the last is open-ended."""
    return (
        with_previous_position(changes)
        .where("NOT position <=> from_position")
        .over("driver_number", stint_no=row_number(), valid_to=lead("instant"))
        .rows()
        .selectExpr(
            "session_key",
            "driver_number",
            "stint_no",
            "position",
            "instant AS valid_from",
            "valid_to",
        )
    )


def holds(changes: OrderedGroups) -> DataFrame:
    """Compute ``hold_us``, the microseconds between each change and the same driver's next change."""
    return (
        changes.over("driver_number", until=lead("instant"))
        .rows()
        .where("until IS NOT NULL")
        .select(
            "session_key",
            "driver_number",
            *alias_exprs(hold_us=micros_between("instant", "until")),
        )
    )


def compute_time_per_position(changes: OrderedGroups) -> DataFrame:
    """Compute how long each driver held each position, and its share of the driver's time in the session.

    A driver's final position is held until the session's last change by any driver.
    """
    held_us_expr = f"sum({micros_between('instant', 'coalesce(until, session_end)')})"
    return (
        changes.over(session_end=group_max("instant"))
        .over("driver_number", until=lead("instant"), first_seen=group_min("instant"))
        .aggregate(
            "driver_number",
            "position",
            held_us=held_us_expr,
            share=f"try_divide({held_us_expr}, max({micros_between('first_seen', 'session_end')}))",
        )
        .rows()
    )


def compute_lead_intervals(changes: OrderedGroups) -> DataFrame:
    """Return the intervals in which each driver led. Ties for first place go to the lowest car number."""
    return (
        changes.over(session_end=group_max("instant"))
        .where("position = 1")
        .aggregate("instant", "session_end", driver_number="min(driver_number)")
        .over(former_leader=lag("driver_number"))
        .where("NOT driver_number <=> former_leader")
        .over(spell_no=row_number(), until=lead("instant"))
        .rows()
        .selectExpr(
            "session_key",
            "spell_no",
            "driver_number",
            "instant AS led_from",
            "coalesce(until, session_end) AS led_until",
        )
    )


def find_position_loss_streaks(
    changes: OrderedGroups, gap_seconds: int, min_losses: int
) -> DataFrame:
    """Find streaks of consecutive position losses, each within ``gap_seconds`` of the previous one."""
    continues_streak = f"position > from_position AND {micros_between('since', 'instant')} <= {gap_seconds * MICROS_PER_SECOND}"
    return (
        changes.over(
            "driver_number", from_position=lag("position"), since=lag("instant")
        )
        .over(
            "driver_number", run=last_non_null(f"IF({continues_streak}, NULL, instant)")
        )
        .where("position > from_position")
        .aggregate(
            "driver_number",
            "run",
            started_at="min(instant)",
            ended_at="max(instant)",
            losses="count(*)",
            from_position="min(from_position)",
            to_position="max(position)",
        )
        .where(f"losses >= {min_losses}")
        .rows()
        .drop("run")
    )


def passes(changes: OrderedGroups) -> OrderedGroups:
    """Detect overtakes: pairs of drivers who both change position at the same instant and swap order."""
    return (
        with_previous_position(changes)
        .where("from_position IS NOT NULL")
        .transform(_find_crossing_moves)
    )


def find_battles(
    changes: OrderedGroups, gap_seconds: int, min_passes: int
) -> DataFrame:
    """Sessionize the passes between each pair of drivers by ``gap_seconds``; the last driver to pass wins."""
    pair_columns = ("driver_a", "driver_b")
    pair_passes = passes(changes).with_columns(
        driver_a="least(passer, passed)", driver_b="greatest(passer, passed)"
    )
    return (
        sessionize(
            pair_passes,
            *pair_columns,
            start="instant",
            end="instant",
            gap_seconds=gap_seconds,
        )
        .aggregate(
            *pair_columns,
            "spell",
            ended_at="max(instant)",
            passes="count(*)",
            winner="max_by(passer, instant)",
        )
        .where(f"passes >= {min_passes}")
        .rows()
        .withColumnRenamed("spell", "started_at")
    )


def compute_standings_by_period(changes: OrderedGroups, seconds: int) -> DataFrame:
    """Compute the running order and each driver's change count for every tumbling window with a change.

    Positions are taken at the end of each period and forward-filled across the session's active periods
    until the driver's next change.
    """
    # Every active period starts some driver's fill range, and no range that covers the period starts later,
    # so the latest range start is the start of the period.
    period_start_expr = "max(instant) OVER (PARTITION BY session_key, block, period_no)"
    return (
        changes.with_columns(period=period_start("instant", seconds))
        .aggregate(
            "driver_number",
            "period",
            position="max_by(position, instant)",
            changes="count(*)",
        )
        .with_columns(instant="period")
        .over(own_no=dense_rank(), periods=max_dense_rank())
        .over("driver_number", next_no=lead("own_no"))
        .with_columns(first_no="own_no", last_no="coalesce(next_no - 1, periods)")
        .in_blocks("first_no", "last_no", BLOCK_SIZE)
        .with_columns(period_no="explode(sequence(first_no, last_no))")
        .with_columns(period_start=period_start_expr)
        .rows()
        .selectExpr(
            "session_key",
            "period_start",
            "driver_number",
            "position",
            "IF(period_no = own_no, changes, 0) AS changes",
        )
    )


def _find_crossing_moves(moves: DataFrame) -> DataFrame:
    """Find the pairs of simultaneous moves in which one driver passes the other.

    Two moves can only cross if their position ranges overlap, so each move is compared only within the
    position buckets (``band``) it spans. A pass is emitted only in the first bucket both moves share, to avoid
    duplicates. A bucket holds at most one move per car, and only actual passes are exploded into rows.
    """

    def bucket_expr(position: str) -> str:
        return (
            f"least(greatest({position}, 0) DIV {_POSITIONS_PER_BUCKET}, {_MAX_BUCKET})"
        )

    overtaken_expr = """
        filter(moves, other -> mover.from_position > other.from_position AND mover.position < other.position
                               AND band = greatest(mover.first_band, other.first_band))"""
    return (
        moves.selectExpr(
            "*", f"{bucket_expr('least(from_position, position)')} AS first_band"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_band, {bucket_expr('greatest(from_position, position)')})) AS band",
        )
        .groupBy("session_key", "instant", "band")
        .agg(
            *alias_exprs(
                moves="collect_list(struct(driver_number, from_position, position, first_band))"
            )
        )
        .selectExpr("*", "explode(moves) AS mover")
        .selectExpr(
            "session_key",
            "instant",
            "mover.driver_number AS passer",
            f"explode({overtaken_expr}.driver_number) AS passed",
            "mover.from_position",
            "mover.position AS to_position",
        )
    )
