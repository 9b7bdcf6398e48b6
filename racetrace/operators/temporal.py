"""As-of joins, interval joins and sessionization without a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.functions.timestamps import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    epoch_period_index,
)
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import last_non_null, max_before
from racetrace.operators.skew import SizeHint

_MAX_EXPLODED_DAYS = 32
_WILDCARD_DAY = 2**62


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
    sized_by: SizeHint | None = None,
) -> OrderedGroups:
    """Join each distinct row of ``events`` to the latest observation at or before its timestamp.

    The observation's non-key columns are returned in the ``observed`` struct, which is null if there is no
    match. Timestamp ties are broken by the lowest ``arrival_col``. Both sides are unioned into one ordered
    sequence, so the join costs a single sort.
    """
    payload = join_column_names(
        name for name in observations.columns if name not in keys
    )
    unioned_df = events.selectExpr("*", "1 AS _side").unionByName(
        observations.select(
            *keys,
            time_col,
            *alias_exprs(
                _side="0",
                _arrival=quoted(arrival_col),
                _observation=f"struct({payload})",
            ),
        ),
        allowMissingColumns=True,
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*events.columns, "_side").agg(
            *alias_exprs(_observation="min_by(_observation, _arrival)")
        )

    return (
        OrderedGroups.of(
            unioned_df, keys, [time_col, "_side"], reduce=deduplicate, sized_by=sized_by
        )
        .over(
            observed=last_non_null(
                f"IF({quoted(time_col)} IS NULL, NULL, _observation)"
            )
        )
        .transform(lambda df: df.where("_side = 1").drop("_observation"))
    )


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time_col: str,
) -> DataFrame:
    """Join intervals to points with the same keys and a timestamp between ``start`` and ``end``, inclusive.

    The UTC day is part of the join key, so a point is compared only with intervals that overlap its day,
    plus the rare intervals that are too long to explode by day.
    """
    start, end, time_col = quoted(start), quoted(end), quoted(time_col)
    start_day, end_day, point_day = (
        epoch_period_index(column, SECONDS_PER_DAY) for column in (start, end, time_col)
    )
    days_expr = f"IF({end_day} - {start_day} < {_MAX_EXPLODED_DAYS}, sequence({start_day}, {end_day}), array({_WILDCARD_DAY}))"
    intervals_by_day = intervals.where(f"{start} <= {end}").selectExpr(
        "*", f"explode({days_expr}) AS _day"
    )
    return (
        points.selectExpr("*", f"explode(array({point_day}, {_WILDCARD_DAY})) AS _day")
        .join(intervals_by_day, [*keys, "_day"])
        .where(f"{time_col} BETWEEN {start} AND {end}")
        .drop("_day")
    )


def sessionize(
    groups: OrderedGroups, *extra_keys: str, start: str, end: str, gap_seconds: int
) -> OrderedGroups:
    """Add ``spell``, the start time of each row's session. A gap longer than ``gap_seconds`` starts a new session.

    Rows must be ordered by ``start``. Each row lasts until ``end``, and rows may overlap. For point events,
    pass the same column as both ``start`` and ``end``.
    """
    is_same_session = f"{micros_between('_busy_until', quoted(start))} <= {gap_seconds * MICROS_PER_SECOND}"
    return (
        groups.over(*extra_keys, _busy_until=max_before(quoted(end)))
        .over(
            *extra_keys,
            spell=last_non_null(f"IF({is_same_session}, NULL, {quoted(start)})"),
        )
        .transform(lambda df: df.drop("_busy_until"))
    )
