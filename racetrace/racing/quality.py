"""Data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import MICROS_PER_SECOND, micros_between
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import max_before, group_min
from racetrace.operators.skew import SizeHint
from racetrace.racing.log import with_instant, drop_undated
from racetrace.storage.workspace import materialize


def position_verdicts(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each distinct record with its number of ``copies`` and a validation ``verdict``.

    Record-level errors take precedence: ``orphan``, ``no_driver``, ``bad_date``, and ``bad_position`` if the
    position is not between 1 and the session's car count. Among valid records for the same driver and instant,
    the first to arrive is ``ok``; the others are ``resent`` if their position matches it and ``conflict`` if not.
    """
    car_counts = (
        positions.groupBy("session_key")
        .agg(*alias_exprs(_cars="count(DISTINCT driver_number)"))
        .join(sessions, "session_key", "left_semi")
    )
    error_expr = """
        CASE WHEN _cars IS NULL THEN 'orphan'
             WHEN driver_number IS NULL THEN 'no_driver'
             WHEN instant IS NULL THEN 'bad_date'
             WHEN position IS NULL OR position NOT BETWEEN 1 AND _cars THEN 'bad_position' END"""
    verdict_expr = """
        CASE WHEN _fault IS NOT NULL THEN _fault
             WHEN src_seq = _first.src_seq THEN 'ok'
             WHEN position = _first.position THEN 'resent'
             ELSE 'conflict' END"""
    timestamped_positions = with_instant(positions)
    return (
        OrderedGroups.of(
            timestamped_positions.join(
                materialize(car_counts, "fields"), "session_key", "left"
            ),
            ["session_key", "driver_number", "instant"],
            ["src_seq"],
            reduce=lambda df: df.groupBy(*df.columns).agg(
                *alias_exprs(copies="count(*)", _fault=error_expr)
            ),
            sized_by=SizeHint(timestamped_positions),
        )
        .over(_first=group_min("IF(_fault IS NULL, struct(src_seq, position), NULL)"))
        .rows()
        .select(*positions.columns, "copies", *alias_exprs(verdict=verdict_expr))
    )


def summarise_late_arrivals(positions: DataFrame) -> DataFrame:
    """Count each session's records that arrived after one with a later instant, and report the maximum delay."""
    delay_expr = micros_between("instant", "_latest")
    return (
        OrderedGroups.of(
            with_instant(positions).select("session_key", "src_seq", "instant"),
            ["session_key"],
            ["src_seq"],
            reduce=lambda df: drop_undated(df).distinct(),
        )
        .over(_latest=max_before("instant"))
        .aggregate(
            records="count(*)",
            late_records=f"count_if({delay_expr} > 0)",
            late_over_minute=f"count_if({delay_expr} > {60 * MICROS_PER_SECOND})",
            max_delay_us=f"greatest(max({delay_expr}), 0)",
        )
        .rows()
    )


def audit_referential_integrity(
    meetings: DataFrame, sessions: DataFrame, positions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count, per key, the rows that joining the tables would drop, duplicate or assign to a different meeting.

    The large tables are pre-aggregated to counts per key before any join.
    """

    def tag_with_origin(df: DataFrame, table_name: str) -> DataFrame:
        return df.selectExpr("meeting_key", f"'{table_name}' AS origin")

    counts_per_meeting = (
        tag_with_origin(meetings, "meetings")
        .union(tag_with_origin(sessions, "sessions"))
        .union(tag_with_origin(weather, "weather"))
        .groupBy(*alias_exprs(key_value="meeting_key"))
        .agg(
            *alias_exprs(
                **{
                    name: f"count_if(origin = '{name}')"
                    for name in ("meetings", "sessions", "weather")
                }
            )
        )
    )
    session_copies = sessions.groupBy(
        "session_key", *alias_exprs(own_meeting="meeting_key")
    ).agg(*alias_exprs(copies="count(*)"))
    counts_per_session = (
        positions.groupBy("session_key", "meeting_key")
        .agg(*alias_exprs(records="count(*)"))
        .join(session_copies, "session_key", "full")
        .groupBy(*alias_exprs(key_value="session_key"))
        .agg(
            *alias_exprs(
                sessions="coalesce(max(copies), 0)",
                positions="sum(records)",
                misfiled="sum(IF(meeting_key != own_meeting, records, 0))",
            )
        )
    )
    return _unpivot_findings(
        counts_per_meeting,
        session_without_meeting="IF(meetings = 0, sessions, 0)",
        weather_without_meeting="IF(meetings = 0, weather, 0)",
        repeated_meeting="IF(meetings > 1, meetings, 0)",
    ).union(
        _unpivot_findings(
            counts_per_session,
            position_without_session="IF(sessions = 0, positions, 0)",
            position_meeting_mismatch="misfiled",
            repeated_session="IF(sessions > 1, sessions, 0)",
        )
    )


def diff_position_facts(
    stored_positions: DataFrame, fetched_positions: DataFrame
) -> DataFrame:
    """Return the symmetric difference of two position logs, compared on session, driver, position and instant."""

    def select_facts(positions: DataFrame, is_fetched: bool) -> DataFrame:
        return positions.selectExpr(
            "session_key",
            "driver_number",
            "position",
            "date",
            f"{is_fetched} AS fetched",
        )

    return (
        with_instant(
            select_facts(stored_positions, False).union(
                select_facts(fetched_positions, True)
            )
        )
        .groupBy(
            "session_key", "driver_number", "position", *alias_exprs(datetime="instant")
        )
        .agg(
            *alias_exprs(
                only_fetched="bool_and(fetched)", any_fetched="bool_or(fetched)"
            )
        )
        .where("only_fetched = any_fetched")
        .selectExpr(
            "session_key",
            "driver_number",
            "position",
            "datetime",
            "IF(any_fetched, 'added', 'removed') AS change",
        )
    )


def _unpivot_findings(counts_per_key: DataFrame, **count_exprs: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{finding}', {count_expr}" for finding, count_expr in count_exprs.items()
    )
    return (
        counts_per_key.selectExpr(
            "key_value",
            f"stack({len(count_exprs)}, {stack_args}) AS (finding, row_count)",
        )
        .where("row_count > 0")
        .select("finding", "key_value", "row_count")
    )
