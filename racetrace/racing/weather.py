"""Weather transformations for race sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.text import normalize_text
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import group_max, lag, row_number, running_sum
from racetrace.operators.skew import SizeHint
from racetrace.operators.temporal import as_of_join, interval_join
from racetrace.racing.log import BY_MEETING, with_valid_instant, schedule, with_instant


def get_dated_readings(weather: DataFrame) -> DataFrame:
    """Return the weather rows with a parseable date, including conflicting readings."""
    return with_valid_instant(weather, BY_MEETING)


def deduplicate_readings(weather: DataFrame) -> DataFrame:
    """Deduplicate readings by meeting and timestamp, keeping the first in source order."""
    return (
        get_dated_readings(weather)
        .groupBy("meeting_key", "instant")
        .agg(
            *alias_exprs(
                temperature="min_by(temperature, src_seq)",
                condition="min_by(condition, src_seq)",
            )
        )
    )


def summarise_session_weather(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the readings within each session's scheduled interval. ``wet`` is null if there are none."""
    schedule_df = schedule(sessions)
    finite_temperature = _finite_or_null_expr("temperature")
    weather_stats_df = (
        interval_join(
            schedule_df, readings, ["meeting_key"], "starts", "ends", "instant"
        )
        .groupBy("session_key")
        .agg(
            *alias_exprs(
                readings="count(*)",
                rain_readings=f"count_if({normalize_text('condition')} = 'rain')",
                min_temperature=f"min({finite_temperature})",
                max_temperature=f"max({finite_temperature})",
            )
        )
    )
    return schedule_df.join(weather_stats_df, "session_key", "left").selectExpr(
        "session_key",
        "coalesce(readings, 0) AS readings",
        "coalesce(rain_readings, 0) AS rain_readings",
        "rain_readings > 0 AS wet",
        "min_temperature",
        "max_temperature",
    )


def get_weather_at_events(
    sessions: DataFrame, positions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the meeting's latest reading at or before each session event, with no staleness limit."""
    return (
        _join_events_to_weather(sessions, positions, weather)
        .rows()
        .selectExpr(
            "session_key",
            "event_no",
            "instant AS datetime",
            "observed.instant AS observed_at",
            "observed.temperature",
            "observed.humidity",
            "observed.condition",
        )
    )


def compute_weather_bands(
    sessions: DataFrame, positions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Group each session's consecutive events with the same normalized ``condition`` into a ``band``, numbered from 1.

    A null condition means that the weather is unknown. The bands cover all of the session's ``events`` exactly once.
    """
    finite_temperature = _finite_or_null_expr("observed.temperature")
    return (
        _join_events_to_weather(sessions, positions, weather)
        .with_columns(condition=normalize_text("observed.condition"))
        .over("session_key", before=lag("condition"), events=group_max("event_no"))
        .over(
            "session_key",
            band=running_sum("IF(event_no > 1 AND condition <=> before, 0, 1)"),
        )
        .aggregate(
            "session_key",
            "events",
            "band",
            "condition",
            first_event="min(event_no)",
            last_event="max(event_no)",
            started_at="min_by(instant, event_no)",
            min_temperature=f"min({finite_temperature})",
            max_temperature=f"max({finite_temperature})",
        )
        .rows()
    )


def _join_events_to_weather(
    sessions: DataFrame, positions: DataFrame, weather: DataFrame
) -> OrderedGroups:
    session_meetings_df = sessions.select("session_key", "meeting_key").distinct()
    position_dates_df = positions.select("session_key", "date")
    events_df = with_instant(
        position_dates_df.join(session_meetings_df, "session_key"), BY_MEETING
    ).drop("date")
    readings_df = get_dated_readings(weather).select(
        "meeting_key", "instant", "src_seq", "temperature", "humidity", "condition"
    )
    size_hint = SizeHint(position_dates_df, lookup=session_meetings_df, others=weather)
    joined = as_of_join(
        events_df,
        readings_df,
        ["meeting_key"],
        "instant",
        "src_seq",
        sized_by=size_hint,
    )
    return joined.over("session_key", event_no=row_number())


def _finite_or_null_expr(value_expr: str) -> str:
    return f"IF(abs({value_expr}) < double('Infinity'), {value_expr}, NULL)"
