"""Display metadata for sessions and their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.text import normalize_text
from racetrace.racing.weather import deduplicate_readings, summarise_session_weather


def build_session_headings(
    sessions: DataFrame, meetings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per session, with its meeting's name, location and year, and a ``wet`` flag."""
    return (
        sessions.select("session_key", "meeting_key")
        .distinct()
        .join(
            meetings.select(
                "meeting_key", "meeting_name", "location", "year"
            ).distinct(),
            "meeting_key",
            "left",
        )
        .join(
            summarise_session_weather(sessions, deduplicate_readings(weather)).select(
                "session_key", "wet"
            ),
            "session_key",
        )
    )


def build_entry_lists(drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each session's distinct cars with driver name, team and ``team_color``, joined on normalized team name."""
    team_colors = teams.groupBy(*alias_exprs(team=normalize_text("team_name"))).agg(
        *alias_exprs(team_color="min(color)")
    )
    return (
        drivers.select("*", *alias_exprs(team=normalize_text("team_name")))
        .join(team_colors, "team", "left")
        .select("session_key", "driver_number", "full_name", "team_name", "team_color")
        .distinct()
    )
