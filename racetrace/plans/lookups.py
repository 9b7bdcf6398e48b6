"""Joins and lookup queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.text import join_with_commas
from racetrace.functions.timestamps import instant, format_utc_timestamp
from racetrace.operators.reshape import project
from racetrace.plans.defaults import LOCATION, YEAR
from racetrace.racing.flat import ChosenSessions, flatten
from racetrace.racing.log import RACE, races
from racetrace.schemas import SESSION_DATA
from racetrace.sources.tables import Tables


def session_data_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized table of position records with their session name and meeting location."""
    tables = Tables(spark, data_dir)
    return flatten(tables.meetings, tables.sessions, tables.positions).select(
        *SESSION_DATA.names
    )


def session_filter(
    spark: SparkSession,
    data_dir: str,
    session_name: str = RACE,
    location: str = LOCATION,
) -> DataFrame:
    """Return the denormalized rows for the given session name and location."""
    return (
        ChosenSessions.of(Tables(spark, data_dir), session_name, location)
        .flat()
        .select(*SESSION_DATA.names)
    )


def driver_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, session name and driver number of each position record."""
    return session_data_join(spark, data_dir).select(
        "location", "session_name", "driver_number"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select position records using the denormalized table's column names, leaving dates as strings."""
    column_mapping = {
        "session_key": "session_key",
        "driver_number": "driver_number",
        "position": "position",
        "date": "datetime",
    }
    return project(Tables(spark, data_dir).positions, column_mapping)


def iso_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct position record's date into a timestamp and a sortable UTC string."""
    parse_status = "CASE WHEN date IS NULL THEN 'missing' WHEN instant IS NULL THEN 'unreadable' ELSE 'ok' END"
    return (
        Tables(spark, data_dir)
        .positions.select("session_key", "src_seq", "date")
        .distinct()
        .select("*", *alias_exprs(instant=instant("date")))
        .select(
            "session_key",
            "src_seq",
            "date",
            *alias_exprs(
                state=parse_status,
                instant="instant",
                utc_text=format_utc_timestamp("instant"),
            ),
        )
    )


def race_session_keys(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the session keys of the races at a season's meetings."""
    tables = Tables(spark, data_dir)
    season_meetings = tables.meetings.where(col("year") == year)
    return (
        races(tables.sessions)
        .join(season_meetings, "meeting_key", "left_semi")
        .select("session_key")
    )


def session_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join meetings to their sessions, keeping meetings that have none."""
    tables = Tables(spark, data_dir)
    return tables.meetings.join(tables.sessions, "meeting_key", "left").select(
        "meeting_key", "meeting_name", "session_type", "session_name", "session_key"
    )


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location with its season range and counts of meetings, races and races with position data."""
    tables = Tables(spark, data_dir)
    sessions_with_data = (
        tables.positions.select("session_key")
        .distinct()
        .selectExpr("*", "true AS has_data")
    )
    race_counts = (
        races(tables.sessions)
        .select("meeting_key", "session_key")
        .distinct()
        .join(sessions_with_data, "session_key", "left")
        .groupBy("meeting_key")
        .agg(*alias_exprs(races="count(*)", races_with_data="count(has_data)"))
    )
    return (
        tables.meetings.where("location IS NOT NULL")
        .select("meeting_key", "location", "year")
        .distinct()
        .join(race_counts, "meeting_key", "left")
        .groupBy("location")
        .agg(
            *alias_exprs(
                meetings="count(*)",
                first_year="min(year)",
                last_year="max(year)",
                races="coalesce(sum(races), 0)",
                races_with_data="coalesce(sum(races_with_data), 0)",
            )
        )
    )


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver with their most frequent name, name variant and session counts, and car numbers."""
    entries = (
        Tables(spark, data_dir)
        .drivers.where("driver_key IS NOT NULL")
        .selectExpr(
            "driver_key",
            "session_key",
            "driver_number",
            "nullif(trim(full_name), '') AS name",
        )
        .distinct()
    )
    # Grouping sets count each driver's entries by name, session and car number in a single pass.
    entry_counts = entries.groupingSets(
        [
            ["driver_key", dimension]
            for dimension in ("name", "session_key", "driver_number")
        ],
        "driver_key",
        "name",
        "session_key",
        "driver_number",
    ).agg(*alias_exprs(entries="count(*)"))
    return entry_counts.groupBy("driver_key").agg(
        *alias_exprs(
            full_name="min_by(name, struct(-entries, name)) FILTER (WHERE name IS NOT NULL)",
            spellings="count(name)",
            sessions="count(session_key)",
            numbers=join_with_commas("sort_array(collect_list(driver_number))"),
        )
    )
