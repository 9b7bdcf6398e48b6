"""Plans that join weather readings to race data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.jobs.charts import publish_weather_charts
from racetrace.racing.log import races
from racetrace.racing.pages import PLOT_WIDTH
from racetrace.racing.results import compute_session_results
from racetrace.racing.weather import (
    get_dated_readings,
    deduplicate_readings,
    summarise_session_weather,
    get_weather_at_events,
)
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import new_work_folder


def weather_on_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading as of each event in each race."""
    tables = Tables(spark, data_dir)
    return get_weather_at_events(
        races(tables.sessions), tables.positions, tables.weather
    )


def race_weather_chart(
    spark: SparkSession, data_dir: str, steps: int = PLOT_WIDTH
) -> DataFrame:
    """Write each race's position chart with weather bands along its event axis, and read the bands back."""
    tables = Tables(spark, data_dir)
    return publish_weather_charts(
        tables, races(tables.sessions), new_work_folder(spark, "pages"), steps
    ).index.select(
        "session_key",
        "first_event",
        "last_event",
        "condition",
        "started_at",
        "min_temperature",
        "max_temperature",
    )


def wet_race_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each race's weather and flag whether it was wet."""
    tables = Tables(spark, data_dir)
    return summarise_session_weather(
        races(tables.sessions), deduplicate_readings(tables.weather)
    )


def wet_dry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare position changes across wet races, dry races and races without weather readings."""
    tables = Tables(spark, data_dir)
    sessions = races(tables.sessions)
    race_stats = (
        compute_session_results(tables.positions, sessions)
        .groupBy("session_key")
        .agg(
            *alias_exprs(
                changes="sum(changes)",
                drivers="count(*)",
                shift="sum(abs(start_position - finish_position))",
            )
        )
    )
    # The exact median keeps one counter per distinct change count, so its state is bounded by sqrt(2 * log rows).
    return (
        race_stats.join(
            summarise_session_weather(sessions, get_dated_readings(tables.weather)),
            "session_key",
        )
        .groupBy(
            *alias_exprs(
                weather_class="CASE WHEN wet THEN 'wet' WHEN NOT wet THEN 'dry' ELSE 'unknown' END"
            )
        )
        .agg(
            *alias_exprs(
                races="count(*)",
                median_changes="median(changes)",
                mean_shift="sum(shift) / sum(drivers)",
            )
        )
    )
