"""Chart outputs built from timelines: series, pivot tables, legends and rendered pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.text import join_with_commas, label
from racetrace.jobs.charts import publish_chart_lines, publish_chart_pages, publish_site
from racetrace.operators.events import starters
from racetrace.operators.reshape import assign_series_colors, with_labels
from racetrace.operators.timeline import Timeline
from racetrace.plans.defaults import CARS, LOCATION
from racetrace.plans.logs import load_timelines
from racetrace.racing.details import build_entry_lists
from racetrace.racing.flat import LOCATION_LOG, ChosenSessions
from racetrace.racing.log import RACE, races, with_instant
from racetrace.racing.pages import PLOT_WIDTH
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import new_work_folder

FULL_FIELD = tuple(range(1, CARS + 1))


def position_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's positions in event order, in 1,000-event segments starting at ``first_event``."""
    series = load_timelines(Tables(spark, data_dir)).series()
    return series.select(
        "session_key",
        "driver_number",
        *alias_exprs(first_event="events[0]", positions=join_with_commas("series")),
    )


def label_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported chart point with its event and legend labels as strings."""
    changes = (
        load_timelines(Tables(spark, data_dir)).changes().drop("arrival", "candidates")
    )
    return with_labels(changes, event_label="event_no", legend_label="driver_number")


def series_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a palette color to each starter's series."""
    tables = Tables(spark, data_dir)
    return assign_series_colors(
        starters(with_instant(tables.positions)),
        tables.palette,
        ["session_key"],
        "driver_number",
    )


def team_colored_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's name, team and team color, falling back to the palette color."""
    tables = Tables(spark, data_dir)
    return (
        series_colors(spark, data_dir)
        .join(
            build_entry_lists(tables.drivers, tables.teams),
            ["session_key", "driver_number"],
            "left",
        )
        .selectExpr(
            "session_key",
            "driver_number",
            "full_name",
            "team_name",
            "coalesce(team_color, color) AS color",
            "IF(team_color IS NULL, 'palette', 'team') AS color_source",
        )
    )


def position_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each session's chart lines as JSON and return them with arrays as comma-separated strings."""
    tables = Tables(spark, data_dir)
    lines = publish_chart_lines(
        tables.positions, tables.palette, new_work_folder(spark, "chart-lines")
    ).read()
    return lines.select(
        "session_key",
        "legend_label",
        "segment",
        "color",
        *alias_exprs(
            event_labels=join_with_commas("event_labels"),
            positions=join_with_commas("positions"),
        ),
    )


def position_pivot(
    spark: SparkSession,
    data_dir: str,
    session_name: str = RACE,
    location: str = LOCATION,
    drivers: Sequence[int] = FULL_FIELD,
) -> DataFrame:
    """Pivot a location's race to one row per event and one column per driver in ``drivers``."""
    selected_sessions = ChosenSessions.of(
        Tables(spark, data_dir), session_name, location
    )
    column_names = {number: f"driver_{number}" for number in drivers}
    pivoted = Timeline(
        selected_sessions.flat(), LOCATION_LOG, selected_sessions.sizing()
    ).wide(column_names, scatter=True)
    return pivoted.select(*alias_exprs(events=label("event_no")), "*").drop(
        "location", "event_no"
    )


def chart_downsampling(
    spark: SparkSession, data_dir: str, buckets: int = 50
) -> DataFrame:
    """Downsample each series to first, last, best and worst positions per bucket so long sessions can be plotted."""
    return (
        load_timelines(Tables(spark, data_dir))
        .buckets(buckets)
        .selectExpr(
            "session_key",
            "driver_number",
            "bucket",
            "first_event",
            "last_event",
            "first_value AS first_position",
            "last_value AS last_position",
            "min_value AS best_position",
            "max_value AS worst_position",
        )
    )


def race_chart_pages(
    spark: SparkSession, data_dir: str, steps: int = PLOT_WIDTH
) -> DataFrame:
    """Write a static chart page for each race and return the page index."""
    tables = Tables(spark, data_dir)
    return publish_chart_pages(
        tables, races(tables.sessions), new_work_folder(spark, "pages"), steps
    ).index


def race_report_site(
    spark: SparkSession, data_dir: str, steps: int = PLOT_WIDTH
) -> DataFrame:
    """Write a static site of all races, indexed by season, location and driver, and return its legend entries."""
    tables = Tables(spark, data_dir)
    return publish_site(
        tables, races(tables.sessions), new_work_folder(spark, "site"), steps
    ).index.select(
        "session_key",
        "driver_number",
        "year",
        "location",
        "meeting_name",
        "wet",
        "full_name",
        "team_name",
        "team_color",
    )
