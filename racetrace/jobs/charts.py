"""Publish the charts for all sessions in bulk, as data and as rendered HTML pages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from racetrace import schemas
from racetrace.functions.expressions import alias_exprs
from racetrace.functions.requests import render_request
from racetrace.functions.text import label
from racetrace.operators.events import starters
from racetrace.operators.reshape import with_colors
from racetrace.racing.details import build_entry_lists, build_session_headings
from racetrace.racing.listings import LINKS_PER_PAGE, render_index_pages
from racetrace.racing.log import (
    filter_by_sessions,
    build_session_timelines,
    with_instant,
)
from racetrace.racing.pages import PLOT_WIDTH, render_chart_pages, parse_starters
from racetrace.racing.weather import compute_weather_bands
from racetrace.racing.weather_pages import (
    BANDS_PER_PAGE,
    render_overflow_pages,
    parse_weather_bands,
    render_weather_strips,
    render_weather_tables,
)
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.sources.tables import Tables
from racetrace.storage.documents import read_documents, write_documents
from racetrace.storage.formats import JSON_RECORDS, PARQUET, create_empty_df
from racetrace.storage.versioned import VersionedTable, VersionStore
from racetrace.storage.workspace import materialize

log = logging.getLogger(__name__)

CHART_LINES_SCHEMA = build_schema(
    session_key=LONG,
    legend_label=TEXT,
    segment=LONG,
    color=TEXT,
    event_labels=ArrayType(TEXT),
    positions=ArrayType(LONG),
)

RACE_PAGE_FILENAME = "race-{session_key}.html"


@dataclass(frozen=True)
class PublishedPages:
    """The folder of HTML files, and a persisted index whose ``page`` column holds each chart's file name."""

    folder: str
    index: DataFrame


def chart_lines(positions: DataFrame, palette: DataFrame) -> DataFrame:
    """Return each starter's line segments, with a label, a color and equal-length event and position arrays."""
    lines = with_colors(build_session_timelines(positions).series(), palette, "line_no")
    labels = alias_exprs(
        legend_label=label("driver_number"),
        event_labels="CAST(events AS ARRAY<STRING>)",
    )
    return (
        lines.select("*", *labels)
        .withColumnRenamed("series", "positions")
        .select(*CHART_LINES_SCHEMA.names)
    )


def publish_chart_lines(
    positions: DataFrame, palette: DataFrame, target: str
) -> VersionedTable:
    """Publish the chart lines as JSON records."""
    table = VersionedTable(
        positions.sparkSession, target, CHART_LINES_SCHEMA, file_format=JSON_RECORDS
    )
    table.replace(chart_lines(positions, palette))
    return table


def session_pages(
    tables: Tables,
    sessions: DataFrame,
    steps: int = PLOT_WIDTH,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Render a chart page per session. Without entry lists or teams, fall back to car numbers and palette colors."""
    headings = build_session_headings(sessions, tables.meetings, tables.weather)
    timelines = build_session_timelines(tables.positions, sessions)
    return render_chart_pages(
        headings,
        "session_key",
        timelines,
        tables.palette,
        read_entry_lists(tables),
        steps,
        extras,
    )


def read_entry_lists(tables: Tables) -> DataFrame:
    """Return the entry lists with team colors, treating a missing ``drivers`` or ``teams`` table as empty."""
    drivers = (
        tables.drivers
        if tables.has("drivers")
        else create_empty_df(tables.spark, schemas.DRIVERS)
    )
    teams = (
        tables.teams
        if tables.has("teams")
        else create_empty_df(tables.spark, schemas.TEAMS)
    )
    return build_entry_lists(drivers, teams)


def publish_chart_pages(
    tables: Tables, sessions: DataFrame, target: str, steps: int = PLOT_WIDTH
) -> PublishedPages:
    """Publish ``race-<session_key>.html`` for each session."""
    return publish_pages(
        session_pages(tables, sessions, steps), RACE_PAGE_FILENAME, target
    )


def publish_weather_charts(
    tables: Tables,
    sessions: DataFrame,
    target: str,
    steps: int = PLOT_WIDTH,
    bands_per_page: int = BANDS_PER_PAGE,
) -> PublishedPages:
    """Publish a page for each session that has starters, showing the weather along the chart's event axis.

    The returned index has one row per session and weather band, and is parsed from the written pages.
    """
    charted_sessions = filter_by_sessions(
        sessions, starters(with_instant(filter_by_sessions(tables.positions, sessions)))
    )
    charted_sessions = materialize(charted_sessions, "sessions")
    bands = materialize(
        compute_weather_bands(charted_sessions, tables.positions, tables.weather),
        "bands",
    )
    weather_tables = render_weather_tables(bands, bands_per_page)
    legends = weather_tables.where("sheet = 1").selectExpr(
        "session_key", "`table` AS appendix"
    )
    # Force a sort-merge join: Spark estimates the HTML's size from the small stored bands and would broadcast it all.
    extras = render_weather_strips(bands).join(legends.hint("merge"), "session_key")
    charts = session_pages(tables, charted_sessions, steps, extras)
    pages = charts.select(
        "session_key", *alias_exprs(page=render_request(RACE_PAGE_FILENAME)), "html"
    ).union(render_overflow_pages(weather_tables))
    with VersionStore(tables.spark, target).writing() as folder:
        written_pages = _written(pages, folder, "races")
    log.info("chart pages are in %s/pages", folder)
    return PublishedPages(
        f"{folder}/pages",
        parse_weather_bands(
            read_documents(written_pages, f"{folder}/pages", "page", "html")
        ),
    )


def publish_pages(
    pages: DataFrame, filename_template: str, target: str
) -> PublishedPages:
    """Write each row's ``html`` to a file named by the template, then write the index and the ready marker."""
    with VersionStore(pages.sparkSession, target).writing() as folder:
        index = _written(
            pages.select("*", *alias_exprs(page=render_request(filename_template))),
            folder,
            "index",
        )
    log.info("chart pages are in %s/pages", folder)
    return PublishedPages(f"{folder}/pages", index)


def publish_site(
    tables: Tables,
    sessions: DataFrame,
    target: str,
    steps: int = PLOT_WIDTH,
    links_per_page: int = LINKS_PER_PAGE,
) -> PublishedPages:
    """Publish a page for each session that has starters, plus listing pages that link to them from ``index.html``.

    The returned index has one row per page and starter. It is parsed from the written pages and used to build the
    listings, so the links match the published pages exactly.
    """
    spark = tables.spark
    page_column = alias_exprs(page=render_request(RACE_PAGE_FILENAME))
    with VersionStore(spark, target).writing() as folder:
        charts = session_pages(tables, sessions, steps).where("starters > 0")
        written_pages = _written(charts.select("*", *page_column), folder, "races")
        page_starters = parse_starters(
            read_documents(written_pages, f"{folder}/pages", "page", "html")
        )
        page_starters = page_starters.selectExpr(
            "*", "bigint(race) AS session_key"
        ).select("*", *page_column)
        PARQUET.write(page_starters, f"{folder}/index")
        index = PARQUET.read(spark, page_starters.schema, f"{folder}/index")
        _written(render_index_pages(index, links_per_page), folder, "listings")
    log.info("the site starts at %s/pages/index.html", folder)
    return PublishedPages(f"{folder}/pages", index.drop("race"))


def _written(pages: DataFrame, folder: str, table: str) -> DataFrame:
    """Write each row's ``html`` to its ``page`` file, then persist and return the other columns as an index table."""
    pages_with_size = pages.select(
        "*", *alias_exprs(page_bytes="bigint(octet_length(html))")
    )
    index = write_documents(pages_with_size, f"{folder}/pages", "page", "html")
    PARQUET.write(index, f"{folder}/{table}")
    return PARQUET.read(pages.sparkSession, index.schema, f"{folder}/{table}")
