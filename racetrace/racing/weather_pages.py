"""Render a race chart's weather: a strip of bands below the lines, sharing their event axis, and a table of all bands.

Color is never the only cue: wide enough bands are labeled with their condition and temperatures, every band has them in
a tooltip, and unknown weather is hatched. Page size is bounded regardless of the number of bands. The strip draws only
the longest band starting in each pixel column, and the table, which lists every band, is paginated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.text import render_template, escape_html
from racetrace.functions.timestamps import format_utc_timestamp
from racetrace.racing.pages import (
    PLOT_WIDTH,
    html_page_expr,
    extract_tagged_value_expr,
    tag_value_expr,
)

BANDS_PER_PAGE = 500

# Colors for the common conditions, and a fallback for all others.
_CONDITION_COLORS = {"clear": "#eda100", "cloudy": "#4a3aa7", "rain": "#2a78d6"}
_FALLBACK_COLOR = "#1baf7a"
_PIXELS_PER_CHARACTER = 7

_STRIP_TEMPLATE = """<g class="weather" transform="translate(0 490)">
<pattern id="unknown" width="6" height="6" patternUnits="userSpaceOnUse" patternTransform="rotate(45)">
<rect width="2" height="6" fill="#8a8984"/></pattern><text x="-8" y="6" text-anchor="end">Weather</text>
{bands}</g>"""
_BAND_TEMPLATE = '<rect x="{x}" width="{width}" height="12" fill="{fill}"><title>Events {first} to {last}: {text}</title></rect>'
_BAND_LABEL_TEMPLATE = '<text x="{x}" y="24">{text}</text>'
_SWATCH_TEMPLATE = (
    '<svg width="24" height="10"><rect width="18" height="10" fill="{fill}"/></svg>'
)
_TABLE_TEMPLATE = """<table class="bands"><caption>Weather</caption>
<tr><th>Condition</th><th>From event</th><th>To event</th><th>Since</th><th>Lowest °C</th><th>Highest °C</th></tr>
{rows}
</table>{more}"""

# Band columns shown in the table, with the SQL types used to parse them back.
_DISPLAY_COLUMNS = {
    "condition": "string",
    "first_event": "bigint",
    "last_event": "bigint",
    "started_at": "timestamp",
    "min_temperature": "double",
    "max_temperature": "double",
}


def render_weather_strips(bands: DataFrame) -> DataFrame:
    """Render each session's ``strip`` in plot coordinates from :func:`racetrace.racing.weather.compute_weather_bands`."""
    temperature_range = "array_join(array_distinct(array(round(min_temperature, 1), round(max_temperature, 1))), ' to ')"
    layout_columns = alias_exprs(
        text=f"coalesce(condition, 'unknown') || IF(min_temperature IS NULL, '', ', ' || {temperature_range} || ' °C')",
        x=f"round((first_event - 1) * {PLOT_WIDTH} / events, 2)",
        span=f"(last_event - first_event + 1) * {PLOT_WIDTH} / events",
    )
    text = escape_html("text")
    # Leave a gap between adjacent bands, unless the band is too narrow.
    width = "round(IF(span > 6, span - 2, greatest(span, 1)), 2)"
    band = render_template(
        _BAND_TEMPLATE,
        x="x",
        width=width,
        fill=_fill(),
        first="first_event",
        last="last_event",
        text=text,
    )
    label = f"IF(span > {_PIXELS_PER_CHARACTER} * length(text), {render_template(_BAND_LABEL_TEMPLATE, x='x', text=text)}, '')"
    return (
        bands.select("*", *layout_columns)
        .groupBy("session_key", *alias_exprs(pixel="floor(x)"))
        .agg(
            *alias_exprs(drawn=f"max_by({band} || {label}, struct(span, first_event))")
        )
        .groupBy("session_key")
        .agg(
            *alias_exprs(
                strip=render_template(
                    _STRIP_TEMPLATE, bands=_ordered_concat_expr("pixel", "drawn")
                )
            )
        )
    )


def render_weather_tables(
    bands: DataFrame, bands_per_page: int = BANDS_PER_PAGE
) -> DataFrame:
    """Render one HTML ``table`` per session and ``sheet`` (1-based page number). The first is also the chart legend."""
    value_exprs = {
        name: format_utc_timestamp(name) if sql_type == "timestamp" else name
        for name, sql_type in _DISPLAY_COLUMNS.items()
    }
    cells = ", ".join(
        tag_value_expr(name, value) for name, value in value_exprs.items()
    )
    row = render_template(
        '<tr class="band"><td>{swatch}{unknown}{cells}</td></tr>',
        swatch=f"IF(sheet = 1, {render_template(_SWATCH_TEMPLATE, fill=_fill())}, '')",
        unknown="IF(condition IS NULL, '<em>unknown</em>', '')",
        cells=f"concat_ws('</td><td>', {cells})",
    )
    next_link = render_template(
        '\n<nav><a href="{page}">More weather</a></nav>',
        page=_sheet_name_expr("sheet + 1"),
    )
    table = render_template(
        _TABLE_TEMPLATE,
        rows=_ordered_concat_expr("band", "html"),
        more=f"IF(max(last_event) < max(events), {next_link}, '')",
    )
    return (
        bands.select("*", *alias_exprs(sheet=f"(band - 1) DIV {bands_per_page:d} + 1"))
        .select("*", *alias_exprs(html=row))
        .groupBy("session_key", "sheet")
        .agg(*alias_exprs(table=table))
    )


def render_overflow_pages(tables: DataFrame) -> DataFrame:
    """Return the ``page`` name and ``html`` for every table page after a session's first."""
    heading = render_template(
        "Weather of race {race}", race=tag_value_expr("race", "session_key")
    )
    page = html_page_expr("'Weather of race ' || session_key", heading, "`table`")
    return tables.where("sheet > 1").select(
        "session_key", *alias_exprs(page=_sheet_name_expr("sheet"), html=page)
    )


def parse_weather_bands(pages: DataFrame) -> DataFrame:
    """Parse the ``html`` of chart and overflow pages into one row per band, with its ``session_key``."""
    table_rows_expr = """regexp_extract_all(html, '(?s)<tr class="band">(.*?)</tr>')"""
    extracted_df = pages.select(
        *alias_exprs(
            session_key=f"bigint({extract_tagged_value_expr('html', 'race')})",
            bands=table_rows_expr,
        )
    )
    value_exprs = {
        name: f"CAST({extract_tagged_value_expr('band', name)} AS {sql_type})"
        for name, sql_type in _DISPLAY_COLUMNS.items()
    }
    return extracted_df.selectExpr("session_key", "explode(bands) AS band").select(
        "session_key", *alias_exprs(**value_exprs)
    )


def _fill() -> str:
    when_clauses = " ".join(
        f"WHEN condition = {literal(name)} THEN {literal(color)}"
        for name, color in _CONDITION_COLORS.items()
    )
    return f"CASE {when_clauses} WHEN condition IS NULL THEN 'url(#unknown)' ELSE {literal(_FALLBACK_COLOR)} END"


def _ordered_concat_expr(order_col: str, html_col: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order_col}, {html_col}))).{html_col}, '\n')"


def _sheet_name_expr(page_number_expr: str) -> str:
    return render_template(
        "race-{race}-weather-{sheet}.html", race="session_key", sheet=page_number_expr
    )
