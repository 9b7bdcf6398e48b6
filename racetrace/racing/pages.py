"""Render each race's position chart as a self-contained HTML page using Spark SQL expressions.

The chart has one lane for each position up to the number of starters, plus one for any other position a line
reaches, so nothing is clipped and an outlier such as 99 adds only one lane. Color alone cannot distinguish twenty
cars or two teammates, so lines are labeled by car number, highlighted on hover, and dashed after a team's first car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.text import render_template, escape_html, unescape_html, label
from racetrace.operators.reshape import assign_series_colors
from racetrace.operators.timeline import Timeline

PLOT_WIDTH, PLOT_HEIGHT = 900, 440

HEADING_COLUMNS = {
    "meeting_name": "string",
    "location": "string",
    "year": "bigint",
    "wet": "boolean",
}
ENTRY_COLUMNS = {"full_name": "string", "team_name": "string", "team_color": "string"}
EXTRA_COLUMNS = {"strip": "string", "appendix": "string"}

_PAGE_CSS = """
body{font:13px system-ui,sans-serif;color:#1a1a19;background:#fff;margin:24px}
main{display:flex;gap:24px;align-items:flex-start;flex-wrap:wrap}
h1 span+span::before,nav a+a::before{content:" / ";color:#52514e}
text{font-size:11px;fill:#52514e;dominant-baseline:middle}
line{stroke:#e8e7e3}
path{fill:none;stroke-width:2;stroke-linejoin:round;stroke-linecap:round;vector-effect:non-scaling-stroke}
.lines:has(path:hover) path:not(:hover){opacity:.15}
path:hover{stroke-width:4}
caption{font-weight:600}
td,th{padding:2px 6px;text-align:left}
i{display:inline-block;width:18px;height:3px;margin-right:6px;vertical-align:middle}
"""

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>{title}</title><style>{style}</style></head>
<body><h1>{heading}</h1>
{content}
</body></html>
"""

_CHART_TEMPLATE = """<main><svg xmlns="http://www.w3.org/2000/svg" width="1000" height="{outer_height}" role="img">
<title>Position of each starter by event</title><g transform="translate(56 12)">
{lanes}
<svg class="lines" width="{width}" height="{height}" viewBox="0.5 0.5 {events} {places}" preserveAspectRatio="none">
{paths}
</svg>
{end_labels}
<text y="456">1</text><text x="{width}" y="456" text-anchor="end">{events}</text>
<text x="450" y="472" text-anchor="middle">Event (a moment at which positions changed)</text>
<text transform="translate(-42 220) rotate(-90)" text-anchor="middle">Position</text>{strip}</g></svg>
<table class="legend"><caption>Drivers</caption>
<tr><th>Car</th><th>Driver</th><th>Team</th><th>Start</th><th>Finish</th></tr>
{legend}
</table></main>{note}{appendix}"""

_NOTE_TEMPLATE = "<p>The {events} events are drawn in {steps} steps, each with its first, last, best and worst position.</p>"
_LANE_TEMPLATE = '<line x2="{width}" y1="{y}" y2="{y}"/><text class="lane" x="-8" y="{y}" text-anchor="end">{place}</text>'
_PATH_TEMPLATE = '<path stroke="{color}" stroke-dasharray="{dashes}" d="{path}"><title>{title}</title></path>'
_END_LABEL_TEMPLATE = '<text x="{x}" y="{y}">{car}</text>'
_LEGEND_ROW_TEMPLATE = (
    '<tr class="starter"><td><i class="{color_source}" style="background:{color}"></i>{car}</td>'
    '<td>{name}</td><td>{team}</td><td class="start">{start}</td>'
    '<td title="Changes of position: {moves}" class="finish">{finish}</td></tr>'
)


def render_chart_pages(
    races: DataFrame,
    key_column: str,
    timeline: Timeline,
    palette: DataFrame,
    entries: DataFrame | None = None,
    max_steps: int = PLOT_WIDTH,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Return each race's ``starters`` and ``events`` counts and page ``html``, with first place at the top.

    Args:
        races: The races to render, identified by ``key_column``, which is also the timeline's grouping key. Any
            ``HEADING_COLUMNS`` present appear in the page heading.
        entries: One row per race and ``driver_number`` with the ``ENTRY_COLUMNS``. Team colors override the palette.
        max_steps: A race with more events is downsampled to this many steps, each keeping its first, last, minimum
            and maximum position, and its page notes this. The default, one step per pixel column, looks the same as
            drawing every event.
        extras: One row per race with SVG for a ``strip`` below the plot, and HTML for an ``appendix`` to the chart.
    """
    lines = assign_series_colors(
        _build_chart_lines(timeline, key_column, max_steps),
        palette,
        [key_column],
        "driver_number",
    )
    lines = _add_missing_columns(
        (
            lines
            if entries is None
            else lines.join(entries, [key_column, "driver_number"], "left")
        ),
        ENTRY_COLUMNS,
    )
    line_struct = "struct(driver_number, full_name, team_name, team_color, color, turns, start, finish, moves, taken)"
    charts = (
        lines.groupBy(key_column)
        .agg(
            *alias_exprs(
                starters="count(*)",
                events="max(max_event_no)",
                lines=f"sort_array(collect_list({line_struct}))",
            )
        )
        .select(
            "*",
            *alias_exprs(
                lanes="sort_array(array_union(sequence(1, starters), flatten(lines.taken)))"
            ),
        )
    )
    charts = _add_missing_columns(
        charts if extras is None else charts.join(extras, key_column, "left"),
        EXTRA_COLUMNS,
    )
    charts = charts.select(
        key_column, "starters", "events", *alias_exprs(chart=_chart_expr(max_steps))
    )

    heading_fields = {name: name for name in ("meeting_name", "location", "year")}
    heading_fields["wet"] = "CASE WHEN wet THEN 'Wet' WHEN NOT wet THEN 'Dry' END"
    heading_spans = ", ".join(
        tag_value_expr(name, value) for name, value in heading_fields.items()
    )
    page_expr = html_page_expr(
        title=f"coalesce(nullif(concat_ws(', ', meeting_name, location, year), ''), 'Race ' || {label(key_column)})",
        heading=f"coalesce(nullif(concat({heading_spans}), ''), 'Running order')",
        content=render_template(
            "<p>Running order of race {race}</p>\n{chart}",
            race=tag_value_expr("race", key_column),
            chart="coalesce(chart, '<p>No starters were recorded for this race.</p>')",
        ),
    )
    return (
        _add_missing_columns(races, HEADING_COLUMNS)
        .select(*dict.fromkeys([key_column, *HEADING_COLUMNS]))
        .distinct()
        .join(charts, key_column, "left")
        .select(
            key_column,
            *alias_exprs(
                starters="coalesce(starters, 0)",
                events="coalesce(events, 0)",
                html=page_expr,
            ),
        )
    )


def html_page_expr(title: str, heading: str, content: str) -> str:
    """Build a full-page expression from expressions for a plain-text title and an HTML heading and content."""
    return render_template(
        _PAGE_TEMPLATE,
        title=escape_html(title),
        style=literal(_PAGE_CSS),
        heading=heading,
        content=content,
    )


def parse_starters(pages: DataFrame, with_lines: bool = False) -> DataFrame:
    """Parse chart page ``html`` into one row per starter, with ``race`` as a string and the race and driver details.

    ``with_lines`` adds the chart's ``events`` and each line's ``first_position``, ``last_position`` and ``moves``.
    """

    def extract_int_expr(html: str, prefix: str) -> str:
        return f"bigint({_extract_after_expr(html, prefix, '-?[0-9]+')})"

    race_columns = alias_exprs(
        race=extract_tagged_value_expr("html", "race"),
        year=f"bigint({extract_tagged_value_expr('html', 'year')})",
        location=extract_tagged_value_expr("html", "location"),
        meeting_name=extract_tagged_value_expr("html", "meeting_name"),
        wet=f"{extract_tagged_value_expr('html', 'wet')} = 'Wet'",
    )
    starter_columns = alias_exprs(
        driver_number=f"bigint({extract_tagged_value_expr('starter', 'driver_number')})",
        full_name=extract_tagged_value_expr("starter", "full_name"),
        team_name=extract_tagged_value_expr("starter", "team_name"),
        team_color=unescape_html(
            _extract_after_expr(
                "starter", '<i class="team" style="background:', '[^"]*'
            )
        ),
    )
    if with_lines:
        race_columns += alias_exprs(
            events=extract_int_expr("html", 'viewBox="0.5 0.5 ')
        )
        starter_columns += alias_exprs(
            first_position=extract_int_expr("starter", 'class="start">'),
            last_position=extract_int_expr("starter", 'class="finish">'),
            moves=extract_int_expr("starter", 'title="Changes of position: '),
        )
    legend_columns = alias_exprs(
        legend="""regexp_extract_all(html, '(?s)<tr class="starter">(.*?)</tr>')"""
    )
    legend_rows = pages.select(*race_columns, *legend_columns).selectExpr(
        "*", "explode(legend) AS starter"
    )
    return legend_rows.select("*", *starter_columns).drop("legend", "starter")


def tag_value_expr(class_name: str, value: str) -> str:
    """Wrap a value in a ``<span>`` of the given class. A null gets no element, to distinguish it from empty text."""
    span_expr = render_template(
        f'<span class="{class_name}">{{value}}</span>', value=escape_html(label(value))
    )
    return f"coalesce({span_expr}, '')"


def extract_tagged_value_expr(html: str, class_name: str) -> str:
    """Extract the text of the first :func:`tag_value_expr` element of the given class, or null if there is none."""
    return unescape_html(
        _extract_after_expr(html, f'<span class="{class_name}">', "[^<]*")
    )


def _extract_after_expr(html: str, prefix: str, pattern: str) -> str:
    return f"get(regexp_extract_all({html}, {literal(f'{prefix}({pattern})')}), 0)"


def _add_missing_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.select("*", *alias_exprs(**missing_columns))


def _build_chart_lines(
    timeline: Timeline, key_column: str, max_steps: int
) -> DataFrame:
    """Collect each starter's ordered turning points (``turns``) and the distinct positions at them (``taken``)."""
    turn_struct = "struct(first_event, first_value, min_value, max_value, last_value)"
    return (
        timeline.turns(max_steps)
        .groupBy(key_column, "driver_number", "max_event_no")
        .agg(
            *alias_exprs(
                turns=f"sort_array(collect_list({turn_struct}) FILTER (WHERE is_known))",
                start="min_by(first_value, first_event)",
                finish="max_by(last_value, first_event)",
                moves="sum(moves)",
            )
        )
        .selectExpr(
            "*",
            "array_distinct(turns.first_value || turns.min_value || turns.max_value || turns.last_value) AS taken",
        )
    )


def _lane_index_expr(position: str) -> str:
    return f"array_position(lanes, {position})"


def _svg_path_expr(line: str) -> str:
    """Build the expression for a line's SVG path, with x in events and y in lanes."""
    vertical_range_expr = render_template(
        "V{low}V{high}V{last}",
        low=_lane_index_expr("t.min_value"),
        high=_lane_index_expr("t.max_value"),
        last=_lane_index_expr("t.last_value"),
    )
    segment_expr = render_template(
        "{approach}{event} {lane}{swing}",
        approach="IF(n = 0, 'M', concat('H', t.first_event - 1, 'L'))",
        event="t.first_event",
        lane=_lane_index_expr("t.first_value"),
        swing=f"IF(t.min_value = t.max_value, '', {vertical_range_expr})",
    )
    path_expr = f"array_join(transform({line}.turns, (t, n) -> {segment_expr}), '')"
    return f"IF({line}.finish IS NULL, '', concat({path_expr}, 'H', events))"


def _chart_expr(max_steps: int) -> str:
    def render_each(array: str, variable: str, item_expr: str) -> str:
        return f"array_join(transform({array}, {variable} -> {item_expr}), '\\n')"

    def y_coordinate_expr(position: str) -> str:
        return f"round(({_lane_index_expr(position)} - 0.5D) * {PLOT_HEIGHT} / size(lanes), 1)"

    def number_or_dash_expr(number: str) -> str:
        return f"coalesce(string({number}), '-')"

    width_expr = str(PLOT_WIDTH)
    color_expr = escape_html("coalesce(l.team_color, l.color, 'gray')")
    is_duplicate_color = "exists(lines, other -> other.driver_number < l.driver_number AND other.team_color = l.team_color)"
    path_expr = render_template(
        _PATH_TEMPLATE,
        color=color_expr,
        dashes=f"IF({is_duplicate_color}, '6 5', 'none')",
        path=_svg_path_expr("l"),
        title=escape_html(
            "concat_ws(', ', 'Car ' || l.driver_number, l.full_name, l.team_name)"
        ),
    )
    legend_row_expr = render_template(
        _LEGEND_ROW_TEMPLATE,
        color_source="IF(l.team_color IS NULL, 'palette', 'team')",
        color=color_expr,
        car=tag_value_expr("driver_number", "l.driver_number"),
        name=tag_value_expr("full_name", "l.full_name"),
        team=tag_value_expr("team_name", "l.team_name"),
        start=number_or_dash_expr("l.start"),
        finish=number_or_dash_expr("l.finish"),
        moves="l.moves",
    )
    end_label_expr = render_template(
        _END_LABEL_TEMPLATE,
        x=str(PLOT_WIDTH + 6),
        y=y_coordinate_expr("l.finish"),
        car="l.driver_number",
    )
    return render_template(
        _CHART_TEMPLATE,
        width=width_expr,
        height=str(PLOT_HEIGHT),
        outer_height="IF(strip IS NULL, 500, 540)",
        strip="coalesce(strip, '')",
        appendix="coalesce(appendix, '')",
        events="events",
        places="size(lanes)",
        lanes=render_each(
            "lanes",
            "place",
            render_template(
                _LANE_TEMPLATE,
                width=width_expr,
                y=y_coordinate_expr("place"),
                place="place",
            ),
        ),
        paths=render_each("lines", "l", path_expr),
        end_labels=render_each("lines", "l", end_label_expr),
        legend=render_each("lines", "l", legend_row_expr),
        note=f"IF(events > {max_steps:d}, {render_template(_NOTE_TEMPLATE, events='events', steps=f'{max_steps:d}')}, '')",
    )
