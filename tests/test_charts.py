"""Tests for publishing chart lines and pages."""

from __future__ import annotations

import json
from pathlib import Path
from xml.etree import ElementTree

from racetrace import schemas
from racetrace.jobs.charts import (
    publish_chart_lines,
    publish_chart_pages,
    publish_site,
    publish_weather_charts,
)
from racetrace.racing.log import races
from racetrace.racing.pages import PLOT_WIDTH
from racetrace.sources.tables import Tables
from tests.support import (
    ask,
    timestamp_at,
    make_df,
    position,
    collect_tuples,
    write_tables,
)

RACE = [
    position(0, 0, 10, 1),
    position(1, 0, 9, None),
    position(2, 5, 44, 3),
    position(3, 9, 9, 1),
    position(4, 9, 10, 2),
]


def parse_chart_lines(page: Path) -> list[tuple[str, str, str]]:
    """Return each chart line's title, color and SVG path. Parsing also checks that the page is well-formed."""
    paths = ElementTree.parse(page).findall(".//{*}path")
    return [
        (path.findtext("{*}title"), path.get("stroke"), path.get("d")) for path in paths
    ]


def parse_lane_labels(page: Path) -> list[int]:
    return [
        int(label.text)
        for label in ElementTree.parse(page).findall(".//{*}text[@class='lane']")
    ]


def publish_race_page(spark, positions: list[dict], target: Path, **options) -> Path:
    # The second color is a synthetic HTML injection payload.
    palette = [dict(slot=1, color="red"), dict(slot=2, color='"><b>')]
    tables = Tables(
        spark,
        write_tables(
            target, sessions=[dict(session_key=1)], positions=positions, palette=palette
        ),
    )
    return (
        Path(
            publish_chart_pages(tables, tables.sessions, str(target), **options).folder
        )
        / "race-1.html"
    )


def test_lines_are_published_as_json_arrays_preserving_nulls(spark, tmp_path):
    palette_df = make_df(spark, schemas.PALETTE, [(1, "red")])
    publish_chart_lines(
        make_df(spark, schemas.POSITIONS, RACE), palette_df, str(tmp_path)
    )
    lines = [
        json.loads(line)
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert {
        line["legend_label"]: (line["event_labels"], line["positions"])
        for line in lines
    } == {
        "9": (["1", "2", "3"], [None, None, 1]),
        "10": (["1", "2", "3"], [1, 1, 2]),
    }


def test_page_plots_each_starter_from_first_known_position(spark, tmp_path):
    page = publish_race_page(
        spark, [*RACE, position(5, 0, 11, None)], tmp_path / "with space"
    )
    assert parse_chart_lines(page) == [
        ("Car 9", "red", "M3 1H3"),
        ("Car 10", '"><b>', "M1 1H2L3 2H3"),
        ("Car 11", "red", ""),
    ]
    legend = ElementTree.parse(page).findall(".//table/tr")
    assert [list(row.itertext()) for row in legend[1:]] == [
        ["9", "-", "1"],
        ["10", "1", "2"],
        ["11", "-", "-"],
    ]


def test_long_race_is_downsampled_to_one_step_per_pixel_preserving_extremes(
    spark, tmp_path
):
    positions = [
        position(n, n, 7, 17 if n == 4321 else 1 + n % 2)
        for n in range(10 * PLOT_WIDTH)
    ]
    page = publish_race_page(spark, positions, tmp_path / "default")
    ((_, _, path),) = parse_chart_lines(page)
    assert (path.count("L") + 1, parse_lane_labels(page), path.count("V3")) == (
        PLOT_WIDTH,
        [1, 2, 17],
        1,
    )
    assert "The 9000 events are drawn in 900 steps" in page.read_text()

    page = publish_race_page(spark, positions, tmp_path / "whole", steps=len(positions))
    assert (
        parse_chart_lines(page)[0][2].count("L") + 1 == len(positions)
        and "steps" not in page.read_text()
    )


def test_outlier_positions_stay_within_chart_bounds(spark, tmp_path):
    places = [2, 45, -1, 10**12, 50]
    page = publish_race_page(
        spark,
        [
            position(9, 0, 8, 1),
            *(position(n, n, 7, place) for n, place in enumerate(places)),
        ],
        tmp_path,
    )
    assert parse_lane_labels(page) == [-1, 1, 2, 45, 50, 10**12]
    assert parse_chart_lines(page)[0][2] == "M1 3H1L2 4H2L3 1H3L4 6H4L5 5H5"
    assert (
        ElementTree.parse(page).find(".//{*}svg[@class='lines']").get("viewBox")
        == "0.5 0.5 5 6"
    )


def test_site_pages_have_race_names_and_are_reachable_from_index(spark, tmp_path):
    # These names contain synthetic markup to test escaping.
    meeting_name = 'The <b>"Big"</b> &amp; Wet\r\nPrix'
    driver_name = "Zoë </td></tr>"
    session_fields = dict(
        session_name="Race", date_start=timestamp_at(0), date_end=timestamp_at(9)
    )
    data_dir = write_tables(
        tmp_path,
        meetings=[
            dict(meeting_key=1, meeting_name=meeting_name, location="", year=2023)
        ]
        * 2,
        sessions=[
            dict(session_key=key, meeting_key=1 + key // 4, **session_fields)
            for key in range(1, 6)
        ],
        positions=[
            position(car, 0, car, car, session)
            for session in range(1, 5)
            for car in (1, 2, 3)
        ],
        weather=[
            dict(meeting_key=1, date=timestamp_at(9), condition=" RAIN", src_seq=0)
        ],
        drivers=[
            dict(
                session_key=1,
                driver_number=car,
                full_name=driver_name,
                team_name="Öko ",
            )
            for car in (1, 2)
        ],
        teams=[dict(team_name="öko", color="#008000")],
        palette=[dict(slot=1, color="red")],
    )
    tables = Tables(spark, data_dir)
    site = publish_site(
        tables, tables.sessions, str(tmp_path / "site"), links_per_page=2
    )
    index_rows = collect_tuples(
        site.index.drop("page").where("driver_number > 1 AND session_key IN (1, 4)")
    )
    assert index_rows == [
        (None, None, None, None, 2, None, None, None, 4),
        (None, None, None, None, 3, None, None, None, 4),
        (2023, "", meeting_name, True, 2, driver_name, "Öko ", "#008000", 1),
        (2023, "", meeting_name, True, 3, None, None, None, 1),
    ]

    pages = {page.name: ElementTree.parse(page) for page in Path(site.folder).iterdir()}
    assert list(pages["race-1.html"].find(".//h1").itertext()) == [
        meeting_name,
        "2023",
        "Wet",
    ]
    paths = pages["race-1.html"].iterfind(".//{*}path")
    strokes = [(path.get("stroke"), path.get("stroke-dasharray")) for path in paths]
    assert strokes == [("#008000", "none"), ("#008000", "6 5"), ("red", "none")]
    reachable_pages = ["index.html"]
    for page in reachable_pages:
        reachable_pages += {
            link.get("href") for link in pages[page].iterfind(".//a")
        } - set(reachable_pages)
    assert sorted(reachable_pages) == sorted(pages) and "race-5.html" not in pages
    (driver_page,) = [
        page for page in pages.values() if page.findtext(".//h1") == driver_name
    ]
    assert [link.get("href") for link in driver_page.iterfind(".//li/a")] == [
        "race-1.html"
    ]
    assert (
        max(
            len(page.findall(".//li"))
            for file, page in pages.items()
            if file != "index.html"
        )
        == 2
    )


def test_weather_bands_align_with_event_axis_and_are_paginated(spark, tmp_path):
    # The last condition contains synthetic markup to test escaping.
    readings = [
        (15, " Rain", 9.5),
        (15, "clear", 30.0),
        (30, "RAIN ", -1.25),
        (40, "rain", float("nan")),
    ]
    readings += [(50, None, 12.0), (60, "", None), (70, "</tr> &", 1e-7)]
    data_dir = write_tables(
        tmp_path,
        sessions=[dict(session_key=key, meeting_key=1) for key in (1, 1, 2)],
        positions=[position(n, 10 * n or None, 7, 1 + n % 2) for n in range(9)]
        + [position(0, 0, None, 1, session=2)],
        weather=[
            dict(
                meeting_key=1,
                date=timestamp_at(seconds),
                condition=condition,
                temperature=temperature,
                src_seq=n,
            )
            for n, (seconds, condition, temperature) in enumerate(readings)
        ],
        palette=[dict(slot=1, color="red")],
    )
    tables = Tables(spark, data_dir)
    published = publish_weather_charts(
        tables, tables.sessions, str(tmp_path / "out"), bands_per_page=3
    )
    assert sorted(collect_tuples(published.index), key=lambda band: band[2]) == [
        (1, None, 1, 2, None, None, None),
        (1, "rain", 3, 5, 20, -1.25, 9.5),
        (1, None, 6, 6, 50, 12.0, 12.0),
        (1, "", 7, 7, 60, None, None),
        (1, "</tr> &", 8, 9, 70, 1e-7, 1e-7),
    ]

    pages = {
        page.name: ElementTree.parse(page) for page in Path(published.folder).iterdir()
    }
    chart = pages.pop("race-1.html")
    assert (
        [link.get("href") for link in chart.iterfind(".//a")]
        == list(pages)
        == ["race-1-weather-2.html"]
    )
    assert [path.get("stroke") for path in chart.iterfind(".//{*}path")] == ["red"]
    bands = chart.findall(".//{*}g[@class='weather']/{*}rect")
    assert [float(band.get("x")) * 9 / PLOT_WIDTH for band in bands] == [0, 2, 5, 6, 7]
    assert [band.get("fill") == "url(#unknown)" for band in bands] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert bands[1].findtext("{*}title") == "Events 3 to 5: rain, -1.3 to 9.5 °C"
    legend = chart.findall(".//table[@class='bands']/tr")
    assert [next(row.itertext()) for row in legend] == [
        "Condition",
        "unknown",
        "rain",
        "unknown",
    ]


def test_publishes_page_for_every_race_in_edge_case_data(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    published = publish_chart_pages(tables, races(tables.sessions), str(tmp_path))
    expected = ask(
        odd_dir,
        """SELECT 'race-' || session_key || '.html', count(driver_number)
           FROM races LEFT JOIN starters USING (session_key) GROUP BY ALL ORDER BY ALL""",
    )
    assert collect_tuples(published.index.select("page", "starters")) == expected
    assert [
        (page.name, len(parse_chart_lines(page)))
        for page in sorted(Path(published.folder).iterdir())
    ] == expected
