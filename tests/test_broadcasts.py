"""Tests that tables that grow with the input are never broadcast, regardless of Spark's size estimate."""

from __future__ import annotations

import pytest

from racetrace.jobs import charts
from racetrace.jobs.reach import DistinctDriverSketches
from racetrace.sources.tables import Tables
from tests.support import (
    timestamp_at,
    make_position_log,
    session,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        meetings=[dict(meeting_key=1, year=2023, location="Here")],
        sessions=[session(1)],
        drivers=[dict(session_key=1, driver_number=7, driver_key=70)],
        positions=make_position_log((0, 7, 1), (5, 7, 2)),
        weather=[
            dict(
                meeting_key=1,
                src_seq=0,
                date=timestamp_at(0),
                condition="rain",
                temperature=9.0,
            )
        ],
    )
    return Tables(spark, data_dir)


def test_driver_sketches_are_built_without_broadcast(spark, tables, tmp_path, capsys):
    driver_sketches = DistinctDriverSketches(spark, str(tmp_path / "reach"))
    appended_dfs = []
    driver_sketches.table.append = appended_dfs.append
    driver_sketches.add(tables.meetings, tables.sessions, tables.drivers)
    (sketches_df,) = appended_dfs
    sketches_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_tuples(
        sketches_df.selectExpr("year", "location", "hll_sketch_estimate(sketch)")
    ) == [(2023, "Here", 1)]


def test_weather_charts_avoid_broadcast_and_html_file_listing(
    tables, tmp_path, capsys, monkeypatch
):
    original_session_pages = charts.session_pages

    def explain_and_build_pages(tables, sessions, steps, extras):
        extras.explain()
        return original_session_pages(tables, sessions, steps, extras)

    monkeypatch.setattr(charts, "session_pages", explain_and_build_pages)
    bands_df = charts.publish_weather_charts(
        tables, tables.sessions, str(tmp_path / "pages")
    ).index
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert not [file for file in bands_df.inputFiles() if file.endswith(".html")]
    assert collect_tuples(
        bands_df.select("session_key", "first_event", "last_event", "condition")
    ) == [(1, 1, 2, "rain")]
