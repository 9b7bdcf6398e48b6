"""Test audit and catalog queries on small tables against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from racetrace.plans import audits, charts, loading, lookups, stages, timelines
from tests.support import (
    FEED,
    timestamp_at,
    call,
    make_position_log,
    session,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    """Meeting 1 and session 1 are duplicated; meeting 3 has no sessions; meeting 9 and session 8 are missing."""
    meetings = [
        (1, "Here", 2023),
        (1, "Here", 2023),
        (2, "Here", 2024),
        (3, "here", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("untidy"),
        meetings=[
            dict(meeting_key=key, location=location, year=year)
            for key, location, year in meetings
        ],
        sessions=[
            session(1),
            session(1),
            session(2, "Sprint"),
            session(3, meeting=2),
            session(4, meeting=2),
        ]
        + [session(5, meeting=9)],
        positions=[
            *make_position_log((0, 7, 1), (0, 8, 2), (20, 9, 1)),
            *make_position_log((5, 7, 1), session=2),
            *make_position_log((10, 7, 1), (None, 8, 1), session=3),
            *make_position_log((0, 7, 1), session=8),
        ],
        weather=[dict(meeting_key=key, src_seq=n) for n, key in enumerate([1, 9, 9])],
    )


def test_orphan_audit_counts_include_duplicates(spark, untidy):
    assert collect_tuples(audits.orphan_audit(spark, untidy)) == [
        ("position_meeting_mismatch", 3, 2),
        ("position_without_session", 8, 1),
        ("repeated_meeting", 1, 2),
        ("repeated_session", 1, 2),
        ("session_without_meeting", 9, 1),
        ("weather_without_meeting", 9, 2),
    ]


def test_row_counts_reflect_join_fanout_from_duplicate_keys(spark, untidy):
    assert dict(collect_tuples(stages.row_counts(spark, untidy))) == {
        "meetings": 4,
        "sessions": 6,
        "positions": 7,
        "weather": 3,
        "session_data": 3 * 4 + 1 * 2 + 2,
        "race_rows": 3 * 4 + 2,
        "events": 2 + 1 + 2 + 1,
        "timeline_cells": 2 * 2 + 1 + 2 + 1,
    }


def test_race_timeline_numbers_events_per_location_with_null_timestamps_first(
    spark, untidy
):
    counts_df = (
        timelines.race_timeline(spark, untidy)
        .groupBy("lapno", "session_key", "driver_number")
        .count()
    )
    assert collect_tuples(counts_df) == [
        (1, 3, 8, 1),
        (2, 1, 7, 4),
        (2, 1, 8, 4),
        (3, 3, 7, 1),
        (4, 1, 9, 4),
    ]


def test_catalogs_compare_names_exactly_and_keep_meetings_without_sessions(
    spark, untidy
):
    assert collect_tuples(lookups.location_catalog(spark, untidy)) == [
        ("Here", 2, 2023, 2024, 3, 2),
        ("here", 1, None, None, 0, 0),
    ]
    counts_df = (
        lookups.session_catalog(spark, untidy)
        .groupBy("meeting_key", "session_key")
        .count()
    )
    assert collect_tuples(counts_df) == [
        (1, 1, 4),
        (1, 2, 2),
        (2, 3, 1),
        (2, 4, 1),
        (3, None, 1),
    ]
    assert collect_tuples(lookups.race_session_keys(spark, untidy)) == [(1,), (1,)]


def test_requests_without_stored_rows_are_flagged_missing(spark, untidy):
    urls = collect_tuples(
        loading.request_urls(spark, untidy, base_url="v1/").select("url", "missing")
    )
    assert len(urls) == 2 * 3 + 5
    assert [url for url, missing in urls if missing] == [
        "v1/position?session_key=4",
        "v1/position?session_key=5",
        "v1/sessions?meeting_key=3",
        "v1/weather?meeting_key=2",
        "v1/weather?meeting_key=3",
    ]


@pytest.fixture(scope="module")
def entry_list(tmp_path_factory):
    """Cars 1 to 4 start race 1, and car 5 joins later. Race 2 has no position records."""
    entries = [
        (1, 1, 10, " Bo", "Éclair"),
        (1, 2, 20, "", " éclair"),
        (1, 3, None, "Cy", " "),
    ]
    entries += [
        (1, 5, 10, "Al", "Late"),
        (2, 11, 10, "Bo ", None),
        (2, 12, 10, "Al", None),
        entries[0],
    ]
    columns = ["session_key", "driver_number", "driver_key", "full_name", "team_name"]
    return write_tables(
        tmp_path_factory.mktemp("entries"),
        sessions=[session(1), session(2)],
        positions=make_position_log(
            *((0, car, car) for car in (4, 3, 2, 1)), (1, 5, 5)
        ),
        drivers=[dict(zip(columns, entry, strict=True)) for entry in entries],
        teams=[
            dict(team_name=name, color=color)
            for name, color in [("ÉCLAIR", "#2"), ("éclair", "#1"), (" ", None)]
        ],
        palette=[dict(slot=9, color="second"), dict(slot=2, color="first")],
    )


def test_lineup_validation_counts_distinct_normalized_team_names(spark, entry_list):
    result_df = audits.lineup_validation(spark, entry_list, cars=4, teams=1)
    assert collect_tuples(result_df) == [(1, 4, 1, 2, True), (2, 0, 0, 0, False)]


def test_starter_without_team_color_falls_back_to_palette(spark, entry_list):
    assert collect_tuples(
        charts.team_colored_legend(spark, entry_list).drop("session_key")
    ) == [
        (1, " Bo", "Éclair", "#1", "team"),
        (2, "", " éclair", "#1", "team"),
        (3, "Cy", " ", "first", "palette"),
        (4, None, None, "second", "palette"),
    ]


def test_driver_directory_breaks_name_frequency_ties_lexicographically(
    spark, entry_list
):
    assert collect_tuples(lookups.driver_directory(spark, entry_list)) == [
        (10, "Al", 2, 2, "1,5,11,12"),
        (20, None, 0, 1, "2"),
    ]


def test_late_and_very_late_arrival_thresholds_are_exclusive(spark, tmp_path):
    log = make_position_log(
        *((seconds, 7, 1) for seconds in (100, 100, 40, 39.999999, None, 101))
    )
    result_df = audits.late_arrival_report(
        spark, write_tables(tmp_path, positions=log + log)
    )
    assert collect_tuples(result_df) == [(1, 5, 2, 1, 60_000_001)]


def test_refetch_diff_compares_distinct_records_and_includes_empty_responses(
    spark, tmp_path
):
    records = [
        (7, 1, "2023-04-01T16:00:00+02:00"),
        (8, 3, timestamp_at(0)),
        (8, 3, timestamp_at(0)),
        (None, "NC", "unreadable"),
    ]
    payload = [
        dict(driver_number=car, position=place, date=date)
        for car, place, date in records
    ]
    data_dir = write_tables(
        tmp_path,
        positions=[
            *make_position_log((0, 7, 1), (0, 8, 2), (None, None, None)),
            *make_position_log((0, 7, 1), session=2),
        ],
        api_responses=[
            call(1, "position?session_key=1", payload),
            call(2, "position?session_key=1", [], status=503),
            call(3, "position?session_key=2", [], feed="https://two.example/"),
            call(4, "position?session_key=3", payload),
        ],
    )
    assert collect_tuples(audits.refetch_diff(spark, data_dir)) == [
        (1, 8, 2, 0, "removed"),
        (1, 8, 3, 0, "added"),
        (2, 7, 1, 0, "removed"),
    ]


def test_request_at_exact_minimum_interval_does_not_violate_rate_limit(spark, tmp_path):
    first_path = "position?session_key=1"
    second_path = "position?session_key=2"
    responses_by_offset_us = {
        0: call(1, first_path, "", status=429),
        100: call(2, "weather?meeting_key=1", None, status=None),
        300_000: call(3, first_path, []),
        599_999: call(4, second_path, "{}"),
        900_000: call(5, second_path, [], status=503),
    }
    responses = [
        {**row, "fetched_at": datetime(2025, 1, 1) + timedelta(0, 0, us)}
        for us, row in responses_by_offset_us.items()
    ]
    result_df = audits.crawl_failure_report(
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert collect_tuples(result_df) == [(FEED, 5, 1, 1, 1, 2, 3, 2, 1)]


def test_schema_drift_treats_null_as_present_and_uses_last_type_for_duplicate_keys(
    spark, tmp_path
):
    responses = [
        call(
            1,
            "weather?k=1",
            '[{"a": 1, "b": null}, {"a": 2, "a": "x"}, {"A": {"a": []}}, 5]',
        ),
        call(2, "weather?k=1", [{"a": 1.5}], feed="https://two.example/"),
        call(3, "weather?k=1", [{"a": True}], status=500),
    ]
    assert collect_tuples(
        audits.payload_schema_drift(
            spark, write_tables(tmp_path, api_responses=responses)
        )
    ) == [
        ("weather", "A", "object", 1, 1, 3),
        ("weather", "a", "number", 2, 2, 1),
        ("weather", "a", "string", 1, 1, 1),
        ("weather", "b", "null", 1, 1, 3),
    ]
