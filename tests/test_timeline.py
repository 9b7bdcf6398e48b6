"""Test events and timelines against hand-computed results and a pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from racetrace import schemas
from racetrace.operators.events import (
    LogColumns,
    explode_event_range,
    with_row_index,
    number_events,
    get_rows_at_event,
    get_starter_rows,
    starters,
    with_timeline_flags,
)
from racetrace.operators.timeline import Timeline
from racetrace.racing.log import build_session_timelines, with_instant
from tests.support import make_df, position, collect_tuples

EDGE_CASE_RACE = [
    position(0, 0, 7, 1),
    position(1, 0, 8, 2),
    position(2, 0, 9, 3),
    position(3, 0, 9, 4),  # Duplicate driver in the starting lineup
    position(4, 0.5, 8, 1),
    position(5, 0.5, 7, 2),
    position(6, 60, 99, 4),  # Not a starter, but still creates event 3
    position(7, 120, 7, 3),
    position(8, 120, 7, 1),  # Second record for the same driver and event
    position(9, 120, 9, 2),
    position(10, 180, 8, None),  # Creates event 5 without changing any position
]

SENSOR_COLUMNS = LogColumns(
    group=("site", "floor"),
    entity="sensor",
    time="tick",
    value="level",
    arrival=("file", "line"),
)
SENSOR_LOG_SCHEMA = "site string, floor bigint, sensor string, tick bigint, level double, file bigint, line bigint"


def reference_timeline(rows: list[tuple]) -> list[tuple]:
    """Compute the expected timeline cells for a sensor log by replaying each group's events in order."""
    cells = []
    for group in {row[:2] for row in rows}:
        log = sorted(
            (row[2:] for row in rows if row[:2] == group),
            key=lambda row: row[3:],
            reverse=True,
        )
        state = {}
        for event, tick in enumerate(
            sorted({row[1] for row in log}, key=lambda t: (t is not None, t)), start=1
        ):
            for sensor, _, level, *_ in (
                row for row in log if row[1] == tick and row[0] is not None
            ):
                if event == 1 or (sensor in state and level is not None):
                    state[sensor] = level
            cells += [(*group, event, sensor, level) for sensor, level in state.items()]
    return cells


def test_position_series_handles_edge_cases(spark, either_path):
    series_df = build_session_timelines(
        make_df(spark, schemas.POSITIONS, EDGE_CASE_RACE)
    ).series()
    assert collect_tuples(series_df.select("driver_number", "series")) == [
        (7, [1, 2, 2, 3, 3]),
        (8, [2, 1, 1, 1, 1]),
        (9, [3, 3, 3, 2, 2]),
    ]


def test_random_log_with_custom_columns_matches_reference(spark, either_path):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["north", "north", "south", None]),
            rng.choice([1, 2]),
            rng.choice(["a", "b", "c", "d", None]),
            rng.choice([None, None, *range(-5, 25)]),
            rng.choice([None, 0.5, 1.5, 2.5]),
            rng.randrange(3),
            line,
        )
        for line in range(600)
    ]
    cells = collect_tuples(
        Timeline(
            make_df(spark, SENSOR_LOG_SCHEMA, rows + rows[:100]).repartition(5),
            SENSOR_COLUMNS,
        ).cells()
    )
    assert len(cells) == len(set(cells))
    assert set(cells) == set(reference_timeline(rows))


def test_series_span_block_and_segment_boundaries(spark, either_path):
    log = [position(0, 0, 1, None), *(position(n + 1, n, 2, n) for n in range(2500))]
    timeline = build_session_timelines(make_df(spark, schemas.POSITIONS, log))
    assert collect_tuples(
        timeline.series()
        .where("driver_number = 1")
        .select("segment", "events", "series")
    ) == [
        (0, list(range(1, 1001)), [None] * 1000),
        (1, list(range(1001, 2001)), [None] * 1000),
        (2, list(range(2001, 2501)), [None] * 500),
    ]
    assert collect_tuples(
        timeline.grid().where("driver_number = 1 AND reported").select("event_no")
    ) == [(1,)]


@pytest.mark.parametrize(
    ("last_place", "sound"), [(130, True), (66, False), (131, False), (None, False)]
)
def test_ranking_validation_supports_multi_word_bitmasks(spark, last_place, sound):
    lineup = [position(car, 0, car, car) for car in range(1, 130)] + [
        position(130, 0, 130, last_place)
    ]
    assert collect_tuples(
        build_session_timelines(make_df(spark, schemas.POSITIONS, lineup)).rankings()
    ) == [(1, 1, 130, sound)]


def test_events_are_preserved_without_starters(spark):
    timeline = build_session_timelines(
        make_df(
            spark, schemas.POSITIONS, [position(0, 0, None, 1), position(1, 5, 7, 1)]
        )
    )
    assert collect_tuples(timeline.cells()) == []
    assert collect_tuples(timeline.wide({7: "seven"})) == [(1, 1, None), (1, 2, None)]
    assert collect_tuples(timeline.rankings()) == [(1, 1, 0, True), (1, 2, 0, True)]


def test_null_timestamp_rows_form_starting_lineup(spark, either_path):
    log_df = with_instant(
        make_df(spark, schemas.POSITIONS, [*EDGE_CASE_RACE, position(11, None, 5, 9)])
    )
    assert collect_tuples(get_rows_at_event(log_df, 1).select("src_seq")) == [(11,)]
    assert collect_tuples(starters(log_df)) == [(1, 5)]


def test_duplicate_rows_share_event_and_get_consecutive_indexes(spark, either_path):
    log_df = with_instant(
        make_df(spark, schemas.POSITIONS, EDGE_CASE_RACE + [EDGE_CASE_RACE[4]] * 2500)
    )
    assert number_events(log_df).where("event_no = 2").count() == 2502
    assert collect_tuples(
        with_row_index(log_df).select("row_index", "src_seq")
    ) == list(enumerate([0, 1, 2, 3, *[4] * 2501, 5, 6, 7, 8, 9, 10]))


def test_event_range_never_generates_descending_sequence(spark):
    bounds_df = make_df(
        spark, "id bigint, max_event_no bigint", [(1, 0), (2, None), (3, 1001)]
    )
    assert collect_tuples(explode_event_range(bounds_df).select("id", "event_no")) == [
        (3, n) for n in range(1, 1002)
    ]


def test_only_first_duplicate_is_flagged_for_timeline(spark, either_path):
    log_df = with_instant(
        make_df(
            spark,
            schemas.POSITIONS,
            [position(0, 0, 7, 1), *[position(1, 5, 7, 2)] * 2500],
        )
    )
    assert collect_tuples(
        with_timeline_flags(log_df).where("counts").select("row_index")
    ) == [(0,), (1,)]
    assert collect_tuples(get_starter_rows(log_df).groupBy("event_no").count()) == [
        (1, 1),
        (2, 2500),
    ]
