"""Test race result and weather queries on small datasets against hand-computed results."""

from __future__ import annotations

import pytest

from racetrace.plans import charts, lookups, results, timelines, weather
from tests.support import (
    timestamp_at,
    make_position_log,
    session,
    collect_tuples,
    write_tables,
)

ONE_MICROSECOND = 0.000001


def test_battle_continues_across_gap_of_exactly_two_minutes(spark, tmp_path):
    swap_times = [0, 10, 130, 250 + ONE_MICROSECOND, 260, 270, 500]
    log = [
        (t, car, 1 + (n + car) % 2) for n, t in enumerate(swap_times) for car in (8, 9)
    ]
    data_dir = write_tables(
        tmp_path, sessions=[session(1)], positions=make_position_log(*log)
    )
    assert collect_tuples(results.driver_battles(spark, data_dir)) == [
        (1, 8, 9, 10, 130, 2, 8),
        (1, 8, 9, 250.000001, 270, 3, 9),
    ]


def test_lookups_keep_duplicates_and_count_null_timestamps_as_one_event(
    spark, tmp_path
):
    log = make_position_log(
        (None, 8, 2), (None, 7, 1), (5, 7, 2), (5, 8, 1), (9, None, None)
    )
    data_dir = write_tables(
        tmp_path,
        meetings=[dict(meeting_key=1, location="Here")],
        sessions=[session(1, location="Not the meeting's")],
        positions=[*log, log[2], *make_position_log((0, 7, 3), session=2)],
    )
    renamed_df = (
        lookups.project_rename(spark, data_dir)
        .where("driver_number = 7")
        .select("position", "datetime")
    )
    assert collect_tuples(renamed_df) == [
        (1, None),
        (2, timestamp_at(5)),
        (2, timestamp_at(5)),
        (3, timestamp_at(0)),
    ]
    cars = (None, 7, 7, 7, 8, 8)
    assert collect_tuples(lookups.driver_session_join(spark, data_dir)) == [
        ("Here", "Race", car) for car in cars
    ]
    assert collect_tuples(timelines.max_event_no(spark, data_dir)) == [(1, 3), (2, 1)]
    result_df = timelines.driver_event_lookup(
        spark, data_dir, event_no=2, driver_number=7
    )
    assert (
        collect_tuples(result_df.select("session_key", "src_seq", "position"))
        == [(1, 2, 2)] * 2
    )


def test_position_slide_requires_three_losses_at_most_thirty_seconds_apart(
    spark, tmp_path
):
    positions_by_car = {
        7: [(0, 1), (500, 2), (530, 3), (560, 5), (561, 5), (562, 6)],
        8: [(0, 1), (10, 2), (20, 3), (50 + ONE_MICROSECOND, 4), (60, 5)],
    }
    log = [
        (seconds, car, place)
        for car, series in positions_by_car.items()
        for seconds, place in series
    ]
    data_dir = write_tables(
        tmp_path, sessions=[session(1)], positions=make_position_log(*log)
    )
    assert collect_tuples(results.position_slides(spark, data_dir)) == [
        (1, 7, 500, 560, 3, 1, 5)
    ]


@pytest.fixture(scope="module")
def short_race(tmp_path_factory):
    """Car 7 is reported in P1 twice, then cars 8 and 9 simultaneously. The sprint does not count as a race."""
    race_log = make_position_log(
        *[(0, 8, 2), (0, 7, 1), (0, 7, 5), (30, 7, 1)],
        *[(60, 9, 1), (60, 8, 1), (60, 7, 3), (90, 7, None), (200, 7, 2)],
    )
    return write_tables(
        tmp_path_factory.mktemp("short-race"),
        sessions=[session(1), session(1), session(2, "Sprint")],
        positions=race_log + race_log[:1] + make_position_log((0, 7, 4), session=2),
    )


def test_leader_spells_break_ties_by_lowest_driver_number_and_end_at_last_change(
    spark, short_race
):
    assert collect_tuples(results.leader_spells(spark, short_race)) == [
        (1, 1, 7, 0, 60),
        (1, 2, 8, 60, 200),
    ]


def test_time_in_final_position_extends_to_last_change_in_race(spark, short_race):
    assert collect_tuples(results.time_in_position(spark, short_race)) == [
        (1, 7, 1, 60_000_000, 0.3),
        (1, 7, 2, 0, 0.0),
        (1, 7, 3, 140_000_000, 0.7),
        (1, 8, 1, 140_000_000, 0.7),
        (1, 8, 2, 60_000_000, 0.3),
        (1, 9, 1, 140_000_000, 1.0),
    ]


def test_unchanged_position_does_not_start_new_stint(spark, short_race):
    assert collect_tuples(
        timelines.position_stints(spark, short_race).where("driver_number = 7")
    ) == [
        (1, 7, 1, 1, 0, 60),
        (1, 7, 2, 3, 60, 200),
        (1, 7, 3, 2, 200, None),
        (2, 7, 1, 4, 0, None),
    ]


def test_minute_windows_are_start_inclusive_and_omitted_when_empty(spark, short_race):
    assert collect_tuples(
        timelines.standings_by_minute(spark, short_race).drop("session_key")
    ) == [
        *[(0, 7, 1, 2), (0, 8, 2, 1)],
        *[(60, 7, 3, 1), (60, 8, 1, 1), (60, 9, 1, 1)],
        *[(180, 7, 2, 1), (180, 8, 1, 0), (180, 9, 1, 0)],
    ]


def test_classification_uses_positions_as_reported(spark, short_race):
    assert collect_tuples(results.final_classification(spark, short_race)) == [
        (1, 7, 1, 2, -1, 1, 3, 2),
        (1, 8, 2, 1, 1, 1, 2, 1),
        (1, 9, 1, 1, 0, 1, 1, 0),
    ]
    assert collect_tuples(results.grid_to_finish_matrix(spark, short_race)) == [
        (1, 1, 1, 0.5, 0.5),
        (1, 2, 1, 0.5, 1.0),
        (2, 1, 1, 1.0, 1.0),
    ]


def test_roster_lists_starters_in_arrival_order_and_counts_all_events(
    spark, short_race
):
    assert collect_tuples(timelines.roster_summary(spark, short_race)) == [
        (1, 2, "8,7", 5, 1),
        (2, 1, "7", 1, 0),
    ]


def test_downsampling_buckets_include_forward_filled_positions(spark, short_race):
    assert collect_tuples(
        charts.chart_downsampling(spark, short_race, buckets=2).where("session_key = 1")
    ) == [
        (1, 7, 0, 1, 3, 1, 3, 1, 3),
        (1, 7, 1, 4, 5, 3, 2, 2, 3),
        (1, 8, 0, 1, 3, 2, 1, 1, 2),
        (1, 8, 1, 4, 5, 1, 1, 1, 1),
    ]


def test_selects_latest_qualifying_strictly_before_race_and_breaks_ties_by_highest_key(
    spark, tmp_path
):
    start_times = {2: -50, 3: -50, 4: 0, 5: -90}
    data_dir = write_tables(
        tmp_path,
        sessions=[
            session(1),
            session(6, meeting=2),
            *(session(key, "Qualifying") for key in start_times),
        ],
        positions=[
            *make_position_log((0, 7, 8), (5, 8, 1), (9, 7, 2)),
            *make_position_log((0, 7, 1), session=6),
            *(
                row
                for key, start in start_times.items()
                for row in make_position_log((start, 7, 9), (20, 7, key), session=key)
            ),
        ],
    )
    assert collect_tuples(results.qualifying_vs_grid(spark, data_dir)) == [
        (1, 7, 8, 2, 3, 3, 5),
        (1, 8, 1, 1, 3, None, None),
        (6, 7, 1, 1, None, None, None),
    ]


@pytest.fixture(scope="module")
def two_race_season(tmp_path_factory):
    """Car n has driver_key 10 * n. Cars 1 and 2 are teammates; car 3's team name differs only in case."""
    finishes = {1: [1, 3, 4, 0], 2: [3, 1, 3, 4], 3: [2, 2, 1, 4]}
    teams = ["Red", "Red", "red", None]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        sessions=[session(1), session(2), session(3, "Qualifying")],
        positions=[
            row
            for key, places in finishes.items()
            for row in make_position_log(
                *((0, car, place) for car, place in enumerate(places, start=1)),
                session=key,
            )
        ],
        drivers=[
            dict(
                session_key=key, driver_number=car, driver_key=10 * car, team_name=team
            )
            for key in [*finishes, 1]
            for car, team in enumerate(teams, start=1)
        ],
    )


def test_drivers_tied_on_wins_and_podiums_share_rank_and_next_rank_is_skipped(
    spark, two_race_season
):
    assert collect_tuples(results.season_standings(spark, two_race_season)) == [
        (2023, 10, 2, 1, 2, 2.0, 1),
        (2023, 20, 2, 1, 2, 2.0, 1),
        (2023, 30, 2, 0, 1, 3.5, 3),
        (2023, 40, 2, 0, 0, 2.0, 4),
    ]


def test_head_to_head_tie_counts_for_neither_teammate(spark, two_race_season):
    assert collect_tuples(results.teammate_head_to_head(spark, two_race_season)) == [
        ("Qualifying", 10, 20, 1, 0, 0),
        ("Race", 10, 20, 2, 1, 1),
    ]


def test_top_comebacks_breaks_ties_by_finish_position_then_driver_number(
    spark, tmp_path
):
    start_finish_by_car = {
        4: (9, 4),
        5: (6, 1),
        6: (6, 1),
        7: (3, 3),
        8: (20, 10),
        9: (2, 1),
    }
    log = [
        (seconds, car, places[seconds])
        for car, places in start_finish_by_car.items()
        for seconds in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path, sessions=[session(1)], positions=make_position_log(*log)
    )
    expected = [(1, 8, 10), (2, 5, 5), (3, 6, 5), (4, 4, 5), (5, 9, 1)]
    for top_n in (3, 10):
        result_df = results.top_comebacks(spark, data_dir, top_n).select(
            "rank", "driver_number", "places_gained"
        )
        assert collect_tuples(result_df) == expected[:top_n]


@pytest.fixture(scope="module")
def three_weekends(tmp_path_factory):
    """Three races scheduled from second 0 to 100, each in a separate meeting."""
    readings = [
        (1, -ONE_MICROSECOND, 5.0, "rain"),
        (1, 0, 20.0, "clear"),
        (1, 50, float("inf"), None),
        (1, 100, None, " Rain"),
        (1, 100 + ONE_MICROSECOND, 40.0, "rain"),
        (2, 10, 15.0, "clear"),
        (2, 10, 16.0, "rain"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("weather"),
        sessions=[
            session(
                key, meeting=key, date_start=timestamp_at(0), date_end=timestamp_at(100)
            )
            for key in (1, 2, 3)
        ],
        positions=[
            *make_position_log(
                (None, 9, 9), (0, 7, 1), (99, 7, 2), (100, 7, 4), (100, 8, 1)
            ),
            *make_position_log((9, 7, 5), (9000, 7, 2), (9000, 8, 1), session=2),
            *make_position_log((0, 7, 1), session=3),
        ],
        weather=[
            dict(
                meeting_key=key,
                date=timestamp_at(seconds),
                temperature=temperature,
                condition=condition,
                src_seq=n,
            )
            for n, (key, seconds, temperature, condition) in enumerate(readings)
        ],
    )


def test_wet_race_flags_use_inclusive_bounds_and_first_reading_per_timestamp(
    spark, three_weekends
):
    assert collect_tuples(weather.wet_race_flags(spark, three_weekends)) == [
        (1, 3, 1, True, 20.0, 20.0),
        (2, 1, 0, False, 15.0, 15.0),
        (3, 0, 0, None, None, None),
    ]


def test_weather_asof_join_returns_latest_reading_unmodified(
    spark, three_weekends, either_path
):
    assert collect_tuples(
        weather.weather_on_timeline(spark, three_weekends).drop("humidity")
    ) == [
        (1, 1, None, None, None, None),
        (1, 2, 0, 0, 20.0, "clear"),
        (1, 3, 99, 50, float("inf"), None),
        (1, 4, 100, 100, None, " Rain"),
        (2, 1, 9, None, None, None),
        (2, 2, 9000, 10, 15.0, "clear"),
        (3, 1, 0, None, None, None),
    ]


def test_wet_dry_comparison_classifies_race_with_any_rain_reading_as_wet(
    spark, three_weekends
):
    assert collect_tuples(weather.wet_dry_comparison(spark, three_weekends)) == [
        ("unknown", 1, 1.0, 0.0),
        ("wet", 2, 3.5, 1.5),
    ]
