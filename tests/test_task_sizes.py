"""Task count scales with input size so rows per task stay bounded, regardless of spark.sql.shuffle.partitions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from racetrace import schemas
from racetrace.jobs import refresh
from racetrace.operators import ordered, running
from racetrace.operators.skew import HOT_GROUP_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from racetrace.plans import discover_plans
from racetrace.racing.forecasts import build_podium_examples
from racetrace.racing.results import compute_session_results
from racetrace.session import TASK_ROWS_SETTING, temporary_settings
from racetrace.sources.tables import Tables
from tests.support import call, make_df, position, session, collect_tuples, write_tables

TASK_ROWS = 200
FEW_SHUFFLE_PARTITIONS_CONF = {
    TASK_ROWS_SETTING: TASK_ROWS,
    HOT_GROUP_ROWS_SETTING: 100,
    SMALL_INPUT_BYTES_SETTING: 0,
    "spark.sql.shuffle.partitions": 2,
}
NO_BROADCAST_CONF = {
    SMALL_INPUT_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

LOG_SORTING_QUERIES = [
    "chart_downsampling",
    "order_consistency_check",
    "grid_left_join",
    "position_chart_data",
    "event_roster_grid",
    "forward_fill",
    "position_series",
    "timeline_incremental_update",
    "first_change_per_event",
    "label_casts",
    "approx_hold_time_quantiles",
    "roster_summary",
    "late_arrival_report",
    "ordered_change_log",
    "row_counts",
    "podium_probability_model",
    "standings_by_minute",
]

HOT_SESSION_AGGREGATION_QUERIES = [
    "order_consistency_check",
    "grid_left_join",
    "position_chart_data",
    "event_roster_grid",
    "forward_fill",
    "position_series",
    "timeline_incremental_update",
    "first_change_per_event",
    "label_casts",
    "approx_hold_time_quantiles",
    "roster_summary",
    "late_arrival_report",
    "ordered_change_log",
    "row_counts",
    "podium_probability_model",
    "standings_by_minute",
]


@pytest.fixture(scope="module")
def many_sessions(tmp_path_factory):
    sessions = [
        session(key, "Race" if key % 2 else "Qualifying", meeting=key)
        for key in range(200)
    ]
    positions = [
        position(n, n // 4 * 60, 1 + n % 4, 1 + n % 3, key)
        for key in range(200)
        for n in range(20)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"), sessions=sessions, positions=positions
    )


@pytest.mark.parametrize("name", LOG_SORTING_QUERIES)
def test_sort_partition_size_is_bounded(spark, many_sessions, monkeypatch, name):
    sizes = []

    def record_sizes_and_abort(df, *_):
        sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        raise InterruptedError

    monkeypatch.setattr(ordered, "over_whole_groups", record_sizes_and_abort)
    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF), pytest.raises(
        InterruptedError
    ):
        discover_plans()[name](spark, many_sessions)
    assert sum(sizes) >= 10 * TASK_ROWS and max(sizes) <= 3 * TASK_ROWS


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture(scope="module")
def one_long_session(tmp_path_factory):
    positions = [
        position(n, n // 4, 1 + n % 4, 1 + n % 3) for n in range(20 * TASK_ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"), sessions=[session(1)], positions=positions
    )


@pytest.mark.parametrize("name", HOT_SESSION_AGGREGATION_QUERIES)
def test_hot_session_aggregation_partition_size_is_bounded(
    spark, one_long_session, monkeypatch, name
):
    sizes = []
    original_of_split = ordered.OrderedGroups.of_split

    def record_sizes_and_abort(*args):
        sizes.extend(get_partition_sizes(original_of_split(*args).hot))
        raise InterruptedError

    monkeypatch.setattr(ordered.OrderedGroups, "of_split", record_sizes_and_abort)
    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF), pytest.raises(
        InterruptedError
    ):
        discover_plans()[name](spark, one_long_session)
    assert sum(sizes) >= 20 * TASK_ROWS and max(sizes) <= 2 * TASK_ROWS


@pytest.fixture(scope="module")
def many_long_sessions(tmp_path_factory):
    keys = range(12)
    positions = [
        position(n, n // 4, 1 + n % 4, 1 + n % 3, key)
        for key in keys
        for n in range(5 * TASK_ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many-long"),
        sessions=list(map(session, keys)),
        positions=positions,
    )


@pytest.mark.parametrize("name", HOT_SESSION_AGGREGATION_QUERIES)
def test_multiple_hot_sessions_are_each_split_across_partitions(
    spark, many_long_sessions, monkeypatch, name
):
    sizes = []
    original_of_split = ordered.OrderedGroups.of_split

    def record_sizes_and_abort(*args):
        groups = original_of_split(*args)
        sizes.extend(
            get_partition_sizes(groups.ordinary) + get_partition_sizes(groups.hot)
        )
        raise InterruptedError

    monkeypatch.setattr(ordered.OrderedGroups, "of_split", record_sizes_and_abort)
    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF), pytest.raises(
        InterruptedError
    ):
        discover_plans()[name](spark, many_long_sessions)
    assert sum(sizes) == 60 * TASK_ROWS and max(sizes) <= 2 * TASK_ROWS


def test_hot_group_summary_partition_count_scales_with_row_count(spark, capsys):
    log_df = spark.range(20 * TASK_ROWS).selectExpr("id % 16 AS g", "id DIV 16 AS t")
    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        numbered_df = (
            ordered.OrderedGroups.of(log_df, ["g"], ["t"])
            .over(nth=running.row_number())
            .rows()
        )
        numbered_df.explain()
        assert collect_tuples(numbered_df) == [
            (g, t, t + 1) for g in range(16) for t in range(250)
        ]
    assert re.findall(
        r"hashpartitioning\(_keys#\d+, (\d+)\)", capsys.readouterr().out
    ) == ["20"]


@pytest.mark.parametrize("crowded_second", [7, None])
def test_skewed_timestamp_is_aggregated_separately_from_rest_of_session(
    spark, crowded_second
):
    seconds = [*range(10, 2010), *[crowded_second] * 2000]
    log_df = make_df(
        spark,
        schemas.POSITIONS,
        [position(n, second, 1, 1) for n, second in enumerate(seconds)],
    )
    sizes = []

    def count_per_date(df):
        sizes.extend(get_partition_sizes(df))
        return df.groupBy("session_key", "date").count()

    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        groups = ordered.OrderedGroups.of(
            log_df.repartition(8), ["session_key"], ["date"], reduce=count_per_date
        )
        assert collect_tuples(groups.rows().select("count")) == [(1,)] * 2000 + [
            (2000,)
        ]
    assert sum(sizes) == len(seconds) and max(sizes) <= 2 * TASK_ROWS


def test_refresh_bounds_response_bodies_per_partition(spark, tmp_path, monkeypatch):
    records = [position(n, n, 1, 1) for n in range(20)]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [call(key, f"position?session_key={key}", records) for key in range(200)],
    )
    store = refresh.TimelineStore(spark, str(tmp_path))
    sizes = []
    store.table.create_if_absent()

    def record_sizes_and_abort(unprocessed_df, *_):
        sizes.extend(
            len(records) * response_count
            for response_count in get_partition_sizes(unprocessed_df)
        )
        raise InterruptedError

    monkeypatch.setattr(refresh, "answers", record_sizes_and_abort)
    with temporary_settings(
        spark, FEW_SHUFFLE_PARTITIONS_CONF | NO_BROADCAST_CONF
    ), pytest.raises(InterruptedError):
        store.refresh(responses_df)
    assert sum(sizes) == 200 * len(records) and max(sizes) <= 2 * TASK_ROWS


def test_superseded_sessions_are_filtered_without_sort_merge_join(
    spark, tmp_path, capsys
):
    store = refresh.PositionStore(spark, str(tmp_path))
    store.fill(
        make_df(spark, schemas.POSITIONS, [position(0, 0, 1, 1, key) for key in (1, 2)])
    )
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [call(5, "position?session_key=2", [position(0, 0, 1, 9)])],
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert [store.refresh(responses_df), store.refresh(responses_df)] == [
            True,
            False,
        ]
        stored_df = store.table.read().select("session_key", "position")
        stored_df.explain()
        assert collect_tuples(stored_df) == [(1, 1), (2, 9)]
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_hold_times_join_session_types_without_sort_merge_join(spark, tmp_path, capsys):
    sessions = [session(1, session_type="Race"), session(2, session_type="Practice")]
    positions = [
        position(n, n * key, 1, 1 + n, key) for key in (1, 2, 3) for n in range(3)
    ]
    data_dir = write_tables(tmp_path, sessions=sessions, positions=positions)
    with temporary_settings(spark, NO_BROADCAST_CONF):
        quantiles_df = discover_plans()["approx_hold_time_quantiles"](spark, data_dir)
        quantiles_df.explain()
        medians = collect_tuples(quantiles_df.where("percent = 50").drop("percent"))
    assert medians == [("Practice", 2, 2_000_000), ("Race", 2, 1_000_000)]
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_session_results_aggregate_bounded_records_per_partition(spark, many_sessions):
    with temporary_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        tables = Tables(spark, many_sessions)
        results_df = compute_session_results(tables.positions, tables.sessions)
        sizes = [
            count
            for _, count in results_df.groupBy(spark_partition_id())
            .sum("changes")
            .collect()
        ]
    assert sum(sizes) == 20 * TASK_ROWS and max(sizes) <= 3 * TASK_ROWS


def test_podium_examples_use_shuffled_hash_join(spark, many_sessions, capsys):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        tables = Tables(spark, many_sessions)
        build_podium_examples(tables.sessions, tables.positions).explain()
    assert re.search(r"ShuffledHashJoin .*Inner", capsys.readouterr().out)


def test_log_is_filtered_to_races_without_sort_merge_join(spark, many_sessions, capsys):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        standings_df = discover_plans()["standings_by_minute"](spark, many_sessions)
        standings_df.explain()
        assert collect_tuples(standings_df.groupBy("session_key").count()) == [
            (key, 20) for key in range(1, 200, 2)
        ]
    assert "SortMergeJoin" not in capsys.readouterr().out
