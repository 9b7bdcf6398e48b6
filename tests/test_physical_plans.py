"""Tests that physical plans scale: scan and shuffle counts, predicate pushdown and column pruning."""

from __future__ import annotations

import re

import pytest

from racetrace.jobs.charts import chart_lines
from racetrace.operators.skew import HOT_GROUP_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from racetrace.plans import discover_plans
from racetrace.session import temporary_settings
from racetrace.sources.tables import Tables

# Treat the largest session in the small dataset as hot and disable automatic broadcast joins.
HOT_SESSION_CONF = {
    HOT_GROUP_ROWS_SETTING: 400,
    SMALL_INPUT_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}

SINGLE_SHUFFLE_QUERIES = [
    "chart_downsampling",
    "driver_battles",
    "event_numbering",
    "event_roster_grid",
    "final_classification",
    "first_change_per_event",
    "forward_fill",
    "late_arrival_report",
    "leader_spells",
    "order_consistency_check",
    "ordered_change_log",
    "overtakes",
    "position_series",
    "position_slides",
    "position_stints",
    "roster_semi_join",
    "roster_summary",
    "standings_by_minute",
    "time_in_position",
]


@pytest.fixture
def explained(spark, small_dir, capsys):
    """Return a function that gets a query's physical plan with the small-input optimisation disabled."""

    def get_physical_plan(name: str) -> str:
        with temporary_settings(
            spark,
            {SMALL_INPUT_BYTES_SETTING: 0, "spark.sql.maxMetadataStringLength": 1000},
        ):
            discover_plans()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_log_is_parsed_and_shuffled_once_without_python_udfs(explained, name):
    plan = explained(name)
    assert (len(re.findall(r"\bExchange ", plan)), plan.count("RLIKE")) == (1, 1)
    assert not re.search("SinglePartition|Python|Arrow|Cartesian|NestedLoop", plan)


def test_session_filter_predicates_are_pushed_down(explained):
    plan = explained("session_filter")
    assert "EqualTo(session_name,Race)" in plan
    assert "EqualTo(location,Port Avelune)" in plan


@pytest.fixture
def executed(spark, small_dir, capsys):
    """Return a function that runs a query with a hot session and gets its final adaptive (AQE) plan."""

    def get_executed_plan(build_query) -> str:
        with temporary_settings(spark, HOT_SESSION_CONF):
            df = build_query(spark, small_dir)
            df.collect()
            df.explain()
        return re.split(r"\n\+- == Initial Plan", capsys.readouterr().out)[0]

    return get_executed_plan


def find_positions_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*positions\.parquet.*", plan)


@pytest.mark.parametrize("name", ["session_filter", "position_pivot"])
def test_location_session_keys_are_pushed_down_to_positions_scan(
    spark, explained, name
):
    with temporary_settings(spark, HOT_SESSION_CONF):
        scans = find_positions_scans(explained(name))
    assert scans and all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(session_key", scan) for scan in scans
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("event_numbering", 2, 4),
        ("forward_fill", 2, 9),
        ("roster_semi_join", 2, 7),
        ("teammate_head_to_head", 0, 6),
    ],
)
def test_hot_session_scan_and_shuffle_counts_are_bounded(
    executed, name, scans, shuffles
):
    plan = executed(discover_plans()[name])
    assert len(find_positions_scans(plan)) == scans
    assert plan.count("- Exchange ") <= shuffles
    assert "SinglePartition" not in plan


def test_chart_lines_are_expanded_after_the_last_shuffle(executed):
    def build_chart_lines(spark, data_dir):
        return chart_lines(
            Tables(spark, data_dir).positions, Tables(spark, data_dir).palette
        )

    post_union_plan, regular_plan, hot_plan = re.split(
        r"\n(?=.*array_repeat)", executed(build_chart_lines)
    )
    assert not re.search("hashpartitioning|Window", post_union_plan)
    assert regular_plan.count("Exchange hashpartitioning") == 1 and "_slice" in hot_plan


def test_unused_columns_are_pruned(explained):
    assert "ReadSchema: struct<session_key:bigint,driver_number:bigint>" in explained(
        "driver_session_join"
    )


@pytest.mark.parametrize("name", ["starting_lineup", "event_slice", "top_comebacks"])
def test_window_group_limit_is_applied_before_shuffle(explained, name):
    assert re.search(r"WindowGroupLimit .* Partial", explained(name))
