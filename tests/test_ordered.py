"""Tests that hot groups are split into slices and still match native window function results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from racetrace.operators import running
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.skew import (
    HOT_GROUP_ROWS_SETTING,
    SMALL_INPUT_BYTES_SETTING,
    SizeHint,
    split_hot_groups,
)
from racetrace.session import temporary_settings
from tests.support import FORCE_SLICING_CONF, make_df, collect_tuples

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CALCULATIONS = {
    "before": (running.lag("v"), "lag(v)", ""),
    "after": (running.lead("v"), "lead(v)", ""),
    "known": (running.last_non_null("v"), "last(v, true)", ""),
    "peak": (running.max_before("v"), "max(v)", PRECEDING_ROWS_FRAME),
    "total": (running.running_sum("n"), "sum(n)", ""),
    "nth": (running.row_number(), "count(*)", ""),
    "place": (running.dense_rank(), "count(*)", ""),
    "places": (running.max_dense_rank(), "count(*)", UNBOUNDED_FRAME),
    "high": (running.group_max("v"), "max(v)", UNBOUNDED_FRAME),
    "low": (running.group_min("v"), "min(v)", UNBOUNDED_FRAME),
}


@pytest.fixture
def skewed(spark):
    """Yield 30,000 rows, a third of them in group 0, with a hot-group threshold that only group 0 exceeds."""
    with temporary_settings(
        spark, {HOT_GROUP_ROWS_SETTING: 1000, SMALL_INPUT_BYTES_SETTING: 0}
    ):
        yield spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id % 500) AS g", "id * id AS t"
        )


def test_calculations_match_native_window_functions(spark, either_path):
    rng = random.Random(2)
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 23, 59, 59) + timedelta(microseconds=n**4)
            for n in range(60)
        ),
    ]
    groups = [1, 1, 1, 2, None]
    subgroups = ["x", "y", None]
    rows = [
        (
            *map(rng.choice, (groups, subgroups, timestamps)),
            n,
            rng.choice([None, n % 7]),
        )
        for n in range(400)
    ]
    df = make_df(
        spark,
        "g bigint, sub string, t timestamp_ntz, n bigint, v bigint",
        [*rows, (3, "x", None, 0, 1)],
    )
    window_spec = "PARTITION BY g, sub ORDER BY t, n"
    expected_df = df.selectExpr(
        "*",
        *(
            f"{sql} OVER ({window_spec} {frame}) AS {name}"
            for name, (_, sql, frame) in CALCULATIONS.items()
        ),
    )
    calculations = {
        name: calculation for name, (calculation, _, _) in CALCULATIONS.items()
    }
    assert collect_tuples(
        OrderedGroups.of(df, ["g"], ["t", "n"]).over("sub", **calculations).rows()
    ) == collect_tuples(expected_df)


def test_hot_group_is_split_into_balanced_slices(skewed):
    hot_df = OrderedGroups.of(skewed, ["g"], ["t"]).over(nth=running.row_number()).hot
    slice_sizes = [
        size for _, _, size in collect_tuples(hot_df.groupBy("g", "_slice").count())
    ]
    assert sum(slice_sizes) == skewed.where("g = 0").count()
    assert max(slice_sizes) < sum(slice_sizes) / 20


def test_hot_group_summaries_and_rows_reuse_one_exchange(skewed, capsys):
    hot_df = OrderedGroups.of(skewed, ["g"], ["t"]).over(before=running.lag("t")).hot
    hot_df.collect()
    hot_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (final_plan.count("Range ("), final_plan.count("ReusedExchange")) == (1, 1)


def test_size_hint_estimates_group_sizes_via_lookup_table(spark, skewed):
    regions_df = spark.range(500).selectExpr("id AS g", "-id AS region")
    split = split_hot_groups(
        skewed.join(regions_df, "g"), ["region"], SizeHint(skewed, lookup=regions_df)
    )
    assert collect_tuples(split.hot.select("region").distinct()) == [(0,)]
    assert split.ordinary.count() + split.hot.count() == 30_000


@pytest.mark.parametrize(
    "moment",
    [
        "date_add(DATE '1969-12-20', int(id))",
        "CASE id WHEN 1 THEN double('NaN') WHEN 2 THEN double('-Infinity') ELSE (id - 20) / 7D END",
        "CAST(id / 7 AS DECIMAL(30, 20))",
        r"""element_at(array('', 'é', '"', '\\', "'", '😀', 'Z'), int(id % 7) + 1) || id""",
    ],
)
def test_hot_groups_support_any_sort_key_type(spark, moment):
    df = spark.range(40).selectExpr("1 AS g", f"IF(id = 0, NULL, {moment}) AS t", "id")
    expected_df = df.selectExpr("id", "lag(id) OVER (PARTITION BY g ORDER BY t)")
    with temporary_settings(spark, FORCE_SLICING_CONF):
        hot_df = OrderedGroups.of(df, ["g"], ["t"]).over(before=running.lag("id")).hot
        actual = collect_tuples(hot_df.select("id", "before", "_slice"))
    assert [row[:2] for row in actual] == collect_tuples(expected_df)
    assert len({row[2] for row in actual}) > 10
