"""Tests for pivoting, unpivoting, batch unions with schema merging, and series color assignment."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DataType

from racetrace import schemas
from racetrace.functions.type_merge import merge_types
from racetrace.operators.reshape import (
    union_batches,
    assign_series_colors,
    to_long,
    to_wide,
)
from tests.support import make_df, collect_tuples


def test_wide_long_round_trip_preserves_nulls(spark):
    rows = [("1", 1, 2, 3), ("2", 2, 1, 3), ("10", 1, 2, None)]
    long_df = to_long(
        make_df(spark, "events string, `1` bigint, `44` bigint, `a.b` bigint", rows),
        "events",
        "car",
        "place",
    )
    assert long_df.count() == 9
    assert collect_tuples(long_df.where("place IS NULL")) == [("10", "a.b", None)]
    assert collect_tuples(
        to_wide(long_df, ["events"], "car", "place", {"1": "x", "44": "y", "a.b": "z"})
    ) == sorted(rows)


def test_to_long_without_series_columns_returns_no_rows(spark):
    long_df = to_long(
        make_df(spark, "events string", [("1",)]), "events", "car", "place"
    )
    assert (long_df.dtypes, long_df.count()) == (
        [("events", "string"), ("car", "string"), ("place", "bigint")],
        0,
    )


def test_union_matches_columns_by_name_and_casts_conflicts_to_string(spark):
    first_df = make_df(spark, "wind bigint, heat bigint", [(270, 20), (270, 20)])
    second_df = make_df(
        spark, "rain boolean, heat double, wind string", [(True, 20.5, "NW")]
    )
    assert collect_tuples(union_batches(first_df, second_df)) == [
        ("270", 20.0, None),
        ("270", 20.0, None),
        ("NW", 20.5, True),
    ]


def test_union_preserves_nested_types_and_casts_only_conflicting_leaves_to_string(
    spark,
):
    first_df = spark.sql("""
        SELECT named_struct('speed', 3, 'from', 270L) AS wind, map(1, named_struct('lit', true)) AS lamps,
               array(named_struct('a.b`', array(named_struct('x', 1))), NULL) AS gusts, array(1, NULL) AS note
        UNION ALL SELECT NULL, NULL, NULL, NULL""")
    second_df = spark.sql("""
        SELECT TIMESTAMP '2023-04-01 14:00:00Z' AS note, map('pit', named_struct('lux', 9)) AS lamps,
               array(named_struct('a.b`', array(named_struct('y', 'z')))) AS gusts,
               named_struct('FROM', 'NW', 'steady', true, 'speed', 0.5D) AS WIND""")
    merged_df = union_batches(first_df, second_df)
    assert merged_df.dtypes == [
        ("wind", "struct<speed:double,from:string,steady:boolean>"),
        ("lamps", "map<string,struct<lit:boolean,lux:int>>"),
        ("gusts", "array<struct<a.b`:array<struct<x:int,y:string>>>>"),
        ("note", "string"),
    ]
    assert [tuple(row) for row in merged_df.orderBy("note").collect()] == [
        (None, None, None, None),
        (
            (0.5, "NW", True),
            {"pit": (None, 9)},
            [([(None, "z")],)],
            "2023-04-01T14:00:00.000000+00:00",
        ),
        ((3.0, "270", None), {"1": (True, None)}, [([(1, None)],), None], "[1,null]"),
    ]


@pytest.mark.parametrize(
    ("kinds", "expected"),
    [
        (["smallint", "void", "bigint"], "bigint"),
        (["int", "decimal(4,3)"], "decimal(13,3)"),
        (["decimal(38,0)", "decimal(2,1)"], "double"),
        (["float", "int"], "double"),
        (["date", "timestamp"], "timestamp"),
        (["timestamp", "timestamp_ntz"], "string"),
        (["array<void>", "array<date>"], "array<date>"),
        (["array<int>", "struct<a:int>"], "string"),
    ],
)
def test_merge_types_is_order_independent(spark, kinds, expected):
    for ddl_types in (kinds, kinds[::-1]):
        assert merge_types(map(DataType.fromDDL, ddl_types)).simpleString() == expected


def test_series_colors_cycle_through_palette_slots_in_numeric_order(spark):
    series_df = make_df(
        spark, "race bigint, car bigint", [(1, 10), (1, 9), (1, 44), (2, 44)]
    )
    palette_df = make_df(spark, schemas.PALETTE, [(20, "blue"), (3, "red")])
    assert collect_tuples(
        assign_series_colors(series_df, palette_df, ["race"], "car")
    ) == [
        (1, 9, "red"),
        (1, 10, "blue"),
        (1, 44, "red"),
        (2, 44, "red"),
    ]
    assert (
        assign_series_colors(series_df, palette_df.limit(0), ["race"], "car")
        .where("color IS NULL")
        .count()
        == 4
    )
