"""Dates, JSON values and requests. The malformed inputs are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import expr, lit

from racetrace import schemas
from racetrace.functions.json_values import (
    is_json_array,
    parse_json_records,
    text_or_integer_field,
)
from racetrace.functions.requests import render_request, extract_request_key
from racetrace.functions.text import join_with_commas, render_template, escape_html
from racetrace.functions.timestamps import (
    instant,
    period_start,
    utc_month_index,
    format_utc_timestamp,
)
from racetrace.schemas import DOUBLE, LONG, TEXT, build_schema
from racetrace.sources.resources import POSITIONS
from racetrace.sources.responses import answers
from tests.support import call, make_df, collect_tuples


def evaluate_expression(spark, expression: str, inputs) -> dict:
    """Evaluate a SQL expression with each input string as column ``x`` and return the results keyed by input."""
    result_df = make_df(spark, "x string", [(text,) for text in inputs]).selectExpr(
        "x", f"{expression} AS y"
    )
    return {row["x"]: row["y"] for row in result_df.toArrow().to_pylist()}


def test_valid_timestamps_are_normalized_to_utc(spark):
    expected = {
        "2023-10-01T02:15:00Z": "2023-10-01T02:15:00.000000+00:00",
        "2023-10-01T07:45:00+05:30": "2023-10-01T02:15:00.000000+00:00",
        "2024-02-29T23:00:00.5-18:00": "2024-03-01T17:00:00.500000+00:00",
        "1969-12-31T23:59:59.999999-00:00": "1969-12-31T23:59:59.999999+00:00",
        "0001-01-01T00:00:00Z": "0001-01-01T00:00:00.000000+00:00",
    }
    assert (
        evaluate_expression(spark, format_utc_timestamp(instant("x")), expected)
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        None,
        "",
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00Z",
        "2023-01-01t10:00:00z",
        " 2023-01-01T10:00:00Z",
        "2023-01-01T10:00:00Z\n",
        "2023-01-01T10:00:00.Z",
        "2023-01-01T10:00:00.1234567Z",
        "2023-01-01T10:00:00+18:01",
        "2023-01-01T10:00:00+01:60",
        "2023-02-29T10:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01T23:59:60Z",
        "0000-01-01T00:00:00Z",
    ]
    assert evaluate_expression(
        spark, instant("x"), invalid_timestamps
    ) == dict.fromkeys(invalid_timestamps)


def test_period_and_month_boundaries_use_utc(spark):
    before_epoch = "1969-12-31T23:57:30Z"
    assert evaluate_expression(
        spark, format_utc_timestamp(period_start(instant("x"), 300)), [before_epoch]
    ) == {before_epoch: "1969-12-31T23:55:00.000000+00:00"}
    expected = {
        "2023-12-31T23:59:59Z": 2023 * 12 + 12,
        "2023-12-31T23:00:00-01:00": 2024 * 12 + 1,
    }
    assert (
        evaluate_expression(spark, utc_month_index(instant("x")), expected) == expected
    )


def test_only_single_well_formed_json_array_is_accepted(spark):
    valid = ["[]", " [\n] ", '[1, null, "x"]', '[{"a": 1, "a": 2}]']
    invalid = [
        None,
        "",
        "null",
        '"[]"',
        '{"error": 1}',
        "[1",
        "[1,]",
        "[] x",
        "[][]",
        "[1]]",
        "[1],[2]",
        "['a']",
        "[NaN]",
    ]
    invalid += ['[],"x":[]', '[],"b":[[]', '["', "[01]", '["\t"]', '["\\x"]', "[/**/]"]
    is_parseable = f"{parse_json_records('x', build_schema(a=LONG))} IS NOT NULL"
    assert evaluate_expression(spark, is_parseable, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }
    assert evaluate_expression(spark, is_json_array("x"), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_type_mismatch_nulls_only_affected_value(spark):
    schema = build_schema(i=LONG, d=DOUBLE, s=TEXT).add(text_or_integer_field("w"))
    body = r"""[
        {"i": 1, "d": 2, "s": "é\n", "w": 270, "unknown": {"i": 5}},
        {"i": "1", "d": "2.5", "s": 3, "w": 1.5},
        {"i": 1.0, "d": 1e2, "s": null, "w": "NW"},
        {"i": 9223372036854775808, "d": true, "s": ["x"], "W": "N"},
        {"i": "first", "i": -4, "d": 0.1},
        [{"i": 1}]
    ]"""
    assert evaluate_expression(spark, parse_json_records("x", schema), [body])[
        body
    ] == [
        dict(i=1, d=2.0, s="é\n", w="270"),
        dict(i=None, d=None, s=None, w=None),
        dict(i=None, d=100.0, s=None, w="NW"),
        dict(i=None, d=None, s=None, w=None),
        dict(i=-4, d=0.1, s=None, w=None),
        None,
    ]


def test_very_large_array_is_fully_parsed_and_supersedes_older_response(spark):
    request = "position?session_key=1"
    element = json.dumps({"position": 2, "note": "x" * 10_000})
    older_df = make_df(spark, schemas.RESPONSES, [call(1, request, [{"position": 1}])])
    body = expr(f"concat('[', repeat('{element},', int(15000 * response_id)), '{{}}]')")
    newer_df = (
        older_df.repartition(1)
        .withColumn("body", body)
        .withColumn("response_id", lit(2))
    )
    actual_df = answers(older_df.union(newer_df), POSITIONS)
    assert collect_tuples(actual_df.selectExpr("response_id", "size(records)")) == [
        (2, 15_001)
    ]


def test_valid_array_exceeding_parser_depth_limit_raises(spark):
    deeply_nested = "[" * 2000 + "]" * 2000
    assert evaluate_expression(spark, is_json_array("x"), [deeply_nested]) == {
        deeply_nested: True
    }
    with pytest.raises(Exception, match="too large or too deep"):
        evaluate_expression(
            spark, parse_json_records("x", build_schema(a=LONG)), [deeply_nested]
        )


def test_render_request_url_encodes_values_and_propagates_nulls(spark):
    assert evaluate_expression(
        spark, render_request("meetings?location={x}&q='"), ["São &", None]
    ) == {
        "São &": "meetings?location=S%C3%A3o+%26&q='",
        None: None,
    }


def test_extract_request_key_accepts_only_canonical_integers(spark):
    expected = {
        "p?k=7": 7,
        "p?k=-7": -7,
        "p?k=0": 0,
        "p?k=07": None,
        "p?k=7&x=1": None,
        "p?k=" + "9" * 20: None,
    }
    assert (
        evaluate_expression(spark, extract_request_key("x", "p?k={key}"), expected)
        == expected
    )


def test_text_helpers(spark):
    markup = render_template("<b>\\{text}</b>", text=escape_html("x"))
    assert evaluate_expression(spark, markup, ['"<&>']) == {
        '"<&>': "<b>\\&quot;&lt;&amp;&gt;</b>"
    }
    assert evaluate_expression(spark, join_with_commas("array(10, NULL, 9)"), [""]) == {
        "": "10,null,9"
    }
