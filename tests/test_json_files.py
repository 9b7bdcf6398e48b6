"""Tests for reading JSON array files."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from racetrace.schemas import DOUBLE, LONG, build_schema
from racetrace.sources.json_files import read_json_arrays, write_json_arrays
from tests.support import make_df, collect_tuples

BATCHES = [
    [{"heat": 20, "wind": 270}, 5],
    [],
    [{"wind": "NW", "heat": 20.5, "rain": True, "note": "a\nb"}, {}],
]
EXPECTED_COLUMNS = [
    ("heat", "double"),
    ("note", "string"),
    ("rain", "boolean"),
    ("wind", "string"),
]
ROWS = [(None, None, None, None), (20.0, None, None, "270"), (20.5, "a\nb", True, "NW")]


@pytest.fixture
def folder(spark, tmp_path):
    bodies = [(json.dumps(batch, indent=2).replace("\n", "\r\n"),) for batch in BATCHES]
    write_json_arrays(make_df(spark, "body string", bodies), str(tmp_path / "arrays"))
    return str(tmp_path / "arrays")


def test_inferred_schema_is_union_of_all_keys(spark, folder):
    df = read_json_arrays(spark, folder)
    assert (df.dtypes, collect_tuples(df)) == (EXPECTED_COLUMNS, ROWS)


def test_reads_multiline_json_files(spark, tmp_path):
    for index, batch in enumerate(BATCHES):
        (tmp_path / f"{index}.json").write_text(
            json.dumps(batch, indent=4, sort_keys=True)
        )
    df = read_json_arrays(spark, str(tmp_path), whole_files=True)
    assert (df.dtypes, collect_tuples(df)) == (EXPECTED_COLUMNS, ROWS)


def test_applies_explicit_and_expected_schemas(spark, folder):
    schema = build_schema(wind=LONG, pressure=DOUBLE)
    assert collect_tuples(read_json_arrays(spark, folder, schema)) == [
        (None, None),
        (None, None),
        (270, None),
    ]
    assert read_json_arrays(spark, folder, expected=schema).columns == [
        "wind",
        "pressure",
        "heat",
        "note",
        "rain",
    ]


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    # Deliberately corrupted for this test.
    (tmp_path / "cut.json").write_text('[{"heat": 20}, {"he')
    with pytest.raises(PySparkException, match="not a JSON array: .*cut.json"):
        read_json_arrays(spark, str(tmp_path), build_schema(heat=DOUBLE)).collect()


def test_keys_differing_only_by_case_get_separate_columns(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"temp": 1}, {"temp": 2, "Temp": 3}, {"TEMP": "x", "temp_2": 4, "a.b\'": 5}]'
    )
    df = read_json_arrays(spark, str(tmp_path))
    assert df.columns == ["a.b'", "temp", "temp_2", "TEMP_3", "Temp_4"]
    assert collect_tuples(df) == [
        (None, 1, None, None, None),
        (None, 2, None, None, 3),
        (5, None, 4, "x", None),
    ]
