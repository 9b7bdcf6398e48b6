"""Tests that large JSON arrays parse identically for any split boundary. Adversarial and malformed data is synthetic."""

from __future__ import annotations

import json
import random

import pytest

from racetrace.jobs.quarantine import validate_responses
from racetrace.plans import loading, sql
from racetrace.schemas import LONG, RESPONSES, TEXT, build_schema
from racetrace.session import get_shuffle_partitions
from racetrace.sources.json_splits import (
    split_array_files,
    read_large_json_arrays,
    split_array_texts,
)
from racetrace.sources.resources import Resource
from racetrace.sources.responses import explode_records
from tests.support import assert_same_rows, call, make_df, run_sql, collect_tuples

RECORD_SCHEMA = build_schema(n=LONG, note=TEXT)


def make_adversarial_array(rng: random.Random) -> list:
    def random_text() -> str:
        return "".join(
            rng.choices(
                ['"', "\\", ",", "[", "]", "{", "}", '"},{"n":', "é", "😀", "\n"], k=5
            )
        )

    element_factories = (
        lambda n: {"n": n, "note": random_text()},
        lambda n: {
            random_text(): [[1, 2], {"n": -1, "note": [random_text(), random_text()]}],
            "n": n,
        },
        lambda n: {"n": str(n), "note": n},
        lambda n: rng.choice([None, 7, random_text(), [], [{"n": n}, 2], {}]),
    )
    return [rng.choice(element_factories)(n) for n in range(rng.randrange(12))]


def expected_rows(source_name: str, elements: list) -> list[tuple]:
    records = [element if isinstance(element, dict) else {} for element in elements]
    field_types = (("n", int), ("note", str))
    return [
        (
            source_name,
            index,
            *(
                record[key] if isinstance(record.get(key), dtype) else None
                for key, dtype in field_types
            ),
        )
        for index, record in enumerate(records)
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 64, 1 << 20])
def test_preserves_element_indexes_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    expected = []
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    for file_id in range(10, 30):
        elements = make_adversarial_array(rng)
        body = json.dumps(
            elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        (input_dir / f"{file_id}.json").write_text(f" \n{body}\n", encoding="utf-8")
        expected += expected_rows(f"{file_id}.json", elements)
    (input_dir / "empty.json").touch()
    actual_df = read_large_json_arrays(
        spark, str(input_dir), RECORD_SCHEMA, split_bytes
    )
    assert (
        collect_tuples(
            actual_df.selectExpr(
                "substring_index(file, '/', -1)", "src_seq", "n", "note"
            )
        )
        == expected
    )


def test_array_file_is_distributed_across_tasks_in_bounded_chunks(spark, tmp_path):
    elements = [
        {"n": n, "note": "\\" * 6001 if n == 5000 else "a, b"} for n in range(20_000)
    ]
    (tmp_path / "log.json").write_text(json.dumps(elements))
    chunks = collect_tuples(
        split_array_files(spark, str(tmp_path), 5000).selectExpr(
            "length(body)", "spark_partition_id()"
        )
    )
    assert (
        len(chunks) > 100
        and len({partition_id for _, partition_id in chunks})
        == spark.sparkContext.defaultParallelism
    )
    assert chunks[-2][0] < 5100 and chunks[-1][0] < 5100 + 2 * 6001

    actual_df = read_large_json_arrays(
        spark, str(tmp_path / "log.json"), split_bytes=5000
    )
    assert actual_df.dtypes[1:] == [
        ("src_seq", "bigint"),
        ("n", "bigint"),
        ("note", "string"),
    ]
    assert collect_tuples(actual_df.drop("file")) == [
        row[1:] for row in expected_rows("log.json", elements)
    ]


@pytest.mark.parametrize(
    "body",
    ['[{"n":1},{"n":2}', '[{"n":1},]', "[1,,2]", "[1,2],[3,4]", '{"n":1,"note":"x"}'],
)
def test_rejects_invalid_array_file_even_if_chunks_look_valid(spark, tmp_path, body):
    (tmp_path / "broken.json").write_text(body)
    with pytest.raises(Exception, match="not a JSON array: .*broken.json"):
        read_large_json_arrays(
            spark, str(tmp_path), RECORD_SCHEMA, split_bytes=1
        ).count()


@pytest.mark.parametrize("split_bytes", [1, 7])
def test_large_responses_are_parsed_in_chunks_or_quarantined_intact(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    arrays = {f"notes?{n}": make_adversarial_array(rng) for n in range(10, 30)}
    valid_calls = [
        call(1, request, json.dumps(elements, ensure_ascii=False))
        for request, elements in arrays.items()
    ]
    invalid_bodies = [
        '[{"n":1},{"n":2}',
        '[{"n":1},]',
        "[1,,2]",
        "[1,2],[3,4]",
        '{"n":1,"note":"x"}',
        "[1,",
        '["a,\\"]',
        "",
    ]
    invalid_calls = [call(2, "notes?", " " * 60 + body) for body in invalid_bodies]
    other_calls = [
        call(3, "notes?", f"[{' ' * 60}]"),
        call(4, "notes?", valid_calls[0]["body"], 503),
        call(5, "notes?", None),
    ]
    calls_df = make_df(
        spark, RESPONSES, [*valid_calls, *valid_calls, *invalid_calls, *other_calls]
    )

    validated = validate_responses(
        calls_df,
        Resource("notes?{n}", RECORD_SCHEMA),
        str(tmp_path),
        split_bytes,
        8 * split_bytes,
    )
    actual_df = explode_records(validated.clean, "request")
    assert collect_tuples(actual_df) == [
        row for item in arrays.items() for row in expected_rows(*item) for _ in range(2)
    ]
    assert not validated.clean.where("first_index > 0").isEmpty()
    assert collect_tuples(
        validated.clean.where("outcome = 'empty' AND response_id > 1").select(
            "response_id"
        )
    ) == [(3,)]
    expected_quarantine = [
        (row["response_id"], row["body"]) for row in invalid_calls + other_calls[1:]
    ]
    assert collect_tuples(validated.quarantine.select("response_id", "body")) == sorted(
        expected_quarantine
    )


def test_array_text_is_distributed_across_tasks_in_bounded_chunks(spark):
    text_df = make_df(
        spark,
        "file string, body string",
        [("log", json.dumps([{"note": "a, b"}] * 20_000))],
    )
    chunks = collect_tuples(
        split_array_texts(text_df, 2000).selectExpr(
            "length(body)", "spark_partition_id()"
        )
    )
    assert (
        len(chunks) > 100
        and chunks[-1][0] < 2100
        and len({partition_id for _, partition_id in chunks})
        == get_shuffle_partitions(spark)
    )


def test_chunked_json_decode_matches_sql(spark, small_dir):
    actual_df = loading.json_decode(spark, small_dir, split_bytes=100, long_bytes=800)
    assert_same_rows(
        actual_df.toArrow(), run_sql(small_dir, sql.load_statements()["json_decode"])
    )
