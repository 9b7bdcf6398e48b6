"""Test that consistent hashing balances shards and moves rows along the ring only as far as needed."""

from __future__ import annotations

import bisect
import itertools
import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from racetrace.llm.queries import shard_assignment
from racetrace.llm.sharding import assign_shards, build_hash_ring, write_shards
from racetrace.session import temporary_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    documents,
    records,
    plan_uses_python,
    read_parquet_rows,
)
from tests.support import collect_tuples


def expected_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def check_slots_and_get_shard_sizes(rows: list[dict], num_shards: int) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        0 <= shard < num_shards and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def test_shard_assignment_query_is_balanced_without_python_udfs(spark, small_dir):
    result_df = shard_assignment(spark, small_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(small_dir, "documents")
    }
    actual = records(result_df)
    assert check_slots_and_get_shard_sizes(actual, 40) == expected_shard_capacities(
        len(texts), 40, 0
    )
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert not plan_uses_python(result_df)


@pytest.mark.parametrize(("virtual_nodes", "slack"), [(1, 0), (4, 0.1), (64, 0)])
def test_clockwise_probing_skips_only_full_shards(spark, virtual_nodes, slack):
    keys_df = spark.range(3001).selectExpr("id AS doc_id", "xxhash64(id) AS position")
    actual = records(
        assign_shards(keys_df, 7, virtual_nodes=virtual_nodes, slack=slack)
    )
    _, node_positions, node_shards = zip(
        *collect_tuples(build_hash_ring(spark, 7, virtual_nodes)), strict=True
    )
    loads = check_slots_and_get_shard_sizes(actual, 7)
    capacities = expected_shard_capacities(3001, 7, slack)
    assert sum(loads) == 3001 and all(
        load <= capacity for load, capacity in zip(loads, capacities, strict=True)
    )
    assert any(row["shard"] != row["home_shard"] for row in actual)
    for row in actual:
        probe_order = (node_shards * 2)[
            bisect.bisect_left(node_positions, row["position"]) :
        ]
        assert row["home_shard"] == probe_order[0]
        assert all(
            loads[shard] == capacities[shard]
            for shard in itertools.takewhile(row["shard"].__ne__, probe_order)
        )


@pytest.mark.parametrize(
    ("shards", "virtual_nodes", "slack"),
    [(1, 1, 0), (30, 1, 0), (12, 16, 0.05), (100, 64, 0)],
)
def test_hot_key_overflow_matches_sequential_assignment(
    spark, shards, virtual_nodes, slack
):
    keys_df = spark.range(2000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    keys_df = keys_df.selectExpr("*", "xxhash64(doc_id) AS position")
    actual = records(
        assign_shards(keys_df, shards, virtual_nodes=virtual_nodes, slack=slack)
    )
    _, node_positions, node_shards = zip(
        *collect_tuples(build_hash_ring(spark, shards, virtual_nodes)), strict=True
    )
    arcs = [
        bisect.bisect_left(node_positions, row["position"]) % len(node_positions)
        for row in actual
    ]
    capacities = expected_shard_capacities(2000, shards, slack)
    loads = Counter()
    expected = []

    def try_assign(shard: int, arc: int) -> bool:
        if has_capacity := loads[shard] < capacities[shard]:
            expected.append((arc, shard, loads[shard]))
            loads[shard] += 1
        return has_capacity

    for arc in [arc for arc in sorted(arcs) if not try_assign(node_shards[arc], arc)]:
        assert any(try_assign(shard, arc) for shard in (node_shards * 2)[arc:])
    assert len(expected) == 2000
    assert sorted(
        (arc, row["shard"], row["slot"]) for arc, row in zip(arcs, actual, strict=True)
    ) == sorted(expected)


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows: int, num_shards: int) -> dict[int, int]:
        return dict(
            collect_tuples(
                assign_shards(spark.range(num_rows), num_shards, key="id").select(
                    "id", "shard"
                )
            )
        )

    before = get_assignments(40_000, 20)
    for after, max_moved_fraction in (
        (get_assignments(40_000, 21), 0.11),
        (get_assignments(41_000, 20), 0.04),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_assignment_is_independent_of_partitioning(spark):
    expected = collect_tuples(
        assign_shards(spark.range(2000), 3, "id", virtual_nodes=2)
    )
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            collect_tuples(
                assign_shards(
                    spark.range(2000).repartition(3), 3, "id", virtual_nodes=2
                )
            )
            == expected
        )


def test_handles_edge_case_rows_and_hot_key(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "x" * 1_000_000),
        *[(3, "copy")] * 9,
    ]
    rows += [(3, str(n)) for n in range(9)]
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'stale' AS shard"
        ),
        4,
    )
    actual = records(assigned_df)
    assert check_slots_and_get_shard_sizes(actual, 4) == [6, 6, 5, 5]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)

    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(5))


def test_fewer_rows_than_shards(spark):
    assert records(assign_shards(documents(spark, []), 40)) == []
    assert (
        max(
            check_slots_and_get_shard_sizes(
                records(assign_shards(spark.range(3), 40, "id")), 40
            )
        )
        == 1
    )
