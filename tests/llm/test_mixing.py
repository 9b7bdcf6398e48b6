"""Test that every prefix of a source mix stays within one block of the target weights."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from functools import partial

import pytest

from racetrace.llm.mixing import (
    select_mix_documents,
    mix_sources,
    build_tempered_recipe,
    to_integer_weights,
)
from racetrace.llm.pfair import MAX_PERIOD, schedule_earliest_deadline_first
from racetrace.llm.queries import source_mix
from racetrace.session import run_concurrently, temporary_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    max_share_deviation,
    records,
    plan_uses_python,
)
from tests.support import make_df, collect_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_source_docs(spark, **sizes: int):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(doc_id, name, "") for doc_id, name in enumerate(names)],
    )


def reference_interleave(weights: dict, num_slots: int) -> list:
    """Return the source for each slot, computed directly from the release time and deadline definitions."""
    shares = {name: Fraction(w, sum(weights.values())) for name, w in weights.items()}
    counts = Counter()
    order = []
    for slot in range(num_slots):
        released = [
            name
            for name, share in shares.items()
            if math.floor(counts[name] / share) <= slot
        ]
        order.append(
            min(
                (math.ceil((counts[name] + 1) / shares[name]), -shares[name], name)
                for name in released
            )[-1]
        )
        counts[order[-1]] += 1
    return order


def test_schedule_matches_reference_and_deviation_bound_for_any_window_size(spark):
    rng = random.Random(9)
    cases = [
        [rng.randint(1, rng.choice([3, 90])) for _ in range(rng.randint(2, 25))]
        for _ in range(30)
    ]
    cases += [
        [1],
        [255, 1],
        [60] * 9,
        [700, *[1] * 40],
        [MAX_PERIOD // 2 - 3, MAX_PERIOD // 3, 10**13, 1],
    ]

    def assert_matches_reference(weights: list[int], window_size: int) -> None:
        actual = collect_tuples(
            schedule_earliest_deadline_first(
                spark.newSession(), weights, 1500, window_size
            )
        )
        order = [source for _, source, _ in actual]
        counts = Counter()
        assert order == reference_interleave(dict(enumerate(weights)), 1500)
        assert (
            max_share_deviation(
                order,
                {
                    source: Fraction(weight, sum(weights))
                    for source, weight in enumerate(weights)
                },
            )
            < 1
        )
        for slot, (actual_slot, source, occurrence) in enumerate(actual):
            assert (actual_slot, occurrence) == (slot, counts[source])
            counts[source] += 1

    run_concurrently(
        spark,
        [
            partial(
                assert_matches_reference,
                sorted(weights)[::-1],
                rng.choice([1, 2, 7, 64, 1024]),
            )
            for weights in cases
        ],
    )


@pytest.mark.parametrize(
    "sizes", [[30_000] * 20 + [62], [int(60_000 / n**1.1) for n in range(1, 41)]]
)
def test_large_skewed_mix_has_no_gaps_and_meets_deviation_bound(spark, sizes):
    sources_df = make_df(
        spark,
        "source string, size int",
        [(f"s{n}", size) for n, size in enumerate(sizes)],
    )
    docs = sources_df.selectExpr("source", "explode(sequence(1L, size)) AS doc_id")
    recipe = build_tempered_recipe(docs)
    actual = (
        mix_sources(docs, *recipe)
        .select("position", "source")
        .toArrow()
        .sort_by("position")
        .to_pydict()
    )
    assert (
        actual["position"] == list(range(recipe.slots))
        and Counter(actual["source"]) == recipe.quotas
    )
    assert (
        max_share_deviation(
            actual["source"],
            {name: quota / recipe.slots for name, quota in recipe.quotas.items()},
        )
        < 1
    )


def test_preserves_tiny_fractional_weight_exactly(spark):
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", "if(id < 100, 'rare', 'common') AS source"
    )
    rare_df = mix_sources(
        docs, {"rare": 0.00001, "common": 0.99999}, slots=300_000
    ).where("source = 'rare'")
    assert collect_tuples(rare_df.selectExpr("position DIV 100000", "weight")) == [
        (0, 0.00001),
        (1, 0.00001),
        (2, 0.00001),
    ]


def test_selects_mix_documents_without_shuffling_text(spark, capsys):
    docs = with_conflicting_columns(
        make_source_docs(spark, hot=300, cold=20)
    ).selectExpr("*", "0 AS place", "0 AS name")
    recipe = build_tempered_recipe(docs)
    selected_df = select_mix_documents(docs, recipe)
    selected_df.explain()
    assert (
        "Exchange hashpartitioning" not in capsys.readouterr().out
        and selected_df.columns == docs.columns
    )
    assert collect_tuples(selected_df.select("doc_id")) == collect_tuples(
        mix_sources(docs, *recipe).select("doc_id")
    )


def test_blocks_follow_reference_schedule(spark):
    docs = make_source_docs(spark, a=400, b=60, c=70, d=80, unlisted=5)
    weights = {"a": 13, "b": 1, "c": 2, "d": 3}
    mixed_df = mix_sources(docs, weights, slots=100, block_size=3)
    actual = sorted(records(mixed_df), key=lambda row: row["position"])
    assert [row["position"] for row in actual] == list(range(300))
    assert [row["source"] for row in actual] == [
        source for source in reference_interleave(weights, 100) for _ in range(3)
    ]
    assert all(
        row["release"] <= row["slot"] == row["position"] // 3 < row["deadline"]
        for row in actual
    )
    assert len({row["doc_id"] for row in actual}) == 300
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        repartitioned_rows = collect_tuples(
            mix_sources(docs.repartition(3), weights, slots=100, block_size=3)
        )
    assert repartitioned_rows == collect_tuples(mixed_df)


def test_exhausted_source_repeats_or_leaves_gaps(spark):
    docs = make_source_docs(spark, large=50, small=4)
    weights = {"large": 0.5, "small": 0.5, "absent": 0}
    repeated = records(mix_sources(docs, weights, slots=20, repeat=True))
    assert sorted(row["position"] for row in repeated) == list(range(20))
    assert Counter(row["epoch"] for row in repeated if row["source"] == "small") == {
        0: 4,
        1: 4,
        2: 2,
    }
    assert Counter(
        row["source"] for row in records(mix_sources(docs, weights, slots=20))
    ) == {"large": 10, "small": 4}


def test_tempered_recipe_downsamples_large_sources_and_never_upsamples(spark):
    recipe = build_tempered_recipe(make_source_docs(spark, hot=900, warm=400, tiny=2))
    quotas = {"tiny": 2, "warm": 400, "hot": round(math.sqrt(900 * 434))}
    assert recipe == (quotas, 1027, quotas)


def test_each_source_contributes_its_exact_quota(spark):
    source_expr = "CASE WHEN id < 9 THEN 'small' WHEN id < 10010 THEN NULL ELSE 'hot' END AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", source_expr)
    actual = records(mix_sources(docs, *build_tempered_recipe(docs)))
    downsampled_count = round(math.sqrt(49_990 * 20_000))
    assert Counter(row["source"] for row in actual) == {
        "small": 9,
        None: 10_001,
        "hot": downsampled_count,
    }
    assert (
        len({row["doc_id"] for row in actual})
        == len({row["slot"] for row in actual})
        == len(actual)
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in actual)


def test_fully_included_source_keeps_final_partial_block(spark):
    docs = make_source_docs(spark, a=10, b=11)
    actual = records(
        mix_sources(docs, *build_tempered_recipe(docs, block_size=4), block_size=4)
    )
    assert sorted(row["doc_id"] for row in actual) == list(range(21))


def test_mixes_thousands_of_sources_without_dropping_rows(spark):
    docs = spark.range(3400 * 300).selectExpr(
        "id AS doc_id", "string(id % 3400) AS source"
    )
    mixed_df = mix_sources(docs, *build_tempered_recipe(docs))
    summary_df = mixed_df.selectExpr(
        "count(*)", "max(slot)", "every(release <= slot AND slot < deadline)"
    )
    row_count, max_slot, deadlines_met = summary_df.first()
    assert row_count == 3400 * 300 and max_slot == row_count - 1 and deadlines_met


def test_mixes_stored_documents_without_python_udfs(spark, medium_dir):
    mixed_df = source_mix(spark, medium_dir)
    actual = sorted(records(mixed_df), key=lambda row: row["position"])
    assert [row["position"] for row in actual] == list(range(1000))
    assert (
        max_share_deviation(
            [row["source"] for row in actual],
            {row["source"]: row["weight"] for row in actual},
        )
        < 1
    )
    assert not plan_uses_python(mixed_df)


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, None, ""),
        (2, 'it\'s \\ "x"', "y" * 1_000_000),
        *[(3, "null", "a")] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, SOURCE_DOCS_SCHEMA, rows))
    actual = records(mix_sources(docs, *build_tempered_recipe(docs)))
    assert Counter(
        (row["doc_id"], row["source"], row["text"]) for row in actual
    ) == Counter(rows)
    assert sorted(row["position"] for row in actual) == list(range(5))
    assert all(
        row[name] == name
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name != "block"
    )
    assert (
        records(
            mix_sources(
                make_source_docs(spark), *build_tempered_recipe(make_source_docs(spark))
            )
        )
        == []
    )


def test_converts_weights_to_integers():
    assert to_integer_weights({"b": 0.75, None: 0.25, "c": 0}) == {None: 1, "b": 3}
    assert to_integer_weights({"a": Fraction(1, 3), "b": 0.00001}) == {
        "a": 100_000,
        "b": 3,
    }
    rounded = to_integer_weights({"a": math.pi, "b": math.e})
    assert sum(rounded.values()) <= MAX_PERIOD and math.isclose(
        rounded["a"] / rounded["b"], math.pi / math.e
    )
    with pytest.raises(ValueError, match="negative"):
        to_integer_weights({"a": -1})
