"""Test weighted MinHash deduplication against brute-force pairwise weighted Jaccard similarity."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from racetrace.llm import near_duplicates
from racetrace.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from racetrace.llm.queries import text_duplicates
from racetrace.llm.shingles import ShingleConfig
from racetrace.llm.weighted_minhash import compute_weighted_minhash
from racetrace.session import temporary_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    documents,
    random_words,
    reference_connected_components,
    read_parquet_rows,
)
from tests.support import collect_tuples


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {text: count_shingles(text) for text in texts.values()}
    doc_freqs = Counter(shingle for bag in bags.values() for shingle in bag)
    idf_floor = (1 + math.log((1 + len(bags)) / 2)) / 2
    idf = {
        shingle: max(1 + math.log((1 + len(bags)) / (1 + doc_freq)), idf_floor)
        for shingle, doc_freq in doc_freqs.items()
    }
    total_weights = {
        text: sum(idf[shingle] * count for shingle, count in bag.items())
        for text, bag in bags.items()
    }

    def is_similar(a: str, b: str) -> bool:
        shared_weight = sum(
            idf[shingle] * min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b]
        )
        tf_jaccard = (
            (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total()
            if shared_weight
            else 0
        )
        return (
            max(
                shared_weight / (total_weights[a] + total_weights[b] - shared_weight),
                tf_jaccard,
            )
            >= 0.8
        )

    edges = [
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if is_similar(texts[a], texts[b])
    ]
    return reference_connected_components(list(texts), edges)


def assert_clusters_match(actual: list[tuple], texts: dict[int, str]) -> None:
    expected = brute_force_clusters(texts)
    sizes = Counter(expected.values())
    assert len(sizes) < len(set(texts.values()))
    assert actual == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in sorted(expected.items())
    ]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(7)
    elements = np.sort(rng.integers(-(2**63), 2**63, 700))
    weights_a = np.float32(rng.uniform(0.5, 20, 700))
    weights_b = np.float32(weights_a * np.exp(spread * rng.standard_normal(700)))
    collision_rate = np.mean(
        compute_weighted_minhash(elements, weights_a, 4000)
        == compute_weighted_minhash(elements, weights_b, 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_stored_documents_match_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_dir, "documents")
    }
    assert_clusters_match(collect_tuples(text_duplicates(spark, small_dir)), texts)


def test_dense_and_chained_clusters_match_brute_force_across_tiles(spark, monkeypatch):
    rng = random.Random(8)

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        edit_positions = set(rng.sample(range(len(words)), num_edits))
        return [
            rng.choice("abc") if index in edit_positions else word
            for index, word in enumerate(words)
        ]

    original = random_words(rng, 150)
    texts = [original] * 10 + [
        apply_edits(original, rng.randrange(1, 7)) for _ in range(60)
    ]
    texts += [apply_edits(text, 1) for text in texts[-30:]]
    texts += itertools.accumulate([2] * 25, apply_edits, initial=random_words(rng, 200))
    texts += [random_words(rng, 30) + original[:40] for _ in range(20)]
    texts += [["again"] * count + original[:10] for count in (20, 100, 110, 300)]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(map(" ".join, texts)))

    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_SIDE", 16 << 10)
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        assert_clusters_match(
            collect_tuples(
                cluster_near_duplicates(
                    documents(spark, list(texts_by_id.items()))
                ).drop("digest")
            ),
            texts_by_id,
        )


def test_finds_every_near_duplicate_in_large_cluster(spark):
    # Synthetic texts. After three edits, each copy shares 181 shingles with the original, out of 211 in their union.
    rng = random.Random(10)
    original = random_words(rng, 200)
    texts = [original]
    for copy_index in range(150):
        edit_positions = rng.sample(range(5, 195, 5), 3)
        texts.append(
            [
                f"edit{copy_index}" if index in edit_positions else word
                for index, word in enumerate(original)
            ]
        )
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert collect_tuples(clusters_df.select("class_id", "class_size").distinct()) == [
        (0, 151)
    ]


def test_edge_case_rows(spark):
    rng = random.Random(9)
    prefix, suffix, other_suffix = (
        " ".join(random_words(rng, 40_000)) for _ in range(3)
    )
    long_text = f"{prefix} {suffix}"
    unique_rows = [
        (None, "only a null id"),
        (1, None),
        (3, " "),
        (4, "Two words"),
        (6, "two"),
    ]
    unique_rows += [(7, long_text), (9, f"{prefix} {other_suffix}")]
    duplicate_rows = [
        (2, ""),
        (4, "Two words"),
        (5, "two\nWORDS "),
        (None, "two"),
        (8, f"Another start. {long_text}"),
    ]
    actual = collect_tuples(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, unique_rows + duplicate_rows))
        )
    )
    assert actual == [(*row, *CONFLICTING_COLUMNS) for row in unique_rows]


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(
        spark, [(1, "a b c d"), (2, "a b c d e"), (3, "k l m"), (4, "k l m n")]
    )
    clusters_df = cluster_near_duplicates(
        docs, shingling=ShingleConfig(words=1, idf_floor=1)
    )
    assert collect_tuples(clusters_df.select("doc_id", "class_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
