"""Test nearest-neighbour search and embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from racetrace.llm import vector_duplicates
from racetrace.llm.collision_search import (
    CollisionCountingSearch,
    SortedProjections,
    QueryWindows,
    find_nearest_neighbours,
    compute_recall,
)
from racetrace.llm.queries import embedding_duplicates, embedding_neighbours
from racetrace.llm.vector_duplicates import PStableLSH, find_duplicate_vectors
from racetrace.session import temporary_settings
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    cosine_matrix,
    embeddings,
    reference_connected_components,
    read_parquet_rows,
)
from tests.support import collect_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]
EDGE_CASE_VECTORS = [
    *enumerate(INVALID_VECTORS, start=10),
    (1, [1.0, 0.0]),
    (2, [1e300, 0.0]),
    (3, [1.0, 0.0]),
    (3, [1.0, 0.0]),
    (3, None),
    (4, [-1e-300, 0.0]),
    (5, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
]


def neighbour_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    cosines = cosine_matrix(vectors)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(cosines[query_id, neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in neighbours
    )
    np.fill_diagonal(cosines, -2)
    return np.mean(
        [
            neighbour_id in np.argsort(cosines[query_id])[-5:]
            for query_id, _, neighbour_id, _ in neighbours
        ]
    )


def test_search_has_high_recall_on_stored_embeddings(spark, medium_dir):
    rows = sorted(
        read_parquet_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_tuples(embedding_neighbours(spark, medium_dir))
    assert neighbour_recall(actual, vectors, range(0, len(rows), 50)) >= 0.9
    duplicate_counts = (cosine_matrix(vectors) >= 0.95).sum(axis=1) - 1
    assert [
        row[1] for row in collect_tuples(embedding_duplicates(spark, medium_dir))
    ] == duplicate_counts.tolist()


def test_recall_across_multiple_shards(spark):
    vectors = np.random.default_rng(3).standard_normal((4000, 32))
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(queries_df, vectors_df, shard_size=1500)
    recall = neighbour_recall(
        collect_tuples(neighbours_df), vectors, range(0, 4000, 20)
    )
    assert recall >= 0.95 and compute_recall(
        neighbours_df, queries_df, vectors_df
    ) == pytest.approx(recall)


def test_collision_counts_are_exact_and_identify_nearby_vectors():
    rng = np.random.default_rng(4)
    search = CollisionCountingSearch()
    points = rng.standard_normal((600, 16)) * np.repeat([0.02, 0.3], 300)[:, None]
    projected = rng.standard_normal((search.projections, 16)) @ points.T
    half_width = 0.15 * search.width / 2
    windows = QueryWindows(SortedProjections(projected), np.zeros(search.projections))
    for radius in (
        0,
        half_width / 9,
        half_width / 2,
        half_width,
        8 * half_width,
        9 * half_width,
        1000,
    ):
        counts = windows.widen(radius)
        assert counts.tolist() == (np.abs(projected) <= radius).sum(axis=0).tolist()
        assert windows.covered() == counts.sum()
        assert radius != half_width or np.flatnonzero(
            counts >= search.threshold()
        ).tolist() == list(range(300))


def test_clustered_queries_prune_shards_and_duplicates_return_smallest_ids(spark):
    rng = np.random.default_rng(9)
    candidate_pairs = spark.sparkContext.accumulator(0)
    clusters = np.repeat(
        rng.standard_normal((300, 32)), 10, axis=0
    ) + 0.05 * rng.standard_normal((3000, 32))
    vectors = np.vstack([rng.permutation(clusters), np.ones((1000, 32))])
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))

    def spy_search(queries, limits, shard, k):
        assert len(shard.ids) < 200
        candidate_pairs.add(int((queries.ids < 3000).sum()) * len(shard.ids))
        return CollisionCountingSearch()(queries, limits, shard, k)

    actual = collect_tuples(
        find_nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"),
            vectors_df,
            search=spy_search,
            shard_size=128,
        )
    )
    assert neighbour_recall(actual[:750], vectors, range(0, 3000, 20)) >= 0.95
    assert candidate_pairs.value < 0.4 * 150 * len(vectors)
    assert [row[2] for row in actual[755:]] == list(range(3000, 3005)) * 49


def test_duplicates_query_finds_injected_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(10)
    originals = rng.standard_normal((200, 64))
    noise = rng.uniform(0, 0.5, (60, 1)) * rng.standard_normal((60, 64))
    vectors = np.vstack([originals, originals[:60] + noise])
    embeddings(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    adjacency = cosine_matrix(vectors) >= 0.95
    expected = [
        (n, row.sum() - 1, row.argmax(), row.argmax() == n)
        for n, row in enumerate(adjacency)
    ]
    assert (
        collect_tuples(embedding_duplicates(spark, str(tmp_path))) == expected
        and 20 < adjacency[200:, :200].sum() < 60
    )


def test_search_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(embeddings(spark, EDGE_CASE_VECTORS))
    actual = collect_tuples(
        find_nearest_neighbours(
            vectors_df.where("NOT vec_id <=> 2 AND NOT vec_id <=> 1"), vectors_df
        )
    )
    assert actual == [
        (3, 1, 1, 1),
        (3, 2, 2, 1),
        (3, 3, 4, -1),
        (4, 1, 1, -1),
        (4, 2, 2, -1),
        (4, 3, 3, -1),
    ]
    assert (
        collect_tuples(find_nearest_neighbours(vectors_df, embeddings(spark, []))) == []
    )
    assert (
        collect_tuples(find_nearest_neighbours(embeddings(spark, []), vectors_df)) == []
    )


@pytest.mark.parametrize("side", [64, 4096])
def test_duplicate_counts_and_components_match_brute_force(spark, monkeypatch, side):
    monkeypatch.setattr(vector_duplicates, "_ENTRIES_PER_PASS", 0)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 24))
    dense_cluster = centres[0] + rng.uniform(0, 0.3, (250, 1)) * rng.standard_normal(
        (250, 24)
    )
    chain = [
        np.cos(angle) * centres[1] + np.sin(angle) * centres[2]
        for angle in np.arange(0, 3, 0.2)
    ]
    vectors = rng.permutation(
        np.vstack([centres, dense_cluster, chain, [centres[0]] * 40, 3 * centres[5:9]])
    )
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
        actual = collect_tuples(
            find_duplicate_vectors(vectors_df, miss=1e-9, tile_side=side)
        )

    adjacency = cosine_matrix(vectors) >= 0.95
    component_ids = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_counts_duplicates_in_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    dense_cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((3000, 64))
    vectors_df = embeddings(
        spark,
        list(
            enumerate(
                np.vstack([dense_cluster, rng.standard_normal((300, 64))]).tolist()
            )
        ),
    )
    original_tiles = vector_duplicates._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(vector_duplicates, "_tiles", spy_tiles)
    actual = collect_tuples(find_duplicate_vectors(vectors_df, tile_side=100))
    assert [row[1:3] for row in actual] == [(2999, 0)] * 3000 + [
        (0, n) for n in range(3000, 3300)
    ]
    assert tile_row_counts[0] < 2 * 3300 * PStableLSH.sized_for(3300, 0.95, 1e-3).tables


@pytest.mark.parametrize("count", [1000, 10**6, 10**9])
def test_pairs_at_threshold_share_a_bucket_across_dataset_sizes(count):
    bases = np.linalg.qr(np.random.default_rng(6).standard_normal((2000, 64, 2)))[0]
    left = bases[..., 0]
    right = 0.95 * bases[..., 0] + math.sqrt(1 - 0.95**2) * bases[..., 1]
    hasher = PStableLSH.sized_for(count, 0.95, 1e-3).hasher(64)
    assert (hasher(left) == hasher(right)).any(axis=1).mean() >= 0.995


def test_buckets_are_independent_of_batching():
    unit_vectors = np.linalg.qr(np.random.default_rng(8).standard_normal((200, 200)))[0]
    hasher = PStableLSH(tables=20, projections=5, width=1e-15).hasher(200)
    assert np.array_equal(
        hasher(unit_vectors),
        np.vstack([hasher(vector[None]) for vector in unit_vectors]),
    )


def test_deduplication_handles_edge_case_vectors(spark):
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 16))]
    actual = collect_tuples(
        find_duplicate_vectors(
            with_conflicting_columns(embeddings(spark, EDGE_CASE_VECTORS))
        )
    )
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    assert collect_tuples(find_duplicate_vectors(embeddings(spark, [], "float"))) == []


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = embeddings(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0] * 4), (3, [-0.001, 0.0, 0.0, 1.0])]
    )
    assert [
        row[1]
        for row in collect_tuples(find_duplicate_vectors(vectors_df, min_cosine=0.5))
    ] == [1, 1, 0]
