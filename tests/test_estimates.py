"""Tests comparing sketches, nearest-neighbour search and clustering against exact results."""

from __future__ import annotations

import numpy as np
import pytest

from racetrace import schemas
from racetrace.jobs.reach import DistinctDriverSketches
from racetrace.operators import neighbours
from racetrace.plans import estimates, sql
from racetrace.racing.profiles import RACE_CLUSTER_SCHEMA, cluster_profiles
from racetrace.storage.versioned import VersionedTable
from tests.support import ask, make_df, collect_tuples

POINTS_SCHEMA = "id bigint, vector array<double>"


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_profiles(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the race session keys in ascending order and each race's position change counts per span."""
    sessions, spans = np.array(ask(data_dir, "SELECT * FROM spans")).T
    keys, index = np.unique(sessions, return_inverse=True)
    counts = np.zeros((len(keys), 10))
    np.add.at(counts, (index, spans), 1)
    return keys, counts


def brute_force_neighbours(keys: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    results = []
    for key, vector in zip(keys, vectors, strict=True):
        candidates = sorted(
            (d, k)
            for d, k in zip(np.linalg.norm(vectors - vector, axis=1), keys, strict=True)
            if k != key
        )
        results += [
            (key, rank, k, pytest.approx(d, abs=1e-12))
            for rank, (d, k) in enumerate(candidates[:5], start=1)
        ]
    return results


def test_approx_driver_reach_is_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact_counts = ask(
        data_dir,
        """SELECT m.year, m.location, count(DISTINCT driver_key)
           FROM drivers JOIN sessions USING (session_key) JOIN meetings m USING (meeting_key)
           WHERE driver_key IS NOT NULL AND m.year IS NOT NULL AND m.location IS NOT NULL
           GROUP BY ROLLUP (m.year, m.location)""",
    )
    levels = ["location", "year", "all"]
    assert {
        row[:3]: row[3]
        for row in collect_tuples(estimates.approx_driver_reach(spark, data_dir))
    } == {
        (levels[row.count(None)], *row[:2]): pytest.approx(row[2], rel=0.03)
        for row in exact_counts
    }


def test_incremental_load_merges_sketches_without_double_counting(spark, tmp_path):
    meetings_df = make_df(
        spark, schemas.MEETINGS, [dict(meeting_key=1, year=2023, location="Here")]
    )
    sessions_df = make_df(spark, schemas.SESSIONS, [dict(session_key=1, meeting_key=1)])
    driver_sketches = DistinctDriverSketches(spark, str(tmp_path))
    for start_key in (0, 100_000):
        drivers_df = spark.range(start_key, start_key + 200_000).selectExpr(
            "1L AS session_key", "id AS driver_key"
        )
        driver_sketches.add(meetings_df, sessions_df, drivers_df)
    assert [row[3] for row in collect_tuples(driver_sketches.estimates())] == [
        pytest.approx(300_000, rel=0.03)
    ] * 3


def test_hold_time_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    hold_times = dict(
        ask(
            data_dir,
            """SELECT session_type, list(epoch_us(next_instant) - epoch_us(instant))
               FROM steps JOIN distinct_sessions USING (session_key)
               WHERE session_type IS NOT NULL AND next_instant IS NOT NULL GROUP BY ALL""",
        )
    )
    actual = collect_tuples(estimates.approx_hold_time_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (session_type, p, len(hold_times[session_type]))
        for session_type in sorted(hold_times)
        for p in (50, 90, 99)
    ]
    for session_type, percentile, _, hold_time in actual:
        assert hold_time in hold_times[session_type]
        assert (
            np.mean(np.less(hold_times[session_type], hold_time))
            <= percentile / 100 + 0.001
        )
        assert (
            np.mean(np.less_equal(hold_times[session_type], hold_time))
            >= percentile / 100 - 0.001
        )


def test_similar_races_match_brute_force_neighbours(spark, data_dir):
    keys, counts = exact_profiles(data_dir)
    expected = brute_force_neighbours(keys, counts / counts.sum(axis=1, keepdims=True))
    assert collect_tuples(estimates.similar_races(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("points", "region_size"), [(600, 1000), (600, 60), (3, 1000), (1, 1000)]
)
def test_knn_is_exact_across_cells_and_regions_with_duplicate_vectors(
    spark, points, region_size
):
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 16, (points, 3)) / 16
    vectors[rng.random(points) < 1 / 3] = 0.5
    points_df = make_df(spark, POINTS_SCHEMA, list(enumerate(vectors.tolist())))
    actual_df = neighbours.find_nearest_neighbours(
        points_df, 5, cell_size=8, region_size=region_size
    )
    assert collect_tuples(actual_df) == brute_force_neighbours(
        np.arange(points), vectors
    )


def test_knn_maintains_recall_and_bounds_comparisons_per_race_at_10x_scale(
    spark, medium_dir
):
    rng, (_, counts) = np.random.default_rng(6), exact_profiles(medium_dir)
    sampled_profiles = rng.choice(counts / counts.sum(axis=1, keepdims=True), 50_000)
    vectors = rng.multinomial(120, sampled_profiles) / 120
    points_df = make_df(spark, POINTS_SCHEMA, list(enumerate(vectors.tolist())))

    actual = collect_tuples(
        neighbours.find_nearest_neighbours(points_df, 5, region_size=8192).where(
            "id < 300"
        )
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors[:300]
    ]
    assert (
        len(actual) == 1500
        and np.mean(
            [distance <= kth_distances[key] + 1e-9 for key, *_, distance in actual]
        )
        > 0.97
    )

    def count_comparisons_per_race(num_points: int) -> float:
        subset_df = points_df.where(f"id < {num_points}")
        return (
            neighbours.KNNSearch(subset_df, 6, region_size=8192)
            .run(subset_df)
            .groupBy()
            .sum("compared")
            .first()[0]
            / num_points
        )

    assert (
        count_comparisons_per_race(50_000) < 2 * count_comparisons_per_race(5000) < 5000
    )


def test_clusters_converge_and_outperform_quartile_baseline(spark, data_dir):
    keys, counts = exact_profiles(data_dir)
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def get_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(4)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    actual_keys, changes, labels, distances = map(
        np.array, zip(*collect_tuples(estimates.race_shape_clusters(spark, data_dir)))
    )
    assert (list(actual_keys), list(changes)) == (list(keys), list(counts.sum(axis=1)))
    assert list(get_centroid_distances(labels).argmin(axis=1)) == list(labels)
    assert distances == pytest.approx(get_centroid_distances(labels).min(axis=1))
    quartiles = profiles[:, 0].argsort(kind="stable").argsort() * 4 // len(keys)
    assert np.sum(distances**2) < np.sum(
        get_centroid_distances(quartiles)[np.arange(len(keys)), quartiles] ** 2
    )


def test_identical_races_form_one_saved_cluster(spark, tmp_path):
    profiles_df = make_df(
        spark,
        "session_key bigint, profile array<double>",
        [(key, [0.1] * 10) for key in (1, 2)],
    )
    assert collect_tuples(
        cluster_profiles(profiles_df, 4, str(tmp_path)).drop("profile")
    ) == [(1, 0, 0.0), (2, 0, 0.0)]
    assert collect_tuples(
        VersionedTable(spark, str(tmp_path), RACE_CLUSTER_SCHEMA).read()
    ) == [(0, 2, [0.1] * 10)]


def test_clustering_raises_when_not_converged(spark, tmp_path):
    vectors = np.random.default_rng(7).dirichlet(np.ones(10), 300)
    profiles_df = make_df(
        spark,
        "session_key bigint, profile array<double>",
        list(enumerate(vectors.tolist())),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(profiles_df, 4, str(tmp_path), max_steps=1)
