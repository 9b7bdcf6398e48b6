"""Tests for ratings and connected components, checked against reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from racetrace.operators.components import connected_components
from racetrace.operators.iteration import open_in_iteration_session
from racetrace.plans.estimates import driver_elo_ratings, teammate_strength_ratings
from racetrace.racing.elo import compute_elo_ratings
from racetrace.racing.strengths import fit_bradley_terry
from racetrace.session import temporary_settings
from tests.support import ask, make_df, collect_tuples


def reference_elo(finishes: list[tuple]) -> list[tuple]:
    """Compute expected Elo ratings from (period, race, driver, finish) rows."""
    ratings = defaultdict(lambda: 1500.0)
    race_counts = Counter()
    for _, period_rows in groupby(sorted(finishes), key=lambda row: row[0]):
        previous = ratings.copy()
        for _, race_rows in groupby(period_rows, key=lambda row: row[1]):
            results = {driver: finish for _, _, driver, finish in race_rows}
            race_counts.update(list(results) if len(results) > 1 else [])
            for driver, opponent in (
                (a, b) for a in results for b in results if a != b
            ):
                score = (np.sign(results[opponent] - results[driver]) + 1) / 2
                ratings[driver] += (
                    32
                    / (len(results) - 1)
                    * (
                        score
                        - 1
                        / (1 + 10 ** ((previous[opponent] - previous[driver]) / 400))
                    )
                )
    return [
        (driver, race_counts[driver], pytest.approx(ratings[driver], abs=1e-9))
        for driver in sorted(race_counts)
    ]


def reference_strengths(outcomes: list[tuple]) -> list[tuple]:
    """Compute expected Bradley-Terry strengths from (winner, loser) rows by standard fixed-point iteration."""
    keys, indices = np.unique(outcomes, return_inverse=True)
    winner, loser = indices.reshape(-1, 2).T
    wins, strength = np.bincount(winner, minlength=len(keys)), np.ones(len(keys))
    for _ in range(20_000):
        weight = 1 / (strength[winner] + strength[loser])
        strength = (wins + 1) / (
            2 / (strength + 1)
            + np.bincount(np.r_[winner, loser], np.r_[weight, weight])
        )
    duels = np.bincount(indices.ravel())
    return [
        (k, d, w, pytest.approx(s, rel=1e-3))
        for k, d, w, s in zip(keys, duels, wins, strength, strict=True)
    ]


def test_elo_matches_reference_on_edge_case_tables(spark, odd_dir):
    finishes = ask(
        odd_dir,
        """SELECT date_trunc('month', starts), session_key, driver_key, finish_position
           FROM personal_finishes JOIN races USING (session_key) WHERE starts IS NOT NULL""",
    )
    assert collect_tuples(driver_elo_ratings(spark, odd_dir)) == reference_elo(finishes)


def test_blockwise_elo_handles_ties_single_finishers_and_driver_skew(
    spark, either_path
):
    rng = random.Random(3)
    finishes = [
        (race % 10, race, driver, rng.randrange(4))
        for race in range(40)
        for driver in [0, *rng.sample(range(1, 30), rng.randrange(6))]
    ]
    df = make_df(
        spark,
        "period bigint, session_key bigint, driver_key bigint, finish_position bigint",
        finishes,
    )
    assert collect_tuples(compute_elo_ratings(df, block_size=2)) == reference_elo(
        finishes
    )


def test_strengths_match_reference_on_edge_case_tables(spark, odd_dir):
    outcomes = ask(
        odd_dir,
        """SELECT IF(finish_a < finish_b, driver_a, driver_b), IF(finish_a < finish_b, driver_b, driver_a)
           FROM duels WHERE session_name = 'Race' AND finish_a != finish_b""",
    )
    assert collect_tuples(
        teammate_strength_ratings(spark, odd_dir)
    ) == reference_strengths(outcomes)


def test_strengths_handle_unbeaten_driver_cycle_and_hub(spark, either_path):
    outcomes = (
        [(1, 2)] * 60
        + [(3, 4), (4, 5), (5, 3), (3, 4)]
        + [(6, n) if n % 3 else (n, 6) for n in range(7, 90)]
    )
    df = make_df(spark, "winner bigint, loser bigint", outcomes)
    assert collect_tuples(fit_bradley_terry(df)) == reference_strengths(outcomes)


def test_iteration_session_does_not_modify_caller_config(spark):
    original_conf = spark.conf.getAll
    iteration_df = open_in_iteration_session(spark.range(3), "steps")
    assert spark.conf.getAll == original_conf
    assert iteration_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false"
    assert (
        iteration_df.sparkSession.conf.get("spark.sql.variant.allowDuplicateKeys")
        == "true"
    )


@pytest.mark.parametrize("merged_tasks", ["true", "false"])
def test_connected_components_of_long_chain_star_and_isolated_vertex(
    spark, merged_tasks
):
    chain = random.Random(4).sample(range(100, 600), 500)
    edges = [*pairwise(chain), *((-1, n) for n in range(50)), (-1, 0), (70, 70)]
    expected = (
        [(n, -1, 51) for n in range(-1, 50)]
        + [(70, 70, 1)]
        + [(n, 100, 500) for n in range(100, 600)]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merged_tasks}
    ):
        assert (
            collect_tuples(
                connected_components(make_df(spark, "a bigint, b bigint", edges))
            )
            == expected
        )
