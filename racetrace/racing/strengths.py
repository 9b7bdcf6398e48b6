"""Estimate driver strengths from head-to-head results. State stays in DataFrames, so any number of drivers fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.iteration import (
    CHECKPOINT_INTERVAL,
    truncate_lineage,
    open_in_iteration_session,
)
from racetrace.storage.workspace import materialize

_PAIR_RECORD_COLUMNS = ("a", "b", "games", "a_wins")
# State per driver pair: both log strengths, a's actual minus expected wins, and the message to each driver.
_PAIR_STATE_COLUMNS = (
    "a_level",
    "b_level",
    "surplus",
    "a_weight",
    "a_pull",
    "b_weight",
    "b_pull",
)

# A Newton step can overshoot far from the solution, so each log strength update is clipped to this size.
_MAX_STEP_SIZE = 2


def fit_bradley_terry(
    outcomes: DataFrame, tolerance: float = 5e-4, max_steps: int = 1000
) -> DataFrame:
    """Compute ``duels``, ``wins`` and Bradley-Terry ``strength`` per ``driver_key`` from ``winner`` and ``loser``.

    As a prior, every driver gets one win and one loss against an opponent of strength 1, which makes the solution
    unique. The model is fitted in log space by Newton's method, with Gaussian belief propagation solving the
    linear systems. The teammate graph is nearly a tree, so this converges in tens of iterations where the
    standard fixed-point iteration takes hundreds.

    The Hessian is diagonally dominant by exactly the prior's curvature. The largest gradient relative to
    that curvature therefore bounds every strength's relative error, and it must be within ``tolerance``.
    """
    pairs = open_in_iteration_session(
        outcomes.groupBy(
            *alias_exprs(a="least(winner, loser)", b="greatest(winner, loser)")
        )
        .agg(*alias_exprs(games="count(*)", a_wins="count_if(winner < loser)"))
        .select("*", *alias_exprs(**dict.fromkeys(_PAIR_STATE_COLUMNS, "0D"))),
        "duels",
    )
    damping_factor, previous_error = 1.0, math.inf
    for step in range(1, max_steps + 1):
        pairs = truncate_lineage(
            _exchange_messages(pairs, damping_factor), step, "duels"
        )
        if step % CHECKPOINT_INTERVAL:
            continue
        driver_stats = _aggregate_per_driver(
            pairs,
            duels="sum(games)",
            wins="sum(wins)",
            strength="exp(max(level))",
            error="abs(sum(surplus) - tanh(max(level) / 2)) * (1 + cosh(max(level)))",
        )
        error = driver_stats.selectExpr("coalesce(max(error), 0)").first()[0]
        if error <= tolerance:
            return materialize(
                driver_stats.drop("error"), "strengths", outcomes.sparkSession
            )
        damping_factor = (
            max(damping_factor / 2, 1 / 8)
            if error >= previous_error
            else min(damping_factor * 1.5, 1.0)
        )
        previous_error = error
    raise RuntimeError(f"strengths are not within {tolerance} after {max_steps} steps")


def _aggregate_per_driver(pairs: DataFrame, **agg_exprs: str) -> DataFrame:
    """Unpivot each pair into one row per driver, then aggregate by driver."""
    driver_rows = pairs.selectExpr(
        """stack(2, a, a_level, games, a_wins, surplus, a_weight, a_pull,
                    b, b_level, games, games - a_wins, -surplus, b_weight, b_pull)
           AS (driver_key, level, games, wins, surplus, weight, pull)"""
    )
    return driver_rows.groupBy("driver_key").agg(*alias_exprs(**agg_exprs))


def _compute_beliefs(pairs: DataFrame, damping_factor: float) -> DataFrame:
    """Compute each driver's updated log strength and belief, the product of the prior and all incoming messages.

    A message is a Gaussian over a log strength, with precision ``weight`` and mean ``pull / weight``.
    """
    incoming_messages = _aggregate_per_driver(
        pairs, level="max(level)", heard_weight="sum(weight)", heard_pull="sum(pull)"
    )
    return incoming_messages.select(
        "driver_key",
        *alias_exprs(
            prior_weight="1 / (1 + cosh(level))",
            weight="prior_weight + heard_weight",
            pull="prior_weight * level - tanh(level / 2) + heard_pull",
            new_level=f"level + {damping_factor}D * greatest(-{_MAX_STEP_SIZE}, least({_MAX_STEP_SIZE}, pull / weight - level))",
        ),
    ).drop("prior_weight")


def _exchange_messages(pairs: DataFrame, damping_factor: float) -> DataFrame:
    """Run one belief propagation iteration.

    Each pair relinearises its likelihood and sends each driver a message based on the opponent's cavity
    distribution, which is the opponent's belief excluding this pair's own message.
    """
    beliefs = _compute_beliefs(pairs, damping_factor)
    state_columns = alias_exprs(
        a_level="a_new",
        b_level="b_new",
        curvature="games / (2 + 2 * cosh(a_new - b_new))",
        surplus="a_wins - games / (1 + exp(b_new - a_new))",
        own_pull="curvature * (a_new - b_new) + surplus",
        a_weight="curvature * b_other_weight / (curvature + b_other_weight)",
        a_pull="(curvature * b_other_pull + own_pull * b_other_weight) / (curvature + b_other_weight)",
        b_weight="curvature * a_other_weight / (curvature + a_other_weight)",
        b_pull="(curvature * a_other_pull - own_pull * a_other_weight) / (curvature + a_other_weight)",
    )
    cavity_columns = alias_exprs(
        a_other_weight="a_all_weight - a_weight",
        a_other_pull="a_all_pull - a_pull",
        b_other_weight="b_all_weight - b_weight",
        b_other_pull="b_all_pull - b_pull",
    )
    return (
        pairs.join(beliefs.toDF("a", "a_all_weight", "a_all_pull", "a_new"), "a")
        .join(beliefs.toDF("b", "b_all_weight", "b_all_pull", "b_new"), "b")
        .select(*_PAIR_RECORD_COLUMNS, "a_new", "b_new", *cavity_columns)
        .select(*_PAIR_RECORD_COLUMNS, *state_columns)
        .drop("curvature", "own_pull")
    )
