"""Ratings, approximate aggregates, similarity search and ML models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import utc_month_index
from racetrace.jobs.hot_sessions import LogSummary
from racetrace.jobs.reach import DistinctDriverSketches
from racetrace.operators.components import connected_components
from racetrace.operators.neighbours import find_nearest_neighbours
from racetrace.operators.skew import hash_join
from racetrace.plans.defaults import FIRST_HELD_OUT_YEAR
from racetrace.plans.logs import load_position_changes
from racetrace.racing import forecasts, moves
from racetrace.racing.elo import compute_elo_ratings
from racetrace.racing.log import races, schedule
from racetrace.racing.profiles import compute_action_profiles, cluster_profiles
from racetrace.racing.results import (
    personal_finishes,
    compute_session_results,
    build_teammate_duels,
)
from racetrace.racing.strengths import fit_bradley_terry
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import materialize, new_work_folder


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating from head-to-head race results, updated per UTC calendar month."""
    tables = Tables(spark, data_dir)
    sessions = races(tables.sessions)
    months = (
        schedule(sessions)
        .select("session_key", *alias_exprs(period=utc_month_index("starts")))
        .dropna()
    )
    finishes = personal_finishes(
        compute_session_results(tables.positions, sessions), tables.drivers
    )
    return compute_elo_ratings(finishes.join(months, "session_key"))


def teammate_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver strength independent of the car from teammates' head-to-head race results, excluding ties."""
    tables = Tables(spark, data_dir)
    duels = build_teammate_duels(
        compute_session_results(tables.positions, races(tables.sessions)),
        tables.drivers,
    )
    return fit_bradley_terry(
        duels.where("finish_a != finish_b").selectExpr(
            "IF(finish_a < finish_b, driver_a, driver_b) AS winner",
            "IF(finish_a < finish_b, driver_b, driver_a) AS loser",
        )
    )


def competitor_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into connected components by shared sessions. Ratings are only comparable within a pool."""
    entries = Tables(spark, data_dir).drivers.where("driver_key IS NOT NULL")
    # Linking each driver to one representative per session gives the same components as linking all pairs.
    representatives = materialize(
        entries.groupBy("session_key").agg(*alias_exprs(b="min(driver_key)")), "anchors"
    )
    edges = entries.selectExpr("session_key", "driver_key AS a").join(
        representatives, "session_key"
    )
    return connected_components(edges).selectExpr(
        "node AS driver_key", "component AS pool_key", "size AS pool_size"
    )


def approx_driver_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct driver count per location and season, per season, and overall."""
    tables = Tables(spark, data_dir)
    sketches = DistinctDriverSketches(spark, new_work_folder(spark, "driver-reach"))
    sketches.add(tables.meetings, tables.sessions, tables.drivers)
    return sketches.estimates()


def approx_hot_sessions(
    spark: SparkSession, data_dir: str, loads: int = 3, min_share: float = 0.00375
) -> DataFrame:
    """Find the log's heavy-hitter sessions, with approximate record counts and timestamp deciles.

    The log is summarised in several batches to simulate incremental loads. By default, every session with at least
    0.5% of all records is returned, and none with less than 0.25%.
    """
    positions = Tables(spark, data_dir).positions
    summary = LogSummary(spark, new_work_folder(spark, "log-summary"))
    for batch_id in range(loads):
        summary.add(
            positions.where(
                f"pmod(xxhash64(session_key, src_seq), {loads:d}) = {batch_id}"
            ),
            f"load{batch_id}",
        )
    hot_sessions = summary.hot_sessions(min_share, parts=10)
    return hot_sessions.selectExpr(
        "session_key", "10 * part AS percent", "rows AS records", "cut_at"
    )


def approx_hold_time_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of how long a position is held, per session type, with at most 0.01% rank error."""
    tables = Tables(spark, data_dir)
    session_types = (
        tables.sessions.select("session_key", "session_type").dropna().distinct()
    )
    percents_expr = f"array({', '.join(f'{percent:d}L' for percent in percents)})"
    fractions_expr = f"array({', '.join(f'{percent / 100}D' for percent in percents)})"
    return (
        hash_join(
            moves.holds(load_position_changes(tables)), session_types, "session_key"
        )
        .groupBy("session_type")
        .agg(
            *alias_exprs(
                holds="count(*)",
                quantiles=f"percentile_approx(hold_us, {fractions_expr}, 10000)",
            )
        )
        .selectExpr(
            "*", f"inline(arrays_zip({percents_expr}, quantiles)) AS (percent, hold_us)"
        )
        .select("session_type", "percent", "holds", "hold_us")
    )


def similar_races(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each race's nearest neighbours by how its activity is distributed over time."""
    vectors = _build_race_profiles(spark, data_dir).selectExpr(
        "session_key AS id", "profile AS vector"
    )
    return find_nearest_neighbours(vectors, count).toDF(
        "session_key", "rank", "similar_key", "distance"
    )


def race_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster races by how their activity is distributed over time."""
    return cluster_profiles(
        _build_race_profiles(spark, data_dir),
        clusters,
        new_work_folder(spark, "race-types"),
    ).drop("profile")


def finish_position_model(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Return finishing positions predicted at the halfway point alongside the actual ones, for the holdout set."""
    tables = Tables(spark, data_dir)
    examples = forecasts.build_halfway_examples(tables.sessions, tables.positions)
    forecast = forecasts.forecast_finishes(
        examples, first_held_out_year, new_work_folder(spark, "finish-model")
    )
    return forecast.scored.select(
        "session_key",
        "driver_number",
        "halfway_position",
        "finish_position",
        "predicted_position",
    )


def podium_probability_model(
    spark: SparkSession, data_dir: str, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Return podium probabilities predicted at the race start alongside the actual outcomes, for the holdout set."""
    tables = Tables(spark, data_dir)
    examples = forecasts.build_podium_examples(tables.sessions, tables.positions)
    forecast = forecasts.forecast_podiums(
        examples, first_held_out_year, new_work_folder(spark, "podium-model")
    )
    return forecast.scored.select(
        "session_key", "driver_number", "start_position", "podium", "probability"
    )


def _build_race_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return materialize(
        compute_action_profiles(races(tables.sessions), tables.positions), "profiles"
    )
