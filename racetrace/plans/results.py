"""Plans for race results and in-race position changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.ordered import OrderedGroups
from racetrace.plans.logs import load_position_changes
from racetrace.racing import moves
from racetrace.racing.log import QUALIFYING, RACE, races, filter_by_session_name
from racetrace.racing.results import (
    personal_finishes,
    find_preceding_qualifyings,
    compute_session_results,
    build_teammate_duels,
)
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import checkpoint_reliably


def final_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each race's result from the position log, for comparison with the published classification."""
    return moves.compute_classification(_load_race_changes(spark, data_dir))


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overtakes in each race, with their timestamps and the drivers and positions involved."""
    return (
        moves.passes(_load_race_changes(spark, data_dir))
        .rows()
        .withColumnRenamed("instant", "datetime")
    )


def driver_battles(
    spark: SparkSession, data_dir: str, gap_seconds: int = 120, min_passes: int = 2
) -> DataFrame:
    """Return the intervals in which two drivers repeatedly overtook each other, and who ended up ahead."""
    return moves.find_battles(
        _load_race_changes(spark, data_dir), gap_seconds, min_passes
    )


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals during which each driver led a race."""
    return moves.compute_lead_intervals(_load_race_changes(spark, data_dir))


def time_in_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each driver held each position in each race."""
    return moves.compute_time_per_position(_load_race_changes(spark, data_dir))


def position_slides(
    spark: SparkSession, data_dir: str, gap_seconds: int = 30, min_losses: int = 3
) -> DataFrame:
    """Find streaks of rapid position losses, which typically indicate a pit stop or retirement."""
    return moves.find_position_loss_streaks(
        _load_race_changes(spark, data_dir), gap_seconds, min_losses
    )


def top_comebacks(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each season's largest start-to-finish gains. Each task keeps only its local top N before the shuffle."""
    tables = Tables(spark, data_dir)
    seasons = _get_race_seasons(tables)
    order_by = "places_gained DESC, finish_position, session_key, driver_number"
    return (
        compute_session_results(tables.positions, races(tables.sessions))
        .selectExpr("*", "start_position - finish_position AS places_gained")
        .where("places_gained > 0")
        .join(seasons, "session_key")
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY year ORDER BY {order_by}) AS place"
        )
        .where(f"place <= {top:d}")
        .selectExpr(
            "year",
            "bigint(place) AS rank",
            "session_key",
            "driver_number",
            "start_position",
            "finish_position",
            "places_gained",
        )
    )


def grid_to_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of finishing positions for each starting position, across all races."""
    tables = Tables(spark, data_dir)
    total_count = "sum(results) OVER (PARTITION BY start_position)"
    cumulative_count = (
        "sum(results) OVER (PARTITION BY start_position ORDER BY finish_position)"
    )
    return (
        compute_session_results(tables.positions, races(tables.sessions))
        .groupBy("start_position", "finish_position")
        .agg(*alias_exprs(results="count(*)"))
        .select(
            "*",
            *alias_exprs(
                share=f"results / {total_count}",
                share_or_better=f"{cumulative_count} / {total_count}",
            ),
        )
    )


def qualifying_vs_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each driver's race start and finish to their qualifying result. A positive ``grid_drop`` is a penalty."""
    tables = Tables(spark, data_dir)
    sessions = filter_by_session_name(tables.sessions, RACE, QUALIFYING)
    results = checkpoint_reliably(
        compute_session_results(tables.positions, sessions).drop("changes")
    )
    qualifying_results = results.selectExpr(
        "session_key AS qualifying_key", "driver_number", "finish_position AS qualified"
    )
    return (
        results.join(find_preceding_qualifyings(results, sessions), "session_key")
        .join(qualifying_results, ["qualifying_key", "driver_number"], "left")
        .selectExpr(
            "session_key",
            "driver_number",
            "start_position",
            "finish_position",
            "qualifying_key",
            "qualified",
            "start_position - qualified AS grid_drop",
        )
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's results per season, ranked by wins and then podiums."""
    tables = Tables(spark, data_dir)
    standings = checkpoint_reliably(
        personal_finishes(
            compute_session_results(tables.positions, races(tables.sessions)),
            tables.drivers,
        )
        .join(_get_race_seasons(tables), "session_key")
        .groupBy("year", "driver_key")
        .agg(
            *alias_exprs(
                races="count(*)",
                wins="count_if(finish_position = 1)",
                podiums="count_if(finish_position BETWEEN 1 AND 3)",
                mean_finish="avg(finish_position)",
            )
        )
    )
    # Rank the few distinct (wins, podiums) pairs per season to avoid sorting all of its drivers.
    cumulative_count = (
        "sum(count) OVER (PARTITION BY year ORDER BY wins DESC, podiums DESC)"
    )
    rank_keys = ["year", "wins", "podiums"]
    ranks = (
        standings.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, *alias_exprs(rank=f"{cumulative_count} - count + 1"))
    )
    return standings.join(ranks, rank_keys).select(*standings.columns, "rank")


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver finished ahead of each teammate, separately for races and qualifying."""
    tables = Tables(spark, data_dir)
    sessions = filter_by_session_name(tables.sessions, RACE, QUALIFYING)
    return (
        build_teammate_duels(
            compute_session_results(tables.positions, sessions), tables.drivers
        )
        .join(sessions.select("session_key", "session_name").distinct(), "session_key")
        .groupBy("session_name", "driver_a", "driver_b")
        .agg(
            *alias_exprs(
                duels="count(*)",
                a_ahead="count_if(finish_a < finish_b)",
                b_ahead="count_if(finish_b < finish_a)",
            )
        )
    )


def _load_race_changes(spark: SparkSession, data_dir: str) -> OrderedGroups:
    tables = Tables(spark, data_dir)
    return load_position_changes(tables, races(tables.sessions))


def _get_race_seasons(tables: Tables) -> DataFrame:
    return (
        races(tables.sessions)
        .where("year IS NOT NULL")
        .select("session_key", "year")
        .distinct()
    )
