"""Elo ratings from race results. State is kept in DataFrames, so it scales to any number of drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.operators.iteration import truncate_lineage, open_in_iteration_session
from racetrace.schemas import DOUBLE, LONG, build_schema
from racetrace.storage.formats import create_empty_df
from racetrace.storage.workspace import materialize

INITIAL_RATING = 1500
K_FACTOR = 32
# A rating difference of this many points corresponds to 10:1 odds.
RATING_SCALE = 400


def compute_elo_ratings(finishes: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute the number of ``races`` and the final ``rating`` for each ``driver_key``.

    ``finishes`` has a ``finish_position`` per ``session_key`` and ``driver_key``, and the race's integer
    ``period``, such as its month. Periods are processed in order, and all races in a period use the ratings
    from the start of that period. A race counts as one game against each opponent, with ``K_FACTOR`` split
    evenly across those games. Races without opponents are excluded.

    Args:
        block_size: races with more drivers than this are split into blocks, compared pairwise in separate tasks.
    """
    entries = open_in_iteration_session(
        _entries(finishes, block_size).sortWithinPartitions("period"), "elo-entries"
    )
    # Safe to collect: the number of periods is bounded by the calendar, not by the number of races.
    periods = sorted(
        row.period for row in entries.select("period").distinct().collect()
    )
    totals = create_empty_df(
        entries.sparkSession, build_schema(driver_key=LONG, races=LONG, gain=DOUBLE)
    )
    for iteration, period in enumerate(periods, start=1):
        totals = truncate_lineage(
            _update_rating_totals(totals, entries.where(f"period = {period}")),
            iteration,
            "elo",
        )
    ratings = totals.selectExpr(
        "driver_key", "races", f"{INITIAL_RATING} + gain AS rating"
    )
    return materialize(ratings, "elo", finishes.sparkSession)


def _entries(finishes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each finisher once per block in their race. Most races fit in a single block.

    ``score`` is the number of opponents beaten, with ties counting as half. It is set only on the row that
    pairs the finisher's block with itself, and is 0 on the others.
    """
    race_partition = "PARTITION BY session_key"
    return (
        finishes.select(
            "*",
            *alias_exprs(
                opponents=f"count(*) OVER ({race_partition}) - 1",
                behind=f"rank() OVER ({race_partition} ORDER BY finish_position DESC) - 1",
                ahead=f"rank() OVER ({race_partition} ORDER BY finish_position) - 1",
                block=f"(row_number() OVER ({race_partition} ORDER BY finish_position, driver_key) - 1) DIV {block_size}",
            ),
        )
        .where("opponents > 0")
        .selectExpr("*", f"explode(sequence(0L, opponents DIV {block_size})) AS meets")
        .selectExpr(
            "period",
            "session_key",
            "least(block, meets) AS first_block",
            "greatest(block, meets) AS second_block",
            "driver_key",
            "block",
            "meets",
            "opponents",
            "IF(block = meets, (opponents + behind - ahead) / 2, 0) AS score",
        )
    )


def _update_rating_totals(totals: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the races in ``entries`` to each driver's cumulative ``races`` and ``gain``."""
    entrant_struct = (
        "struct(driver_key, block, meets, opponents, score, coalesce(gain, 0) AS gain)"
    )
    expected_score = f"""
        aggregate(
            filter(field, other -> other.block = me.meets AND other.driver_key != me.driver_key),
            0D,
            (total, other) -> total + 1 / (1 + pow(10, (other.gain - me.gain) / {RATING_SCALE}))
        )"""
    gain_expr = f"{K_FACTOR} * (me.score - {expected_score}) / me.opponents"
    rating_deltas = (
        entries.join(totals, "driver_key", "left")
        .groupBy("session_key", "first_block", "second_block")
        .agg(*alias_exprs(field=f"collect_list({entrant_struct})"))
        .selectExpr(
            f"inline(transform(field, me -> struct(me.driver_key, bigint(me.block = me.meets), {gain_expr})))"
        )
    )
    return (
        totals.union(rating_deltas)
        .groupBy("driver_key")
        .agg(*alias_exprs(races="sum(races)", gain="sum(gain)"))
    )
