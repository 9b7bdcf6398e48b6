"""A compact, mergeable sketch of a log that estimates its frequent keys and their time quantiles.

Rows are sorted by key and time, and evenly spaced ones are kept as *points*, each with a ``weight`` equal to the number
of rows it represents. A key's weights sum to approximately its row count, and its points lie at its quantiles. Points
can be compressed in the same way, so each task summarises its partition in one pass and any sketches can be merged
(Manku, Rajagopalan and Lindsay, 1998).

The error bound is deterministic: for any key and time range, each level of compression adds an error of at most
``1 / resolution`` of the total row count. A trillion rows need five levels.

This module is pickled by value for the workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs, quoted
from racetrace.storage.workspace import materialize
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RESOLUTION = 8192
# A task sorts _FAN_IN * resolution points at a time, so each level reduces the point count by this factor.
_FAN_IN = 128


def summarise(
    log: DataFrame, key_col: str, time_col: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Build a sketch of at most ``resolution`` (key, time, ``weight``) points. Weights sum to the exact row count."""
    return merged(
        log.selectExpr(quoted(key_col), quoted(time_col), "1L AS weight"), resolution
    )


def merged(points: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Compress the points of one or more sketches to at most ``resolution`` points of nearly equal weight."""
    if resolution < 1:
        raise ValueError("a summary has at least one point")
    while True:
        points = materialize(
            points.mapInArrow(partial(_compress_batches, resolution), points.schema),
            "points",
        )
        if (num_points := points.count()) <= resolution:
            return points
        points = points.repartition(math.ceil(num_points / (_FAN_IN * resolution)))


def find_frequent_keys(
    points: DataFrame, key_col: str, time_col: str, min_share: float, num_parts: int
) -> DataFrame:
    """Return the estimated ``rows`` and time quantiles of each key with at least ``min_share`` of the total weight.

    The quantiles split a key's rows with non-null times into ``num_parts`` equal parts. ``cut_at`` is the upper
    boundary of each ``part`` except the last, and is null if all of the key's points have a null time.
    """
    key_col = quoted(key_col)
    time_col = quoted(time_col)
    non_null_weight = f"IF({time_col} IS NULL, 0, weight)"
    window_sums = alias_exprs(
        rows=f"sum(weight) OVER (PARTITION BY {key_col})",
        _dated=f"sum({non_null_weight}) OVER (PARTITION BY {key_col})",
        _reached=f"sum({non_null_weight}) OVER (PARTITION BY {key_col} ORDER BY {time_col})",
    )
    return (
        points.select("*", *window_sums)
        .withColumn("_total", points.agg(*alias_exprs(total="sum(weight)")).scalar())
        .where(f"rows >= {min_share}D * _total")
        .selectExpr("*", f"explode(sequence(1L, {num_parts - 1:d})) AS part")
        .groupBy(key_col, "rows", "part")
        .agg(
            *alias_exprs(
                cut_at=f"min({time_col}) FILTER (WHERE _reached * {num_parts:d} >= _dated * part)"
            )
        )
    )


def _compress_batches(
    resolution: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= _FAN_IN * resolution:
            yield compress_points(pa.concat_batches(buffer), resolution)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield compress_points(pa.concat_batches(buffer), resolution)


def compress_points(points: pa.RecordBatch, resolution: int) -> pa.RecordBatch:
    """Sort the points, split them into equal-weight buckets and represent each bucket by its median point."""
    order = pc.sort_indices(
        points, [(name, "ascending") for name in points.column_names[:2]]
    ).to_numpy()
    cumulative_weights = np.cumsum(points["weight"].to_numpy()[order])
    num_buckets = min(resolution, cumulative_weights[-1])
    bucket_weight, remainder = divmod(cumulative_weights[-1], num_buckets)
    edges = (
        np.arange(num_buckets + 1) * bucket_weight
        + np.arange(num_buckets + 1) * remainder // num_buckets
    )
    median_idx = order[
        np.searchsorted(cumulative_weights, (edges[:-1] + edges[1:]) // 2, "right")
    ]
    return points.take(median_idx).set_column(
        2, points.field("weight"), pa.array(np.diff(edges))
    )
