"""Data skew handling: detect hot groups that are too large for a single task.

This module only affects the physical plan, never the results.
"""

from __future__ import annotations

import logging
import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr, lit

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.operators.slices import RangeSlices
from racetrace.session import (
    in_bounded_tasks,
    get_shuffle_partitions,
    compute_num_tasks,
)

log = logging.getLogger(__name__)

HOT_GROUP_ROWS_SETTING = "spark.racetrace.hotGroupRows"
SMALL_INPUT_BYTES_SETTING = "spark.racetrace.smallInputBytes"

DEFAULT_HOT_GROUP_ROWS = 500_000
DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024

_SAMPLES_PER_HOT_GROUP = 100
_MAX_HOT_GROUPS = 10_000
_MAX_SPREAD_TASKS = 32
_MAX_HASH_JOIN_BYTES_PER_TASK = 8 * 1024 * 1024

# Used to parse Spark's size estimate for each leaf node (file, table, cache or range) in ``EXPLAIN COST`` output.
_BYTE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")
_SOURCE_SIZE_PATTERN = re.compile(
    r"(?m)^[ :+-]*(?:\w*Relation\w*|\w*RDD|Range)\b.*Statistics\(sizeInBytes=(\S+) (\w+)"
)

_source_bytes_cache: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


@dataclass(frozen=True)
class SizeHint:
    """A proxy dataset for estimating group sizes.

    Attributes:
        rows: a DataFrame that is cheap to sample and has at least as many rows per group as the actual data.
        lookup: provides group columns missing from ``rows``. Only the sample is joined, on all common columns.
        others: additional rows for the same groups, from another table.
        stands_for: if ``rows`` holds summary points, the number of actual rows each one represents. Sampling is then
            skipped, and if the points include the order columns, they also determine the slice boundaries.
    """

    rows: DataFrame
    lookup: DataFrame | None = None
    others: DataFrame | None = None
    stands_for: float | None = None

    def is_small(self) -> bool:
        """Return whether the input is small enough to skip skew detection."""
        return (
            self.stands_for is None
            and is_small(self.rows)
            and (self.others is None or is_small(self.others))
        )

    def sample(self, group: Sequence[str], fraction: float) -> DataFrame:
        """Return the group columns of a random sample of the rows."""
        keys = (
            group
            if self.lookup is None
            else [key for key in self.rows.columns if key in self.lookup.columns]
        )
        sample_df = self.rows.select(*keys).sample(fraction=fraction, seed=0)
        if self.lookup is not None:
            sample_df = sample_df.join(self.lookup, keys).select(*group)
        return (
            sample_df
            if self.others is None
            else sample_df.union(SizeHint(self.others).sample(group, fraction))
        )


@dataclass(frozen=True)
class SkewSplit:
    """Rows split into ordinary and hot groups. ``hot`` holds a bounded number of groups, or is None.

    ``hot_points`` holds the hot groups' summary points, if available, and ``stands_for`` is the row count per point.
    ``estimated_rows`` covers both ordinary and hot groups, and is 0 if the input is too small to be sampled.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    estimated_hot_rows: int = 0
    hot_points: DataFrame | None = None
    stands_for: float = 1
    estimated_rows: int = 0

    def slices(self, order_by: Sequence[str]) -> RangeSlices:
        """Compute the slice boundaries for the hot groups."""
        if self.hot_points is None or not set(order_by) <= set(self.hot_points.columns):
            return RangeSlices.fit(self.hot, order_by, self.estimated_hot_rows)
        return RangeSlices.fit(
            self.hot_points, order_by, self.estimated_hot_rows, self.stands_for
        )


def is_small(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's sources is below ``spark.racetrace.smallInputBytes``."""
    threshold_bytes = int(
        df.sparkSession.conf.get(
            SMALL_INPUT_BYTES_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
        )
    )
    return threshold_bytes > 0 and _estimate_source_bytes(df) < threshold_bytes


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group becomes too large for a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work; large inputs already have enough splits."""
    return _repartition_capped(df, keys) if not df.isStreaming and is_small(df) else df


def repartition_by_keys(
    df: DataFrame, *keys: str, expanding: bool = False, estimated_rows: int = 0
) -> DataFrame:
    """Hash-partition by ``keys``. After :func:`spread` on the same keys, Spark needs no second shuffle.

    Args:
        expanding: whether the rows are about to be exploded, so partitions must not be coalesced by byte size.
        estimated_rows: the approximate row count, if known. The number of tasks scales with it.
    """
    num_tasks = compute_num_tasks(df.sparkSession, estimated_rows)
    if num_tasks <= 1 and is_small(df):
        return _repartition_capped(df, keys)
    if expanding:
        return df.repartition(
            max(num_tasks, get_shuffle_partitions(df.sparkSession)), *keys
        )
    return in_bounded_tasks(df, keys, estimated_rows)


def hash_join(
    df: DataFrame, lookup: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join a large table to a much smaller lookup table without sorting the large side.

    When the lookup is too large to broadcast, Spark uses a sort-merge join, which sorts a fixed fraction of the large
    table in every task. This hints a shuffled hash join instead, which hashes the lookup and streams the large side.
    The sort-merge join is kept only if the lookup is also too large to hash.
    """
    joined = df.join(lookup, on, how)
    spark = df.sparkSession
    if joined.isStreaming or is_small(df):
        return joined
    ((plan,),) = spark.sql("EXPLAIN SELECT * FROM {joined}", joined=joined).collect()
    if "SortMergeJoin" not in plan or _estimate_source_bytes(
        lookup
    ) > _MAX_HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(spark):
        return joined
    return df.join(lookup.hint("shuffle_hash"), on, how)


def split_hot_groups(
    df: DataFrame, group: Sequence[str], sized_by: SizeHint | None = None
) -> SkewSplit:
    """Separate groups with more rows than ``spark.racetrace.hotGroupRows`` from the rest.

    Sizes are estimated from a sample or a summary. The threshold is absolute rather than a fraction of the data,
    because a single task would have to hold the whole group. Only the keys of up to 10,000 groups are collected.
    """
    size_hint = sized_by or SizeHint(df)
    if size_hint.is_small():
        return SkewSplit(df)

    threshold = get_hot_group_threshold(df.sparkSession)
    is_summary = size_hint.stands_for is not None
    fraction = (
        1 / size_hint.stands_for
        if is_summary
        else min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
    )
    # Per-column IN lists are pushed down to the file scan; the hash excludes other combinations of their values.
    key_exprs = [*map(quoted, group), f"xxhash64({join_column_names(group)})"]
    group_counts = (
        (size_hint.rows if is_summary else size_hint.sample(group, fraction))
        .groupingSets([list(group), []], *group)
        .agg(*alias_exprs(_sampled="count(*)", _is_total="grouping_id() > 0"))
        .where(f"_is_total OR _sampled > {max(threshold * fraction, 1)}")
        .orderBy(desc("_is_total"), desc("_sampled"))
        .selectExpr(*key_exprs, "_sampled")
        .take(_MAX_HOT_GROUPS + 1)
    )
    estimated_rows = int(group_counts[0]["_sampled"] / fraction) if group_counts else 0
    hot_groups = group_counts[1:]
    if not hot_groups:
        return SkewSplit(df, estimated_rows=estimated_rows)
    if len(hot_groups) == _MAX_HOT_GROUPS:
        log.warning(
            "only the %d largest groups are sliced; others of up to %d rows are sorted in one task each",
            _MAX_HOT_GROUPS,
            hot_groups[-1]["_sampled"] / fraction,
        )

    *key_values, sample_counts = zip(*hot_groups, strict=True)
    is_hot = reduce(operator.and_, map(_null_safe_isin, key_exprs, key_values))
    ordinary_df = df.where(~coalesce(is_hot, lit(False)))
    hot_points = size_hint.rows.where(is_hot) if is_summary else None
    return SkewSplit(
        ordinary_df,
        df.where(is_hot),
        int(sum(sample_counts) / fraction),
        hot_points,
        1 / fraction,
        estimated_rows,
    )


def _estimate_source_bytes(df: DataFrame) -> float:
    if df not in _source_bytes_cache:
        # Select no columns to keep query planning cheap.
        ((plan,),) = df.sparkSession.sql(
            "EXPLAIN COST SELECT 1 FROM {rows}", rows=df.select()
        ).collect()
        sizes = [
            float(number) * 1024 ** _BYTE_UNITS.index(unit)
            for number, unit in _SOURCE_SIZE_PATTERN.findall(plan)
        ]
        _source_bytes_cache[df] = sum(sizes) if sizes else math.inf
    return _source_bytes_cache[df]


def _repartition_capped(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Without an explicit partition count, adaptive query execution would coalesce these small partitions into one.
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SPREAD_TASKS), *keys
    )


def _null_safe_isin(key: str, values: Sequence[object]) -> Column:
    matches = expr(key).isin(sorted(set(values) - {None}))
    return matches | expr(key).isNull() if None in values else matches
