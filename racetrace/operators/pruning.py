"""Key-based pushdown filters that let a scan skip files with no matching keys."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from racetrace.functions.expressions import alias_exprs

MAX_IN_LIST_VALUES = 200
MAX_RANGES = 64

# Key values are aggregated into this many buckets before the ranges are chosen.
_RANGE_BUCKETS = 4096


def prune_by_keys(df: DataFrame, keys_df: DataFrame, *key_columns: str) -> DataFrame:
    """Filter ``df`` to a superset of the rows matching ``keys_df`` on all key columns; the caller must still join.

    Each integer or string key column becomes a predicate that is pushed down to the scan: an IN list if there are few
    distinct values, otherwise ranges that exclude the widest gaps between values. Nulls never match.
    """
    for column in key_columns:
        values_df = keys_df.select(col(column).alias("value")).dropna()
        distinct_rows = values_df.distinct().take(MAX_IN_LIST_VALUES + 1)
        if len(distinct_rows) <= MAX_IN_LIST_VALUES:
            df = df.where(col(column).isin(sorted(row.value for row in distinct_rows)))
        else:
            df = df.where(_in_any_range(col(column), _ranges(values_df)))
    return df


def _ranges(values_df: DataFrame) -> list[tuple]:
    """Return at most ``MAX_RANGES`` ranges covering all values. Requires at least two distinct values."""
    min_max_exprs = alias_exprs(low="min(value)", high="max(value)")
    low, high = values_df.agg(*min_max_exprs).first()
    if isinstance(low, str):
        bucket_expr = f"least(ascii(substr(value, {len(commonprefix([low, high])) + 1})), {_RANGE_BUCKETS})"
    else:
        bucket_expr = f"(CAST(value AS DECIMAL(20)) - ({low})) DIV {(high - low) // _RANGE_BUCKETS + 1}"
    buckets = sorted(
        values_df.groupBy(*alias_exprs(cell=bucket_expr)).agg(*min_max_exprs).collect()
    )
    widest_gaps = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].cell - buckets[i].cell
    )
    starts = [0, *sorted(widest_gaps[: MAX_RANGES - 1])]
    return [
        (buckets[start].low, buckets[end - 1].high)
        for start, end in zip(starts, [*starts[1:], 0], strict=True)
    ]


def _in_any_range(column: Column, ranges: Sequence[tuple]) -> Column:
    """Build a predicate that binary-searches the ranges, so each row needs only a few comparisons."""
    if len(ranges) == 1:
        return column.between(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (column < upper[0][0]) & _in_any_range(column, lower) | (
        column >= upper[0][0]
    ) & _in_any_range(column, upper)
