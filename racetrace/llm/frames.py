"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit
from pyspark.sql.types import StructType

from racetrace.session import get_shuffle_partitions, temporary_settings
from racetrace.storage.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Buckets are hash-partitioned across tasks, so using several per task reduces skew.
_BUCKETS_PER_TASK = 8


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a compressed table in the shared workspace and clean up its upstream shuffle files.

    AQE splits skewed join keys only if both sides come directly from a shuffle, so materialize an
    aggregate before joining it back to its input.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose, compression="zstd")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small lookup table that is embedded in the query plan as a literal."""
    parsed_rows = from_json(
        lit(json.dumps(list(rows), separators=(",", ":"))), "array<array<string>>"
    )
    df = spark.range(1, numPartitions=1).select(explode(parsed_rows).alias("cells"))
    fields = enumerate(StructType.fromDDL(schema))
    return df.select(
        *(
            df.cells[index].cast(field.dataType).alias(field.name)
            for index, field in fields
        )
    )


def pack_passthrough_columns(
    df: DataFrame, drop_cols: Sequence[str], *exprs: str
) -> DataFrame:
    """Pack all columns except ``drop_cols`` into a ``row`` struct to avoid name clashes, and select ``exprs`` too."""
    return df.drop(*drop_cols).selectExpr("struct(*) AS row", *exprs)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets needed to spread ordered data evenly across the shuffle partitions."""
    return _BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def hash_bucket(spark: SparkSession, hash_expr: str) -> str:
    """Return SQL for the ``bucket`` of a 64-bit hash. Buckets preserve hash order, so their count never affects results."""
    return f"shiftright({hash_expr}, {64 - (get_bucket_count(spark) - 1).bit_length()}) AS bucket"


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, ordered by ``bucket`` and then ``order_cols``.

    Rows are sorted only within their bucket; just one total per bucket is shuffled to the group's task. The group
    columns and ``bucket`` must not be null.
    """
    keys = [*group_cols, "bucket"]
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    bucket_offset = (
        F.sum("total").over(running_window.partitionBy(*group_cols).orderBy("bucket"))
        - totals.total
    )
    offset_in_bucket = (
        F.sum(value).over(running_window.partitionBy(*keys).orderBy(*order_cols))
        - value
    )
    offsets = totals.select(*keys, bucket_offset.alias(output_col))
    return df.join(offsets, keys).withColumn(
        output_col, col(output_col) + offset_in_bucket
    )
