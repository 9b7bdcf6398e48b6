"""SparkSession helpers and the configuration that the jobs require."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.racetrace.taskRows"
DEFAULT_TASK_ROWS = 400_000

REQUIRED_SETTINGS = {
    # Duplicate keys in a JSON object are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let joins reuse the sort order of buckets that consist of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Keep the Arrow batches sent to Python workers small, even when rows contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Unlike legacy INT96, this type has column statistics that support predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These settings can only be applied at session startup.
STARTUP_SETTINGS = {
    # A job's stages exceed the default codegen cache of 100 classes, and streams rerun them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to a session, and a per-session class loader makes codegen look up each class remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("racetrace").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for ``rows`` rows, at up to about ``spark.racetrace.taskRows`` per task."""
    return math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count to bound per-task memory.

    AQE cannot do this. It never exceeds the session's shuffle partition count, and it coalesces partitions by
    compressed size, which for a log of small numbers leaves each task with millions of rows to sort and aggregate.
    """
    num_tasks = compute_num_tasks(rows.sparkSession, estimated_rows)
    if num_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, raising the first failure after all have finished."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
