"""Session tuning and checkpointing for algorithms that run many short iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.operators.skew import is_small
from racetrace.storage.workspace import (
    checkpoint_reliably,
    materialize,
    new_work_folder,
)

CHECKPOINT_INTERVAL = 8

# On small inputs, query planning, code generation and task startup dominate the runtime of each iteration.
_LOW_OVERHEAD_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
}


def open_in_iteration_session(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back in an isolated session tuned for iterating over data of its size.

    The caller's session is never modified. Use ``materialize`` to bring the result back into it.
    """
    spark = df.sparkSession
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    new_session = spark.newSession()
    parent_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if new_session.conf.get(key, None) != value
    }
    is_small_input = is_small(spark.read.schema(df.schema).parquet(folder))
    for key, value in (
        parent_conf | (_LOW_OVERHEAD_SETTINGS if is_small_input else {})
    ).items():
        new_session.conf.set(key, value)
    return new_session.read.schema(df.schema).parquet(folder)


def truncate_lineage(df: DataFrame, iteration: int, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` after the given 1-based iteration to keep the query plan from growing.

    Every ``CHECKPOINT_INTERVAL`` iterations it is written to shared storage, bounding the cost of losing an executor.
    """
    return (
        materialize(df, label)
        if iteration % CHECKPOINT_INTERVAL == 0
        else checkpoint_reliably(df, eager=False)
    )
