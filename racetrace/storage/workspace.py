"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="racetrace-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new folder under the shared folder."""
    return f"{get_shared_folder(spark)}/racetrace/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to compute them once and get size statistics and column pruning.

    ``options`` are passed to the Parquet writer. The result is read with ``reader``, or by default the input's session.
    """
    folder = new_work_folder(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(folder)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def checkpoint_reliably(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint in the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
