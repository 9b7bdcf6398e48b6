"""Exactly-once transfer of upstream files after they are fully written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from racetrace.schemas import LONG, build_schema
from racetrace.sources.ready_loads import ready_loads
from racetrace.storage.folders import is_ready
from racetrace.storage.formats import PARQUET, FileFormat
from racetrace.storage.versioned import VersionedTable
from racetrace.streaming.job import StreamJob, read_file_stream


class FolderTransfer(StreamJob):
    """Transfers a write-once folder. Safe to schedule at any time: early and repeated runs are no-ops."""

    def __init__(
        self, spark: SparkSession, folder: str, upstream: str, schema: StructType
    ) -> None:
        super().__init__(spark, folder)
        self._upstream = upstream
        self._schema = schema

    def run(self, run_number: int) -> bool:
        """Transfer all new files, adding ``moved_in_run`` to their rows, then stop. Return whether upstream was ready."""
        if not is_ready(self.spark, self._upstream):
            return False
        source_df = read_file_stream(self.spark, self._upstream, self._schema)
        self.catch_up(source_df.selectExpr("*", f"{run_number:d}L AS moved_in_run"))
        return True

    def read(self) -> DataFrame:
        """Return the rows transferred so far."""
        return self._appended(build_schema(*self._schema, moved_in_run=LONG))

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return self._appending(df)


class ReloadTransfer(StreamJob):
    """For an upstream table that is replaced again and again: each finished load replaces the target once.

    While a load is being written the target keeps the one before. Abandoned and empty loads never reach it, and of
    several that finish between two runs only the newest is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upstream: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ) -> None:
        super().__init__(spark, folder)
        self._upstream = upstream
        self._schema = schema
        self._format = file_format
        self.table = VersionedTable(
            spark,
            f"{folder}/target",
            build_schema(*schema, load_no=LONG, moved_in_run=LONG),
        )

    def run(self, run_number: int, every: str | None = None) -> None:
        """Resume from the checkpoint and stop when caught up, or keep polling for loads at interval ``every`` if set."""
        loads = ready_loads(self.spark, self._upstream).selectExpr(
            "*", f"{run_number:d}L AS run_no"
        )
        self.start(loads, every=every).awaitTermination()

    def read(self) -> DataFrame:
        """Return the rows of the latest transferred load, with ``load_no`` and ``moved_in_run``."""
        return self.table.read()

    def _writer(self, loads: DataFrame) -> DataStreamWriter:
        return self._per_batch(loads, self._store)

    def _store(self, loads: DataFrame, tag: str) -> None:
        # This collects only one row per load completed since the last batch.
        for load in sorted(loads.collect(), reverse=True):
            source_df = self._format.read(
                self.spark, self._schema, f"{self._upstream}/{load.name}/rows"
            )
            if not source_df.isEmpty():
                lineage_exprs = (
                    f"{load.load_no}L AS load_no",
                    f"{load.run_no}L AS moved_in_run",
                )
                self.table.replace(
                    source_df.selectExpr("*", *lineage_exprs), f"load{load.load_no}"
                )
                return
