"""Base class and helpers for streaming jobs: checkpointing, triggers and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from racetrace.session import configure, temporary_settings
from racetrace.storage import folders
from racetrace.storage.formats import PARQUET, create_empty_df

# Applied only where the session has no value of its own. Spark's default state store keeps all state on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def parse_batch_number(tag: str) -> int:
    """Extract the batch number from a batch tag."""
    return int(tag.removeprefix("batch"))


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and tables in ``folder`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "10 seconds"), or with ``availableNow`` by default."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        default_conf = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        with temporary_settings(self.spark, default_conf):
            return (
                self._writer(*streams)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams).awaitTermination()

    def _appending(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, which appends each row exactly once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/rows")

    def _appended(self, schema: StructType) -> DataFrame:
        if not folders.exists(self.spark, f"{self.folder}/rows"):
            return create_empty_df(self.spark, schema)
        return PARQUET.read(self.spark, schema, f"{self.folder}/rows")

    @staticmethod
    def _per_batch(
        df: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch's new or updated rows to ``write_batch``, with a tag that is stable across replays."""
        return df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
        )
