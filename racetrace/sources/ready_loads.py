"""A streaming source that uses completed upstream loads as its offsets.

Upstream writes each load to a new numbered folder and adds a ready marker on completion, as
:class:`racetrace.storage.versioned.VersionedTable` does on ``replace``. The stream emits one row per load with a
marker, so partial or abandoned loads never appear, and each marker applies only to its own folder. The rows only
identify the loads; the data files are read with Spark's built-in readers.

This module is pickled by value for the workers.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from racetrace.storage.folders import READY_MARKER, to_arrow_uri
from racetrace.storage.versioned import VERSION_FOLDER_PATTERN, FULL
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Load = tuple[int, str]


def ready_loads(spark: SparkSession, upstream: str) -> DataFrame:
    """Return a stream with the ``load_no`` and folder ``name`` of each completed load in ``upstream``."""
    spark.dataSource.register(ReadyLoads)
    return (
        spark.readStream.format(ReadyLoads.name())
        .option("upstream", to_arrow_uri(spark, upstream))
        .load()
    )


class ReadyLoads(DataSource):
    """Data source for completed loads under the URI in the ``upstream`` option, on any Arrow-supported file system."""

    @classmethod
    def name(cls) -> str:
        return "ready_loads"

    def schema(self) -> str:
        return "load_no bigint, name string"

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        return _LoadReader(self.options["upstream"])


class _LoadReader(SimpleDataSourceStreamReader):
    def __init__(self, upstream: str) -> None:
        self._upstream = upstream

    def initialOffset(self) -> dict:
        return {"load_no": 0}

    def read(self, start: dict) -> tuple[Iterator[Load], dict]:
        loads = self._ready_after(start["load_no"])
        return iter(loads), {"load_no": loads[-1][0]} if loads else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[Load]:
        return iter(
            [
                load
                for load in self._ready_after(start["load_no"])
                if load[0] <= end["load_no"]
            ]
        )

    def _ready_after(self, load_no: int) -> list[Load]:
        file_system, root = FileSystem.from_uri(self._upstream)
        names = (
            entry.base_name
            for entry in file_system.get_file_info(
                FileSelector(root, allow_not_found=True)
            )
        )
        matches = filter(None, map(VERSION_FOLDER_PATTERN.fullmatch, names))
        new_loads = sorted(
            (int(match[1]), match[0])
            for match in matches
            if match[2] == FULL and int(match[1]) > load_no
        )
        markers = file_system.get_file_info(
            [f"{root}/{name}/{READY_MARKER}" for _, name in new_loads]
        )
        return [
            load
            for load, marker in zip(new_loads, markers, strict=True)
            if marker.type == FileType.File
        ]
