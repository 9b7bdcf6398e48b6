"""Readers for the stored timing tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from racetrace import schemas
from racetrace.session import configure
from racetrace.storage import folders
from racetrace.storage.catalog import Database
from racetrace.storage.formats import PARQUET
from racetrace.storage.versioned import (
    VersionedTable,
    resolve_layer_folders,
    merge_layers,
)

# Maps each of the four season tables to its group key. A refresh replaces all rows that share a key.
GROUP_KEYS = {
    "meetings": "meeting_key",
    "sessions": "meeting_key",
    "positions": "session_key",
    "weather": "meeting_key",
}
SEASON_TABLES = tuple(GROUP_KEYS)

# Subfolder where a season store logs its calls to live feeds.
CALL_LOG = "calls"

# The standard "Category20" color scheme, used when a folder has no palette table.
DEFAULT_COLORS = """
    #1f77b4 #aec7e8 #ff7f0e #ffbb78 #2ca02c #98df8a #d62728 #ff9896 #9467bd #c5b0d5
    #8c564b #c49c94 #e377c2 #f7b6d2 #7f7f7f #c7c7c7 #bcbd22 #dbdb8d #17becf #9edae5
""".split()


class Tables:
    """Reader for a folder that stores each table as ``<name>.parquet``, either a single file or a directory.

    Tables are loaded lazily with their declared schemas. They may contain duplicates, nulls and orphaned rows.
    A season store's refresh folder contains only the changes, and is merged with the earlier versions on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    @cached_property
    def meetings(self) -> DataFrame:
        """Race weekends. Rows with the same ``meeting_key`` are exact duplicates."""
        return self.read("meetings", schemas.MEETINGS)

    @cached_property
    def sessions(self) -> DataFrame:
        """Practice, qualifying and race sessions. Rows with the same ``session_key`` are exact duplicates."""
        return self.read("sessions", schemas.SESSIONS)

    @cached_property
    def positions(self) -> DataFrame:
        """The log of position changes. Rows with the same ``session_key`` and ``src_seq`` are exact duplicates."""
        return self.read("positions", schemas.POSITIONS)

    @cached_property
    def weather(self) -> DataFrame:
        """Weather readings. Rows with the same ``meeting_key`` and ``src_seq`` are exact duplicates."""
        return self.read("weather", schemas.WEATHER)

    @cached_property
    def drivers(self) -> DataFrame:
        """Entry lists. Rows with the same ``session_key`` and ``driver_number`` are exact duplicates."""
        return self.read("drivers", schemas.DRIVERS)

    @cached_property
    def responses(self) -> DataFrame:
        """The raw crawl log, one row per call. A season store and its versions fall back to the store's call log."""
        if not self.has("api_responses"):
            for store_folder in (
                self.folder,
                posixpath.dirname(self.folder.rstrip("/")),
            ):
                call_log = VersionedTable(
                    self.spark,
                    posixpath.join(store_folder, CALL_LOG),
                    schemas.RESPONSES,
                )
                if call_log.is_ready():
                    return call_log.read()
        return self.read("api_responses", schemas.RESPONSES)

    @cached_property
    def teams(self) -> DataFrame:
        """Each team's color."""
        return self.read("teams", schemas.TEAMS)

    @cached_property
    def palette(self) -> DataFrame:
        """The chart's line colors, in ``slot`` order. This table is optional."""
        if self.has("palette"):
            return self.read("palette", schemas.PALETTE)
        return self.spark.createDataFrame(
            list(enumerate(DEFAULT_COLORS)), schemas.PALETTE
        )

    def season(self) -> dict[str, DataFrame]:
        """Return the four tables populated by a season load, keyed by name."""
        return {name: getattr(self, name) for name in SEASON_TABLES}

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return folders.exists(self.spark, f"{self.folder}/{name}.parquet")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the named table with the given schema."""
        if name not in GROUP_KEYS:
            return PARQUET.read(self.spark, schema, f"{self.folder}/{name}.parquet")
        return read_layers(
            self.spark, resolve_layer_folders(self.spark, self.folder), name, schema
        )

    def refreshed_since(
        self, previous_folder: str | None, name: str
    ) -> DataFrame | None:
        """Return a season table's group keys that were refreshed since ``previous_folder`` of the same store.

        Returns None if any group may have changed: there is no previous folder, or the store has since been rewritten.
        """
        layers = resolve_layer_folders(self.spark, self.folder)
        previous_layers = (
            []
            if previous_folder is None
            else resolve_layer_folders(self.spark, previous_folder.rstrip("/"))
        )
        if (
            len(layers) == 1
            or previous_layers != layers[: max(len(previous_layers), 1)]
        ):
            return None
        new_paths = (
            f"{folder}/{name}.parquet" for folder in layers[len(previous_layers) :]
        )
        return PARQUET.read(
            self.spark,
            schemas.build_schema(**{GROUP_KEYS[name]: schemas.LONG}),
            *new_paths,
        ).distinct()

    def attach(self, database: Database) -> None:
        """Register the season tables in the catalog without copying data. After a refresh, they are views."""
        layers = resolve_layer_folders(self.spark, self.folder)
        for name, df in self.season().items():
            tables = (
                [name]
                if len(layers) == 1
                else [f"{name}_layer{index}" for index in range(len(layers))]
            )
            for table, folder in zip(tables, layers, strict=True):
                database.attach(table, df.schema, f"{folder}/{name}.parquet")
            if len(layers) > 1:
                layer_queries = [
                    f"SELECT *, {n} AS layer FROM {database.full_name(table)}"
                    for n, table in enumerate(tables)
                ]
                all_layers_sql = " UNION ALL ".join(layer_queries)
                delta_layers_sql = " UNION ALL ".join(layer_queries[1:])
                key = GROUP_KEYS[name]
                database.define(
                    name,
                    f"""SELECT * EXCEPT (layer) FROM ({all_layers_sql}) AS stored
                        ANTI JOIN (SELECT {key}, max(layer) AS layer FROM ({delta_layers_sql}) GROUP BY {key}) AS later
                        ON stored.{key} <=> later.{key} AND stored.layer < later.layer""",
                )


def read_layers(
    spark: SparkSession, layers: Sequence[str], name: str, schema: StructType
) -> DataFrame:
    """Read a season table from layer folders, oldest first. Each layer replaces whole groups from earlier layers."""
    layer_dfs = [
        PARQUET.read(spark, schema, f"{folder}/{name}.parquet") for folder in layers
    ]
    # A changed group is never empty, so a layer's own keys identify the groups it replaces.
    return merge_layers(
        [
            (layer_df, layer_df.select(GROUP_KEYS[name]).distinct())
            for layer_df in layer_dfs
        ],
        [GROUP_KEYS[name]],
    )
