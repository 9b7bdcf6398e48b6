"""Versioned archive of race records, partitioned by season.

Each write creates a new version containing the partitions it overwrites. Reads use each season's latest partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from racetrace.racing.flat import flatten_once
from racetrace.racing.log import races
from racetrace.schemas import INSTANT, LONG, TEXT, build_schema
from racetrace.sources.tables import Tables
from racetrace.storage import folders
from racetrace.storage.formats import PARQUET, create_empty_df
from racetrace.storage.versioned import FULL, REPLACE_KEYS, VersionStore

ARCHIVE_SCHEMA = build_schema(
    session_key=LONG,
    src_seq=LONG,
    year=LONG,
    location=TEXT,
    meeting_key=LONG,
    driver_number=LONG,
    position=LONG,
    datetime=INSTANT,
)


def archive_races(
    tables: Tables, target: str, years: Sequence[int] | None = None
) -> None:
    """Archive the deduplicated race records of the given seasons, or of all seasons by default.

    The given seasons are overwritten in one atomic commit, even if they have no records. Other seasons are untouched.
    """
    year_filter = (
        col("year").isNotNull() if years is None else col("year").isin(list(years))
    )
    records = flatten_once(
        tables.meetings.where(year_filter), races(tables.sessions), tables.positions
    )
    with VersionStore(tables.spark, target).writing(
        FULL if years is None else REPLACE_KEYS
    ) as version_dir:
        records.select(*ARCHIVE_SCHEMA.names).distinct().write.parquet(
            version_dir, partitionBy="year"
        )
        for year in years or ():
            # Writing the ready marker ensures that an empty season also gets a partition directory.
            folders.mark_ready(tables.spark, f"{version_dir}/year={year:d}")


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Read the archived records. Filtering on ``year`` prunes the other seasons' partitions."""
    latest_partitions = {
        int(name.removeprefix("year=")): f"{version.folder}/{name}"
        for version in VersionStore(spark, target).current()
        for name in folders.list_children(spark, version.folder)
        if name.startswith("year=")
    }
    season_dfs = (
        PARQUET.read(spark, ARCHIVE_SCHEMA, path).withColumn(
            "year", lit(year).cast(LONG)
        )
        for year, path in latest_partitions.items()
    )
    return reduce(DataFrame.union, season_dfs, create_empty_df(spark, ARCHIVE_SCHEMA))
