"""Approximate distinct-driver counts from incrementally updated HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from racetrace.functions.expressions import alias_exprs
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.storage.versioned import VersionedTable

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


class DistinctDriverSketches:
    """HyperLogLog sketches of the drivers seen per year and location. Adding a driver is idempotent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, folder, build_schema(year=LONG, location=TEXT, sketch=BinaryType())
        )

    def add(self, meetings: DataFrame, sessions: DataFrame, drivers: DataFrame) -> None:
        """Append the sketches for one load."""
        meeting_locations = (
            meetings.select("meeting_key", "year", "location").dropna().distinct()
        )
        # Force sort-merge joins: all three tables grow, and their keys compress so well that Spark would
        # broadcast millions of rows.
        session_locations = (
            sessions.select("session_key", "meeting_key")
            .distinct()
            .join(meeting_locations.hint("merge"), "meeting_key")
        )
        self.table.append(
            drivers.where("driver_key IS NOT NULL")
            .join(session_locations.hint("merge"), "session_key")
            .groupBy("year", "location")
            .agg(*alias_exprs(sketch=f"hll_sketch_agg(driver_key, {_HLL_LG_CONFIG_K})"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct ``drivers`` at the ``location``, ``year`` and ``all`` levels, using only the sketches."""
        level_expr = "CASE WHEN year IS NULL THEN 'all' WHEN location IS NULL THEN 'year' ELSE 'location' END"
        return (
            self.table.read()
            .rollup("year", "location")
            .agg(*alias_exprs(drivers="hll_sketch_estimate(hll_union_agg(sketch))"))
            .select(*alias_exprs(level=level_expr), "year", "location", "drivers")
        )
