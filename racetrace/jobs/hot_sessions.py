"""Find the position log's hot sessions and their time quantiles from an incrementally updated summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import instant
from racetrace.operators.key_summary import (
    RESOLUTION,
    find_frequent_keys,
    merged,
    summarise,
)
from racetrace.operators.skew import SizeHint
from racetrace.schemas import INSTANT, LONG, build_schema
from racetrace.session import configure
from racetrace.sources.tables import Tables
from racetrace.storage.versioned import VersionedTable

# Subfolder of a table folder that holds its optional log summary.
SUMMARY_FOLDER = "log_summary"

_POINTS_SCHEMA = build_schema(session_key=LONG, instant=INSTANT, weight=LONG)


class LogSummary:
    """Summary with at most ``resolution`` points per load, whatever its size. A session may span multiple loads."""

    def __init__(
        self, spark: SparkSession, folder: str, resolution: int = RESOLUTION
    ) -> None:
        self.table = VersionedTable(configure(spark), folder, _POINTS_SCHEMA)
        self._resolution = resolution

    def add(self, positions: DataFrame, load_id: str | None = None) -> None:
        """Summarise one load in a single pass, without reading earlier loads. Idempotent if ``load_id`` is given."""
        if load_id is None or not self.table.versions.has(load_id):
            records = positions.select(
                "session_key", *alias_exprs(instant=instant("date"))
            )
            self.table.append(
                summarise(records, "session_key", "instant", self._resolution), load_id
            )

    def hot_sessions(self, min_share: float, parts: int) -> DataFrame:
        """Return the sessions with at least ``min_share`` of all records.

        The result has each session's ``rows`` count, and the ``cut_at`` split point after each equal-sized ``part``.
        """
        if parts < 2:
            raise ValueError("a session is cut into at least two parts")
        return find_frequent_keys(
            self.table.read(), "session_key", "instant", min_share, parts
        )

    def sizing(self) -> SizeHint:
        """Return a hint for ``sized_by``, so operators find hot sessions and split points without sampling the log."""
        points = self.table.read()
        if len(self.table.versions.current()) > 1 or points.count() > self._resolution:
            points = merged(points, self._resolution)
        return SizeHint(
            points.drop("weight"),
            stands_for=points.selectExpr("coalesce(avg(weight), 1)").first()[0],
        )


def load_sizing(tables: Tables) -> SizeHint | None:
    """Return :meth:`LogSummary.sizing` if the table folder has a summary. A stale one affects only performance."""
    summary = LogSummary(tables.spark, f"{tables.folder}/{SUMMARY_FOLDER}")
    return summary.sizing() if summary.table.is_ready() else None
