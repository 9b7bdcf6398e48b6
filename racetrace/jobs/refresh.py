"""Incrementally refresh stored tables from a later crawl.

A refresh is idempotent, and the amount of data it writes is proportional to what changed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from racetrace import schemas
from racetrace.functions.expressions import join_column_names, alias_exprs
from racetrace.operators.events import LogColumns
from racetrace.operators.skew import is_small, spread
from racetrace.operators.timeline import Timeline
from racetrace.racing.log import with_instant
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.session import in_bounded_tasks
from racetrace.sources import resources
from racetrace.sources.responses import (
    answers,
    filter_by_resource,
    decoded,
    explode_records,
    get_position_calls,
)
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize

_KEYLESS_SESSIONS_SCHEMA = build_schema(
    *schemas.SESSIONS, base_url=TEXT, response_id=LONG, src_seq=LONG
)
_JSON_BYTES_PER_RECORD = 100


class IncrementalStore(ABC):
    """Base class for tables derived from position records and refreshed per session.

    ``response_id`` identifies the response a session was last rebuilt from. It is null until the session is refreshed.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, self.schema, ["session_key"])

    def fill(self, positions: DataFrame) -> None:
        """Overwrite the table with rows derived from the given position records."""
        self.table.replace(
            self._rows_from(positions).selectExpr("*", "bigint(NULL) AS response_id")
        )

    def refresh(self, responses: DataFrame) -> bool:
        """Insert or fully replace each session that has a new response, and return whether any did.

        A failed call or an empty response never deletes a session.
        """
        watermarks = (
            self.table.read()
            .where("response_id IS NOT NULL")
            .groupBy("session_key")
            .agg(*alias_exprs(_applied="max(response_id)"))
        )
        unapplied_calls = _get_unapplied_calls(responses, watermarks)
        resource = resources.POSITIONS.only(
            "meeting_key", "driver_number", "position", "date"
        )
        updates = materialize(
            answers(unapplied_calls, resource, ["session_key"]).where(
                "size(records) > 0"
            ),
            "answers",
        )
        if updates.isEmpty():
            return False
        self.table.replace_keys(
            updates,
            self._rows_from(
                explode_records(updates, "session_key", "response_id"), "response_id"
            ),
        )
        return True

    @abstractmethod
    def _rows_from(self, positions: DataFrame, *extra_columns: str) -> DataFrame:
        """Build the table rows for the sessions in ``positions``, retaining the session-level ``extra_columns``."""


class PositionStore(IncrementalStore):
    """Stores position records without transforming them."""

    schema = build_schema(*schemas.POSITIONS, response_id=LONG)

    def _rows_from(self, positions: DataFrame, *extra_columns: str) -> DataFrame:
        return positions


class TimelineStore(IncrementalStore):
    """Stores timelines. A refresh rebuilds only the sessions that have a new response."""

    schema = build_schema(*schemas.TIMELINE, response_id=LONG)

    def _rows_from(self, positions: DataFrame, *extra_columns: str) -> DataFrame:
        group_keys = ("session_key", *extra_columns)
        return Timeline(
            with_instant(positions, group_keys), LogColumns(group=group_keys)
        ).cells()


class SessionStore:
    """Stores one row per session key, plus a separate table of the latest crawl's records with a null key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, f"{folder}/sessions", schemas.SESSIONS, ["session_key"]
        )
        self.keyless = VersionedTable(
            spark, f"{folder}/keyless", _KEYLESS_SESSIONS_SCHEMA
        )

    def fill(self, sessions: DataFrame) -> None:
        """Overwrite the table with the given sessions, dropping duplicate rows."""
        self.table.replace(sessions.distinct())

    def upsert(self, responses: DataFrame) -> DataFrame:
        """Upsert each session's latest record across all successful calls. Nulls overwrite stored values.

        Returns the ``action`` for each incoming ``session_key``: ``inserted``, ``updated`` or ``unchanged``.
        """
        calls = spread(
            filter_by_resource(responses, resources.SESSIONS).where("status = 200"),
            "response_id",
        )
        records = materialize(
            explode_records(
                decoded(calls, schemas.SESSIONS), "base_url", "response_id"
            ),
            "sessions",
        )
        self.keyless.replace(records.where("session_key IS NULL"))

        session_struct = f"struct({join_column_names(schemas.SESSIONS.names)})"
        action_expr = "CASE WHEN stored IS NULL THEN 'inserted' WHEN stored = latest THEN 'unchanged' ELSE 'updated' END"
        compared = materialize(
            records.where("session_key IS NOT NULL")
            .groupBy("session_key")
            .agg(
                *alias_exprs(
                    latest=f"max_by({session_struct}, struct(response_id, src_seq))"
                )
            )
            .join(
                self.table.read().select(
                    "session_key", *alias_exprs(stored=session_struct)
                ),
                "session_key",
                "left",
            )
            .select("latest.*", *alias_exprs(action=action_expr)),
            "session-changes",
        )
        changed = compared.where("action != 'unchanged'")
        if not changed.isEmpty():
            self.table.upsert(changed)
        return compared.select("session_key", "action")


def _get_unapplied_calls(responses: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return successful position calls past each session's ``_applied`` watermark, limiting body bytes per task."""
    calls = get_position_calls(responses).where("status = 200")
    if not is_small(calls):
        estimated_records = (
            calls.selectExpr("coalesce(sum(octet_length(body)), 0)").first()[0]
            // _JSON_BYTES_PER_RECORD
        )
        calls, watermarks = (
            in_bounded_tasks(df, ["session_key"], estimated_records)
            for df in (calls, watermarks)
        )
    # An anti join would be pushed below the shuffle above and would sort the response bodies in a few large tasks.
    return calls.join(watermarks, "session_key", "left").where(
        "coalesce(response_id > _applied, true)"
    )
