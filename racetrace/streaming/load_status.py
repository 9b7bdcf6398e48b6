"""Streaming job that tracks the progress of each season load from its API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.json_values import parse_json_records
from racetrace.functions.requests import render_request
from racetrace.functions.timestamps import from_utc_ntz
from racetrace.schemas import INSTANT, LONG, TEXT, build_schema
from racetrace.sources.resources import MEETINGS, POSITIONS, SESSIONS, WEATHER, Resource
from racetrace.sources.responses import RECORD_COUNT, REQUEST_KEY, filter_by_resource
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import cached
from racetrace.streaming.cohorts import CohortIndex, get_member_history
from racetrace.streaming.job import StreamJob

_REQUEST_SCHEMA = build_schema(base_url=TEXT, request=TEXT)
_CALL_TIME_FIELDS = {"first_call_at": INSTANT, "last_call_at": INSTANT}

# Per-request summary: call times, plus the ID, record count and listed keys of the latest valid response.
_CALL_SUMMARY_SCHEMA = build_schema(
    *_REQUEST_SCHEMA,
    response_id=LONG,
    records=LONG,
    keys=ArrayType(LONG),
    **_CALL_TIME_FIELDS,
)
_STATUS_SCHEMA = build_schema(
    *_REQUEST_SCHEMA,
    load_status=TEXT,
    done=LONG,
    failed=LONG,
    pending=LONG,
    records=LONG,
    **_CALL_TIME_FIELDS,
)


class LoadStatus(StreamJob):
    """Counts the done, failed and pending requests of each load, keyed by feed and meetings request.

    A load's required requests come from the latest responses, so keys listed only in an older response no longer
    count. Response bodies are not stored, and each batch recomputes the status only for the feeds it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._cohorts = CohortIndex(
            spark, f"{folder}/cohorts", _REQUEST_SCHEMA["base_url"]
        )
        summary_schema = build_schema(*_CALL_SUMMARY_SCHEMA, cohort=LONG)
        self.requests = VersionedTable(
            spark,
            f"{folder}/requests",
            summary_schema,
            layout=[*self._cohorts.layout, "request"],
        )
        self.table = VersionedTable(
            spark, f"{folder}/status", _STATUS_SCHEMA, REQUEST_KEY
        )

    def read(self) -> DataFrame:
        """Return each load's progress and ``load_status`` (``loading``, ``ready`` or ``error``)."""
        return self.table.read()

    def _writer(self, responses: DataFrame) -> DataStreamWriter:
        def build_keys_clause(resource: Resource, key: str) -> str:
            is_listing = (
                f"status = 200 AND startswith(request, {literal(resource.prefix)})"
            )
            return f"WHEN {is_listing} THEN {parse_json_records('body', resource.only(key).schema)}.{key}"

        calls = responses.select(
            *REQUEST_KEY,
            "response_id",
            *alias_exprs(
                records=RECORD_COUNT,
                keys=f"CASE {build_keys_clause(MEETINGS, 'meeting_key')} {build_keys_clause(SESSIONS, 'session_key')} END",
                **dict.fromkeys(_CALL_TIME_FIELDS, from_utc_ntz("fetched_at")),
            ),
        )
        return self._per_batch(calls, self._store)

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        with cached(_aggregate_by_request(batch_df)) as incoming:
            feeds = self._cohorts.of_batch(incoming, tag)
            self.requests.append(incoming.join(feeds, "base_url"), tag)
            history = get_member_history(self.requests.read(), feeds, "base_url")
            with cached(_aggregate_by_request(history)) as call_summaries:
                self.table.upsert(_compute_load_status(call_summaries), tag)


def _aggregate_by_request(calls: DataFrame) -> DataFrame:
    """Aggregate calls or earlier summaries into one row per request, independent of input order."""
    valid_response_id = "IF(records IS NULL, NULL, response_id)"
    return calls.groupBy(*REQUEST_KEY).agg(
        *alias_exprs(
            response_id=f"max({valid_response_id})",
            records=f"max_by(records, {valid_response_id})",
            keys=f"max_by(keys, {valid_response_id})",
            first_call_at="min(first_call_at)",
            last_call_at="max(last_call_at)",
        )
    )


def _compute_load_status(call_summaries: DataFrame) -> DataFrame:
    def get_child_requests(parents: DataFrame, *children: Resource) -> DataFrame:
        """Return each load's distinct requests for the keys listed in ``parents``, left-joined to their summaries."""
        request_exprs = ", ".join(render_request(child.template) for child in children)
        return (
            parents.selectExpr(
                "base_url",
                "load",
                f"explode(array_compact(keys)) AS {children[0].parameters[0]}",
            )
            .selectExpr(
                "base_url", "load", f"explode(array({request_exprs})) AS request"
            )
            .distinct()
            .join(call_summaries, list(REQUEST_KEY), "left")
        )

    loads = filter_by_resource(call_summaries, MEETINGS).selectExpr(
        "*", "request AS load"
    )
    per_meeting_requests = get_child_requests(loads, SESSIONS, WEATHER)
    return (
        loads.unionByName(per_meeting_requests)
        .unionByName(get_child_requests(per_meeting_requests, POSITIONS))
        .groupBy("base_url", *alias_exprs(request="load"))
        .agg(
            *alias_exprs(
                done="count(response_id)",
                failed="count(first_call_at) - count(response_id)",
                pending="count(*) - count(first_call_at)",
                records="coalesce(sum(records), 0)",
                first_call_at="min(first_call_at)",
                last_call_at="max(last_call_at)",
                keyless="count_if(exists(keys, key -> key IS NULL))",
            )
        )
        .selectExpr(
            "*",
            "IF(failed + keyless > 0, 'error', IF(pending > 0, 'loading', 'ready')) AS load_status",
        )
    )
