"""Read REST resources as tables, with one request per feed, per parent row, or level by level through a hierarchy."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, lit

from racetrace.functions.expressions import literal, alias_exprs, quoted
from racetrace.functions.requests import render_request
from racetrace.operators.reshape import union_batches
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.sources.feeds import Feeds
from racetrace.sources.long_answers import (
    IS_RANGE,
    LongCalls,
    response_and_range_schema,
    get_responses_and_ranges,
)
from racetrace.sources.resources import Resource
from racetrace.sources.responses import REQUEST_KEY, explode_records
from racetrace.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

PROBLEMS_SCHEMA = build_schema(
    base_url=TEXT, resource=TEXT, request=TEXT, problem=TEXT, parents=LONG
)


@dataclass(frozen=True)
class FetchResult:
    """Persisted responses for one level of requests. Reading them never resends a request.

    Attributes:
        pieces: one row per distinct request, with its parameters and its number of parent rows in ``parents``.
            ``response_id`` and ``records`` are null if the request failed. Parent rows with a missing parameter
            are counted per feed under a null request. A long response spans multiple rows, one per chunk.
    """

    resource: Resource
    pieces: DataFrame

    @property
    def answers(self) -> DataFrame:
        """One row per distinct request, without its records."""
        return self.pieces.where("coalesce(first_index, 0) = 0").drop(
            "first_index", "records"
        )

    def records(self, *keep_columns: str) -> DataFrame:
        """Return one row per parent and record, with ``base_url``, the response's ``keep_columns`` and ``src_seq``."""
        per_parent_df = self.pieces.where("record_count > 0").selectExpr(
            "*", "explode(sequence(1L, parents))"
        )
        return explode_records(per_parent_df, "base_url", *keep_columns)

    def ledger(self) -> DataFrame:
        """Return each request's ``state`` (``done`` or ``failed``), response ID and record count."""
        return self.answers.where("request IS NOT NULL").selectExpr(
            *REQUEST_KEY,
            f"{literal(self.resource.name)} AS resource",
            "IF(response_id IS NULL, 'failed', 'done') AS state",
            "response_id",
            "record_count AS records",
        )

    def problems(self) -> DataFrame:
        """Return one row per failed request (``unanswered``) and per feed with null parent keys (``keyless_parent``)."""
        return self.answers.where("response_id IS NULL").selectExpr(
            "base_url",
            f"{literal(self.resource.name)} AS resource",
            "request",
            "IF(request IS NULL, 'keyless_parent', 'unanswered') AS problem",
            "parents",
        )


def fetch_per_parent(
    feeds: Feeds,
    parents: DataFrame,
    resource: Resource,
    folder: str,
    retry_failed: bool = False,
) -> FetchResult:
    """Render the resource's template for each parent row and send the request to that row's ``base_url``.

    Requests are deduplicated, and the responses are persisted in ``folder``. If results already exist there,
    no requests are sent, except that ``retry_failed`` retries those without a valid response. Bodies larger than
    ``spark.racetrace.longBodyBytes`` are first stored as byte ranges and then parsed in parallel.
    """
    requests_df = parents.select(
        "base_url",
        *alias_exprs(request=render_request(resource.template)),
        *resource.parameters,
    )
    table_schema = build_schema(
        *requests_df.schema, *response_and_range_schema(resource.schema), parents=LONG
    )
    table = VersionedTable(parents.sparkSession, folder, table_schema)

    def fetch_responses(pending_df: DataFrame) -> DataFrame:
        calls_df = feeds.call(
            pending_df.where("request IS NOT NULL").select(*REQUEST_KEY), resource
        )
        # Union the parent rows, with null bodies, into the calls so that the same aggregation also counts them.
        return get_responses_and_ranges(
            union_batches(requests_df.selectExpr("*", "true AS is_parent"), calls_df),
            resource.schema,
            parents="count(is_parent)",
            **{name: f"max({quoted(name)})" for name in resource.parameters},
        )

    def parse_stored_ranges() -> None:
        table.replace(LongCalls(table.read(), resource.schema).answers())

    def write_responses(df: DataFrame) -> None:
        observation = Observation()
        table.replace(
            df.observe(observation, *alias_exprs(ranges=f"count_if({IS_RANGE})"))
        )
        if observation.get["ranges"]:
            parse_stored_ranges()

    if not table.is_ready():
        write_responses(fetch_responses(requests_df))
        return FetchResult(resource, table.read())

    if not table.read().where(IS_RANGE).isEmpty():
        parse_stored_ranges()
    if retry_failed:
        completed_df = (
            table.read()
            .where("response_id IS NOT NULL")
            .selectExpr(*REQUEST_KEY, "struct(*) AS earlier")
        )
        retried_df = fetch_responses(
            requests_df.join(completed_df, list(REQUEST_KEY), "left_anti")
        ).join(completed_df, list(REQUEST_KEY), "left")
        response_columns = ("response_id", "record_count", "first_index", "records")
        write_responses(
            retried_df.withColumns(
                {name: coalesce(f"earlier.{name}", name) for name in response_columns}
            )
        )
    return FetchResult(resource, table.read())


def fetch_from_all_feeds(
    feeds: Feeds,
    resource: Resource,
    parameters: Mapping[str, object],
    folder: str,
    retry_failed: bool = False,
) -> FetchResult:
    """Send one request to each feed. The parameters are part of the request, so filtering happens server-side."""
    parents_df = feeds.base_urls().withColumns(
        {name: lit(value) for name, value in parameters.items()}
    )
    return fetch_per_parent(feeds, parents_df, resource, folder, retry_failed)


def fetch_hierarchy(
    feeds: Feeds, root: FetchResult, resources: Sequence[Resource], folder: str
) -> tuple[DataFrame, list[FetchResult]]:
    """Fetch the nested resources for each record of ``root``, persisting each level before fetching the next.

    Returns the last level's records, with all their ancestor keys, and the result of each level.
    """
    records_df = root.records()
    ancestor_keys = []
    levels = [root]
    for resource in resources:
        level = fetch_per_parent(
            feeds, levels[-1].records(), resource, f"{folder}/{resource.name}"
        )
        ancestor_keys += resource.parameters
        # Force a sort-merge join: responses compress so well that their file size could wrongly trigger a broadcast.
        responses_df = level.pieces.hint("merge")
        joined_df = records_df.select("base_url", *ancestor_keys).join(
            responses_df, ["base_url", *resource.parameters]
        )
        records_df = explode_records(joined_df, "base_url", *ancestor_keys)
        levels.append(level)
    return records_df, levels


def report_problems(levels: Sequence[FetchResult], folder: str) -> DataFrame:
    """Write the problems from all levels to a table, log their count, and return the table."""
    table = VersionedTable(levels[0].answers.sparkSession, folder, PROBLEMS_SCHEMA)
    observation = Observation()
    problems_df = reduce(DataFrame.union, (level.problems() for level in levels))
    table.replace(problems_df.observe(observation, *alias_exprs(problems="count(*)")))
    if observation.get["problems"]:
        log.warning(
            "%d requests have no answer or no key; see %s",
            observation.get["problems"],
            folder,
        )
    return table.read()
