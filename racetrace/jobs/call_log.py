"""Persist every raw feed call so that later jobs can load, refresh and audit without calling the feeds again."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from racetrace import schemas
from racetrace.functions.expressions import alias_exprs
from racetrace.functions.requests import render_request
from racetrace.schemas import LONG, build_schema
from racetrace.session import configure
from racetrace.sources.feeds import Feeds
from racetrace.sources.resources import MEETINGS, POSITIONS, SESSIONS, WEATHER, Resource
from racetrace.sources.responses import (
    RECORD_COUNT,
    REQUEST_KEY,
    filter_by_resource,
    decoded,
    explode_records,
)
from racetrace.sources.tables import CALL_LOG
from racetrace.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

# A response_id packs the write number, the task's partition ID and the call's index within that task.
_TASK_BITS, _CALL_BITS = 18, 24


class CallLog:
    """Log of the calls from all runs, including failed calls, stored in ``target``.

    In addition to the response columns, ``table`` holds the ``run_no`` and ``year`` of each call's run, and the
    number of ``records`` in its body, which is null unless the call succeeded.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = build_schema(*schemas.RESPONSES, run_no=LONG, year=LONG, records=LONG)
        self.table = VersionedTable(configure(spark), f"{target}/{CALL_LOG}", schema)

    def responses(self) -> DataFrame:
        """Return the calls in the ``api_responses`` schema. IDs are unique and increase with each call of a request."""
        return self.table.read().select(*schemas.RESPONSES.names)

    def unanswered(self, year: int) -> DataFrame:
        """Return a season's requests that never succeeded, with their ``calls`` count and ``last_status``."""
        return (
            self.table.read()
            .groupBy(*REQUEST_KEY)
            .agg(
                *alias_exprs(
                    calls="count(*)",
                    last_status="max_by(status, response_id)",
                    is_open=f"count(records) = 0 AND bool_or(year = {year:d})",
                )
            )
            .where("is_open")
            .drop("is_open")
        )


class LoggedFeeds:
    """Feed wrapper that appends calls to a log, as a single new run, before returning them."""

    def __init__(self, feeds: Feeds, calls: CallLog, year: int) -> None:
        self.rate_limited = feeds.rate_limited
        self._feeds = feeds
        self._table = calls.table
        self._year = year
        self._run_no = (
            calls.table.read().selectExpr("coalesce(max(run_no), 0) + 1").first()[0]
        )
        self._one_writer = Lock()

    def base_urls(self) -> DataFrame:
        """Return the base URLs of the feeds to crawl."""
        return self._feeds.base_urls()

    def call(self, requests: DataFrame, resource: Resource) -> DataFrame:
        """Execute the requests eagerly and return their responses, read back from the log."""
        with self._one_writer:
            write_no = (
                max(
                    (version.number for version in self._table.versions.current()),
                    default=0,
                )
                + 1
            )
            first_id = write_no << _TASK_BITS + _CALL_BITS
            call_index = f"_serial & {(1 << 33) - 1}"
            response_id = f"""
                IF(spark_partition_id() < {1 << _TASK_BITS} AND {call_index} < {1 << _CALL_BITS},
                   {first_id} + spark_partition_id() * {1 << _CALL_BITS}L + ({call_index}),
                   raise_error('too many calls to number; change spark.sql.shuffle.partitions'))"""
            calls = self._feeds.call(requests, resource).selectExpr(
                "*", "monotonically_increasing_id() AS _serial"
            )
            run_columns = alias_exprs(
                run_no=f"{self._run_no}L", year=f"{self._year:d}L", records=RECORD_COUNT
            )
            self._table.append(
                calls.withColumn("response_id", expr(response_id)).select(
                    "*", *run_columns
                )
            )
            return (
                self._table.read()
                .where(f"response_id >= {first_id}")
                .select(*schemas.RESPONSES.names)
            )


def crawl_into_log(feeds: Feeds, year: int, calls: CallLog) -> DataFrame:
    """Crawl a full season into the log, repeating any earlier requests, and return those still unanswered."""
    listings = feeds.base_urls().withColumn("year", lit(year))
    seed_requests = listings.select(
        "base_url", *alias_exprs(request=render_request(MEETINGS.template))
    )
    _crawl_requests(
        LoggedFeeds(feeds, calls, year), seed_requests, lambda requests: requests
    )
    return _report_unanswered(calls.unanswered(year))


def retry_unanswered(feeds: Feeds, year: int, calls: CallLog) -> DataFrame:
    """Retry a season's unanswered requests and crawl their unanswered children. Return those still unanswered."""
    answered = calls.table.read().where("records IS NOT NULL").select(*REQUEST_KEY)

    def exclude_answered(requests: DataFrame) -> DataFrame:
        return requests.join(answered, list(REQUEST_KEY), "left_anti")

    _crawl_requests(
        LoggedFeeds(feeds, calls, year), calls.unanswered(year), exclude_answered
    )
    return _report_unanswered(calls.unanswered(year))


def _crawl_requests(
    feeds: LoggedFeeds,
    seed_requests: DataFrame,
    request_filter: Callable[[DataFrame], DataFrame],
) -> None:
    """Crawl level by level from ``seed_requests``, calling the seed and child requests that pass ``request_filter``."""

    def crawl_level(resource: Resource, parents: DataFrame | None = None) -> DataFrame:
        requests = filter_by_resource(seed_requests, resource).select(*REQUEST_KEY)
        if parents is not None:
            parent_records = explode_records(
                decoded(
                    parents, build_schema(**dict.fromkeys(resource.parameters, LONG))
                ),
                "base_url",
            )
            requests = requests.union(
                parent_records.selectExpr("base_url", render_request(resource.template))
            ).dropna()
        return feeds.call(request_filter(requests), resource)

    meetings = crawl_level(MEETINGS)
    crawl_level(POSITIONS, crawl_level(SESSIONS, meetings))
    crawl_level(WEATHER, meetings)


def _report_unanswered(unanswered: DataFrame) -> DataFrame:
    count, example = unanswered.selectExpr(
        "count(*)", "min(base_url || request)"
    ).first()
    if count:
        log.warning("%d requests are still unanswered, for example %s", count, example)
    return unanswered
