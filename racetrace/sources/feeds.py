"""Live and recorded timing feeds. Both take a DataFrame of requests and return a call log DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from racetrace import schemas
from racetrace.functions.expressions import alias_exprs
from racetrace.session import get_shuffle_partitions
from racetrace.sources import http
from racetrace.sources.resources import Resource
from racetrace.sources.responses import REQUEST_KEY, filter_by_resource
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(http.__name__)


class Feeds(Protocol):
    """A collection of feeds that expose the same resources."""

    rate_limited: bool

    def base_urls(self) -> DataFrame:
        """Return one ``base_url`` row per feed."""

    def call(self, requests: DataFrame, resource: Resource) -> DataFrame:
        """Return the call log for the given ``base_url`` and ``request`` rows. Duplicate rows cause no extra calls."""


class RecordedFeeds:
    """Replays the call log of an earlier crawl with a single join and no rate limiting."""

    rate_limited = False

    def __init__(self, responses: DataFrame) -> None:
        self._responses = responses

    def base_urls(self) -> DataFrame:
        """Return the distinct base URLs in the call log."""
        return self._responses.select("base_url").distinct()

    def call(self, requests: DataFrame, resource: Resource) -> DataFrame:
        """Return all recorded calls for each request. Requests that were never recorded produce no rows."""
        return filter_by_resource(self._responses, resource).join(
            requests, list(REQUEST_KEY), "left_semi"
        )


class SequentialReplayFeeds(RecordedFeeds):
    """Replays a call log in order, including failures: the n-th call of a request gets the n-th recorded response.

    Once the recorded responses are exhausted, the last one is repeated. A request with none times out.
    ``get_previous_calls`` returns the calls made so far.
    """

    def __init__(
        self, responses: DataFrame, get_previous_calls: Callable[[], DataFrame]
    ) -> None:
        super().__init__(responses)
        self._earlier_calls = get_previous_calls

    def call(self, requests: DataFrame, resource: Resource) -> DataFrame:
        """Replay one call per distinct request."""
        key_cols = list(REQUEST_KEY)
        attempt_index_expr = "row_number() OVER (PARTITION BY base_url, request ORDER BY response_id) - 1 AS turn"
        recorded_df = filter_by_resource(self._responses, resource).selectExpr(
            *key_cols, "status", "body", attempt_index_expr
        )
        previous_calls_df = filter_by_resource(
            self._earlier_calls(), resource
        ).selectExpr(*key_cols, "false AS is_new")
        eligible_index_expr = "IF(turn <= made, turn, NULL)"
        return (
            requests.selectExpr(*key_cols, "true AS is_new")
            .union(previous_calls_df)
            .groupBy(*key_cols)
            .agg(*alias_exprs(is_new="bool_or(is_new)", made="count_if(NOT is_new)"))
            .where("is_new")
            .join(recorded_df, key_cols, "left")
            .groupBy(*key_cols, "made")
            .agg(
                *alias_exprs(
                    status=f"max_by(status, {eligible_index_expr})",
                    body=f"max_by(body, {eligible_index_expr})",
                )
            )
            .select(
                "*",
                *alias_exprs(
                    response_id="made",
                    fetched_at="convert_timezone('UTC', localtimestamp())",
                ),
            )
            .select(*schemas.RESPONSES.names)
        )


class LiveFeeds:
    """Calls remote feeds from the executors."""

    def __init__(
        self, base_urls: DataFrame, policy: http.CallPolicy | None = None
    ) -> None:
        self._base_urls = base_urls
        self._policy = policy or http.CallPolicy()
        self.rate_limited = self._policy.min_interval > 0

    def base_urls(self) -> DataFrame:
        """Return the distinct base URLs to crawl."""
        return self._base_urls.select("base_url").distinct()

    def call(self, requests: DataFrame, resource: Resource) -> DataFrame:
        """Return a DataFrame that issues the requests each time it is evaluated; materialize it before reuse.

        Rate-limited calls to a feed are sequential anyway, so each feed is assigned to one task, which
        enforces the limit across all workers. A task interleaves its feeds, so their wait times overlap.
        """
        num_partitions = get_shuffle_partitions(requests.sparkSession)
        requests = requests.distinct()
        if self.rate_limited:
            partitioned_df = (
                requests.repartition(num_partitions, "base_url")
                .selectExpr(
                    "*",
                    "row_number() OVER (PARTITION BY base_url ORDER BY request) AS _turn",
                )
                .sortWithinPartitions("_turn", "base_url")
            )
        else:
            partitioned_df = requests.repartition(num_partitions, *REQUEST_KEY)
        return partitioned_df.select(*REQUEST_KEY).mapInArrow(
            self._policy.call_all, schemas.RESPONSES
        )
