"""Crawl a season from every feed: meetings, their sessions and weather, and each session's positions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.session import run_concurrently
from racetrace.sources import resources, rest
from racetrace.sources.feeds import Feeds
from racetrace.storage.versioned import VersionedTable

FEED_STATUS_SCHEMA = build_schema(
    base_url=TEXT, load_status=TEXT, problems=LONG, cause=TEXT
)


@dataclass(frozen=True)
class CrawlResult:
    """The persisted output of a crawl.

    Attributes:
        levels: the fetch result of each crawl level, keyed by target table name.
        feed_status: per feed, ``ready`` or ``error`` with one cause; None until the crawl is complete.
    """

    levels: dict[str, rest.FetchResult]
    feed_status: DataFrame | None = None

    def ledger(self) -> DataFrame:
        """Return every distinct request the crawl reached, with its outcome."""
        return reduce(
            DataFrame.union, (level.ledger() for level in self.levels.values())
        )


def crawl_season(
    feeds: Feeds,
    year: int,
    folder: str,
    *,
    stop_after: str | None = None,
    retry_failed: bool = False,
    keep_undeclared: bool = False,
) -> CrawlResult:
    """Crawl a season into ``folder``, resuming from any output of an earlier run.

    Each level's responses also serve as its request log, and are persisted before the next level starts. A failed
    request stops only its own branch of the crawl.

    Args:
        stop_after: ``meetings`` or ``sessions``, to stop early without recording any feed status.
        retry_failed: when resuming, also retry failed requests and crawl the children of any new responses.
        keep_undeclared: also store fields that are not in the declared schemas.
    """
    if stop_after not in (None, "meetings", "sessions"):
        raise ValueError(
            f"a crawl can stop after 'meetings' or 'sessions', not {stop_after!r}"
        )

    table_resources = {
        table: resource.keeping_undeclared(declared) if keep_undeclared else resource
        for table, (resource, declared) in resources.RESOURCES_BY_TABLE.items()
    }

    def fetch(table: str, parents: DataFrame) -> rest.FetchResult:
        return rest.fetch_per_parent(
            feeds,
            parents,
            table_resources[table],
            f"{folder}/{table_resources[table].name}",
            retry_failed,
        )

    meetings = rest.fetch_from_all_feeds(
        feeds,
        table_resources["meetings"],
        {"year": year},
        f"{folder}/meetings",
        retry_failed,
    )
    levels = {"meetings": meetings}
    if stop_after == "meetings":
        return CrawlResult(levels)

    meeting_records = meetings.records()
    levels["sessions"] = fetch("sessions", meeting_records)
    if stop_after == "sessions":
        return CrawlResult(levels)

    spark = meeting_records.sparkSession
    leaf_tasks = [
        partial(fetch, "positions", levels["sessions"].records()),
        partial(fetch, "weather", meeting_records),
    ]
    # Fetching two levels concurrently would call a feed at twice its rate limit.
    results = (
        [task() for task in leaf_tasks]
        if feeds.rate_limited
        else run_concurrently(spark, leaf_tasks)
    )
    levels["positions"], levels["weather"] = results

    status_table = VersionedTable(spark, f"{folder}/feeds", FEED_STATUS_SCHEMA)
    if retry_failed or not status_table.is_ready():
        status_table.replace(_compute_feed_status(levels))
    return CrawlResult(levels, status_table.read())


def _compute_feed_status(levels: dict[str, rest.FetchResult]) -> DataFrame:
    all_feeds = levels["meetings"].answers.select("base_url")
    problems = reduce(DataFrame.union, (level.problems() for level in levels.values()))
    return (
        problems.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("base_url")
        .agg(
            *alias_exprs(
                load_status="IF(count(problem) = 0, 'ready', 'error')",
                problems="count(problem)",
                cause="min(problem || ': ' || coalesce(request, resource))",
            )
        )
    )
