"""Load and refresh a season's meetings, sessions, positions and weather, atomically per feed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.jobs.crawl import FEED_STATUS_SCHEMA, CrawlResult, crawl_season
from racetrace.schemas import LONG, TEXT, build_schema
from racetrace.session import run_concurrently
from racetrace.sources import resources
from racetrace.sources.feeds import Feeds, RecordedFeeds
from racetrace.sources.resources import UNDECLARED
from racetrace.sources.responses import explode_records
from racetrace.sources.tables import GROUP_KEYS, Tables, read_layers
from racetrace.storage.formats import PARQUET, create_empty_df
from racetrace.storage.versioned import FULL, INITIAL, REPLACE_KEYS, VersionStore
from racetrace.storage.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

# Every row carries lineage columns: its feed, its response and its index within that response.
STORED_SCHEMAS = {
    **{
        name: build_schema(
            *resource.schema,
            src_seq=LONG,
            base_url=TEXT,
            response_id=LONG,
            **{UNDECLARED: TEXT},
        )
        for name, (resource, _) in resources.RESOURCES_BY_TABLE.items()
    },
    "feeds": FEED_STATUS_SCHEMA,
}

# Take these keys from the request, because the values in the record itself may be missing or wrong.
_REQUEST_KEY_COLUMNS = {
    "meetings": [],
    "sessions": ["meeting_key"],
    "positions": ["session_key"],
    "weather": ["meeting_key"],
}

_COUNT_COLUMNS = {
    "meetings": "meeting_rows",
    "sessions": "session_rows",
    "positions": "position_rows",
    "weather": "weather_rows",
}


class SeasonStore:
    """The four season tables and the status of each feed. A load or refresh updates them all atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def is_ready(self) -> bool:
        """Return whether a load has completed."""
        return self.versions.is_ready()

    def create_if_absent(self) -> None:
        """Create empty tables with the stored schemas if none exist yet."""
        if not self.versions.current():
            self.publish(
                lambda name: create_empty_df(self.spark, STORED_SCHEMAS[name]), INITIAL
            )

    def publish(self, get_rows: Callable[[str], DataFrame], kind: str = FULL) -> None:
        """Write every table, filling missing columns with nulls, and only then mark the new version ready.

        Once refreshes accumulate, the small recent versions are compacted, so a table is always read from few layers.
        """
        self._write(get_rows, kind)
        if versions_to_merge := self.versions.worth_merging():
            layers = [version.folder for version in versions_to_merge]

            def merge_layers(name: str) -> DataFrame:
                if name not in GROUP_KEYS:
                    return self.table(name)
                return read_layers(
                    self.spark, layers, name, STORED_SCHEMAS[name]
                ).orderBy(GROUP_KEYS[name], "src_seq")

            self._write(
                merge_layers,
                FULL if versions_to_merge == self.versions.current() else REPLACE_KEYS,
                versions_to_merge[0].since,
            )

    def fill(self, tables: Tables) -> None:
        """Overwrite the store from existing tables, whose rows have no known source feed."""
        source_tables = {
            **tables.season(),
            "feeds": create_empty_df(self.spark, FEED_STATUS_SCHEMA),
        }
        self.publish(source_tables.__getitem__)

    def folder(self) -> str:
        """Return the current version's folder, which :class:`racetrace.sources.tables.Tables` can open."""
        current = self.versions.current()
        if not current:
            raise FileNotFoundError(f"no season tables in {self.versions.root}")
        return current[-1].folder

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table, with each row's source feed in ``base_url``."""
        return Tables(self.spark, self.folder()).read(name, STORED_SCHEMAS[name])

    def summary(self) -> DataFrame:
        """Return each feed's status, the cause of any failure, and its row count in each table."""
        origins = (
            self.table(name).selectExpr("base_url", f"'{name}' AS origin")
            for name in _COUNT_COLUMNS
        )
        return (
            reduce(DataFrame.union, origins)
            .unionByName(self.table("feeds"), allowMissingColumns=True)
            .groupBy("base_url", "origin", "load_status", "cause")
            .count()
            .groupBy("base_url")
            .agg(
                *alias_exprs(
                    load_status="max(load_status)",
                    **{
                        column: f"sum(IF(origin = '{name}', count, 0))"
                        for name, column in _COUNT_COLUMNS.items()
                    },
                    cause="max(cause)",
                )
            )
        )

    def _write(
        self, get_rows: Callable[[str], DataFrame], kind: str, since: int | None = None
    ) -> None:
        def write_table(name: str, folder: str) -> None:
            empty_df = create_empty_df(self.spark, STORED_SCHEMAS[name])
            rows = empty_df.unionByName(
                get_rows(name), allowMissingColumns=True
            ).select(*empty_df.columns)
            PARQUET.write(rows, f"{folder}/{name}.parquet")

        with self.versions.writing(kind, since=since) as folder:
            run_concurrently(
                self.spark,
                [partial(write_table, name, folder) for name in STORED_SCHEMAS],
            )


def load_season(
    spark: SparkSession,
    feeds: Feeds,
    year: int,
    target: str,
    keep_undeclared: bool = False,
) -> SeasonStore:
    """Crawl a season and overwrite the tables in ``target`` with the result.

    A feed is excluded entirely if it has an unanswered request, or a meeting or session with a missing key;
    the ``feeds`` table records the cause. If the job is interrupted, the previous tables remain current and
    the next run resumes the crawl.

    Args:
        keep_undeclared: also store each record's undeclared fields, as a JSON object in the ``undeclared`` column.
    """
    store = SeasonStore(spark, target)
    store.create_if_absent()
    # An interrupted crawl is resumed only by a run that requests the same fields.
    fields = "all" if keep_undeclared else "declared"
    folder = (
        f"{target}/crawls/{year}-{fields}-after-{store.versions.current()[-1].number}"
    )
    crawl = crawl_season(feeds, year, folder, keep_undeclared=keep_undeclared)

    def get_rows(name: str) -> DataFrame:
        if name == "feeds":
            return _report_feed_status(crawl.feed_status)
        return _exclude_failed_feeds(
            crawl.levels[name].records("response_id", *_REQUEST_KEY_COLUMNS[name]),
            crawl,
        )

    store.publish(get_rows)
    log.info("season %d is ready in %s", year, store.folder())
    return store


def refresh_season(
    store: SeasonStore, responses: DataFrame, year: int, keep_undeclared: bool = False
) -> DataFrame:
    """Upsert a season's responses from a call log into the store, and return the status of each feed.

    A *group* is a table's rows for one meeting, or for one session in the positions table. The latest non-empty
    response inserts or replaces its entire group; a meetings response does so for each meeting it lists. Feeds that
    a load would exclude are ignored. Only changed groups are written, so an up-to-date store is left untouched.
    """
    store.create_if_absent()
    folder = new_work_folder(store.spark, "refresh")
    crawl = crawl_season(
        RecordedFeeds(responses), year, folder, keep_undeclared=keep_undeclared
    )

    def get_fetched_records(name: str) -> DataFrame:
        valid_responses = _exclude_failed_feeds(crawl.levels[name].pieces, crawl)
        return explode_records(
            valid_responses, "base_url", "response_id", *_REQUEST_KEY_COLUMNS[name]
        )

    def find_changed_groups(name: str) -> DataFrame:
        """Return the groups whose latest response is not stored yet."""
        key_columns = [GROUP_KEYS[name], "response_id"]
        stored_keys = (
            store.table(name)
            .where("response_id IS NOT NULL")
            .selectExpr(*key_columns, "true AS is_stored")
        )
        latest = (
            stored_keys.union(
                get_fetched_records(name).selectExpr(*key_columns, "false")
            )
            .groupBy(GROUP_KEYS[name])
            .agg(
                *alias_exprs(
                    response_id="max(response_id)",
                    stored_id="max(response_id) FILTER (WHERE is_stored)",
                )
            )
        )
        return materialize(
            latest.where("NOT response_id <=> stored_id").select(*key_columns), "groups"
        )

    changed_groups = run_concurrently(
        store.spark, [partial(find_changed_groups, name) for name in GROUP_KEYS]
    )
    if not all(groups.isEmpty() for groups in changed_groups):
        updates = {
            name: get_fetched_records(name).join(groups, groups.columns, "left_semi")
            for name, groups in zip(GROUP_KEYS, changed_groups, strict=True)
        }
        store.publish({**updates, "feeds": crawl.feed_status}.__getitem__, REPLACE_KEYS)
    return _report_feed_status(crawl.feed_status)


def _exclude_failed_feeds(df: DataFrame, crawl: CrawlResult) -> DataFrame:
    return df.join(
        crawl.feed_status.where("load_status = 'error'").select("base_url"),
        "base_url",
        "left_anti",
    )


def _report_feed_status(feed_status: DataFrame) -> DataFrame:
    count, example = feed_status.selectExpr(
        "count(cause)", "min(base_url || ' ' || cause)"
    ).first()
    if count:
        log.warning("%d feeds were left out, for example %s", count, example)
    return feed_status
