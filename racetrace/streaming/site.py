"""Streaming job that incrementally updates the static race site from position records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from racetrace import schemas
from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.requests import render_request
from racetrace.jobs.charts import RACE_PAGE_FILENAME, read_entry_lists
from racetrace.racing.details import build_session_headings
from racetrace.racing.listings import (
    LINKS_PER_PAGE,
    render_listing_pages,
    build_race_links,
)
from racetrace.racing.log import (
    filter_by_sessions_pruned,
    filter_by_sessions,
    build_session_timelines,
)
from racetrace.racing.pages import (
    PLOT_WIDTH,
    render_chart_pages,
    html_page_expr,
    parse_starters,
)
from racetrace.schemas import BOOLEAN, LONG, TEXT, build_schema
from racetrace.sources.tables import Tables
from racetrace.storage.documents import read_documents, write_documents
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import materialize
from racetrace.streaming.cohorts import CohortIndex, get_member_history
from racetrace.streaming.job import StreamJob

_LINKS_SCHEMA = build_schema(
    directory=TEXT, page=TEXT, race=TEXT, name=TEXT, listing=TEXT
)
_FILES_SCHEMA = build_schema(page=TEXT, listing=TEXT, is_withdrawn=BOOLEAN)

_WITHDRAWN_NOTICE = '<p>Later records have made this page obsolete.</p>\n<nav><a href="index.html">All races</a></nav>'
_WITHDRAWN_PAGE = html_page_expr(
    "'Withdrawn'", "'Withdrawn'", literal(_WITHDRAWN_NOTICE)
)


class LiveSite(StreamJob):
    """Maintains the same site as :func:`racetrace.jobs.charts.publish_site` at a stable path, ``pages_folder``.

    Each batch rewrites the pages of the affected races and the listings whose links changed. Each page is replaced
    atomically, and a race page is written before any link to it. Files are never deleted: an obsolete page is
    replaced by an unlinked withdrawal notice and listed in :meth:`withdrawn` for a retention job.
    """

    def __init__(
        self,
        folder: str,
        tables: Tables,
        sessions: DataFrame,
        steps: int = PLOT_WIDTH,
        links_per_page: int = LINKS_PER_PAGE,
    ) -> None:
        super().__init__(spark := tables.spark, folder)
        self._tables = tables
        self._sessions = sessions
        self._steps = steps
        self._links_per_page = links_per_page
        self._cohorts = CohortIndex(
            spark, f"{folder}/cohorts", schemas.POSITIONS["session_key"]
        )
        records_schema = build_schema(*schemas.POSITIONS, cohort=LONG)
        self.records = VersionedTable(
            spark, f"{folder}/records", records_schema, layout=self._cohorts.layout
        )
        self.links = VersionedTable(spark, f"{folder}/links", _LINKS_SCHEMA, ["page"])
        self.files = VersionedTable(spark, f"{folder}/files", _FILES_SCHEMA, ["page"])
        self.pages_folder = f"{folder}/pages"

    def read(self) -> DataFrame:
        """Parse the published race pages into one row per page and starter."""
        race_files = self.files.read().where("listing IS NULL AND NOT is_withdrawn")
        starters = parse_starters(
            read_documents(race_files, self.pages_folder, "page", "html"),
            with_lines=True,
        )
        return starters.selectExpr("bigint(race) AS session_key", "*").drop("race")

    def withdrawn(self) -> DataFrame:
        """Return each ``page`` that now contains only a withdrawal notice."""
        return self.files.read().where("is_withdrawn").select("page")

    def _writer(self, positions: DataFrame) -> DataStreamWriter:
        return self._per_batch(
            filter_by_sessions(positions, self._sessions), self._store
        )

    @cached_property
    def _headings(self) -> DataFrame:
        """Race headings, computed once rather than per batch because they come from static tables."""
        headings = build_session_headings(
            self._sessions, self._tables.meetings, self._tables.weather
        )
        return materialize(headings, "headings")

    @cached_property
    def _entries(self) -> DataFrame:
        """Race entry lists, which are also static and computed once."""
        return materialize(
            filter_by_sessions(read_entry_lists(self._tables), self._headings),
            "entries",
        )

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        incoming = materialize(batch_df, "batch", self.spark)
        batch_sessions = self._cohorts.of_batch(incoming, tag)
        self.records.append(incoming.join(batch_sessions, "session_key"), tag)
        self._publish(materialize(self._charts(batch_sessions), "charts"), tag)

    def _charts(self, batch_sessions: DataFrame) -> DataFrame:
        timelines = build_session_timelines(
            get_member_history(self.records.read(), batch_sessions, "session_key")
        )
        headings = filter_by_sessions(self._headings, batch_sessions)
        entries = filter_by_sessions_pruned(self._entries, batch_sessions)
        charts = render_chart_pages(
            headings,
            "session_key",
            timelines,
            self._tables.palette,
            entries,
            self._steps,
        )
        return charts.select(
            "*",
            *alias_exprs(
                page=render_request(RACE_PAGE_FILENAME), listing="string(NULL)"
            ),
        )

    def _publish(self, charts: DataFrame, tag: str) -> None:
        """Write the chart pages, then the listings that gain or lose a link to one of them.

        Every version of ``files`` adds scans to all later reads, so a batch commits its pages in a single version.
        """
        published = self.files.read().where("NOT is_withdrawn")
        obsolete_pages = published.join(
            charts.where("starters = 0"), "page", "left_semi"
        )
        race_files = self._written(charts.where("starters > 0"), obsolete_pages)
        link_diff = materialize(self._compared_links(charts), "links")
        stale_listings = link_diff.where("is_changed").selectExpr(
            "explode(array(listing, lower(directory))) AS listing"
        )
        stale_listings = materialize(stale_listings.distinct(), "stale-lists")
        if stale_listings.isEmpty() and self.links.is_ready():
            self.files.upsert(race_files, tag)
            return

        # Materializing writes the race pages before any listing links to them.
        race_files = materialize(race_files, "race-files")
        links = link_diff.where("is_current").select(*_LINKS_SCHEMA.names)
        self.files.upsert(
            race_files.union(self._relink(charts, links, stale_listings, published)),
            tag,
        )
        # Write the links last, so a batch replayed after a failure detects the same changes.
        self.links.replace_keys(charts, links, tag)

    def _compared_links(self, charts: DataFrame) -> DataFrame:
        """Diff the charts' current and stored links, flagging each distinct link with ``is_current`` and ``is_changed``."""
        starters = parse_starters(charts).selectExpr("*", "bigint(race) AS session_key")
        current_links = build_race_links(
            starters.select("*", *alias_exprs(page=render_request(RACE_PAGE_FILENAME)))
        )
        stored_links = self.links.read().join(charts, "page", "left_semi")
        return (
            current_links.selectExpr("*", "true AS is_new")
            .unionByName(stored_links.selectExpr("*", "false AS is_new"))
            .groupBy(*_LINKS_SCHEMA.names)
            .agg(
                *alias_exprs(
                    is_current="bool_or(is_new)",
                    is_changed="bool_or(is_new) = bool_and(is_new)",
                )
            )
        )

    def _relink(
        self,
        charts: DataFrame,
        links: DataFrame,
        stale_listings: DataFrame,
        published: DataFrame,
    ) -> DataFrame:
        """Re-render ``stale_listings`` with the charts' new links and return their ``files`` rows; see :meth:`_written`."""
        other_links = self.links.read().join(charts, "page", "left_anti")
        listing_pages = materialize(
            render_listing_pages(
                other_links.unionByName(links), self._links_per_page, stale_listings
            ),
            "lists",
        )
        stale_pages = published.join(stale_listings, "listing", "left_semi").select(
            "page"
        )
        # Join only page names, so the materialized HTML is written without a shuffle.
        return self._written(
            listing_pages, stale_pages.join(listing_pages, "page", "left_anti")
        )

    def _written(self, pages: DataFrame, obsolete_pages: DataFrame) -> DataFrame:
        """Return rows for ``files``. Evaluating them writes ``pages`` and replaces ``obsolete_pages`` with a notice."""
        combined = pages.select("page", "listing", "html").unionByName(
            obsolete_pages.select("page"), allowMissingColumns=True
        )
        combined = combined.select(
            "page",
            "listing",
            *alias_exprs(
                is_withdrawn="html IS NULL", html=f"coalesce(html, {_WITHDRAWN_PAGE})"
            ),
        )
        return write_documents(combined, self.pages_folder, "page", "html")
