"""Restartable job that builds the timeline of every race in a season from the raw feeds."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import SparkSession

from racetrace.jobs.handoff import NotReadyError, take_over
from racetrace.jobs.load import SeasonStore, load_season
from racetrace.jobs.stages import ORDERED_SESSION_DATA
from racetrace.operators.events import LogColumns, number_events
from racetrace.operators.timeline import Timeline
from racetrace.racing.flat import flatten
from racetrace.racing.log import filter_by_session_name
from racetrace.schemas import LONG, TEXT, TIMELINE, build_schema
from racetrace.sources.feeds import Feeds
from racetrace.storage.formats import JSON_RECORDS
from racetrace.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

STAGES = ("load", "flatten", "number", "publish")

# Session keys are unique only within a feed, so sessions use the composite key (base_url, session_key).
_FEED_LOG_COLUMNS = LogColumns(group=("base_url", "session_key"), time="datetime")
_FEED_TIMELINE_SCHEMA = build_schema(*build_schema(base_url=TEXT), *TIMELINE)


def run_season(
    spark: SparkSession,
    feeds: Feeds,
    year: int,
    session_name: str,
    target: str,
    stop_after: str | None = None,
) -> VersionedTable:
    """Run the ``STAGES`` that have no output under ``target`` yet, and return the timelines table.

    A target is tied to one year and session name. Use a new target to rerun from scratch.

    Args:
        stop_after: the last stage to run in this call. The returned table is ready only after ``publish``.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; choose from {STAGES}")

    season = SeasonStore(spark, f"{target}/season")
    flattened = VersionedTable(
        spark,
        f"{target}/session_data",
        build_schema(*ORDERED_SESSION_DATA, base_url=TEXT),
    )
    numbered = VersionedTable(
        spark, f"{target}/numbered", build_schema(*_FEED_TIMELINE_SCHEMA, src_seq=LONG)
    )
    timelines = VersionedTable(
        spark, f"{target}/timelines", _FEED_TIMELINE_SCHEMA, file_format=JSON_RECORDS
    )

    def load() -> None:
        load_season(spark, feeds, year, season.versions.root)

    def write_flattened() -> None:
        if not season.is_ready():
            raise NotReadyError(season.versions.root)
        meetings, sessions, positions = map(
            season.table, ("meetings", "sessions", "positions")
        )
        flattened.replace(flatten(meetings, sessions, positions, scope=["base_url"]))

    def write_numbered() -> None:
        numbered.replace(
            number_events(
                filter_by_session_name(take_over(flattened), session_name),
                _FEED_LOG_COLUMNS,
            )
        )

    def publish() -> None:
        events = take_over(numbered).withColumnRenamed("event_no", "moment")
        timelines.replace(
            Timeline(events, replace(_FEED_LOG_COLUMNS, time="moment")).cells()
        )

    steps = [
        (season, load),
        (flattened, write_flattened),
        (numbered, write_numbered),
        (timelines, publish),
    ]
    for stage, (output, run_stage) in zip(STAGES, steps, strict=True):
        if output.is_ready():
            log.info("stage %s is already done", stage)
        else:
            run_stage()
        if stage == stop_after:
            break
    return timelines
