"""Data quality reports for the stored tables and the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.text import normalize_text
from racetrace.jobs.quarantine import validate_positions
from racetrace.operators.events import starters
from racetrace.plans.defaults import CARS, TEAMS
from racetrace.plans.logs import load_timelines
from racetrace.racing import quality
from racetrace.racing.log import filter_by_sessions, races, with_instant
from racetrace.sources import health, resources
from racetrace.sources.http import CallPolicy
from racetrace.sources.responses import answers, explode_records, get_position_calls
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import materialize, new_work_folder


def position_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid position records, quarantine the rest, and return each record's validation result."""
    tables = Tables(spark, data_dir)
    validated = validate_positions(
        tables.positions, tables.sessions, new_work_folder(spark, "screened")
    )
    return validated.rows.select("session_key", "src_seq", "copies", "verdict")


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that the denormalized table silently drops, duplicates or assigns to a different meeting."""
    return quality.audit_referential_integrity(**Tables(spark, data_dir).season())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records arrived out of order in each session, and how late they were."""
    return quality.summarise_late_arrivals(Tables(spark, data_dir).positions)


def order_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each session's reconstructed running order is a valid ranking at every event."""
    return (
        load_timelines(Tables(spark, data_dir))
        .rankings()
        .groupBy("session_key")
        .agg(
            *alias_exprs(
                starters="max(starters)",
                events="count(*)",
                unsound_events="count_if(NOT sound)",
                first_unsound_event="min(IF(sound, NULL, event_no))",
                final_sound="max_by(sound, event_no)",
            )
        )
    )


def lineup_validation(
    spark: SparkSession, data_dir: str, cars: int = CARS, teams: int = TEAMS
) -> DataFrame:
    """Check that each race starts with the expected number of cars and teams."""
    tables = Tables(spark, data_dir)
    sessions = races(tables.sessions)
    entries = tables.drivers.select(
        "session_key", "driver_number", "team_name"
    ).distinct()
    lineups = (
        starters(with_instant(filter_by_sessions(tables.positions, sessions)))
        .join(entries, ["session_key", "driver_number"], "left")
        .select(
            "session_key",
            "driver_number",
            *alias_exprs(team=f"nullif({normalize_text('team_name')}, '')"),
        )
    )
    return (
        lineups.unionByName(sessions.select("session_key"), allowMissingColumns=True)
        .groupBy("session_key")
        .agg(
            *alias_exprs(
                starters="count(driver_number)",
                teams="count(DISTINCT team)",
                without_team="count(driver_number) - count(team)",
            )
        )
        .selectExpr("*", f"starters = {cars:d} AND teams = {teams:d} AS valid")
    )


def refetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position facts that the feeds have added or removed since a session was stored."""
    tables = Tables(spark, data_dir)
    stored_sessions = tables.positions.select("session_key").distinct()
    calls = filter_by_sessions(get_position_calls(tables.responses), stored_sessions)
    resource = resources.POSITIONS.only("driver_number", "position", "date")
    refetched = materialize(answers(calls, resource, ["session_key"]), "answers")
    return quality.diff_position_facts(
        filter_by_sessions(tables.positions, refetched),
        explode_records(refetched, "session_key"),
    )


def crawl_failure_report(
    spark: SparkSession, data_dir: str, min_interval: float = CallPolicy.min_interval
) -> DataFrame:
    """Report call outcomes, requests without a successful response, and rate limit violations per feed."""
    return health.build_call_report(
        Tables(spark, data_dir).responses, resources.POSITIONS, min_interval
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each resource's payloads."""
    return health.profile_fields(Tables(spark, data_dir).responses)
