"""Feed ingestion plans. Responses are replayed from the call log in ``data_dir`` instead of the remote API."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.requests import render_request
from racetrace.jobs.call_log import CallLog, crawl_into_log, retry_unanswered
from racetrace.jobs.crawl import crawl_season
from racetrace.jobs.load import load_season
from racetrace.jobs.quarantine import validate_responses
from racetrace.operators.json_leaves import flatten_json
from racetrace.operators.reshape import union_batches
from racetrace.plans.defaults import BASE_URL, YEAR
from racetrace.session import temporary_settings
from racetrace.sources import resources, rest
from racetrace.sources.feeds import SequentialReplayFeeds, RecordedFeeds
from racetrace.sources.json_splits import LONG_BODY_BYTES, SPLIT_BYTES
from racetrace.sources.long_answers import LONG_BODY_BYTES_SETTING
from racetrace.sources.responses import answers, explode_records
from racetrace.sources.tables import Tables
from racetrace.storage.workspace import new_work_folder


def rest_scan(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Fetch a season's meetings from every feed, and report feeds without a successful response."""
    work_dir = new_work_folder(spark, "meetings")
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    meetings = rest.fetch_from_all_feeds(
        feeds, resources.MEETINGS, {"year": year}, f"{work_dir}/meetings"
    )
    rest.report_problems([meetings], f"{work_dir}/problems")
    return meetings.records()


def fanout_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the sessions of every meeting that a feed lists for any season, once per listing."""
    work_dir = new_work_folder(spark, "sessions")
    responses = Tables(spark, data_dir).responses
    meetings = explode_records(
        answers(responses, resources.MEETINGS.only("meeting_key")), "base_url"
    )
    resource = resources.SESSIONS.only(
        "session_key", "session_name", "session_type", "date_start", "date_end"
    )
    sessions = rest.fetch_per_parent(
        RecordedFeeds(responses), meetings, resource, f"{work_dir}/sessions"
    )
    rest.report_problems([sessions], f"{work_dir}/problems")
    return sessions.records("meeting_key")


def throttled_nested_fetch(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Fetch a season's position records via its meetings and sessions, keeping the parent keys.

    Rate limiting is handled by the feeds: live feeds throttle their calls, recorded feeds do not need to.
    """
    work_dir = new_work_folder(spark, "positions")
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    meetings = rest.fetch_from_all_feeds(
        feeds,
        resources.MEETINGS.only("meeting_key"),
        {"year": year},
        f"{work_dir}/meetings",
    )
    child_resources = [
        resources.SESSIONS.only("session_key"),
        resources.POSITIONS.only("driver_number", "position", "date"),
    ]
    positions, levels = rest.fetch_hierarchy(feeds, meetings, child_resources, work_dir)
    rest.report_problems(levels, f"{work_dir}/problems")
    return positions


def split_answer_fetch(
    spark: SparkSession, data_dir: str, year: int = YEAR, long_bytes: int = 1 << 16
) -> DataFrame:
    """Fetch a season's position records with their parent keys, decoding bodies over ``long_bytes`` in chunks."""
    with temporary_settings(spark, {LONG_BODY_BYTES_SETTING: long_bytes}):
        return throttled_nested_fetch(spark, data_dir, year)


def season_load(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Load a season from every feed and return the stored row counts per feed."""
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    return (
        load_season(spark, feeds, year, new_work_folder(spark, "season"))
        .summary()
        .drop("cause")
    )


def season_load_resume(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Crawl a season up to its sessions, resume in a second run, and return each request's outcome."""
    work_dir = new_work_folder(spark, "crawl")
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    crawl_season(feeds, year, work_dir, stop_after="sessions")
    return crawl_season(feeds, year, work_dir).ledger()


def recorded_crawl_retry(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Crawl a season twice, replaying recorded failures, then retry failed requests and return the call log."""
    call_log = CallLog(spark, new_work_folder(spark, "call-log"))
    feeds = SequentialReplayFeeds(Tables(spark, data_dir).responses, call_log.responses)
    for job in (crawl_into_log, crawl_into_log, retry_unanswered):
        job(feeds, year, call_log)
    body_bytes_expr = "bigint(octet_length(body)) AS body_bytes"
    return call_log.table.read().selectExpr(
        "base_url",
        "request",
        "run_no",
        "status",
        "records IS NOT NULL AS good",
        body_bytes_expr,
        "records",
    )


def undeclared_fields_load(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load a season, keeping fields that are not in the declared schemas, and return their flattened values."""
    feeds = RecordedFeeds(Tables(spark, data_dir).responses)
    store = load_season(
        spark, feeds, year, new_work_folder(spark, "season"), keep_undeclared=True
    )
    undeclared_dfs = (
        store.table(name)
        .withColumn("year", lit(year))
        .select(
            "base_url",
            *alias_exprs(request=render_request(resource.template)),
            "src_seq",
            resources.UNDECLARED,
        )
        for name, (resource, _) in resources.RESOURCES_BY_TABLE.items()
    )
    return flatten_json(
        reduce(DataFrame.union, undeclared_dfs).dropna().distinct(),
        resources.UNDECLARED,
    )


def json_decode(
    spark: SparkSession,
    data_dir: str,
    split_bytes: int = SPLIT_BYTES,
    long_bytes: int = LONG_BODY_BYTES,
) -> DataFrame:
    """Decode position responses into typed records.

    A response without records yields one row with ``src_seq`` -1 and the reason in ``outcome``.
    """
    responses = Tables(spark, data_dir).responses
    validated = validate_responses(
        responses,
        resources.POSITIONS,
        new_work_folder(spark, "decoded"),
        split_bytes,
        long_bytes,
    )
    return explode_records(
        validated.rows, "response_id", "outcome", keep_empty=True
    ).selectExpr(
        "response_id",
        "coalesce(src_seq, -1) AS src_seq",
        "outcome",
        *resources.POSITIONS.schema.names,
    )


def request_urls(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Build the child request URLs for the stored meetings and sessions, flagging those whose data is missing."""
    tables = Tables(spark, data_dir)

    def build_requests(
        resource: resources.Resource, key: str, parents: DataFrame, children: DataFrame
    ) -> DataFrame:
        return (
            parents.selectExpr(key, "true AS is_parent")
            .union(children.selectExpr(key, "false"))
            .groupBy(key)
            .agg(
                *alias_exprs(stored="bool_or(is_parent)", missing="bool_and(is_parent)")
            )
            .where("stored")
            .select(
                *alias_exprs(
                    resource=literal(resource.name),
                    parent_key=key,
                    url=f"{literal(base_url)} || {render_request(resource.template)}",
                    missing="missing",
                )
            )
        )

    return (
        build_requests(
            resources.SESSIONS, "meeting_key", tables.meetings, tables.sessions
        )
        .union(
            build_requests(
                resources.WEATHER, "meeting_key", tables.meetings, tables.weather
            )
        )
        .union(
            build_requests(
                resources.POSITIONS, "session_key", tables.sessions, tables.positions
            )
        )
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and fetched weather records by column name, as their schemas differ."""
    tables = Tables(spark, data_dir)
    fetched = explode_records(answers(tables.responses, resources.WEATHER))
    return union_batches(
        tables.weather.selectExpr("'stored' AS origin", "*"),
        fetched.selectExpr("'fetched' AS origin", "*"),
    ).drop("src_seq")
