"""The command line: one subcommand per job, and ``run`` for any named plan."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from racetrace import schemas
from racetrace.jobs import stages
from racetrace.jobs.archive import archive_races
from racetrace.jobs.call_log import (
    CallLog,
    LoggedFeeds,
    crawl_into_log,
    retry_unanswered,
)
from racetrace.jobs.charts import (
    publish_chart_pages,
    publish_site,
    publish_weather_charts,
)
from racetrace.jobs.handoff import take_over
from racetrace.jobs.history import ResultHistory
from racetrace.jobs.hot_sessions import SUMMARY_FOLDER, LogSummary
from racetrace.jobs.layouts import BucketedLog, PartitionedLog
from racetrace.jobs.load import SeasonStore, load_season, refresh_season
from racetrace.jobs.refresh import PositionStore, SessionStore, TimelineStore
from racetrace.jobs.season import STAGES, run_season
from racetrace.plans import discover_plans
from racetrace.racing.log import RACE, races, filter_by_session_name
from racetrace.racing.pages import PLOT_WIDTH
from racetrace.session import build_session
from racetrace.sources import feed_source
from racetrace.sources.feeds import (
    SequentialReplayFeeds,
    Feeds,
    LiveFeeds,
    RecordedFeeds,
)
from racetrace.sources.http import CallPolicy
from racetrace.sources.json_splits import read_large_json_arrays
from racetrace.sources.resources import RESOURCES_BY_TABLE
from racetrace.sources.tables import Tables
from racetrace.storage.catalog import Database
from racetrace.storage.formats import JSON_RECORDS, PARQUET
from racetrace.storage.partitioned import ROWS_PER_PARTITION
from racetrace.streaming.activity import ActionBursts, ChangeRate
from racetrace.streaming.ingest import PositionDedup, ResponseIngest
from racetrace.streaming.job import read_file_stream
from racetrace.streaming.live import LiveStandings, LiveTimelines
from racetrace.streaming.load_status import LoadStatus
from racetrace.streaming.site import LiveSite
from racetrace.streaming.transfer import FolderTransfer, ReloadTransfer
from racetrace.streaming.weather import WeatherMatch

Arguments = argparse.Namespace

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON_RECORDS)}

# Per stream job: its class, the schemas of its input folders, and what it needs of the stored sessions.
_STREAMS = {
    "responses": (ResponseIngest, [schemas.RESPONSES], None),
    "load-status": (LoadStatus, [schemas.RESPONSES], None),
    "dedup": (PositionDedup, [schemas.POSITIONS], None),
    "standings": (LiveStandings, [schemas.POSITIONS], None),
    "timelines": (LiveTimelines, [schemas.POSITIONS], races),
    "change-rate": (ChangeRate, [schemas.POSITIONS], lambda sessions: sessions),
    "bursts": (ActionBursts, [schemas.POSITIONS], None),
    "weather": (WeatherMatch, [schemas.POSITIONS, schemas.WEATHER], None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("racetrace").setLevel(logging.INFO)
    if args.handler is None:
        for name, plan in discover_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
    else:
        args.handler(build_session(args.master), args)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Compute a named plan, and show its first rows or write all of them."""
    _show_or_write(
        discover_plans()[args.plan](spark, args.tables, **dict(args.set)), args
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Crawl a season into the four tables, keeping live calls in the target's call log, and print their folder."""
    store = load_season(
        spark,
        _build_logged_feeds(spark, args),
        args.year,
        args.target,
        args.keep_undeclared,
    )
    store.summary().orderBy("load_status", "base_url").show(truncate=False)
    print(store.folder())


def _crawl(spark: SparkSession, args: Arguments) -> None:
    """Call all of a season's requests again, into the target's call log, and show those that stay unanswered."""
    calls = CallLog(spark, args.target)
    crawl_into_log(_build_unreliable_feeds(spark, args, calls), args.year, calls).show(
        truncate=False
    )


def _retry(spark: SparkSession, args: Arguments) -> None:
    """Call only the requests that the target's call log leaves unanswered, and show those that stay so."""
    calls = CallLog(spark, args.target)
    retry_unanswered(
        _build_unreliable_feeds(spark, args, calls), args.year, calls
    ).show(truncate=False)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge a call log, by default the target's, into the target's four tables, and print their folder."""
    store = SeasonStore(spark, args.target)
    if args.tables is not None and not store.is_ready():
        store.fill(Tables(spark, args.tables))
    responses = Tables(spark, args.recorded or args.target).responses
    feeds = refresh_season(store, responses, args.year, args.keep_undeclared)
    feeds.orderBy("load_status", "base_url").show(truncate=False)
    print(store.folder())


def _season(spark: SparkSession, args: Arguments) -> None:
    """Go from the feeds to the timeline of every race of a season, resuming an unfinished run."""
    run_season(
        spark,
        _build_logged_feeds(spark, args),
        args.year,
        args.session_name,
        args.target,
        args.stop_after,
    )


def _flatten(spark: SparkSession, args: Arguments) -> None:
    """Publish the flat table for the transform stage; with --json as records that other readers can use too."""
    export = stages.flat_export(spark, args.target, with_arrival_order=True)
    stages.publish_flat(
        Tables(spark, args.tables),
        export if args.json else stages.flat_table(spark, args.target),
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Take over a published flat table and number one location's race, or each location's."""
    stages.transform_race(
        stages.published_flat(spark, args.upstream),
        args.session_name,
        args.location,
        args.target,
    )


def _chart(spark: SparkSession, args: Arguments) -> None:
    """Take over one location's numbered race, publish its chart points and its page, and print the page's folder."""
    numbered = stages.numbered_race(spark, args.upstream)
    palette = Tables(spark, args.tables).palette
    if len(take_over(numbered).select("location").distinct().take(2)) > 1:
        raise SystemExit("a chart shows one location; run transform with --location")
    stages.chart_race(numbered, palette, args.target)
    print(stages.draw_race(numbered, palette, args.target).folder)


def _trace(spark: SparkSession, args: Arguments) -> None:
    """Take over numbered races, and publish their records in order with whether each one is charted."""
    stages.trace_race(stages.numbered_race(spark, args.upstream), args.target)


def _pages(spark: SparkSession, args: Arguments) -> None:
    """Write a chart page for every race, with --weather also its bands of weather, and print their folder."""
    tables = Tables(spark, args.tables)
    sessions = filter_by_session_name(tables.sessions, args.session_name)
    publish = publish_weather_charts if args.weather else publish_chart_pages
    print(publish(tables, sessions, args.target, args.steps).folder)


def _site(spark: SparkSession, args: Arguments) -> None:
    """Write the chart pages with lists by season, location and driver, and print the folder of index.html."""
    tables = Tables(spark, args.tables)
    print(
        publish_site(
            tables,
            filter_by_session_name(tables.sessions, args.session_name),
            args.target,
            args.steps,
        ).folder
    )


def _live_site(spark: SparkSession, args: Arguments) -> None:
    """Keep the site current from a folder in which position files arrive, and print the folder of index.html."""
    tables = Tables(spark, args.tables)
    site = LiveSite(
        args.target,
        tables,
        filter_by_session_name(tables.sessions, args.session_name),
        args.steps,
    )
    print(site.pages_folder)
    positions = read_file_stream(
        spark, args.input, schemas.POSITIONS, args.files_per_batch
    )
    site.start(positions, every=args.every).awaitTermination()


def _history(spark: SparkSession, args: Arguments) -> None:
    """Extend the stored history of race results by a call log, or give the results as they were known at a time."""
    history = ResultHistory(spark, args.target)
    if args.recorded is not None:
        history.apply(Tables(spark, args.recorded).responses)
    _show_or_write(
        history.table.read() if args.as_of is None else history.as_of(args.as_of), args
    )


def _partition(spark: SparkSession, args: Arguments) -> None:
    """Store the log in partitions by session name, location and year, for the select command."""
    stored = PartitionedLog(spark, args.target)
    tables = Tables(spark, args.tables)
    if args.refresh or args.since:
        print(
            "refreshed"
            if stored.refresh(tables, args.since, args.rows_per_partition)
            else "up to date"
        )
    else:
        stored.publish(tables, args.rows_per_partition)


def _select(spark: SparkSession, args: Arguments) -> None:
    """Give the flat rows of the sessions that meet a condition, reading only their partitions."""
    _show_or_write(PartitionedLog(spark, args.upstream).flat(args.condition), args)


def _bucket(spark: SparkSession, args: Arguments) -> None:
    """Store the calendar and the log in matching sorted buckets, for the sql command."""
    stored = BucketedLog(spark, args.target)
    tables = Tables(spark, args.tables)
    if not (args.refresh or args.since):
        stored.publish(tables, args.buckets)
    elif args.buckets is not None:
        raise SystemExit("a refresh keeps the number of buckets")
    else:
        print("refreshed" if stored.refresh(tables, args.since) else "up to date")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the bucketed calendar and records, whose join session_data needs no shuffle."""
    with Database.temporary(spark) as database:
        BucketedLog(spark, args.upstream).attach(database)
        _show_or_write(database.query(args.query), args)


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Add the tables' log to a summary of hot sessions. Timelines use one that lies beside their tables."""
    summary = LogSummary(spark, args.target or f"{args.tables}/{SUMMARY_FOLDER}")
    summary.add(Tables(spark, args.tables).positions, args.load)
    _show_or_write(summary.hot_sessions(args.min_share, args.parts), args)


def _decode(spark: SparkSession, args: Arguments) -> None:
    """Decode files that are one JSON array each, however long, keeping each record's index."""
    _show_or_write(
        read_large_json_arrays(
            spark,
            args.path,
            args.resource and RESOURCES_BY_TABLE[args.resource][0].schema,
        ),
        args,
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write the race records of some seasons, or of all, to an archive with a folder per season."""
    archive_races(Tables(spark, args.tables), args.target, args.years)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the tables' call log into stores of sessions, positions and timelines, filling them at first use."""
    tables = Tables(spark, args.tables)
    sessions = SessionStore(spark, args.target)
    if not sessions.table.is_ready():
        sessions.fill(tables.sessions)
    sessions.upsert(tables.responses)
    for store in (
        PositionStore(spark, f"{args.target}/positions"),
        TimelineStore(spark, f"{args.target}/timelines"),
    ):
        if not store.table.is_ready():
            store.fill(tables.positions)
        store.refresh(tables.responses)


def _transfer(spark: SparkSession, args: Arguments) -> None:
    """Move an upstream folder of position files once, if it is marked ready."""
    was_ready = FolderTransfer(
        spark, args.target, args.upstream, schemas.POSITIONS
    ).run(args.run_number)
    print("up to date" if was_ready else "upstream is not ready")


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Replace the target with each finished load of an upstream table of positions, once."""
    ReloadTransfer(spark, args.target, args.upstream, schemas.POSITIONS).run(
        args.run_number, args.every
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a stream job on folders in which Parquet files arrive."""
    job_class, inputs, pick_sessions = _STREAMS[args.job]
    if len(args.inputs) != len(inputs):
        raise SystemExit(f"{args.job} reads {len(inputs)} input folder(s)")
    if pick_sessions is not None and args.tables is None:
        raise SystemExit(f"{args.job} needs --tables for the sessions")
    static = (
        []
        if pick_sessions is None
        else [pick_sessions(Tables(spark, args.tables).sessions)]
    )
    streams = [
        read_file_stream(spark, *source, args.files_per_batch)
        for source in zip(args.inputs, inputs, strict=True)
    ]
    job_class(spark, args.target, *static).start(
        *streams, every=args.every
    ).awaitTermination()


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Ask live feeds for some sessions' positions, once or --every so often, and keep each newest good answer."""
    feed_source.register(spark)
    asked = {
        "resource": "positions",
        "session_key": ",".join(map(str, args.sessions)),
        "min_interval": args.interval,
    }
    reader = spark.readStream.format(feed_source.FORMAT).options(
        **asked, raw=True, poll_interval=0
    )
    calls = reader.option("paths", json.dumps(args.feed)).load()
    ResponseIngest(spark, args.target).start(calls, every=args.every).awaitTermination()


def _show_or_write(result: DataFrame, args: Arguments) -> None:
    if args.output is None:
        result.show(truncate=60)
    else:
        _FORMATS[args.format].write(result, args.output)


def _build_logged_feeds(spark: SparkSession, args: Arguments) -> Feeds:
    if args.recorded is not None:
        return RecordedFeeds(Tables(spark, args.recorded).responses)
    return LoggedFeeds(
        _build_live_feeds(spark, args), CallLog(spark, args.target), args.year
    )


def _build_unreliable_feeds(
    spark: SparkSession, args: Arguments, calls: CallLog
) -> Feeds:
    if args.recorded is not None:
        return SequentialReplayFeeds(
            Tables(spark, args.recorded).responses, calls.responses
        )
    return _build_live_feeds(spark, args)


def _build_live_feeds(spark: SparkSession, args: Arguments) -> Feeds:
    base_urls = spark.createDataFrame([(url,) for url in args.feed], "base_url string")
    return LiveFeeds(base_urls, CallPolicy(min_interval=args.interval))


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="racetrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("plans", help="List the named plans.").set_defaults(
        handler=None
    )

    options = {
        "--tables": {"required": True, "help": "folder of the stored tables"},
        "--target": {"required": True, "help": "folder that the job writes to"},
        "--upstream": {"required": True, "help": "target of the stage before"},
        "--year": {"required": True, "type": int},
        "--location": {"help": "by default, every location"},
        "--session-name": {"default": RACE},
        "--keep-undeclared": {
            "action": "store_true",
            "help": "also store the fields that the schemas lack",
        },
        "--steps": {
            "type": int,
            "default": PLOT_WIDTH,
            "help": "draw races with more events in this many steps",
        },
        "--output": {
            "help": "new folder for the result; by default its first rows are shown"
        },
        "--format": {"choices": _FORMATS, "default": PARQUET.name},
        "--every": {
            "help": 'keep running, with a batch every so often, such as "10 seconds"'
        },
        "--files-per-batch": {"type": int},
        "--run-number": {"type": int, "default": 1},
        "--refresh": {
            "action": "store_true",
            "help": "write only the sessions whose records have changed",
        },
        "--since": {
            "metavar": "TABLES",
            "help": "refresh, comparing only what followed this folder of a season store",
        },
    }

    def command(
        handler: Callable[[SparkSession, Arguments], None], *names: str
    ) -> argparse.ArgumentParser:
        spelled = handler.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            spelled, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for name in names:
            subparser.add_argument(name, **options[name])
        return subparser

    result = ("--output", "--format")
    run = command(_run, "--tables", *result)
    run.add_argument("plan", choices=discover_plans(), metavar="plan")
    run.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )

    load = command(_load, "--year", "--target", "--keep-undeclared")
    season = command(_season, "--year", "--session-name", "--target")
    season.add_argument("--stop-after", choices=STAGES)
    for crawling in (
        load,
        season,
        command(_crawl, "--year", "--target"),
        command(_retry, "--year", "--target"),
    ):
        source = crawling.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--feed",
            action="append",
            metavar="BASE_URL",
            help="a live feed; may be repeated",
        )
        source.add_argument(
            "--recorded", metavar="TABLES", help="folder with the call log to replay"
        )
        crawling.add_argument(
            "--interval",
            type=float,
            default=CallPolicy.min_interval,
            help="seconds between calls",
        )

    refresh = command(_refresh, "--year", "--target", "--keep-undeclared")
    refresh.add_argument(
        "--recorded", metavar="TABLES", help="folder with the call log to merge"
    )
    refresh.add_argument(
        "--tables",
        help="folder of the tables to start from, if the target has none yet",
    )

    command(_flatten, "--tables", "--target").add_argument(
        "--json", action="store_true"
    )
    command(_transform, "--upstream", "--session-name", "--location", "--target")
    command(_chart, "--upstream", "--tables", "--target")
    command(_trace, "--upstream", "--target")
    command(_pages, "--tables", "--session-name", "--target", "--steps").add_argument(
        "--weather", action="store_true"
    )
    command(_site, "--tables", "--session-name", "--target", "--steps")
    command(_archive, "--tables", "--target").add_argument(
        "--years", type=int, nargs="+"
    )
    command(_merge, "--tables", "--target")
    command(_transfer, "--upstream", "--target", "--run-number")
    command(_follow, "--upstream", "--target", "--run-number", "--every")

    history = command(_history, "--target", *result)
    history.add_argument(
        "--recorded", metavar="TABLES", help="folder with the call log to take in"
    )
    history.add_argument(
        "--as-of", type=datetime.fromisoformat, help="such as 2025-01-01T12:00:00+00:00"
    )

    partition = command(_partition, "--tables", "--target", "--refresh", "--since")
    partition.add_argument("--rows-per-partition", type=int, default=ROWS_PER_PARTITION)
    command(_select, "--upstream", *result).add_argument(
        "condition", help="SQL, such as year = 2023"
    )
    command(_bucket, "--tables", "--target", "--refresh", "--since").add_argument(
        "--buckets", type=int
    )
    command(_sql, "--upstream", *result).add_argument("query")

    summarise = command(_summarise, "--tables", *result)
    summarise.add_argument(
        "--target", help="folder of the summary; by default it lies beside the tables"
    )
    summarise.add_argument(
        "--load",
        default="first",
        help="a name for this load, which is counted only once",
    )
    summarise.add_argument(
        "--min-share",
        type=float,
        default=0.005,
        help="of all records, for a session to be listed",
    )
    summarise.add_argument("--parts", type=int, default=10)

    decode = command(_decode, *result)
    decode.add_argument("path", help="a file, or a folder of files")
    decode.add_argument(
        "--resource",
        choices=RESOURCES_BY_TABLE,
        help="decode its fields; by default all that occur",
    )

    poll = command(_poll, "--target", "--every")
    poll.add_argument("sessions", type=int, nargs="+", metavar="session_key")
    poll.add_argument(
        "--feed",
        action="append",
        required=True,
        metavar="BASE_URL",
        help="may be repeated",
    )
    poll.add_argument(
        "--interval",
        type=float,
        default=CallPolicy.min_interval,
        help="seconds between calls",
    )

    batches = ("--every", "--files-per-batch")
    command(
        _live_site, "--tables", "--session-name", "--target", "--steps", *batches
    ).add_argument("input")
    stream = command(_stream, "--target", *batches)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "inputs",
        nargs="+",
        help="the input folder; for weather, positions and then weather",
    )
    stream.add_argument(
        "--tables", help="folder of the stored tables, for timelines and change-rate"
    )
    return parser
