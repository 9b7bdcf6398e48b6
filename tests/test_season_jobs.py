"""Tests for the stored output and restart behavior of the crawl, load and end-to-end season jobs."""

from __future__ import annotations

import pytest

from racetrace import schemas
from racetrace.jobs.call_log import CallLog, crawl_into_log, retry_unanswered
from racetrace.jobs.crawl import crawl_season
from racetrace.jobs.load import STORED_SCHEMAS, SeasonStore, load_season, refresh_season
from racetrace.jobs.season import run_season
from racetrace.plans.loading import undeclared_fields_load
from racetrace.plans.stores import table_query
from racetrace.plans.timelines import forward_fill
from racetrace.sources.feeds import SequentialReplayFeeds, RecordedFeeds
from racetrace.sources.tables import Tables
from racetrace.storage import versioned
from tests.support import (
    FEED,
    timestamp_at,
    call,
    make_df,
    position,
    collect_tuples,
    write_tables,
)

BROKEN_FEED = "https://two.example/"
POSITION_RECORDS = [
    {"driver_number": 7, "position": 2, "date": timestamp_at(0)},
    {"driver_number": 7, "position": 1, "date": timestamp_at(5)},
]
CALLS = [
    call(1, "meetings?year=2023", [{"meeting_key": 1}]),
    call(2, "sessions?meeting_key=1", [{"session_key": 10, "session_name": "Race"}]),
    call(3, "position?session_key=10", POSITION_RECORDS),
    call(4, "weather?meeting_key=1", [{"pressure": 1000}]),
    call(5, "meetings?year=2023", [{"meeting_key": 2}], feed=BROKEN_FEED),
    call(6, "sessions?meeting_key=2", "", status=500, feed=BROKEN_FEED),
    call(7, "weather?meeting_key=2", [{}], feed=BROKEN_FEED),
]
RECOVERY_CALLS = [
    call(8, "sessions?meeting_key=2", [{"session_key": 20}], feed=BROKEN_FEED),
    call(9, "position?session_key=20", [], feed=BROKEN_FEED),
]


class SpyFeeds(RecordedFeeds):
    """Test spy that records requests and optionally raises ConnectionError for the `fail_at` resource."""

    def __init__(self, spark, calls, fail_at=None):
        super().__init__(make_df(spark, schemas.RESPONSES, calls))
        self.asked, self._fail_at = [], fail_at

    def call(self, requests, resource):
        if resource.name == self._fail_at:
            raise ConnectionError(resource.name)
        self.asked += [row.request for row in requests.collect()]
        return super().call(requests, resource)


def test_restarted_crawl_requests_only_missing_data(spark, tmp_path):
    assert (
        crawl_season(
            SpyFeeds(spark, CALLS), 2023, str(tmp_path), stop_after="sessions"
        ).feed_status
        is None
    )

    resumed_feeds = SpyFeeds(spark, CALLS + RECOVERY_CALLS)
    status_df = crawl_season(resumed_feeds, 2023, str(tmp_path)).feed_status
    assert sorted(resumed_feeds.asked) == [
        "position?session_key=10",
        "weather?meeting_key=1",
        "weather?meeting_key=2",
    ]
    assert collect_tuples(status_df.select("base_url", "load_status")) == [
        (FEED, "ready"),
        (BROKEN_FEED, "error"),
    ]

    retry_feeds = SpyFeeds(spark, CALLS + RECOVERY_CALLS)
    crawl = crawl_season(retry_feeds, 2023, str(tmp_path), retry_failed=True)
    assert retry_feeds.asked == ["sessions?meeting_key=2", "position?session_key=20"]
    assert collect_tuples(crawl.ledger().select("response_id")) == [
        (n,) for n in (1, 2, 3, 4, 5, 7, 8, 9)
    ]
    assert collect_tuples(crawl.feed_status.select("load_status")) == [
        ("ready",),
        ("ready",),
    ]


def test_load_requires_weather_and_excludes_failed_feeds(spark, tmp_path):
    store = SeasonStore(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        load_season(
            spark, SpyFeeds(spark, CALLS, fail_at="weather"), 2023, str(tmp_path)
        )
    assert (store.is_ready(), store.table("positions").count()) == (False, 0)

    resumed_feeds = SpyFeeds(spark, CALLS)
    load_season(spark, resumed_feeds, 2023, str(tmp_path))
    assert sorted(resumed_feeds.asked) == [
        "weather?meeting_key=1",
        "weather?meeting_key=2",
    ]
    assert collect_tuples(store.summary()) == [
        (FEED, "ready", 1, 1, 2, 1, None),
        (BROKEN_FEED, "error", 0, 0, 0, 0, "unanswered: sessions?meeting_key=2"),
    ]
    assert collect_tuples(forward_fill(spark, store.folder())) == [
        (10, 1, 7, 2),
        (10, 2, 7, 1),
    ]

    load_season(
        spark,
        SpyFeeds(
            spark, [*CALLS, call(10, "position?session_key=10", POSITION_RECORDS[1:])]
        ),
        2023,
        str(tmp_path),
    )
    assert collect_tuples(store.table("positions").select("src_seq", "position")) == [
        (0, 1)
    ]


def test_season_job_resumes_at_first_incomplete_stage(spark, tmp_path):
    assert not run_season(
        spark, SpyFeeds(spark, CALLS), 2023, "Race", str(tmp_path), "flatten"
    ).is_ready()
    flattened_files = set(tmp_path.glob("session_data/**/*"))

    timelines = run_season(
        spark, SpyFeeds(spark, [], fail_at="meetings"), 2023, "Race", str(tmp_path)
    )
    assert collect_tuples(timelines.read()) == [
        (FEED, 10, 1, 7, 2),
        (FEED, 10, 2, 7, 1),
    ]
    assert set(tmp_path.glob("session_data/**/*")) == flattened_files


def test_retry_sends_only_requests_that_never_succeeded(spark, tmp_path):
    meetings_request = "meetings?year=2023"
    sessions_request_1 = "sessions?meeting_key=1"
    sessions_request_2 = "sessions?meeting_key=2"
    recorded_calls = [
        call(1, meetings_request, [{"meeting_key": 1}, {"meeting_key": 1}, {}]),
        call(2, meetings_request, [{"meeting_key": 2}]),
        call(3, sessions_request_1, "", status=503),
        call(4, sessions_request_1, [{"session_key": 10}, {"session_key": 20}]),
        call(5, sessions_request_2, [{"session_key": 20}]),
        call(6, "position?session_key=10", POSITION_RECORDS),
        call(7, "position?session_key=20", []),
        call(8, "weather?meeting_key=2", []),
    ]
    call_log = CallLog(spark, str(tmp_path))
    feeds = SequentialReplayFeeds(
        make_df(spark, schemas.RESPONSES, recorded_calls), call_log.responses
    )
    crawl_into_log(feeds, 2023, call_log)
    crawl_into_log(feeds, 2023, call_log)
    assert collect_tuples(retry_unanswered(feeds, 2023, call_log)) == [
        (FEED, "weather?meeting_key=1", 2, None)
    ]

    log_rows = collect_tuples(
        call_log.table.read().select(
            "response_id", "run_no", "request", "status", "records"
        )
    )
    assert [row[1:] for row in log_rows] == [
        (1, meetings_request, 200, 3),
        (1, sessions_request_1, 503, None),
        (1, "weather?meeting_key=1", None, None),
        (2, meetings_request, 200, 1),
        (2, sessions_request_2, 200, 1),
        (2, "position?session_key=20", 200, 0),
        (2, "weather?meeting_key=2", 200, 0),
        (3, sessions_request_1, 200, 2),
        (3, "position?session_key=10", 200, 2),
        (3, "weather?meeting_key=1", None, None),
    ]
    assert (
        len({row[0] for row in log_rows})
        == call_log.responses().dropna(subset="fetched_at").count()
        == 10
    )


def test_refresh_updates_all_tables_together_and_writes_only_changes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "given",
        meetings=[dict(meeting_key=key, location="Stored") for key in (1, 1, 2)],
        sessions=[dict(session_key=key, meeting_key=key // 10) for key in (10, 11, 20)],
        positions=[position(0, 0, 9, 9, session_key) for session_key in (10, 20)],
        weather=[dict(meeting_key=2, src_seq=0)],
    )
    store = SeasonStore(spark, str(tmp_path / "store"))
    store.fill(Tables(spark, input_dir))
    status_df = refresh_season(store, make_df(spark, schemas.RESPONSES, CALLS), 2023)
    assert collect_tuples(status_df.select("base_url", "cause")) == [
        (FEED, None),
        (BROKEN_FEED, "unanswered: sessions?meeting_key=2"),
    ]

    tables = Tables(spark, store.folder())
    assert collect_tuples(tables.meetings.select("meeting_key", "location")) == [
        (1, None),
        (2, "Stored"),
    ]
    assert collect_tuples(tables.sessions.select("session_key", "meeting_key")) == [
        (10, 1),
        (20, 2),
    ]
    assert collect_tuples(tables.weather.select("meeting_key")) == [(1,), (2,)]
    assert collect_tuples(forward_fill(spark, store.folder())) == [
        (10, 1, 7, 2),
        (10, 2, 7, 1),
        (20, 1, 9, 9),
    ]
    assert spark.read.parquet(f"{store.folder()}/positions.parquet").count() == 2
    result_df = table_query(
        spark, store.folder(), "SELECT session_key, position FROM positions"
    )
    assert collect_tuples(result_df) == [(10, 1), (10, 2), (20, 9)]
    assert all(str(tmp_path / "store") in file for file in result_df.inputFiles())

    files = set((tmp_path / "store").rglob("*"))
    refresh_season(store, make_df(spark, schemas.RESPONSES, CALLS), 2023)
    assert set((tmp_path / "store").rglob("*")) == files


def test_undeclared_fields_are_kept_only_on_request(spark, tmp_path):
    payload = '[7, {"date": "x", "Date": "1", "src_seq": 1, "src_seq": 2.5, "a/b~": {"c": [true, null, {"": ""}]}}]'
    input_dir = write_tables(
        tmp_path, api_responses=[*CALLS, call(10, "weather?meeting_key=1", payload)]
    )
    assert collect_tuples(undeclared_fields_load(spark, input_dir)) == [
        (FEED, "weather?meeting_key=1", 1, *leaf)
        for leaf in [
            ("/Date", "1", None, None),
            ("/a~1b~0/c/0", None, None, True),
            ("/a~1b~0/c/2/", "", None, None),
            ("/src_seq", None, 2.5, None),
        ]
    ]
    store = load_season(
        spark,
        RecordedFeeds(Tables(spark, input_dir).responses),
        2023,
        str(tmp_path / "store"),
    )
    assert collect_tuples(store.table("weather").select("date", "undeclared")) == [
        (None, None),
        ("x", None),
    ]


def test_layer_count_stays_bounded_across_repeated_refreshes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 3)
    store = SeasonStore(spark, str(tmp_path))

    def publish(records: list[dict], write_mode: str) -> list[str]:
        store.publish(
            lambda name: make_df(
                spark, STORED_SCHEMAS[name], records if name == "positions" else []
            ),
            write_mode,
        )
        return versioned.resolve_layer_folders(spark, store.folder())

    (base_layer,) = publish(
        [position(n, n, 7, 0, session=n % 10) for n in range(20_000)], versioned.FULL
    )
    for refresh_no in range(1, 11):
        layers = publish(
            [position(0, 0, 7, refresh_no, session=refresh_no % 4)],
            versioned.REPLACE_KEYS,
        )
        assert layers[0] == base_layer and len(layers) <= 3
    counts_df = (
        store.table("positions")
        .groupBy("session_key", "position")
        .count()
        .where("session_key < 5")
    )
    assert collect_tuples(counts_df) == [
        (0, 8, 1),
        (1, 9, 1),
        (2, 10, 1),
        (3, 7, 1),
        (4, 0, 2000),
    ]
