"""Offline tests for live crawling, using local directories as feeds or a stubbed ``urlopen``."""

from __future__ import annotations

import io
import json
import threading
import time
from itertools import pairwise
from urllib.error import HTTPError

import pyarrow as pa
import pytest

from racetrace.sources import http, resources, rest
from racetrace.sources.feeds import LiveFeeds
from racetrace.sources.http import CallPolicy
from tests.support import make_df, collect_tuples

RESPONSES = {
    "meetings?year=2023": [
        {"meeting_key": 1},
        {"meeting_key": 1},
        {"meeting_key": 2},
        {},
    ],
    "sessions?meeting_key=1": [{"session_key": key} for key in (10, 11, 12)],
    "position?session_key=10": [{"driver_number": 7}, {"driver_number": 8}],
    "position?session_key=11": [],
    "position?session_key=12": {"error": "made up for the test"},
}


@pytest.fixture
def base_urls(spark, tmp_path):
    for feed in ("a", "b"):
        (tmp_path / feed).mkdir()
        for request, body in RESPONSES.items():
            (tmp_path / feed / request).write_text(json.dumps(body))
    return make_df(
        spark,
        "base_url string",
        [(f"{(tmp_path / feed).as_uri()}/",) for feed in ("a", "b")],
    )


def test_nested_crawl_fans_out_duplicate_parents_and_reports_missing_data(
    base_urls, tmp_path
):
    feeds = LiveFeeds(base_urls, CallPolicy(min_interval=0, attempts=1))
    work_dir = str(tmp_path / "work")
    meetings = rest.fetch_from_all_feeds(
        feeds, resources.MEETINGS, {"year": 2023}, f"{work_dir}/top"
    )
    records_df, levels = rest.fetch_hierarchy(
        feeds, meetings, [resources.SESSIONS, resources.POSITIONS], work_dir
    )
    (tmp_path / "a" / "position?session_key=10").write_text("[]")

    actual = collect_tuples(
        records_df.select("meeting_key", "session_key", "src_seq", "driver_number")
    )
    assert actual == [(1, 10, 0, 7)] * 4 + [(1, 10, 1, 8)] * 4
    assert collect_tuples(
        rest.report_problems(levels, f"{work_dir}/problems").drop("base_url").distinct()
    ) == [
        ("position", "position?session_key=12", "unanswered", 2),
        ("sessions", None, "keyless_parent", 1),
        ("sessions", "sessions?meeting_key=2", "unanswered", 1),
    ]


def test_rate_limits_each_feed_regardless_of_partitioning(base_urls):
    requests_df = base_urls.selectExpr(
        "*", "explode(sequence(10, 13)) AS key"
    ).selectExpr("base_url", "'position?session_key=' || key AS request")
    calls_df = LiveFeeds(base_urls, CallPolicy(attempts=1)).call(
        requests_df.repartition(8), resources.POSITIONS
    )
    log = collect_tuples(calls_df.select("base_url", "fetched_at"))
    intervals = [
        later[1] - earlier[1]
        for earlier, later in pairwise(log)
        if earlier[0] == later[0]
    ]
    assert len(intervals) == 6
    assert min(intervals) >= 0.3


@pytest.mark.parametrize(
    ("outcomes", "logged"),
    [
        ([429, 503, b"[]"], [(429, "no"), (503, "no"), (200, "[]")]),
        ([TimeoutError()] * 3, [(None, None)] * 3),
        ([404], [(404, "no")]),
        ([b"\xff"], [(200, None)]),
    ],
)
def test_retries_only_transient_failures(monkeypatch, outcomes, logged):
    remaining_outcomes = iter(outcomes)

    def fake_urlopen(url, timeout):
        outcome = next(remaining_outcomes)
        if isinstance(outcome, bytes):
            response = io.BytesIO(outcome)
            response.status = 200
            return response
        raise (
            HTTPError(url, outcome, "", None, io.BytesIO(b"no"))
            if isinstance(outcome, int)
            else outcome
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    requests = pa.RecordBatch.from_pylist(
        [{"base_url": "https://one.example/", "request": "meetings"}]
    )
    calls = pa.Table.from_batches(
        CallPolicy(min_interval=0, backoff=0.001).call_all(iter([requests]))
    ).to_pylist()
    assert [(call["status"], call["body"]) for call in calls] == logged
    assert all(
        earlier["response_id"] < later["response_id"]
        for earlier, later in pairwise(calls)
    )


@pytest.mark.parametrize(
    ("header", "pause"),
    [
        ("1", 1),
        ("Fri, 01 Jan 2100 00:00:00 GMT", 1.5),
        ("Sat, 01 Jan 2000 00:00:00 GMT", 0),
        ("soon", 0),
    ],
)
def test_respects_retry_after_without_blocking_other_feeds(monkeypatch, header, pause):
    def fake_urlopen(url, timeout):
        raise HTTPError(
            url,
            429,
            "",
            {"Retry-After": header} if url == "busy/0" else {},
            io.BytesIO(),
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    requests = pa.record_batch(
        {
            "base_url": ["busy/", "busy/", "calm/", "calm/"],
            "request": ["0", "1", "0", "1"],
        }
    )
    calls = CallPolicy(min_interval=0, attempts=1, max_pause=1.5).calls([requests])
    seconds_by_url = {
        call["base_url"] + call["request"]: call["response_id"] / 1e6
        for call, _ in calls
    }
    assert pause <= seconds_by_url["busy/1"] - seconds_by_url["busy/0"] < pause + 0.5
    assert seconds_by_url["calm/1"] - seconds_by_url["busy/0"] < 0.5


def record_request_times(
    monkeypatch, fake_get, policy: CallPolicy, requests: list[tuple[str, str]]
) -> dict[str, list[tuple[str, float]]]:
    """Run the requests against ``fake_get`` and return each feed's (request, seconds since start) pairs."""
    monkeypatch.setattr(CallPolicy, "_get", lambda self, url: (*fake_get(url), 0))
    batch = pa.record_batch(list(zip(*requests, strict=True)), ["base_url", "request"])
    start_micros = time.time_ns() // 1000
    calls_by_feed = {}
    for call in pa.Table.from_batches(policy.call_all(iter([batch]))).to_pylist():
        calls_by_feed.setdefault(call["base_url"], []).append(
            (call["request"], (call["response_id"] - start_micros) / 1e6)
        )
    return calls_by_feed


def test_isolates_failing_and_hanging_feeds_and_enforces_rate_limit(monkeypatch):
    def fake_get(url: str) -> tuple[int, str]:
        time.sleep(3 if url == "hanging/0" else 0)
        return 503 if url == "failing/0" else 200, "[]"

    requests = [
        (f"{feed}/", str(n))
        for feed in ("failing", "hanging", "sound")
        for n in range(4)
    ]
    calls = record_request_times(
        monkeypatch, fake_get, CallPolicy(attempts=2, backoff=3), requests
    )
    assert [request for request, _ in calls["failing/"]] == ["0", "0", "1", "2", "3"]
    assert (
        calls["sound/"][-1][1]
        < 3
        <= min(calls["failing/"][1][1], calls["hanging/"][1][1])
    )
    assert all(
        later - earlier >= 0.3
        for feed_calls in calls.values()
        for (_, earlier), (_, later) in pairwise(feed_calls)
    )


def test_concurrency_and_lookahead_are_bounded(monkeypatch):
    in_flight = []
    snapshots = []
    lock = threading.Lock()

    def fake_get(url: str) -> tuple[int, str]:
        with lock:
            in_flight.append(url.partition("/")[0])
            snapshots.append(list(in_flight))
        time.sleep(0.05)
        with lock:
            in_flight.remove(url.partition("/")[0])
        return 200, "[]"

    monkeypatch.setattr(http, "_LOOKAHEAD", 5)
    requests = [(f"{feed}/", str(n)) for n in range(3) for feed in range(8)]
    calls = record_request_times(
        monkeypatch, fake_get, CallPolicy(min_interval=0.2, max_in_flight=3), requests
    )
    assert (
        len(snapshots) == 24
        and max(map(len, snapshots)) == 3
        and all(len(set(feeds)) == len(feeds) for feeds in snapshots)
    )
    assert all(
        later - earlier >= 0.2
        for feed_calls in calls.values()
        for (_, earlier), (_, later) in pairwise(feed_calls)
    )
