"""Tests that chunked parsing of large responses preserves batch and streaming output. Malformed bodies are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from racetrace import schemas
from racetrace.jobs.load import SeasonStore, refresh_season
from racetrace.plans import loading, sql
from racetrace.session import temporary_settings
from racetrace.sources import rest
from racetrace.sources.feeds import RecordedFeeds
from racetrace.sources.long_answers import LONG_BODY_BYTES_SETTING
from racetrace.sources.resources import POSITIONS
from racetrace.streaming.ingest import ResponseIngest
from racetrace.streaming.job import read_file_stream
from tests.support import (
    FEED,
    make_arrow_table,
    assert_same_rows,
    call,
    make_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def short_limit(spark):
    with temporary_settings(spark, {LONG_BODY_BYTES_SETTING: 400}):
        yield


def position_request(session_key: int) -> str:
    return f"position?session_key={session_key}"


def places(driver_number: int, count: int) -> list[dict]:
    """Build records whose position equals their index and whose date string mimics a JSON element boundary."""
    return [
        {"driver_number": driver_number, "position": n, "date": '\\"},{é'}
        for n in range(count)
    ]


def expected_records(key: object, driver_number: int, count: int) -> list[tuple]:
    return [(key, n, driver_number, n) for n in range(count)]


def fetch(
    spark, calls: list[dict], session_keys: list, work_dir, retry_failed: bool = False
) -> rest.FetchResult:
    parents_df = make_df(
        spark,
        "base_url string, session_key bigint",
        [(FEED, key) for key in session_keys],
    )
    feeds = RecordedFeeds(make_df(spark, schemas.RESPONSES, calls))
    return rest.fetch_per_parent(
        feeds, parents_df, POSITIONS, str(work_dir), retry_failed
    )


def collect_records(result: rest.FetchResult) -> list[tuple]:
    return collect_tuples(
        result.records("session_key").select(
            "session_key", "src_seq", "driver_number", "position"
        )
    )


def test_uses_latest_valid_response_regardless_of_size(spark, tmp_path):
    truncated_body = json.dumps(places(9, 30))[:-1]
    bodies = {
        1: [places(1, 2), places(2, 30)],
        2: [places(1, 30), places(2, 2)],
        3: [places(1, 2), truncated_body],
        4: [places(1, 40), places(2, 20), truncated_body],
        5: [truncated_body],
        6: [places(1, 2), f"[{' ' * 500}]"],
    }
    calls = [
        call(n, position_request(key), body)
        for key in bodies
        for n, body in enumerate(bodies[key])
    ]
    calls += [calls[1], call(9, position_request(1), places(9, 30), 503)]
    result = fetch(spark, calls, [1, 1, 2, 3, 4, 5, 6, None], tmp_path)

    assert collect_records(result) == sorted(
        2 * expected_records(1, 2, 30)
    ) + expected_records(2, 2, 2) + expected_records(3, 1, 2) + expected_records(
        4, 2, 20
    )
    ledger = collect_tuples(result.ledger().select("request", "response_id", "records"))
    assert [row[1:] for row in ledger] == [
        (1, 30),
        (1, 2),
        (0, 2),
        (1, 20),
        (None, None),
        (1, 0),
    ]
    assert collect_tuples(result.problems().select("request", "parents")) == [
        (None, 1),
        (position_request(5), 1),
    ]
    assert collect_tuples(result.pieces.selectExpr("max(size(records))")) == [(2,)]
    assert collect_tuples(result.records().select("date").distinct()) == [('\\"},{é',)]


def test_large_response_is_not_refetched_on_restart_or_retry(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(rest, "LongCalls", None)
        fetch(
            spark,
            [
                call(1, position_request(1), places(1, 30)),
                call(2, position_request(2), None, 500),
            ],
            [1, 2],
            tmp_path,
        )

    retry_calls = [
        call(3, position_request(1), places(3, 30)),
        call(4, position_request(2), places(4, 25)),
    ]
    with temporary_settings(spark, {LONG_BODY_BYTES_SETTING: 900}):
        result = fetch(spark, retry_calls, [1, 2], tmp_path, retry_failed=True)
    assert collect_records(result) == expected_records(1, 1, 30) + expected_records(
        2, 4, 25
    )
    assert collect_tuples(result.ledger().select("response_id", "records")) == [
        (1, 30),
        (4, 25),
    ]


def test_refresh_stores_all_chunks_of_large_response(spark, tmp_path):
    calls = [
        call(1, "meetings?year=2023", [{"meeting_key": 1}]),
        call(2, "sessions?meeting_key=1", [{"session_key": 5}]),
        call(3, "weather?meeting_key=1", []),
        call(4, position_request(5), places(7, 30)),
    ]
    store = SeasonStore(spark, str(tmp_path))
    refresh_season(store, make_df(spark, schemas.RESPONSES, calls), 2023)
    stored_df = store.table("positions").select(
        "session_key", "src_seq", "driver_number", "position"
    )
    assert collect_tuples(stored_df) == expected_records(5, 7, 30)


def test_stream_replaces_all_chunks_and_quarantines_malformed_body_intact(
    spark, tmp_path
):
    malformed_body = json.dumps(places(9, 30)) + "]"
    batches = [
        [
            call(5, position_request(1), places(5, 40)),
            call(6, position_request(2), places(6, 30)),
            call(7, position_request(3), places(7, 2)),
        ],
        [
            call(8, position_request(1), places(8, 20)),
            call(9, position_request(1), malformed_body),
            call(1, position_request(3), places(1, 30)),
        ],
        [
            call(10, position_request(2), places(10, 1)),
            call(2, position_request(1), places(2, 1)),
        ],
    ]
    job = ResponseIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "calls"
    input_dir.mkdir()
    for batch_id, calls in enumerate(batches):
        pq.write_table(
            make_arrow_table(schemas.RESPONSES, calls),
            input_dir / f"{batch_id}.parquet",
        )
        job.catch_up(read_file_stream(spark, str(input_dir), schemas.RESPONSES))

    expected = (
        expected_records(position_request(1), 8, 20)
        + expected_records(position_request(2), 10, 1)
        + expected_records(position_request(3), 7, 2)
    )
    assert (
        collect_tuples(
            job.read().select("request", "src_seq", "driver_number", "position")
        )
        == expected
    )
    assert collect_tuples(
        job.quarantine.read().select("response_id", "outcome", "body")
    ) == [(9, "not_array", malformed_body)]


def test_full_crawl_matches_sql_when_most_responses_are_chunked(spark, small_dir):
    actual_df = loading.split_answer_fetch(spark, small_dir, long_bytes=800)
    assert_same_rows(
        actual_df.toArrow(),
        run_sql(small_dir, sql.load_statements()["split_answer_fetch"]),
    )
