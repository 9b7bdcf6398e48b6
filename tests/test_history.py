"""Tests for race result history against hand-computed expected values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from racetrace import schemas
from racetrace.jobs.history import ResultHistory
from tests.support import FEED, timestamp_at, call, make_df, collect_tuples

REQUEST = "position?session_key=1"


def result(response_id: int, *records: tuple, **options) -> dict:
    body = [
        dict(driver_number=car, position=place, date=timestamp_at(seconds))
        for seconds, car, place in records
    ]
    return call(response_id, REQUEST, body, **options)


SESSIONS_CALL = call(
    1,
    "sessions?meeting_key=1",
    [{"session_key": 1, "session_name": "Race"}, {"session_name": "Race"}],
)
CALLS = [
    result(10, (0, 7, 2), (9, 7, 1), (9, 7, 5), (9, 8, 2), (20, 8, None)),
    result(20, (9, 7, 1), (9, 8, 2)),
    result(25, (9, 7, 9), status=503),
    result(30, (9, 7, 1), (9, 8, 3)),
    result(40),
    result(50, (9, 7, 1)),
    result(60, (9, 7, 4), feed="https://other.example/"),
]
EXPECTED_HISTORY = [(7, 10, 40, 1), (7, 50, None, 1), (8, 10, 30, 2), (8, 30, 40, 3)]


def read_history_intervals(history: ResultHistory) -> list[tuple]:
    return collect_tuples(
        history.table.read().select(
            "driver_number", "from_response", "to_response", "finish_position"
        )
    )


def test_revisions_close_validity_intervals_and_support_as_of_queries(spark, tmp_path):
    history = ResultHistory(spark, str(tmp_path))
    history.apply(make_df(spark, schemas.RESPONSES, [SESSIONS_CALL, *CALLS]))
    assert read_history_intervals(history) == EXPECTED_HISTORY

    def read_as_of(seconds: int) -> list[tuple]:
        return collect_tuples(
            history.as_of(
                datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)
            )
        )

    assert read_as_of(9) == read_as_of(40) == []
    assert read_as_of(29) == [(FEED, 1, 7, 1), (FEED, 1, 8, 2)]
    assert read_as_of(30) == [(FEED, 1, 7, 1), (FEED, 1, 8, 3)]
    assert read_as_of(10**6) == [(FEED, 1, 7, 1)]
    with pytest.raises(ValueError, match="zone"):
        history.as_of(datetime(2025, 1, 1))


def test_apply_is_order_independent_idempotent_and_recovers_from_failure(
    spark, tmp_path
):
    history = ResultHistory(spark, str(tmp_path))
    failing_history = ResultHistory(spark, str(tmp_path))
    history.apply(make_df(spark, schemas.RESPONSES, CALLS[::2]))
    assert read_history_intervals(history) == []

    failing_history._races.append, remaining_df = None, make_df(
        spark, schemas.RESPONSES, [*CALLS[1::2], SESSIONS_CALL]
    )
    with pytest.raises(TypeError):
        failing_history.apply(remaining_df)
    history.apply(remaining_df)
    files_before_replay = set(tmp_path.rglob("*"))
    history.apply(make_df(spark, schemas.RESPONSES, [SESSIONS_CALL, *CALLS]))
    assert (
        read_history_intervals(history) == EXPECTED_HISTORY
        and set(tmp_path.rglob("*")) == files_before_replay
    )
