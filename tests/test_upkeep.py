"""Test which data the refresh, archive and quarantine jobs write and which they leave unchanged."""

from __future__ import annotations

from pathlib import Path

import pytest

from racetrace import schemas
from racetrace.jobs.archive import archive_races, read_archive
from racetrace.jobs.quarantine import validate_positions, validate_responses
from racetrace.jobs.refresh import PositionStore, SessionStore, TimelineStore
from racetrace.sources import resources
from racetrace.sources.tables import Tables
from tests.support import (
    timestamp_at,
    call,
    make_df,
    position,
    collect_tuples,
    write_tables,
)

STORED_POSITIONS = [
    position(n, n, 7, n + 1, session) for session in (1, 2, 3) for n in range(2)
]
REVISED_RECORDS = [{"driver_number": 8, "position": 5, "date": timestamp_at(0)}]
CALLS = [
    call(1, "position?session_key=1", REVISED_RECORDS),
    call(2, "position?session_key=2", REVISED_RECORDS),
    call(3, "position?session_key=2", []),
    # Synthetic example of a truncated response body.
    call(4, "position?session_key=3", '[{"driver_number": 8'),
    call(5, "position?session_key=4", REVISED_RECORDS),
]


def test_refresh_replaces_whole_sessions_and_is_idempotent(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path))
    store.fill(make_df(spark, schemas.POSITIONS, STORED_POSITIONS))
    assert store.refresh(make_df(spark, schemas.RESPONSES, CALLS))
    files = set(tmp_path.rglob("*"))

    stale_response = call(0, "position?session_key=1", [{}])
    assert not store.refresh(
        make_df(spark, schemas.RESPONSES, [*CALLS[1:], stale_response])
    )
    assert set(tmp_path.rglob("*")) == files
    drivers_df = store.table.read().select("session_key", "driver_number")
    assert collect_tuples(drivers_df) == [
        (1, 8),
        (2, 7),
        (2, 7),
        (3, 7),
        (3, 7),
        (4, 8),
    ]


def test_refresh_rebuilds_only_refetched_timelines_and_drops_stale_cells(
    spark, tmp_path
):
    store = TimelineStore(spark, str(tmp_path))
    store.fill(make_df(spark, schemas.POSITIONS, STORED_POSITIONS))
    store.refresh(
        make_df(
            spark,
            schemas.RESPONSES,
            [CALLS[0], call(2, "position?session_key=2", [{"date": timestamp_at(0)}])],
        )
    )
    assert collect_tuples(store.table.read()) == [
        (1, 1, 8, 5, 1),
        (3, 1, 7, 1, None),
        (3, 2, 7, 2, None),
    ]
    assert (
        spark.read.parquet(f"{store.table.versions.current()[-1].folder}/rows").count()
        == 1
    )


def test_session_upsert_keeps_latest_record_and_quarantines_null_keys(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    store.fill(make_df(spark, schemas.SESSIONS, [{"session_key": 1, "year": 2022}] * 2))
    records = [
        {"session_key": 1, "year": 2023},
        {"session_key": 1},
        {"session_key": 2},
        {"session_name": "Race"},
    ]
    responses_df = make_df(
        spark, schemas.RESPONSES, [call(1, "sessions?meeting_key=1", records)]
    )
    assert collect_tuples(store.upsert(responses_df)) == [
        (1, "updated"),
        (2, "inserted"),
    ]
    assert collect_tuples(store.upsert(responses_df)) == [
        (1, "unchanged"),
        (2, "unchanged"),
    ]
    assert collect_tuples(store.table.read().select("session_key", "year")) == [
        (1, None),
        (2, None),
    ]
    assert collect_tuples(store.keyless.read().select("session_name", "src_seq")) == [
        ("Race", 3)
    ]


def test_overwriting_one_season_preserves_other_partitions(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    archive_dir = str(tmp_path)
    archive_races(tables, archive_dir)
    rows = collect_tuples(read_archive(spark, archive_dir))
    files = set(read_archive(spark, archive_dir).inputFiles())
    archive_races(tables, archive_dir, [2023])
    retained_files = files & set(read_archive(spark, archive_dir).inputFiles())
    assert {Path(file).parent.name for file in retained_files} == {
        "year=2022",
        "year=2024",
    }
    assert collect_tuples(read_archive(spark, archive_dir)) == rows


@pytest.mark.parametrize("years", [[2023], None])
def test_archive_clears_season_with_no_remaining_races(spark, tmp_path, years):
    def make_tables(session_name_2023: str) -> Tables:
        names = {2022: "Race", 2023: session_name_2023}
        data_dir = write_tables(
            tmp_path / session_name_2023,
            meetings=[dict(meeting_key=year, year=year) for year in names],
            sessions=[
                dict(session_key=year, meeting_key=year, session_name=name)
                for year, name in names.items()
            ],
            positions=[position(0, 0, 7, 1, session=year) for year in names],
        )
        return Tables(spark, data_dir)

    archive_dir = str(tmp_path / "archive")
    archive_races(make_tables("Race"), archive_dir)
    archive_races(make_tables("Sprint"), archive_dir, years)
    assert collect_tuples(
        read_archive(spark, archive_dir).select("session_key", "year")
    ) == [(2022, 2022)]


def test_positions_are_split_into_clean_and_quarantine_tables(spark, tmp_path):
    records = [
        position(0, 0, 7, 3),
        position(1, 0, 7, 1),
        position(1, 0, 7, 1),
        position(2, 0, 7, 1),
        position(3, 0, 7, 2),
        position(4, None, 8, 1),
    ]
    sessions_df = make_df(spark, schemas.SESSIONS, [{"session_key": 1}])
    result = validate_positions(
        make_df(spark, schemas.POSITIONS, records), sessions_df, str(tmp_path)
    )
    assert collect_tuples(result.clean.select("src_seq", "copies")) == [(1, 2)]
    assert collect_tuples(
        result.quarantine.select("src_seq", "position", "verdict")
    ) == [
        (0, 3, "bad_position"),
        (2, 1, "resent"),
        (3, 2, "conflict"),
        (4, 1, "bad_date"),
    ]


def test_quarantined_responses_retain_raw_body(spark, tmp_path):
    result = validate_responses(
        make_df(spark, schemas.RESPONSES, CALLS), resources.POSITIONS, str(tmp_path)
    )
    assert collect_tuples(
        result.quarantine.select("response_id", "outcome", "body")
    ) == [(4, "not_array", CALLS[3]["body"])]
    assert result.clean.count() == 4
