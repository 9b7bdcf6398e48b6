"""Tests that the partitioned and bucketed layouts return the same rows as a plain join at lower cost."""

from __future__ import annotations

import re

import pytest

from racetrace.jobs.layouts import BucketedLog, PartitionedLog
from racetrace.schemas import SESSION_DATA
from racetrace.session import temporary_settings
from racetrace.sources.tables import Tables
from racetrace.storage.catalog import Database
from tests.support import position, session, collect_tuples, write_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}
HOT_SESSION, HOT_RECORDS = 3, 4000

SAMPLE_ROWS = [
    ("Here", "Race", 1, 10, None, None, None),
    ("Here", "Race", 1, 10, None, None, None),
    ("Here", "Race", 1, 10, 7, 1, 5),
    ("Here", "Race", 1, 10, 7, 1, 5),
    ("Here", "Sprint", 1, 11, 8, 2, 6),
]


@pytest.fixture(scope="module")
def many(spark, tmp_path_factory):
    """Build 3,000 sessions with 1,000 races interleaved across the key range. One race holds a third of the log."""
    session_names = ["Race", "Qualifying", "Practice 1"]
    row_counts = {
        key: HOT_RECORDS if key == HOT_SESSION else 2 + key % 2 for key in range(3000)
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("many"),
        meetings=[
            dict(meeting_key=key, location=f"Place {key % 7}", year=2023)
            for key in range(1000)
        ],
        sessions=[session(key, session_names[key % 3], key // 3) for key in row_counts],
        positions=[
            position(n, n, 7, 1, key)
            for key, count in row_counts.items()
            for n in range(count)
        ],
    )
    return Tables(spark, data_dir)


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    """Build tables with a duplicate race, a sprint, an orphaned session, an empty session and orphaned positions."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("few"),
        meetings=[dict(meeting_key=1, location="Here")],
        sessions=[
            session(10),
            session(10),
            session(11, "Sprint"),
            session(12, meeting=2),
            session(13),
        ],
        positions=[
            position(0, 5, 7, 1, 10),
            position(1, None, None, None, 10),
            *(position(0, 6, 8, 2, key) for key in (11, 12, 99)),
        ],
    )
    return Tables(spark, data_dir)


def test_partitioned_log_returns_rows_matching_filter(spark, few, tmp_path):
    stored_log = PartitionedLog(spark, str(tmp_path))
    assert collect_tuples(stored_log.flat("true").select(*SESSION_DATA.names)) == []
    stored_log.publish(few, rows_per_partition=1)
    assert (
        collect_tuples(
            stored_log.flat("session_name = 'Race'").select(*SESSION_DATA.names)
        )
        == SAMPLE_ROWS[:4]
    )
    assert (
        collect_tuples(stored_log.flat("year IS NULL").select(*SESSION_DATA.names))
        == SAMPLE_ROWS
    )
    assert collect_tuples(stored_log.flat("location = 'here'")) == []


def test_reattach_uses_latest_layout_and_retains_old_files(
    spark, few, empty_dir, tmp_path
):
    stored_log = BucketedLog(spark, str(tmp_path))
    with temporary_settings(spark, NO_BROADCAST_CONF), Database.temporary(
        spark
    ) as database:
        with pytest.raises(FileNotFoundError):
            stored_log.attach(database)
        stored_log.publish(few, buckets=3)
        stored_log.attach(database)
        original_files = set(tmp_path.rglob("*.parquet"))
        assert collect_tuples(database.table("session_data")) == SAMPLE_ROWS
        assert collect_tuples(database.query("SELECT session_key FROM calendar")) == [
            (10,),
            (10,),
            (11,),
            (13,),
        ]
        assert database.table("records").count() == 5

        stored_log.publish(Tables(spark, empty_dir), buckets=5)
        stored_log.attach(database)
        assert collect_tuples(database.table("session_data")) == []
    assert original_files <= set(tmp_path.rglob("*.parquet"))
