"""Tests that an incremental layout refresh matches a full rebuild, writes only changes and keeps reads efficient."""

from __future__ import annotations

import re

import pytest

from racetrace.cli import main
from racetrace.jobs.layouts import BucketedLog, PartitionedLog
from racetrace.session import temporary_settings
from racetrace.sources.tables import Tables
from racetrace.storage import versioned
from racetrace.storage.catalog import Database
from racetrace.storage.versioned import VersionStore
from tests.support import position, session, collect_tuples, write_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 1000,
}
MEETING_ROWS = [dict(meeting_key=1, location="Here")]
SELECTED_COLUMNS = ("session_name", "session_key", "driver_number", "position")

parametrize_layouts = pytest.mark.parametrize("layout", [PartitionedLog, BucketedLog])


def read_joined_rows(spark, stored_log) -> list[tuple]:
    if isinstance(stored_log, PartitionedLog):
        return collect_tuples(stored_log.flat("true").select(*SELECTED_COLUMNS))
    with Database.temporary(spark) as database:
        stored_log.attach(database)
        return collect_tuples(database.table("session_data").select(*SELECTED_COLUMNS))


def sessions_per_layer(spark, root: str) -> list[list[int]]:
    reader = spark.read.schema("session_key bigint")
    layers = (
        reader.parquet(f"{version.folder}/facts")
        for version in VersionStore(spark, root).current()
    )
    return [sorted({row[0] for row in collect_tuples(facts_df)}) for facts_df in layers]


def store_version(root, name: str, **rows: list[dict]) -> str:
    """Write a committed season store version and return its directory."""
    root.mkdir(exist_ok=True)
    version_dir = write_tables(root / name, **rows)
    (root / name / "_READY").touch()
    return version_dir


@parametrize_layouts
def test_refresh_applies_inserts_updates_and_deletes(spark, tmp_path, layout):
    # Session 1 is renamed, 2 has a value moved to another column, 3 gains a duplicate, and 4 has its records deleted.
    # Session 5 is a late-arriving dimension row for existing records, and 6 is new.
    unchanged_rows = [position(0, 0, 7, 1, key) for key in (1, 3, 5)]
    before_dir = write_tables(
        tmp_path / "before",
        meetings=MEETING_ROWS,
        sessions=[session(1, "Sprint"), *map(session, (2, 3, 4))],
        positions=[
            *unchanged_rows,
            position(0, 0, None, 7, 2),
            position(0, 0, 7, 1, 4),
        ],
    )
    after_dir = write_tables(
        tmp_path / "after",
        meetings=MEETING_ROWS,
        sessions=list(map(session, range(1, 7))),
        positions=[
            *unchanged_rows,
            position(0, 0, 7, None, 2),
            unchanged_rows[1],
            position(0, 0, 8, 2, 6),
        ],
    )
    stored_log = layout(spark, root := f"{tmp_path}/stored")
    assert stored_log.refresh(Tables(spark, before_dir))
    assert stored_log.refresh(Tables(spark, after_dir))
    assert not stored_log.refresh(Tables(spark, after_dir))
    assert sessions_per_layer(spark, root) == [[1, 2, 3, 4, 5], [2, 3, 6]]
    expected = [(1, 7, 1), (2, 7, None), (3, 7, 1), (3, 7, 1), (5, 7, 1), (6, 8, 2)]
    assert read_joined_rows(spark, stored_log) == [("Race", *row) for row in expected]


@parametrize_layouts
def test_compacts_small_layers_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 3)
    base_rows = [position(n, n * 1.001, 7, 1, 9) for n in range(30_000)]
    calendar = dict(meetings=MEETING_ROWS, sessions=list(map(session, (1, 2, 3))))
    previous_dir = store_version(
        tmp_path / "store", "00000001-full", **calendar, positions=base_rows
    )
    stored_log = layout(spark, root := f"{tmp_path}/stored")
    stored_log.publish(Tables(spark, previous_dir))
    for version, key in enumerate((1, 2, 1, 3), 2):
        version_dir = store_version(
            tmp_path / "store",
            f"{version:08d}-keys",
            positions=[position(0, 0, 7, version, key)],
        )
        assert stored_log.refresh(Tables(spark, version_dir), since=previous_dir)
        previous_dir = version_dir
    assert sessions_per_layer(spark, root) == [[9], [1, 2, 3]]
    assert read_joined_rows(spark, stored_log) == [
        ("Race", 1, 7, 4),
        ("Race", 2, 7, 3),
        ("Race", 3, 7, 5),
    ]


def test_refreshed_since_requires_earlier_version_of_same_store(spark, tmp_path):
    v1_dir, v2_dir, v3_dir = (
        store_version(tmp_path, name, positions=[position(0, 0, 7, 1, key)])
        for key, name in enumerate(
            ("00000001-full", "00000002-keys", "00000003-keys"), 1
        )
    )
    latest_tables = Tables(spark, v3_dir)
    changed_keys = [
        collect_tuples(latest_tables.refreshed_since(since_dir, "positions"))
        for since_dir in (v1_dir, v2_dir, v3_dir)
    ]
    assert changed_keys == [[(2,), (3,)], [(3,)], []]
    for data_dir, since_dir in (
        (v3_dir, None),
        (v3_dir, str(tmp_path)),
        (v2_dir, v3_dir),
        (v1_dir, v1_dir),
    ):
        assert Tables(spark, data_dir).refreshed_since(since_dir, "positions") is None


def test_refresh_preserves_partition_pruning_and_shuffle_free_joins(
    spark, tmp_path, capsys
):
    calendar = dict(meetings=MEETING_ROWS, sessions=[session(1), session(2, "Sprint")])
    for race_position in (1, 2):
        records = [
            position(0, 0, 7, race_position, 1),
            position(0, 0, 8, 1, 2),
            position(0, 0, 9, 1, 99),
        ]
        data_dir = write_tables(
            tmp_path / f"tables{race_position}", **calendar, positions=records
        )
        for command in ("partition", "bucket"):
            main(
                [
                    command,
                    "--refresh",
                    "--tables",
                    data_dir,
                    "--target",
                    f"{tmp_path}/{command}",
                ]
            )
    assert capsys.readouterr().out.split() == ["refreshed"] * 4

    with temporary_settings(spark, NO_BROADCAST_CONF), Database.temporary(
        spark
    ) as database:
        races_df = (
            PartitionedLog(spark, f"{tmp_path}/partition")
            .flat("session_name = 'Race'")
            .select(*SELECTED_COLUMNS)
        )
        races_df.explain()
        assert (
            len(
                re.findall(
                    r"PartitionFilters: \[[^\]]*dynamicpruning#",
                    capsys.readouterr().out,
                )
            )
            == 2
        )
        assert collect_tuples(races_df) == [("Race", 1, 7, 2)]

        BucketedLog(spark, f"{tmp_path}/bucket").attach(database)
        for view in ("session_data", "records"):
            database.table(view).explain()
            plan = capsys.readouterr().out
            assert "SortMergeJoin" in plan and not re.search(
                r"Exchange|\bSort \[", plan
            )
        assert collect_tuples(
            database.table("records").select(*SELECTED_COLUMNS[1:])
        ) == [(1, 7, 2), (2, 8, 1), (99, 9, 1)]
