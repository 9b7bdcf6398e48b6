"""Tests for streaming jobs with late records, duplicates, restarts and replayed batches."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from racetrace import schemas
from racetrace.jobs.charts import publish_site
from racetrace.racing.log import races, build_session_timelines
from racetrace.session import TASK_ROWS_SETTING, temporary_settings
from racetrace.sources.tables import Tables
from racetrace.storage.folders import mark_ready
from racetrace.storage.versioned import MAX_PENDING_CHANGES, VersionedTable
from racetrace.storage.workspace import materialize
from racetrace.streaming.activity import ActionBursts, ChangeRate
from racetrace.streaming.ingest import PositionDedup, ResponseIngest
from racetrace.streaming.job import read_file_stream
from racetrace.streaming.live import LiveStandings, LiveTimelines
from racetrace.streaming.load_status import LoadStatus
from racetrace.streaming.site import LiveSite
from racetrace.streaming.transfer import FolderTransfer, ReloadTransfer
from racetrace.streaming.weather import WeatherMatch
from tests.support import (
    make_arrow_table,
    timestamp_at,
    call,
    make_df,
    make_position_log,
    position,
    session,
    collect_tuples,
    write_tables,
)


class Inbox:
    """A landing directory read as a file stream, one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self._schema = folder, schema
        self._stream = read_file_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *rows):
        """Write the rows to a new Parquet file and return the directory's streaming DataFrame."""
        file = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._schema, list(rows)), file)
        return self._stream


def with_row_counter(df, counter):
    """Return the same rows, incrementing the accumulator each time a row is evaluated."""

    def increment() -> bool:
        counter.add(1)
        return True

    return df.where(udf(increment, "boolean").asNondeterministic()())


def count_reads(table: VersionedTable):
    """Patch `table.read` and return an accumulator that counts the rows subsequently read."""
    counter = table.spark.sparkContext.accumulator(0)
    original_read = table.read
    table.read = lambda: with_row_counter(original_read(), counter)
    return counter


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def positions(spark, tmp_path):
    return Inbox(spark, tmp_path / "positions", schemas.POSITIONS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_transfer_waits_for_ready_marker_and_processes_each_file_once(
    spark, folder, positions
):
    positions.deliver(position(0, 0, 7, 1))
    positions.deliver(position(0, 0, 7, 1), position(1, None, None, None))
    job = FolderTransfer(spark, folder, str(positions.folder), schemas.POSITIONS)
    assert (job.run(1), job.read().count()) == (False, 0)
    mark_ready(spark, str(positions.folder))
    assert job.run(2) and job.run(3)
    assert collect_tuples(job.read().select("src_seq", "moved_in_run")) == [
        (0, 2),
        (0, 2),
        (1, 2),
    ]


def test_transfer_includes_files_with_old_modification_times(spark, folder, positions):
    job = FolderTransfer(spark, folder, str(positions.folder), schemas.POSITIONS)
    mark_ready(spark, str(positions.folder))
    positions.deliver(position(0, 0, 7, 1))
    job.run(1)
    positions.deliver(position(1, 0, 8, 2))
    os.utime(max(positions.folder.glob("*.parquet")), (0, 0))
    job.run(2)
    assert collect_tuples(job.read().select("src_seq", "moved_in_run")) == [
        (0, 1),
        (1, 2),
    ]


def test_reload_is_transferred_once_and_only_after_ready_marker(
    spark, folder, tmp_path
):
    upstream = VersionedTable(spark, str(tmp_path / "up stream"), schemas.POSITIONS)

    def make_positions_df(*places: int):
        return make_df(
            spark,
            schemas.POSITIONS,
            make_position_log(*((0, 7, place) for place in places)),
        )

    def run_and_collect(run_no: int) -> list[tuple]:
        job = ReloadTransfer(spark, folder, upstream.versions.root, schemas.POSITIONS)
        job.run(run_no)
        return collect_tuples(
            job.read().select("load_no", "moved_in_run", "src_seq", "position")
        )

    assert run_and_collect(1) == []
    upstream.replace(make_positions_df(1, 2))
    assert run_and_collect(2) == (first_load := [(1, 2, 0, 1), (1, 2, 1, 2)])
    with pytest.raises(InterruptedError), upstream.versions.writing() as aborted_dir:
        make_positions_df(9).write.parquet(f"{aborted_dir}/rows")
        raise InterruptedError
    with upstream.versions.writing() as uncommitted_dir:
        make_positions_df(3).write.parquet(f"{uncommitted_dir}/rows")
        assert run_and_collect(3) == first_load
    upstream.replace(make_positions_df())

    failing_job = ReloadTransfer(
        spark, folder, upstream.versions.root, schemas.POSITIONS
    )
    failing_job.table.replace = None
    with pytest.raises(StreamingQueryException):
        failing_job.run(4)
    assert run_and_collect(5) == run_and_collect(6) == [(3, 5, 0, 3)]
    upstream.replace(make_positions_df(4))
    upstream.replace(make_positions_df(5))
    assert (
        run_and_collect(7) == [(6, 7, 0, 5)]
        and len(os.listdir(f"{folder}/target")) == 3
    )


def test_only_newer_successful_responses_replace_records_even_on_replay(
    spark, folder, tmp_path
):
    inbox = Inbox(spark, tmp_path / "calls", schemas.RESPONSES)
    request_1 = "position?session_key=1"
    request_2 = "position?session_key=2"
    inbox.deliver(
        call(5, request_1, [{"position": 5}]),
        call(6, request_2, [{"position": 6}]),
        call(9, request_1, None, None),
    )
    inbox.deliver(
        call(4, request_1, [{"position": 4}]),
        call(8, request_2, []),
        call(10, "weather?meeting_key=1", ""),
    )
    stream = inbox.deliver(call(7, request_2, [{"position": 7}]))

    failing_job = ResponseIngest(spark, folder)
    failing_job.answers.upsert = None
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream)
    job = ResponseIngest(spark, folder)
    job.catch_up(stream)
    assert collect_tuples(job.read().select("request", "response_id", "position")) == [
        (request_1, 5, 5)
    ]
    assert collect_tuples(job.quarantine.read().select("response_id", "outcome")) == [
        (9, "http_error")
    ]


def test_resent_positions_are_deduplicated_across_batches(spark, folder, positions):
    job = PositionDedup(spark, folder)
    job.catch_up(positions.deliver(position(0, None, 7, 1)))
    assert job.read().count() == 0
    job.catch_up(positions.deliver(position(1, 0, 7, 1), position(2, 10**8, 7, 1)))
    job.catch_up(
        positions.deliver(
            {**position(3, 0, 7, 1), "date": "2023-04-01T16:00:00+02:00"},
            position(4, 0, 7, 2),
        )
    )
    assert collect_tuples(job.read()) == [(1, 7, 0, 1), (1, 7, 0, 2), (1, 7, 10**8, 1)]
    assert collect_tuples(job.quarantined().select("src_seq")) == [(0,)]


def test_standings_use_latest_event_time_and_break_ties_by_lowest_src_seq(
    spark, folder, positions
):
    job = LiveStandings(spark, folder)
    job.catch_up(positions.deliver(position(5, 60, 7, 1), position(6, 60, 8, 2)))
    assert collect_tuples(job.read()) == [(1, 7, 1, 5, 60), (1, 8, 2, 6, 60)]
    job.catch_up(positions.deliver(position(9, 0, 7, 3), position(4, 60, 8, 4)))
    assert collect_tuples(job.read()) == [(1, 7, 1, 5, 60), (1, 8, 4, 4, 60)]


def test_late_record_rebuilds_only_the_affected_race(spark, folder, positions):
    job = LiveTimelines(
        spark, folder, make_df(spark, "session_key bigint", [(1,), (1,), (2,)])
    )
    job.catch_up(
        positions.deliver(
            *(position(0, 10, 7, 1, session_key) for session_key in (1, 2, 3))
        )
    )
    assert collect_tuples(job.read()) == [(1, 1, 7, 1), (2, 1, 7, 1)]
    job.catch_up(positions.deliver(position(1, 0, 8, 2)))
    assert collect_tuples(job.read()) == [(1, 1, 8, 2), (1, 2, 8, 2), (2, 1, 7, 1)]
    assert collect_tuples(
        spark.read.parquet(f"{job.table.versions.current()[-1].folder}/keys")
    ) == [(1,)]


def test_in_order_batch_appends_new_cells_without_reading_history(
    spark, folder, positions
):
    def make_job() -> LiveTimelines:
        return LiveTimelines(
            spark, folder, make_df(spark, "session_key bigint", [(1,)])
        )

    log = make_position_log(
        (0, 7, 1),
        (0, 8, None),
        (0, 8, 2),
        (5, 9, 3),
        (6, 7, 2**60 + 1),
        (7, 7, None),
        (8, 8, 1),
        (9, 9, 1),
    )
    make_job().catch_up(positions.deliver(*log[:6]))
    failing_job = make_job()
    stream = positions.deliver(*log[6:])
    failing_job.lengths.upsert = None
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream)

    job = make_job()
    job.records.read = job.table.read = None
    job.catch_up(stream)
    latest_dir = job.table.versions.current()[-1].folder
    new_cells = [
        (1, event, car, place)
        for event in (5, 6)
        for car, place in ((7, 2**60 + 1), (8, 1))
    ]
    assert [
        collect_tuples(spark.read.parquet(f"{latest_dir}/{subdir}"))
        for subdir in ("rows", "keys")
    ] == [new_cells, []]
    assert collect_tuples(make_job().read()) == collect_tuples(
        build_session_timelines(make_df(spark, schemas.POSITIONS, log)).cells()
    )


def test_mixed_on_time_and_late_records_match_batch_result(spark, folder, positions):
    rng = random.Random(4)
    batches = [[] for _ in range(4)]
    for key in range(300):
        for src_seq in rng.sample(range(100), 14):
            seconds = rng.randrange(8)
            car = rng.choice([7, 8, 9, None])
            place = rng.choice([1, 2, 3, None])
            batch = rng.randrange(4) if rng.random() < 0.05 else seconds // 2
            batches[batch].append(
                position(src_seq, seconds or [None, 0][key % 2], car, place, key)
            )
    job = LiveTimelines(spark, folder, spark.range(300).toDF("session_key"))
    for batch in batches:
        job.catch_up(positions.deliver(*batch))
    rebuilt_count = spark.read.parquet(
        f"{job.table.versions.current()[-1].folder}/keys"
    ).count()
    full_df = make_df(
        spark, schemas.POSITIONS, [record for batch in batches for record in batch]
    )
    assert 0 < rebuilt_count < 150 and collect_tuples(job.read()) == collect_tuples(
        build_session_timelines(full_df).cells()
    )


def test_timeline_length_lookup_does_not_rescan_batch(
    spark, folder, positions, monkeypatch
):
    job = LiveTimelines(spark, folder, spark.range(2).toDF("session_key"))
    rows_read = spark.sparkContext.accumulator(0)
    job.catch_up(positions.deliver(position(0, 100, 7, 1)))

    def spy_materialize(df, purpose, *args):
        materialized_df = materialize(df, purpose, *args)
        return (
            with_row_counter(materialized_df, rows_read)
            if purpose == "batch"
            else materialized_df
        )

    monkeypatch.setattr("racetrace.streaming.live.materialize", spy_materialize)
    job.catch_up(positions.deliver(*(position(n, n, 7, 2) for n in range(1, 11))))
    # One scan each for the sessions, the cells, the persisted records and the updated timeline lengths.
    assert (rows_read.value, job.read().count()) == (4 * 10, 11)


def test_timeline_reads_skip_fully_superseded_batches(spark, folder, positions):
    def make_job() -> LiveTimelines:
        return LiveTimelines(
            spark,
            folder,
            make_df(spark, "session_key bigint", [(1,), (2,), (2,), (3,), (None,)]),
        )

    # Synthetic records with duplicates and null session, date, driver and position values.
    batches = [
        [position(0, 10, 7, 1, session=2), position(0, 10, 7, 1, session=None)],
        [position(0, 10, 7, 1), position(0, 10, 7, 1, session=3)],
        [
            position(0, 10, 7, 1),
            position(1, None, 8, None),
            position(1, 0, None, 1, session=3),
        ],
        [position(2, 20, 8, 3), position(2, 20, 8, 3)],
    ]
    for batch in batches[:-1]:
        make_job().catch_up(positions.deliver(*batch))
    failing_job = make_job()
    stream = positions.deliver(*batches[-1])
    failing_job.lengths.upsert = None
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream)
    expected = [(1, 1, 8, None), (1, 2, 8, None), (1, 3, 8, 3), (2, 1, 7, 1)]
    job = make_job()
    assert collect_tuples(job.read()) == expected
    job.catch_up(positions.deliver())
    assert collect_tuples(job.read()) == expected
    assert not [file for file in job.read().inputFiles() if "-batch1/" in file]


def test_legacy_lengths_without_batch_metadata_preserve_cells(spark, folder, positions):
    legacy_job, job = (
        LiveTimelines(spark, folder, spark.range(3).toDF("session_key"))
        for _ in range(2)
    )
    legacy_job.lengths.schema = schemas.select_fields(
        job.lengths.schema, "session_key", "max_event_no", "cohort"
    )
    legacy_job.lengths.read = job.lengths.read
    legacy_job.catch_up(positions.deliver(position(0, 10, 7, 1)))
    job.catch_up(positions.deliver(position(0, 10, 8, 1, session=2)))
    assert collect_tuples(job.read()) == [(1, 1, 7, 1), (2, 1, 8, 1)]
    job.catch_up(positions.deliver(position(1, 20, 7, 2)))
    assert collect_tuples(job.read()) == [(1, 1, 7, 1), (1, 2, 7, 2), (2, 1, 8, 1)]


def test_live_site_rewrites_only_changed_pages_and_matches_batch_site(
    spark, folder, positions, tmp_path
):
    initial_rows = [
        row
        for key in (1, 2, 3, 4)
        for row in make_position_log((5, 7, None), (6, 7, 2), (7, 7, 2), session=key)
    ]
    on_time_rows = [position(3, 8, 7, 1)]
    late_rows = [position(3, 0, 8, 1, session=2), position(3, 0, None, 1, session=3)]
    input_dir = write_tables(
        tmp_path / "tables",
        meetings=[dict(meeting_key=1, location="Here", year=2023)],
        sessions=[session(1), session(2), session(3), session(4, "Sprint")],
        positions=initial_rows + on_time_rows + late_rows,
        drivers=[
            dict(session_key=k, driver_number=car, full_name=f"{k}/{car}")
            for k in (1, 2, 3)
            for car in (7, 8)
        ],
    )
    tables = Tables(spark, input_dir)
    job = LiveSite(folder, tables, races(tables.sessions))

    def ingest_and_get_written_pages(records: list[dict]) -> set[str]:
        previous_mtimes = {
            page: page.stat().st_mtime_ns
            for page in Path(job.pages_folder).glob("*.html")
        }
        job.catch_up(positions.deliver(*records))
        return {
            page.name
            for page in Path(job.pages_folder).iterdir()
            if page.stat().st_mtime_ns != previous_mtimes.get(page)
        }

    assert {
        page
        for page in ingest_and_get_written_pages(initial_rows)
        if page.startswith("race")
    } == {f"race-{k}.html" for k in (1, 2, 3)}
    assert ingest_and_get_written_pages(on_time_rows) == {"race-1.html"}
    assert "race-1.html" not in ingest_and_get_written_pages(late_rows)
    columns = (
        "session_key",
        "full_name",
        "events",
        "first_position",
        "last_position",
        "moves",
    )
    assert collect_tuples(job.read().select(*columns)) == [
        (1, "1/7", 4, None, 1, 2),
        (2, "2/8", 4, 1, 1, 0),
    ]

    live_pages, batch_pages = (
        {page.name: page.read_text() for page in Path(site_dir).iterdir()}
        for site_dir in (
            job.pages_folder,
            publish_site(tables, races(tables.sessions), f"{tmp_path}/batch").folder,
        )
    )
    withdrawn_pages = {
        page: live_pages.pop(page) for (page,) in collect_tuples(job.withdrawn())
    }
    assert (
        live_pages == batch_pages
        and len(withdrawn_pages) == 3
        and "obsolete" in withdrawn_pages["race-3.html"]
    )


def test_window_aggregates_include_late_and_duplicate_records(spark, folder, positions):
    job = ChangeRate(
        spark,
        folder,
        make_df(spark, "session_key bigint, session_name string", [(1, "Race")] * 2),
    )
    next_day_record = position(0, 90_000, 7, 2, session=2)
    job.catch_up(
        positions.deliver(
            position(0, 299, 7, 1), position(1, 300, 7, 2), next_day_record
        )
    )
    job.catch_up(positions.deliver(position(0, 299, 7, 1), position(2, 0, None, None)))
    assert collect_tuples(job.read()) == [
        (1, 0, "Race", 3, 2, 299),
        (1, 300, "Race", 1, 0, 300),
        (2, 90_000, None, 1, 0, 90_000),
    ]


def test_late_record_merges_two_bursts(spark, folder, positions, either_path):
    job = ActionBursts(spark, folder)
    job.catch_up(
        positions.deliver(
            position(0, 0, 7, 3), position(1, 60, 7, 2), position(2, 90.5, 7, None)
        )
    )
    assert job.read().count() == 3
    job.catch_up(positions.deliver(position(3, 30, None, None)))
    assert collect_tuples(job.read()) == [(1, 0, 60, 3, 2), (1, 90.5, 90.5, 1, None)]


def test_weather_join_emits_each_match_once_regardless_of_arrival_order(
    spark, folder, positions, tmp_path
):
    weather = Inbox(spark, tmp_path / "weather", schemas.WEATHER)
    early, late = (
        dict(meeting_key=1, date=timestamp_at(seconds), src_seq=n)
        for n, seconds in enumerate([10, 100])
    )
    job = WeatherMatch(spark, folder)
    job.catch_up(
        positions.deliver(position(0, 100, 7, 1), position(1, 9, 7, 1)),
        weather.deliver(early),
    )
    job.catch_up(
        positions.deliver(position(0, 100, 7, 1), position(2, 190, 7, 1)),
        weather.deliver(early, late),
    )
    assert collect_tuples(job.read().select("src_seq", "weather_seq")) == [
        (0, 0),
        (0, 1),
        (2, 1),
    ]


def test_large_batches_deduplicate_and_join_in_one_shuffle(
    spark, folder, tmp_path, positions, capsys
):
    weather = Inbox(spark, tmp_path / "weather", schemas.WEATHER)
    job = WeatherMatch(spark, folder)
    early, late = (
        dict(meeting_key=1, date=timestamp_at(seconds), src_seq=n)
        for n, seconds in enumerate([10, 90])
    )
    original_append = job.table.append

    def append_and_explain(matches_df, tag):
        original_append(matches_df, tag)
        matches_df.select("*").explain()

    job.table.append = append_and_explain
    with temporary_settings(spark, {TASK_ROWS_SETTING: 2}):
        job.catch_up(
            positions.deliver(position(0, 100, 7, 1), position(1, 9, 7, 1)),
            weather.deliver(early),
        )
        job.catch_up(
            positions.deliver(position(0, 100, 7, 1), position(2, 190, 7, 1)),
            weather.deliver(early, late),
        )
    plans = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plans and "ENSURE_REQUIREMENTS" not in plans
    assert collect_tuples(job.read().select("src_seq", "weather_seq")) == [
        (0, 0),
        (0, 1),
        (2, 1),
    ]
    assert job.seen.read().count() == 5


@pytest.mark.parametrize("task_rows", [20, 100_000])
def test_weather_join_scans_state_once_per_batch(
    spark, folder, tmp_path, positions, task_rows
):
    weather = Inbox(spark, tmp_path / "weather", schemas.WEATHER)
    job = WeatherMatch(spark, folder)
    weather_stream = weather.deliver(
        dict(meeting_key=1, date=timestamp_at(0), src_seq=0)
    )
    job.catch_up(
        positions.deliver(*(position(n, 1, 7, 1) for n in range(30))), weather_stream
    )
    rows_read = count_reads(job.seen)
    with temporary_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        job.catch_up(
            positions.deliver(*(position(n, 2, 7, 1) for n in range(30, 60))),
            weather_stream,
        )
    assert (rows_read.value, job.read().count()) == (31, 60)


@pytest.mark.parametrize("task_rows", [40, 100_000])
def test_weather_join_handles_invalid_rows_bucket_boundaries_and_replays(
    spark, folder, tmp_path, positions, task_rows
):
    weather = Inbox(spark, tmp_path / "weather", schemas.WEATHER)
    # Synthetic rows: readings around possible time bucket boundaries, and rows with no meeting key or parsable date.
    readings = [
        dict(meeting_key=1, date=timestamp_at(n * 180 + 170), src_seq=n)
        for n in range(64)
    ]
    records = [position(n, n * 180 + 190, None, None) for n in range(64)]
    invalid_records = [
        {**position(64, 190, 7, 1), "meeting_key": None},
        {**position(65, 190, 7, 1), "date": "soon"},
    ]
    with temporary_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        WeatherMatch(spark, folder).catch_up(
            positions.deliver(*records[::2]), weather.deliver(*readings[1::2])
        )
        streams = positions.deliver(*records, *invalid_records), weather.deliver(
            *readings, dict(date=timestamp_at(170), src_seq=64)
        )
        failing_job = WeatherMatch(spark, folder)
        failing_job.seen.append = None
        with pytest.raises(StreamingQueryException):
            failing_job.catch_up(*streams)
        job = WeatherMatch(spark, folder)
        job.catch_up(*streams)
        job.catch_up(positions.deliver(), weather.deliver())
    assert collect_tuples(job.read().select("src_seq", "weather_seq", "position")) == [
        (n, n, None) for n in range(64)
    ]


def test_live_site_reads_entry_lists_once_and_never_lists_page_files(
    spark, folder, tmp_path, positions
):
    drivers = [dict(session_key=1, driver_number=7, full_name="Seven")]
    tables = Tables(
        spark, write_tables(tmp_path / "tables", sessions=[session(1)], drivers=drivers)
    )
    job = LiveSite(folder, tables, races(tables.sessions))
    job.catch_up(positions.deliver(position(0, 0, 7, 1)))
    # Corrupt the drivers file so that rereading the entry lists would fail.
    (tmp_path / "tables" / "drivers.parquet").write_bytes(b"unreadable")
    job.catch_up(positions.deliver(position(1, 5, 7, 2)))
    assert collect_tuples(
        job.read().select("full_name", "events", "last_position")
    ) == [("Seven", 2, 2)]
    assert not [file for file in job.read().inputFiles() if file.endswith(".html")]


def test_live_site_scans_links_and_records_files_once_per_batch(
    spark, folder, tmp_path, positions
):
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", sessions=[session(1), session(2), session(2)]
        ),
    )
    failing_job, job = (
        LiveSite(folder, tables, races(tables.sessions)) for _ in range(2)
    )
    # Synthetic records for unnamed races: a duplicate, a null session key, and one that leaves a race with no starters.
    job.catch_up(
        positions.deliver(
            *(position(0, 5, 7, 1, session=key) for key in (1, 1, 2, None))
        )
    )
    failing_job.links.replace_keys, stream = None, positions.deliver(
        position(1, None, None, None, session=2)
    )
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream)
    job.catch_up(stream)

    rows_read = count_reads(job.links)
    job.catch_up(positions.deliver(position(1, 6, 7, 2)))
    assert collect_tuples(
        job.read().select("session_key", "full_name", "events", "last_position")
    ) == [(1, None, 2, 2)]
    assert collect_tuples(job.withdrawn()) == [("race-2.html",)]
    listing_html = Path(job.pages_folder, "drivers-unknown-1.html").read_text()
    assert "race-1.html" in listing_html and "race-2.html" not in listing_html
    assert (rows_read.value, len(job.files.versions.current())) == (3, 3)


def test_late_record_after_many_batches_touches_only_its_race_and_meeting(
    spark, tmp_path, positions
):
    def make_meeting_records(meeting_key: int, num_records: int) -> list[dict]:
        rows = (
            position(n, meeting_key * 86_400 + n, 7, 1 + n % 20, session=meeting_key)
            for n in range(num_records)
        )
        return [{**row, "meeting_key": meeting_key} for row in rows]

    weather = Inbox(spark, tmp_path / "weather", schemas.WEATHER)
    weather_stream = weather.deliver(
        *(
            dict(meeting_key=n, date=timestamp_at(n * 86_400), src_seq=0)
            for n in range(40)
        )
    )
    for meeting_key in range(39):
        position_stream = positions.deliver(
            *make_meeting_records(meeting_key, 50_000 if meeting_key == 0 else 2)
        )
    timeline_job = LiveTimelines(
        spark, str(tmp_path / "timelines"), spark.range(40).toDF("session_key")
    )
    weather_job = WeatherMatch(spark, str(tmp_path / "matching"))

    def run_jobs() -> None:
        for query in [
            timeline_job.start(position_stream),
            weather_job.start(position_stream, weather_stream),
        ]:
            query.awaitTermination()

    run_jobs()
    reprocessed_keys = []
    original_seen_near = weather_job.seen_near

    def spy_seen_near(batch_df):
        reprocessed_keys.extend(
            collect_tuples(original_seen_near(batch_df).select("meeting_key"))
        )
        return original_seen_near(batch_df)

    weather_job.seen_near = spy_seen_near
    positions.deliver(*make_meeting_records(39, 2), make_meeting_records(1, 3)[2])
    run_jobs()

    assert reprocessed_keys == [(1,)] * 3 + [(39,)]
    assert (timeline_job.read().count(), weather_job.read().count()) == (
        50_000 + 79,
        180 + 79,
    )
    (last_batch_dir,) = tmp_path.glob("timelines/timelines/*-batch39/rows")
    assert collect_tuples(
        spark.read.parquet(str(last_batch_dir)).select("session_key").distinct()
    ) == [(1,), (39,)]
    for table in (timeline_job.records, timeline_job.table, weather_job.seen):
        versions = table.versions.current()
        assert versions[0].tag == "batch0" and len(versions) <= MAX_PENDING_CHANGES


def test_load_status_reflects_latest_meetings_response(spark, folder, tmp_path):
    inbox = Inbox(spark, tmp_path / "calls", schemas.RESPONSES)
    job = LoadStatus(spark, folder)

    def ingest_and_get_status(*calls) -> list[tuple]:
        job.catch_up(inbox.deliver(*calls))
        return collect_tuples(job.read().drop("base_url", "request"))

    meetings_request = "meetings?year=2023"
    sessions_call = call(3, "sessions?meeting_key=1", [{"session_key": 10}] * 2)
    meetings_call = call(2, meetings_request, [{"meeting_key": 1}, {"meeting_key": 2}])
    assert ingest_and_get_status(sessions_call, meetings_call)[0][:5] == (
        "loading",
        2,
        0,
        4,
        4,
    )
    assert ingest_and_get_status(call(4, "weather?meeting_key=2", "", status=500))[0][
        :5
    ] == ("error", 2, 1, 3, 4)
    remaining_calls = [
        call(5, meetings_request, [{"meeting_key": 1}]),
        call(1, meetings_request, [{}]),
        call(9, meetings_request, None, None),
    ]
    remaining_calls += [
        call(6, "weather?meeting_key=1", []),
        call(7, "position?session_key=10", [{}]),
    ]
    ((*status_and_counts, first_call_at, last_call_at),) = ingest_and_get_status(
        *remaining_calls
    )
    assert (status_and_counts, last_call_at - first_call_at) == (
        ["ready", 4, 0, 0, 4],
        8,
    )
