"""Tests for reading feeds through ``spark.read``, using directories of synthetic valid and malformed responses."""

from __future__ import annotations

import json
from itertools import pairwise
from queue import Queue

import pytest
from pyspark.errors import AnalysisException, PythonException

from racetrace import schemas
from racetrace.cli import main
from racetrace.sources import feed_source, resources
from racetrace.sources.responses import answers, explode_records
from racetrace.streaming.ingest import ResponseIngest
from tests.support import call, make_df, collect_tuples


@pytest.fixture
def read(spark):
    feed_source.register(spark)
    return lambda **options: spark.read.format("timing_feed").options(
        min_interval=0, attempts=1, **options
    )


@pytest.fixture
def feed(tmp_path):
    """Provide a function that writes a feed's response files and returns its base URL."""

    def write_feed(name: str, bodies: dict[str, object]) -> str:
        (tmp_path / name).mkdir(exist_ok=True)
        for request, body in bodies.items():
            (tmp_path / name / request).write_text(
                body if isinstance(body, str) else json.dumps(body)
            )
        return f"{(tmp_path / name).as_uri()}/"

    return write_feed


def test_resource_is_read_lazily_with_filter_sent_in_request(read, feed, capsys):
    base_url = feed("one", {"meetings?year=2022": [{"meeting_key": 9}]})
    meetings_df = read(resource="meetings", year=2023).load(base_url)
    meetings_df.explain()
    assert "BatchScan timing_feed" in capsys.readouterr().out
    assert meetings_df.columns == ["base_url", "src_seq", *schemas.MEETINGS.names]

    feed(
        "one",
        {
            "meetings?year=2023": [
                {"meeting_key": 1, "location": "São", "year": 1999},
                5,
                {"meeting_key": "2"},
            ]
        },
    )
    assert collect_tuples(
        meetings_df.select("base_url", "src_seq", "meeting_key", "location", "year")
    ) == [
        (base_url, 0, 1, "São", 1999),
        (base_url, 1, None, None, None),
        (base_url, 2, None, None, None),
    ]


def test_type_conversion_matches_call_log_parsing(spark, read, feed):
    values = [
        "1",
        "-0",
        "2.0",
        "1e3",
        "true",
        "null",
        '"7"',
        '"\\ud83d é"',
        "[1]",
        "{}",
        str(2**63),
        str(-(2**63)),
    ]
    names = resources.WEATHER.schema.names
    body = f"[{', '.join('{' + ', '.join(f'{json.dumps(name)}: {value}' for name in names) + '}' for value in values)}]"
    actual_df = read(resource="weather", meeting_key=1).load(
        feed("one", {"weather?meeting_key=1": body})
    )
    calls_df = make_df(
        spark, schemas.RESPONSES, [call(1, "weather?meeting_key=1", body)]
    )
    assert collect_tuples(actual_df.drop("base_url")) == collect_tuples(
        explode_records(answers(calls_df, resources.WEATHER))
    )


def test_feeds_are_split_across_partitions_and_each_receives_every_request(
    spark, read, feed, tmp_path
):
    bodies = {
        "laps?car=7&tyre=soft+red": [{"lap": 1}, {"lap": 2}],
        "laps?car=8&tyre=soft+red": [],
    }
    feed_urls = [feed(f"feed{n}", bodies) for n in range(5)]
    make_df(spark, "base_url string", [(url,) for url in feed_urls]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/table")

    def make_laps_reader():
        reader = read(
            template="laps?car={car}&tyre={tyre}",
            car="7,8,7",
            tyre="soft red",
            feeds_per_partition=2,
        )
        return reader.schema("base_url string, request string, lap bigint")

    for laps_df in (
        make_laps_reader().load([*feed_urls, feed_urls[0]]),
        make_laps_reader().option("feed_table", f"{tmp_path}/table").load(),
    ):
        rows = collect_tuples(laps_df.selectExpr("*", "spark_partition_id()"))
        assert rows == [
            (url, "laps?car=7&tyre=soft+red", lap, n // 2)
            for n, url in enumerate(feed_urls)
            for lap in (1, 2)
        ]


def test_failed_request_raises_unless_skipped_or_reported(read, feed):
    bodies = {
        "a": [{"meeting_key": 1}],
        "b": '[{"meeting_key": 2}',
        "c": "[NaN]",
        "d": {"error": "no"},
        "e": [],
    }
    feed_urls = [
        feed(name, {"meetings?year=2023": body}) for name, body in bodies.items()
    ] + [feed("f", {})]

    def read_meetings(error_mode: str, *columns: str) -> list[tuple]:
        return collect_tuples(
            read(resource="meetings", year=2023, unanswered=error_mode)
            .load(feed_urls)
            .select(*columns)
        )

    assert read_meetings("skip", "meeting_key") == [(1,)]
    expected_errors = [
        None,
        "not a JSON array",
        "not a JSON array",
        "not a JSON array",
        "no response",
    ]
    assert read_meetings("report", "base_url", "problem") == list(
        zip(feed_urls[:4] + feed_urls[5:], expected_errors, strict=True)
    )
    with pytest.raises(PythonException, match="not a JSON array|no response"):
        read(resource="meetings", year=2023).load(feed_urls).count()


def test_missing_option_is_named_in_error(read):
    with pytest.raises(AnalysisException, match="needs the option year"):
        read(resource="meetings").load("https://one.example/").count()


def test_request_table_deduplicates_keys_and_partitions_by_feed(spark, read, feed):
    bodies = {
        f"sessions?meeting_key={key}": [{"session_key": 10 * key}]
        for key in range(1, 5)
    }
    url_a = feed("one", bodies)
    url_b = feed("two", bodies)
    meeting_rows = [
        (url_a, 1),
        (url_a, 1),
        (url_a, 2),
        (url_a, 3),
        (url_a, None),
        (url_b, 4),
        (None, 1),
    ]
    meetings_df = make_df(
        spark, "base_url string, meeting_key bigint", meeting_rows
    ).repartition(5)

    def read_sessions(df) -> list[tuple]:
        table = feed_source.request_table(df, resources.SESSIONS.template)
        sessions_df = read(resource="sessions", request_table=table).load()
        return collect_tuples(
            sessions_df.selectExpr("base_url", "session_key", "spark_partition_id()")
        )

    actual = read_sessions(meetings_df)
    assert [row[:2] for row in actual] == [
        (url_a, 10),
        (url_a, 20),
        (url_a, 30),
        (url_b, 40),
    ]
    assert len({partition_id for _, _, partition_id in actual[:3]}) == 1
    assert read_sessions(meetings_df.limit(0)) == []


def test_raw_mode_returns_call_log_rows(read, feed):
    calls_df = read(resource="meetings", year="2022,2023", raw=True).load(
        feed("one", {"meetings?year=2023": "[{"})
    )
    assert calls_df.schema == schemas.RESPONSES
    expected = [("meetings?year=2022", None, None), ("meetings?year=2023", 200, "[{")]
    assert collect_tuples(calls_df.select("request", "status", "body")) == expected


def test_stream_polls_repeatedly_and_respects_poll_interval(spark, feed, tmp_path):
    feed_source.register(spark)
    reader = spark.readStream.format("timing_feed").options(
        resource="meetings", year=2023, min_interval=0
    )
    meetings_df = reader.option("poll_interval", 1.5).load(
        feed("one", {"meetings?year=2023": [{"meeting_key": 4}]})
    )
    batches = Queue()
    writer = meetings_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.put(collect_tuples(batch_df.select("meeting_key")))
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    try:
        assert [batches.get(timeout=60) for _ in range(3)] == [[(4,)]] * 3
    finally:
        query.stop()
    offsets = (
        json.loads((tmp_path / f"checkpoint/offsets/{n}").read_text().splitlines()[-1])
        for n in range(3)
    )
    assert all(
        current["due_at"] - previous["due_at"] >= 1.5e9
        for previous, current in pairwise(offsets)
    )


def test_polling_ingests_new_records_and_quarantines_malformed_response(
    spark, feed, tmp_path
):
    records = [{"driver_number": 7, "position": place} for place in (2, 1)]
    for body, expected in (
        (records[:1], [(0, 2)]),
        (records, [(0, 2), (1, 1)]),
        ("[{", [(0, 2), (1, 1)]),
    ):
        base_url = feed("one", {"position?session_key=5": body})
        main(
            [
                "poll",
                "5",
                "--feed",
                base_url,
                "--interval",
                "0",
                "--target",
                f"{tmp_path}/job",
            ]
        )
        job = ResponseIngest(spark, f"{tmp_path}/job")
        assert collect_tuples(job.read().select("src_seq", "position")) == expected
    assert collect_tuples(job.quarantine.read().select("body", "outcome")) == [
        ("[{", "not_array")
    ]
