"""End-to-end CLI tests, from ingesting a file-backed live feed to publishing a chart."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from racetrace import schemas
from racetrace.cli import main
from racetrace.plans.audits import crawl_failure_report
from racetrace.streaming.live import LiveStandings
from tests.support import make_arrow_table, ask, timestamp_at, position, collect_tuples

RESPONSES = {
    "meetings?year=2023": [{"meeting_key": 1, "location": "Here", "year": 2023}],
    "sessions?meeting_key=1": [{"session_key": 2, "session_name": "Race"}],
    "position?session_key=2": [
        {"driver_number": 7, "position": place, "date": timestamp_at(-place)}
        for place in (1, 2)
    ],
    "weather?meeting_key=1": [],
}


def test_plans_are_listed_with_descriptions(capsys):
    main(["plans"])
    assert (
        "forward_fill: Every starter's position at every event of every session.\n"
        in capsys.readouterr().out
    )


def test_run_accepts_plan_parameters_and_writes_output(spark, odd_dir, tmp_path):
    output = str(tmp_path / "out")
    main(
        [
            "run",
            "event_slice",
            "--tables",
            odd_dir,
            "--set",
            "event_no=3",
            "--output",
            output,
            "--format",
            "json",
        ]
    )
    assert [(spark.read.json(output).count(),)] == ask(
        odd_dir, "SELECT count(*) FROM numbered WHERE event_no = 3"
    )


def test_failed_live_load_is_audited_retried_and_refreshed_from_call_log(
    spark, tmp_path, capsys
):
    failing_request = "sessions?meeting_key=1"
    for request, records in RESPONSES.items():
        (tmp_path / request).write_text(
            "" if request == failing_request else json.dumps(records)
        )
    season_args = ["--year", "2023", "--target", f"{tmp_path}/store"]
    live_args = ["--feed", f"{tmp_path.as_uri()}/", "--interval", "0", *season_args]

    main(["load", *live_args])
    data_dir = capsys.readouterr().out.splitlines()[-1]
    assert collect_tuples(
        crawl_failure_report(spark, data_dir).select("calls", "bad_body", "unanswered")
    ) == [(3, 1, 1)]

    (tmp_path / failing_request).write_text(json.dumps(RESPONSES[failing_request]))
    main(["retry", *live_args])
    main(["refresh", *season_args])
    data_dir = capsys.readouterr().out.splitlines()[-1]
    assert collect_tuples(
        crawl_failure_report(spark, data_dir).select("calls", "bad_body", "unanswered")
    ) == [(5, 1, 0)]
    main(["site", "--tables", data_dir, "--target", f"{tmp_path}/site"])
    assert (
        "<title>Here, 2023</title>"
        in (Path(capsys.readouterr().out.strip()) / "race-2.html").read_text()
    )


def test_stream_job_processes_available_input_and_stops(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(schemas.POSITIONS, [position(0, 0, 7, 1)]),
        tmp_path / "inbox" / "0.parquet",
    )
    main(["stream", "standings", f"{tmp_path}/inbox", "--target", f"{tmp_path}/job"])
    assert collect_tuples(LiveStandings(spark, f"{tmp_path}/job").read()) == [
        (1, 7, 1, 0, 0)
    ]
    with pytest.raises(SystemExit, match="needs --tables"):
        main(
            [
                "stream",
                "timelines",
                f"{tmp_path}/inbox",
                "--target",
                f"{tmp_path}/other",
            ]
        )


def test_partitioned_and_bucketed_tables_are_queryable(spark, odd_dir, tmp_path):
    main(["partition", "--tables", odd_dir, "--target", f"{tmp_path}/partitions"])
    main(
        [
            "select",
            "location = 'São Ñ'",
            "--upstream",
            f"{tmp_path}/partitions",
            "--output",
            f"{tmp_path}/1",
        ]
    )
    main(
        [
            "bucket",
            "--tables",
            odd_dir,
            "--target",
            f"{tmp_path}/buckets",
            "--buckets",
            "3",
        ]
    )
    query = "SELECT * FROM session_data WHERE location = 'São Ñ'"
    main(
        ["sql", query, "--upstream", f"{tmp_path}/buckets", "--output", f"{tmp_path}/2"]
    )
    expected = ask(odd_dir, "SELECT count(*) FROM flat WHERE location = 'São Ñ'")
    assert [
        (spark.read.parquet(f"{tmp_path}/{output_id}").count(),) for output_id in (1, 2)
    ] == expected * 2


def test_decode_preserves_record_order_of_saved_response(spark, tmp_path):
    (tmp_path / "saved.json").write_text(
        json.dumps(RESPONSES["position?session_key=2"])
    )
    main(
        [
            "decode",
            f"{tmp_path}/saved.json",
            "--resource",
            "positions",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("src_seq", "position")
    ) == [(0, 1), (1, 2)]
