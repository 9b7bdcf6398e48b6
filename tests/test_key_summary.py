"""Tests for the accuracy of the frequent-key and time-quantile summary, and for its reuse in query planning."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from racetrace import schemas
from racetrace.cli import main
from racetrace.jobs.hot_sessions import SUMMARY_FOLDER, LogSummary
from racetrace.operators.key_summary import compress_points
from racetrace.operators.skew import HOT_GROUP_ROWS_SETTING, is_small
from racetrace.plans import estimates, timelines
from racetrace.session import temporary_settings
from racetrace.storage.workspace import cached
from tests.support import START, ask, make_df, position, collect_tuples, write_tables


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 20), st.integers(1, 9)), min_size=1
    ),
    st.integers(1, 30),
)
def test_compression_preserves_total_weight_and_bounds_rank_error(rows, resolution):
    points = pa.record_batch(list(zip(*rows, strict=True)), ["key", "time", "weight"])
    compressed = [
        tuple(point.values())
        for point in compress_points(points, resolution).to_pylist()
    ]
    total_weight = sum(r[2] for r in rows)
    assert (
        len(compressed) <= resolution
        and sum(point[2] for point in compressed) == total_weight
    )
    for bound in rows:
        exact_rank, estimated_rank = (
            sum(row[2] for row in dataset if row[:2] <= bound[:2])
            for dataset in (rows, compressed)
        )
        assert (
            abs(exact_rank - estimated_rank)
            <= max(point[2] for point in compressed) / 2
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_hot_session_counts_and_quantiles_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    event_times = defaultdict(list)
    log = ask(
        data_dir, "SELECT session_key, epoch_us(instant) FROM timed ORDER BY instant"
    )
    for key, micros in log:
        event_times[key] += (
            []
            if micros is None
            else [(micros - int(START.timestamp()) * 10**6) / 10**6]
        )
    row_counts = Counter(key for key, _ in log)
    tolerance = len(log) / 4000

    actual = collect_tuples(estimates.approx_hot_sessions(spark, data_dir))
    hot_keys = {row[0] for row in actual}
    assert [row[:2] for row in actual] == [
        (key, percentile)
        for key in sorted(hot_keys)
        for percentile in range(10, 100, 10)
    ]
    assert {key for key in row_counts if row_counts[key] >= len(log) / 200} <= hot_keys
    for key, percentile, estimated_count, quantile in actual:
        assert (
            row_counts[key] >= len(log) / 400
            and abs(estimated_count - row_counts[key]) <= tolerance
        )
        rank = percentile * len(event_times[key]) / 100
        assert (
            bisect_left(event_times[key], quantile) - tolerance
            <= rank
            <= bisect_right(event_times[key], quantile) + tolerance
        )


def test_summary_updates_are_idempotent_per_load(spark, tmp_path):
    summary = LogSummary(spark, str(tmp_path), resolution=10)
    early_rows = [position(n, n, 7, 1) for n in range(60)] + [
        position(n, None, 7, 1, session=2) for n in range(40)
    ]
    late_rows = [position(n, n, 7, 1) for n in range(60, 150)] + [
        position(0, 0, 7, 1, key) for key in range(3, 13)
    ]
    for load_id, rows in [
        ("early", early_rows),
        ("late", late_rows),
        ("early", early_rows),
    ]:
        summary.add(make_df(spark, schemas.POSITIONS, rows).coalesce(1), load_id)
    assert summary.table.read().count() == 20
    expected = [(1, 150, 1, 45), (1, 150, 2, 95), (2, 40, 1, None), (2, 40, 2, None)]
    assert collect_tuples(summary.hot_sessions(min_share=0.1, parts=3)) == expected


def test_stored_summary_slices_hot_session_without_scanning_log(
    spark, tmp_path, capsys
):
    log = [position(n, n // 2, 7, 1) for n in range(3000)] + [
        position(0, 0, 7, 1, key) for key in range(2, 500)
    ]
    data_dir = write_tables(tmp_path, positions=log)
    positions_path = tmp_path / "positions.parquet"
    main(["summarise", "--tables", data_dir])
    assert (tmp_path / SUMMARY_FOLDER).exists()

    # Deliberately zero out the log file during query planning so that any attempt to sample it fails.
    original_bytes = positions_path.read_bytes()
    positions_path.write_bytes(bytes(len(original_bytes)))
    with temporary_settings(spark, {HOT_GROUP_ROWS_SETTING: 1000}):
        numbered_df = timelines.event_numbering(spark, data_dir)
    positions_path.write_bytes(original_bytes)

    numbered_df.explain()
    assert "_slice" in capsys.readouterr().out
    expected = [
        (row["session_key"], row["src_seq"], row["src_seq"] // 2 + 1) for row in log
    ]
    assert (
        collect_tuples(numbered_df.select("session_key", "src_seq", "event_no"))
        == expected
    )


def test_is_small_accounts_for_all_input_sources(spark, small_dir):
    small_df = spark.read.parquet(f"{small_dir}/positions.parquet")
    large_df = spark.range(10**9).toDF("session_key")
    assert (
        is_small(small_df)
        and is_small(small_df.join(small_df, "session_key"))
        and is_small(spark.range(10))
    )
    assert not is_small(large_df) and not is_small(
        small_df.join(large_df, "session_key", "left_semi").limit(1)
    )
    with cached(small_df.selectExpr("1 AS one")) as cached_df:
        assert is_small(cached_df) and cached_df.storageLevel.useMemory
