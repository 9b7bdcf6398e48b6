"""Scans prune unrelated files for any number of keys. Those files are corrupted so that reading them would fail."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from racetrace.operators.pruning import prune_by_keys
from racetrace.schemas import LONG, build_schema
from racetrace.storage.versioned import VersionedTable
from racetrace.streaming.cohorts import CohortIndex, get_member_history
from tests.support import make_df, collect_tuples


def corrupt_data_pages(file: Path) -> None:
    """Overwrite a Parquet file's data pages, leaving the footer and its statistics intact."""
    content = file.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    file.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )


@pytest.mark.parametrize(
    ("kind", "spelled"),
    [("bigint", lambda n: (n - 5000) * 10**15), ("string", "f{:04}".format)],
)
def test_large_key_set_prunes_files_with_range_filters(spark, tmp_path, kind, spelled):
    for file_index in range(10):
        keys = [spelled(n) for n in range(1000 * file_index, 1000 * (file_index + 1))]
        pq.write_table(pa.table({"key": keys}), tmp_path / f"{file_index}.parquet")
        if file_index not in (0, 3, 4, 9):
            corrupt_data_pages(tmp_path / f"{file_index}.parquet")
    expected = [(spelled(n),) for n in (5, *range(3000, 5000, 2), 9999)]
    keys = make_df(spark, f"key {kind}", [*expected, (None,)])
    assert (
        collect_tuples(
            prune_by_keys(spark.read.parquet(str(tmp_path)), keys, "key").join(
                keys, "key", "left_semi"
            )
        )
        == expected
    )


def test_scattered_keys_read_only_their_cohort_history(spark, tmp_path):
    schema = build_schema(key=LONG, cohort=LONG)
    keys = random.Random(1).sample(range(10**6), 3000)
    cohorts = CohortIndex(spark, f"{tmp_path}/cohorts", schema["key"])
    table = VersionedTable(spark, f"{tmp_path}/rows", schema)

    def assign_cohorts(batch_id: int, batch_keys: list[int]):
        return cohorts.of_batch(
            make_df(spark, "key bigint", [(key,) for key in batch_keys]),
            f"batch{batch_id}",
        )

    for batch_id in (0, 1, 1, 2):
        table.append(
            assign_cohorts(batch_id, keys[1000 * batch_id : 1000 * (batch_id + 1)]),
            f"batch{batch_id}",
        )
    for file in tmp_path.glob("rows/*-batch[02]/rows/*.parquet"):
        corrupt_data_pages(file)
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    late_df = assign_cohorts(3, [*keys[1000:2000], -1])
    assert collect_tuples(late_df.groupBy("cohort").count()) == [(1, 1000), (3, 1)]
    assert collect_tuples(get_member_history(table.read(), late_df, "key")) == [
        (key, 1) for key in sorted(keys[1000:2000])
    ]
