"""The reports equal their SQL, on stored tables and on odd ones made up for the test."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from racetrace.llm import queries, sql
from tests.llm.support import random_words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a corpus covering the 50-word passage threshold, whitespace variants and the payload chunk boundary."""
    words = random_words(random.Random(4), 130)
    texts = [
        None,
        "",
        " \t\v\f\r\n ",
        "é 😀 x\x1c\x85 \x00",
        "x" * 16384,
        "x" * 16385,
        "x" * 16385,
    ]
    texts += [
        " ".join(words[:60]),
        "\n\n".join(words[:49]),
        "\v".join(words[10:60]),
        " \t".join(words),
        None,
    ]
    texts += [f"  kept {' '.join(words[70:])}\r\nalso kept\f", " ".join(words)]
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    ids = list(range(-3, len(texts) - 3))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pages = {"page_id": ids, "url": ["https://a.example/"] * len(ids), "html": texts}
    pq.write_table(pa.table(pages), data_dir / "pages.parquet")
    pq.write_table(
        pa.table({"text": [None, " ".join(words[:30]).upper()]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("report", "read", "statement"),
    [
        pytest.param(
            queries.archive_round_trip, ["pages"], sql.ARCHIVE_ROUND_TRIP, id="archives"
        ),
        pytest.param(
            queries.repeated_passages,
            ["documents"],
            sql.REPEATED_PASSAGES,
            id="passages",
        ),
        pytest.param(
            queries.benchmark_like_draw,
            ["documents", "benchmark"],
            sql.BENCHMARK_LIKE_DRAW,
            id="draw",
        ),
    ],
)
def test_report_matches_sql(request, spark, tables, report, read, statement):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in read:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(statement))
    assert_same_rows(report(spark, data_dir).toArrow(), expected)
