"""Each stage's decisions reach the packed sequences. The spam and the address are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from racetrace.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    random_words,
    max_share_deviation,
    records,
)
from tests.support import make_df, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in texts
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "1 AS score", "2 AS spans", "3 AS position"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rng = random.Random(13)
    prose = [" ".join(random_words(rng, 120)) for _ in range(100)]
    prose[70] += " write to someone@mail.example"
    prose[71] = " ".join(random_words(rng, 20_000))
    texts = [
        (n, text, "hot" if n < 70 else None if n < 85 else "other")
        for n, text in enumerate(prose)
    ]
    texts += [
        (100 + n, " ".join(random_words(rng, 80)).upper().replace(" ", "!!! "), "hot")
        for n in range(40)
    ]
    texts += [
        (200, None, "hot"),
        (201, "", None),
        (202, prose[80], "hot"),
        (203, f"{prose[81]} w1", "hot"),
    ]
    texts += [texts[82], (None, prose[83], "other")]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        [(n, int(n < 100)) for n in range(140)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        assert (
            name == "packing"
            or spark.read.parquet(f"{data_dir}/{name}").schema == docs.schema
        )
        docs = spark.read.parquet(f"{data_dir}/{name}")
        rows_by_stage[name] = records(docs)
    return rows_by_stage


def test_filters_spam_and_empty_texts_then_deduplicates(outputs):
    assert Counter(row["doc_id"] for row in outputs["quality"]) == Counter(
        [*range(100), 202, 203, 82, None]
    )
    assert sorted(row["doc_id"] for row in outputs["near_duplicates"]) == list(
        range(100)
    )


def test_redacts_only_documents_with_pii(outputs):
    (redacted,) = [
        row for row in outputs["personal_data"] if row not in outputs["near_duplicates"]
    ]
    assert len(outputs["personal_data"]) == 100
    # "write" and "to" appear in no other document, so either could re-identify the email address.
    assert redacted["text"].endswith(" [REMOVED] [REMOVED] [EMAIL]") and redacted[
        "n_chars"
    ] == len(redacted["text"])


def test_mixing_downsamples_dominant_source_and_preserves_columns(outputs):
    assert Counter(row["source"] for row in outputs["mixing"]) == {
        "hot": 48,
        None: 15,
        "other": 15,
    }
    assert all(row in outputs["personal_data"] for row in outputs["mixing"])
    assert all(
        list(row.values())[5:] == [*CONFLICTING_COLUMNS, 1, 2, 3]
        for row in outputs["mixing"]
    )


def test_packed_sequences_decode_to_mixed_documents(outputs):
    token_ids = {}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for piece in sorted(outputs["packing"], key=lambda piece: piece["start"]):
        token_ids.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_bytes"], "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == {row["doc_id"]: row["text"] for row in outputs["mixing"]}


def test_final_sequences_follow_mix_weights_and_per_source_hilbert_order(
    spark, medium_dir
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs = docs.withColumn(
        "source",
        expr("CASE WHEN doc_id % 2 = 0 THEN 'hot' WHEN doc_id % 5 > 0 THEN source END"),
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs, medium_dir)
    packed_df = corpus_pipeline.pack_sequences(spark, mixed_df, medium_dir)
    pieces = collect_tuples(
        packed_df.select("sequence_id", "offset", "hilbert_key", "doc_id")
    )
    source_by_doc_id = dict(collect_tuples(mixed_df.select("doc_id", "source")))
    sequences = list(
        dict.fromkeys(
            (sequence_id, source_by_doc_id[doc_id])
            for sequence_id, _, _, doc_id in pieces
        )
    )
    assert [sequence_id for sequence_id, _ in sequences] == list(
        range(len(sequences))
    ) and len(sequences) > 100

    order = [source for _, source in sequences]
    assert (
        max_share_deviation(
            order,
            {
                name: Fraction(count, len(order))
                for name, count in Counter(order).items()
            },
        )
        < 1
    )
    for source in set(order):
        hilbert_keys = [
            key for _, _, key, doc_id in pieces if source_by_doc_id[doc_id] == source
        ]
        assert hilbert_keys == sorted(hilbert_keys)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
    )
