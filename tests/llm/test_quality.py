"""Test that the quality classifier matches brute-force k-NN voting and is accurate on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from racetrace.llm.quality import fit_quality_model, score_quality, count_terms
from racetrace.llm.queries import quality_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    cosine_matrix,
    documents,
    random_words,
    records,
    read_parquet_rows,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_prose_and_spam(count: int) -> list[tuple[int, str]]:
    """Even ids are plain words; odd ids are deliberately corrupted text, made up for the test."""
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 60, 300)) for _ in range(count)]
    return [
        (n, text.upper().replace(" ", "$$$ ") if n % 2 else text)
        for n, text in enumerate(texts)
    ]


def test_held_out_documents_are_classified_correctly(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium_dir, "labels")
    }
    scored = records(quality_scores(spark, medium_dir))
    assert len(scored) == len(read_parquet_rows(medium_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_latent_space_matches_truncated_svd_of_training_examples(spark):
    rows = make_prose_and_spam(90)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)]
    )
    model = fit_quality_model(documents(spark, rows), labels_df, dimensions=12)
    counts = count_terms(pa.array([text for _, text in rows]))
    tfidf = np.sqrt(counts[:60]) * (
        1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    )
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    u, singular_values, _ = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    )
    assert cosine_matrix(model.examples) == pytest.approx(
        cosine_matrix((u * singular_values)[:, :12]), abs=1e-3
    )


def test_scores_match_similarity_weighted_knn_votes(spark):
    rows = make_prose_and_spam(90)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    )
    model = fit_quality_model(
        documents(spark, rows), labels_df, max_examples=40, dimensions=12
    )
    assert model.examples.shape == (40, 12)

    for row in records(score_quality(documents(spark, rows), model, neighbours=5)):
        tfidf = np.sqrt(count_terms(pa.array([row["text"]]))[0]) * model.idf
        latent = (tfidf / np.linalg.norm(tfidf) - model.centre) @ model.basis
        similarities = model.examples @ latent / np.linalg.norm(latent)
        nearest = np.argsort(similarities)[-5:]
        assert row["score"] == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest]), abs=1e-4
        )


def test_edge_case_rows_and_labels(spark):
    rows = make_prose_and_spam(40)
    spam_after_prose = f"{rows[0][1]} {' '.join(text for _, text in rows[1::2]) * 200}"
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, " \n"),
        (None, rows[2][1]),
        rows[0],
        (103, spam_after_prose),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [
        (0, 1),
        (None, 0),
        (2, None),
        (100, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows)).selectExpr(
        "*", "'stale' AS score"
    )
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    scored = records(score_quality(docs, model, neighbours=5))
    assert len(model.labels) == 40
    assert [row["score"] for row in scored] == [1, 0] * 20 + [0, 0, 0, 1, 1, 0]
    assert all(row[name] == name for row in scored for name in CONFLICTING_COLUMNS)


def test_vote_includes_all_tied_neighbours(spark):
    docs = documents(
        spark, [(doc_id, "the same words") for doc_id in range(4)] + [(4, "OTHER ONES")]
    )
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 1), (3, 0), (4, 0)])
    )
    assert [
        row["score"] for row in records(score_quality(docs, model, neighbours=1))
    ] == [0.75] * 4 + [0]


def test_empty_tables(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert records(score_quality(documents(spark, []), model)) == []
    assert [
        row["score"]
        for row in records(
            score_quality(documents(spark, [(1, "a"), (2, None)]), model)
        )
    ] == [0.5, 0]
