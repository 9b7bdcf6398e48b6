"""Document quality classification by similarity-weighted k-nearest neighbours in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import (
    build_binary_array,
    combine,
    find_previous_occurrences,
    split_batches_by_bytes,
    iter_text_slices,
)
from racetrace.llm.words import TokenizedTexts, hash_ngrams

# Each text is represented as a bag of three kinds of terms: word shapes, repeat distances and hashed words.
NUM_TERMS = 1024
_SHAPE_TERMS, _RECURRENCE_TERMS = 128, 64

# One bit per byte class: lower-case or non-ASCII, upper-case, digit, sentence punctuation, other symbol.
_BYTE_CLASSES = np.full(256, 16, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = 1
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 2
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 4
_BYTE_CLASSES[list(b".,;:?'\"()-")] = 8
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = 0

# Repeat distances in words, in eight bins: first occurrence, 1, 2 to 3, 4 to 7 and so on up to 64 or more.
_DISTANCE_CLASSES = np.array([distance.bit_length() for distance in range(65)])

_MATMUL_BATCH_SIZE = 256


@dataclass(frozen=True)
class QualityModel:
    """The latent space and its embedded training examples. Model size is bounded by the number of examples."""

    idf: np.ndarray
    centre: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Score texts in batches, using their exact cosine similarity to every training example."""
        counts = count_terms(texts)
        embeddings = _normalize_rows(
            (_compute_tfidf(counts, self.idf) - self.centre) @ self.basis
        )
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        for start in range(
            0, len(embeddings) if len(self.labels) else 0, _MATMUL_BATCH_SIZE
        ):
            cosines = embeddings[start : start + _MATMUL_BATCH_SIZE] @ self.examples.T
            kth = max(len(self.labels) - neighbours, 0)
            cutoffs = np.partition(cosines, kth, axis=1)[:, kth : kth + 1]
            text_idx, example_idx = np.divmod(
                np.flatnonzero(cosines >= cutoffs), len(self.labels)
            )
            weights = np.maximum(cosines[text_idx, example_idx], 0).astype(float)
            total_weight = np.bincount(text_idx, weights, len(cosines))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[example_idx], len(cosines)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + len(cosines)],
                where=total_weight > 0,
            )
        return scores * counts.any(axis=1)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Document frequencies are computed over all of ``docs``. The latent space is the truncated SVD of the TF-IDF
    vectors of at most ``max_examples`` labelled documents, sampled by id hash; the same documents serve as the
    k-NN examples. Vectors are mean-centred, since terms common to all texts would otherwise inflate every cosine
    similarity. Features are derived from the text only.

    Labels with a null id or quality, or without a matching document, are ignored. Multiple labels for one id are
    averaged, and multiple rows with one id yield one example. Examples without words are dropped.
    """
    idf = _compute_idf(docs)
    sampled_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_exprs(label="avg(quality)"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            vectors = _compute_tfidf(count_terms(batch["text"]), idf)
            packed = build_binary_array(
                np.arange(len(batch) + 1) * NUM_TERMS, vectors.ravel()
            )
            yield batch.drop_columns("text").append_column("vector", packed).filter(
                vectors.any(axis=1)
            )

    examples = sorted(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .selectExpr("bigint(doc_id) AS doc_id", "label", "text")
        .mapInArrow(vectorise, "doc_id bigint, label double, vector binary")
        .groupBy("doc_id", "label")
        .agg(*alias_exprs(vector="max(vector)"))
        .collect()
    )
    vectors = np.frombuffer(
        b"".join(example.vector for example in examples), np.float32
    ).reshape(-1, NUM_TERMS)
    centre = vectors.sum(axis=0) / max(len(vectors), 1)
    vectors = vectors - centre
    _, eigenvectors = np.linalg.eigh((vectors.T @ vectors).astype(float))
    basis = eigenvectors[:, ::-1][:, : min(dimensions, len(vectors))].astype(np.float32)
    example_labels = np.array([example.label for example in examples])
    return QualityModel(
        idf, centre, basis, _normalize_rows(vectors @ basis), example_labels
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``: the mean label of each text's nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. Null text or text without words scores 0. A text with no
    positive similarity to any example gets the mean label, or 0.5 if there are no examples. Each score depends only
    on the row's full text, so duplicate rows get the same score. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    local_model.scores(texts[rows], neighbours)
                    for rows in iter_text_slices(texts)
                ]
            )
        )

    return docs.drop("score").withColumn("score", score("text"))


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and ``NUM_TERMS`` columns."""
    words = TokenizedTexts(texts)
    text_idx, hashes = words.owners(), words.hashes()
    length_classes = np.minimum((words.ends - words.starts) // 3, 3)
    shapes = (
        np.bitwise_or.reduceat(_BYTE_CLASSES[words.data], words.starts)
        + 32 * length_classes
    )
    per_text_hashes = combine(hashes, text_idx)
    recurrences = _classify_repeat_distances(per_text_hashes)
    recurrences[:-1] += 8 * _classify_repeat_distances(hash_ngrams(per_text_hashes, 2))
    num_reserved = _SHAPE_TERMS + _RECURRENCE_TERMS
    word_buckets = (hashes % np.uint64(NUM_TERMS - num_reserved)).view(np.int64)
    flat_indices = (
        np.stack([shapes, _SHAPE_TERMS + recurrences, num_reserved + word_buckets])
        + text_idx * NUM_TERMS
    )
    return np.bincount(flat_indices.ravel(), minlength=len(texts) * NUM_TERMS).reshape(
        -1, NUM_TERMS
    )


def _classify_repeat_distances(hashes: np.ndarray) -> np.ndarray:
    previous = find_previous_occurrences(hashes)
    return _DISTANCE_CLASSES[
        np.where(previous < 0, 0, np.minimum(np.arange(len(hashes)) - previous, 64))
    ]


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last term holds the total document count.
        totals = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            totals += np.append(
                np.count_nonzero(count_terms(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "documents": totals})

    partial_counts = docs.select("text").mapInArrow(
        count_document_frequencies, "term bigint, documents bigint"
    )
    totals = np.zeros(NUM_TERMS + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        totals[term] = doc_count
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.sqrt(counts, dtype=np.float32) * idf)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
