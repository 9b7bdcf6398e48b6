"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed n-grams. A document's weight is the mean log ratio of
the two models over its n-grams. Adding Gumbel noise and taking the top weights samples without replacement.

Logarithms use fixed-point integers (thousandths, rounded down), so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import split_batches_by_bytes
from racetrace.llm.frames import stored, with_exclusive_prefix_sum
from racetrace.llm.hashed_ngrams import HashedNgrams

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram ``features`` and their ``gains``, the target-to-corpus log probability ratio of each bucket."""

    features: HashedNgrams
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit the model from the feature counts of ``text`` in both DataFrames, with add-one smoothing.

    Null and empty texts contribute nothing, duplicate rows are each counted, and empty input gives a uniform
    distribution.
    """

    def compute_smoothed_counts(texts: DataFrame) -> list[float]:
        return (count_features_by_bucket(texts, features) + 1.0).tolist()

    corpus_counts = compute_smoothed_counts(docs)
    target_counts = compute_smoothed_counts(target)
    corpus_total = sum(corpus_counts)
    target_total = sum(target_counts)
    ratios = (
        t * corpus_total / (s * target_total)
        for s, t in zip(corpus_counts, target_counts, strict=True)
    )
    return ImportanceModel(
        features,
        np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        ),
    )


def count_features_by_bucket(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            for _, _, buckets in features.of(batch["text"]):
                counts += np.bincount(buckets, minlength=features.buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(*alias_exprs(n="sum(n)")).toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean log ratio, or 0 if no words)."""

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            counts = np.zeros((model.features.longest, len(batch)), np.int64)
            gain_sums = np.zeros(len(batch), np.int64)
            for length, row_indices, buckets in model.features.of(batch["text"]):
                counts[length - 1] += np.bincount(row_indices, minlength=len(batch))
                gain_sums += np.bincount(
                    row_indices, model.gains[buckets], len(batch)
                ).astype(np.int64)
            n_features = counts.sum(axis=0)
            weight = gain_sums // np.maximum(n_features, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": counts[0],
                    "n_features": n_features,
                    "weight": weight,
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        compute_partition_weights,
        "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = 25,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return :func:`compute_importance_weights` plus a noisy ``score`` and a 1-based ``rank`` (null if not sampled).

    Samples the top ``percent`` by score, rounded down, of the documents with at least ``min_words`` words. Ties are
    broken by ascending id, nulls first. The noise depends only on ``seed`` and the id, so task retries are
    deterministic and duplicate rows get consecutive ranks.

    Null and empty texts have no words, and long texts are not truncated. Text is never shuffled. Other columns are
    ignored, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage to draw must lie from 0 to 100")
    uniform = f"(double(conv(left(sha2(concat_ws(':', {seed:d}, doc_id), 256), 8), 16, 10)) + 0.5D) / {2**32}"
    noise = f"floor(-{_FIXED_POINT_SCALE} * ln(-ln({uniform})))"
    scored = stored(
        compute_importance_weights(docs, model).select(
            "*", *alias_exprs(score=f"weight + {noise}")
        ),
        "scores",
    )

    # Bucketing by score avoids skew: the noise spreads the documents over roughly 10,000 distinct values.
    eligible = scored.where(f"n_words >= {min_words:d}").selectExpr(
        "*", "-score AS bucket"
    )
    sample_size = int(percent * eligible.count() // 100)
    ranked = with_exclusive_prefix_sum(
        eligible, "better", lit(1), [], ["doc_id", "n_features"]
    )
    ranked = ranked.select(
        *scored.columns,
        *alias_exprs(rank=f"if(better < {sample_size}, better + 1, NULL)"),
    )
    return ranked.unionByName(
        scored.where(f"n_words < {min_words:d}"), allowMissingColumns=True
    )


def select_sampled_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids that have a rank in the output of :func:`resample`, using a null-safe semi join."""
    sampled_ids = ranked.where("rank IS NOT NULL").select("doc_id")
    return docs.join(
        sampled_ids, docs["doc_id"].eqNullSafe(sampled_ids["doc_id"]), "left_semi"
    )
