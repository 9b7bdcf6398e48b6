"""Test importance resampling against a pure-Python reference that counts n-grams per document."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from racetrace.llm import hashed_ngrams
from racetrace.llm.hashed_ngrams import HashedNgrams
from racetrace.llm.resampling import (
    select_sampled_documents,
    fit_importance_model,
    resample,
)
from racetrace.session import temporary_settings
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    documents,
    random_words,
    records,
)
from tests.support import collect_tuples


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_ngram_buckets(text: str | None, max_n: int = 2) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(
    rows: list[tuple], target: list[str | None], min_words: int = 20
) -> Counter:
    features = [reference_ngram_buckets(text) for _, text in rows]
    source_counts = Counter(b for buckets in features for b in buckets)
    target_counts = Counter(b for text in target for b in reference_ngram_buckets(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, text), buckets in zip(rows, features, strict=True):
        weight = sum(log_ratios[b] for b in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(b"0" if doc_id is None else b"0:%d" % doc_id).hexdigest()[
                :8
            ],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (doc_id, len(reference_tokenize(text)), len(buckets), weight, score)
        )
    scored.sort(
        key=lambda row: (
            row[1] < min_words,
            -row[4],
            row[0] is not None,
            row[0],
            row[2],
        )
    )
    sample_size = sum(row[1] >= min_words for row in scored) // 4
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, start=1)
    )


def make_target_df(spark, texts: list[str | None]):
    return documents(spark, list(enumerate(texts))).drop("doc_id")


@given(
    st.lists(st.none() | st.text("aZ9 _\x00\x7fÉ😀"), max_size=6),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_ngrams_respect_text_boundaries_and_are_preserved_across_chunks(
    texts, max_n, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hashed_ngrams, "_STRETCH_BYTES", chunk_bytes)
        groups = list(HashedNgrams(longest=max_n).of(pa.array(texts, pa.string())))
    actual = Counter(
        pair
        for _, text_indices, buckets in groups
        for pair in zip(text_indices, buckets, strict=True)
    )
    assert actual == Counter(
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_ngram_buckets(text, max_n)
    )


def test_sample_matches_reference_and_breaks_ties_by_smallest_id(spark):
    rng = random.Random(12)
    rows = [
        (n - 50, " ".join(random_words(rng, rng.randrange(40), 300)))
        for n in range(1500)
    ]
    target = [" ".join(random_words(rng, 500, 100))]
    expected = reference_resample(rows, target)
    assert max(Counter(row[4] for row in expected if row[5]).values()) > 1
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        docs_df = documents(spark, rows).repartition(3)
        assert (
            Counter(
                collect_tuples(
                    resample(
                        docs_df,
                        fit_importance_model(docs_df, make_target_df(spark, target)),
                    )
                )
            )
            == expected
        )


def test_sampling_favours_documents_similar_to_target(spark):
    rng = random.Random(5)
    rows = [
        (n, " ".join(random_words(rng, 50, 20 if n < 100 else 100_000)))
        for n in range(1000)
    ]
    docs_df = documents(spark, rows)
    model = fit_importance_model(
        docs_df, make_target_df(spark, [" ".join(random_words(rng, 50_000, 20))])
    )
    sampled_rows = collect_tuples(
        select_sampled_documents(docs_df, resample(docs_df, model, percent=10))
    )
    assert len(sampled_rows) == 100 and set(sampled_rows) <= set(rows)
    assert sum(doc_id < 100 for doc_id, _ in sampled_rows) > 70


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 400_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "É É a"),
        (3, long_text),
        (4, "x" * 3_000_000),
        *[(5, "One, two")] * 5,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS weight", "0 AS score"
    )
    scored_df = resample(
        docs_df,
        fit_importance_model(
            docs_df,
            with_conflicting_columns(make_target_df(spark, [None, "é É A"] * 900)),
        ),
        min_words=1,
    )
    assert Counter(collect_tuples(scored_df)) == reference_resample(
        rows, ["é É A"] * 900, min_words=1
    )
    sampled_df = select_sampled_documents(docs_df, scored_df)
    assert sampled_df.columns == docs_df.columns and None in {
        row["doc_id"] for row in records(sampled_df)
    }


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    rows = [(n, "a b c") for n in range(4)]
    assert (
        collect_tuples(resample(empty_df, fit_importance_model(empty_df, empty_df)))
        == []
    )
    docs_df = documents(spark, rows)
    assert Counter(
        collect_tuples(
            resample(docs_df, fit_importance_model(docs_df, empty_df), min_words=3)
        )
    ) == reference_resample(rows, [], 3)
