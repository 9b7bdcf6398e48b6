"""Test seed-and-extend passage deduplication against a brute-force sliding window implementation."""

from __future__ import annotations

import hashlib
import random

import pytest

from racetrace.llm.queries import repeated_passages
from racetrace.llm.repeats import remove_repeats
from racetrace.session import temporary_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    documents,
    random_words,
    records,
    read_parquet_rows,
)
from tests.support import collect_tuples


def brute_force_remove_repeats(
    texts: dict[int, list[str]], window_size: int
) -> dict[int, list[str]]:
    first_doc_by_window, deduplicated = {}, {}
    for doc_id, words in sorted(texts.items()):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_size))
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return deduplicated


def test_stored_documents_match_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].split()
        for row in read_parquet_rows(medium_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(texts[doc_id]),
            len(texts[doc_id]) - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words in brute_force_remove_repeats(texts, 50).items()
    ]
    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)
    assert collect_tuples(repeated_passages(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "vocabulary"),
    [(12, 3, 2), (8, 1, 3), (6, 6, 4), (50, 25, 999)],
)
def test_spliced_and_periodic_texts_match_brute_force(
    spark, min_words, anchor_words, vocabulary
):
    rng, texts = random.Random(min_words), []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            source_words = rng.choice(texts or [[]])
            copied_span = source_words[rng.randrange(len(source_words) + 1) :][
                : rng.randrange(3 * min_words)
            ]
            periodic_span = random_words(rng, rng.randint(1, 3), 2) * rng.randrange(
                2 * min_words
            )
            words += random_words(rng, rng.randrange(min_words), vocabulary)
            words += rng.choice([copied_span, periodic_span])
        texts.append(words)
    texts = dict(zip(rng.sample(range(-50, 50), len(texts)), texts, strict=True))

    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        docs = documents(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        )
        actual = records(remove_repeats(docs, min_words, anchor_words))
    assert {
        row["doc_id"]: row["text"].split() for row in actual
    } == brute_force_remove_repeats(texts, min_words)
    for row in actual:
        for start, end, source_id, source_start in (
            repeat.values() for repeat in row["repeats"]
        ):
            assert source_id < row["doc_id"] and end - start >= min_words
            assert (
                texts[row["doc_id"]][start:end]
                == texts[source_id][source_start : source_start + end - start]
            )


def test_removes_maximal_repeats_and_preserves_other_whitespace(spark):
    rng = random.Random(10)
    passage = random_words(rng, 400)
    rows = [
        (1, f"a b {' '.join(passage)} c"),
        (2, f" é\n{chr(9).join(passage)}  tail\n"),
        (3, " ".join(["x", *passage[100:149], "y"])),
        (4, " ".join(["x", *passage[200:250], "y"])),
    ]
    actual = sorted(
        records(remove_repeats(documents(spark, rows))), key=lambda row: row["doc_id"]
    )
    assert [row["text"] for row in actual] == [
        rows[0][1],
        " é\ntail\n",
        rows[2][1],
        "x y",
    ]
    assert [
        [tuple(repeat.values()) for repeat in row["repeats"]] for row in actual
    ] == [
        [],
        [(1, 401, 1, 2)],
        [],
        [(1, 51, 1, 202)],
    ]


def test_edge_case_rows(spark):
    rng = random.Random(11)
    long_text, short_text, other_text = (
        " ".join(random_words(rng, count)) for count in (300_000, 60, 70)
    )
    rows = [
        (None, short_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, short_text),
        (4, f"{long_text} end"),
        (5, short_text),
    ]
    rows += [
        (5, short_text),
        (5, other_text),
        (None, other_text),
        (6, "same " * 5000),
        (7, "same " * 9000),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'stale' AS n_words"
        )
    )
    assert collect_tuples(
        result_df.selectExpr("doc_id", "n_words", "n_removed", "text IS NULL")
    ) == [
        *[
            (None, 60, 0, False),
            (None, 70, 0, False),
            (1, 0, 0, True),
            (2, 0, 0, False),
            (3, 60, 0, False),
        ],
        *[
            (3, 300_000, 0, False),
            (3, 300_000, 0, False),
            (4, 300_001, 300_000, False),
            (5, 60, 60, False),
        ],
        *[
            (5, 60, 60, False),
            (5, 70, 0, False),
            (6, 5000, 0, False),
            (7, 9000, 9000, False),
        ],
    ]
    assert collect_tuples(result_df.select(*CONFLICTING_COLUMNS).distinct()) == [
        tuple(CONFLICTING_COLUMNS)
    ]


def test_empty_table(spark):
    assert records(remove_repeats(documents(spark, []))) == []
