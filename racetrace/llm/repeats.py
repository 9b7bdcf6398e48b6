"""Deduplicate passages across documents using seed-and-extend matching.

1. *Seed.* Select anchors by winnowing (Schleimer, Wilkerson and Aiken, 2003). Each occurrence of an anchor is
   joined only to its first occurrence, so a passage in a million documents produces a million seeds.
2. *Extend.* Group the seeds by diagonal (document pair and word offset), fetch both excerpts, and extend in both
   directions while the words match. Matches of at least ``min_words`` words are repeats.
3. *Match boundaries.* Two later documents may share a longer passage than either shares with the first. Windows
   that cross a match boundary are therefore reused as full-length seeds, which makes the result exact.

Aligned words are compared by 64-bit hashes, and boundary windows by 128-bit hashes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from racetrace.functions.expressions import alias_exprs, quoted
from racetrace.llm.alignment import (
    ANCHORS_SCHEMA,
    MATCHES_SCHEMA,
    REMAINDER_SCHEMA,
    Aligner,
)
from racetrace.llm.arrays import iter_text_slices
from racetrace.llm.frames import pack_passthrough_columns, stored

# A text hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_DOCUMENT_KEY_EXPRS = [
    "bigint(doc_id) AS doc_id",
    "coalesce(crc32(text), -1) AS variant",
]

# Position arrays compress more than 10x on disk, so force a sort-merge join to avoid a size-based broadcast.
_SORT_MERGE_HINT = "merge"


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` (the original word count), ``n_removed`` and the maximal ``repeats``. In each repeat, the words
    from ``start`` to ``end`` (exclusive) match those at ``source_start`` in ``source_id``. A repeat that recurs within
    the document is removed everywhere, though it may be listed only once. Matching uses the original texts, not the
    deduplicated ones. ``anchor_words`` defaults to half of ``min_words`` and only affects performance.

    Null texts stay null and have no words. Texts are not truncated, and every row is returned. Rows that share an id
    are not deduplicated against each other, and rows with a null id are excluded from matching. Empty input gives
    empty output.
    """
    aligner = Aligner(min_words, anchor_words or (min_words + 1) // 2)
    if not 1 <= aligner.anchor_words <= min_words:
        raise ValueError("an anchor has from one to min_words words")
    texts = docs.selectExpr(*_DOCUMENT_KEY_EXPRS, "binary(text) AS text").where(
        "doc_id IS NOT NULL"
    )
    diagonals = _group_seeds_by_diagonal(
        stored(texts.mapInArrow(aligner.anchors, ANCHORS_SCHEMA), "anchors")
    )
    extended = stored(
        _with_excerpts(diagonals, texts).mapInArrow(aligner.extend, MATCHES_SCHEMA),
        "matches",
    )
    matches = extended.where("fingerprint IS NULL").drop("fingerprint")
    repeats = stored(
        _merge_adjacent_matches(
            matches.unionByName(
                _match_boundary_windows(extended.where("fingerprint IS NOT NULL"))
            )
        ),
        "repeats",
    )

    @arrow_udf(REMAINDER_SCHEMA)
    def strip_repeats(text: pa.Array, repeat_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                aligner.remainder(text[rows], repeat_spans[rows])
                for rows in iter_text_slices(text)
            ]
        )

    added_columns = ["n_words", "n_removed", "repeats"]
    columns = [
        "kept.text" if name.lower() == "text" else f"row.{quoted(name)}"
        for name in docs.drop(*added_columns).columns
    ]
    return (
        pack_passthrough_columns(docs, added_columns, *_DOCUMENT_KEY_EXPRS)
        .join(repeats.hint(_SORT_MERGE_HINT), _DOCUMENT_KEYS, "left")
        .withColumn("kept", strip_repeats("row.text", "repeats"))
        .selectExpr(
            *columns,
            "kept.n_words",
            "kept.n_removed",
            "coalesce(repeats, array()) AS repeats",
        )
    )


def _group_seeds_by_diagonal(anchors: DataFrame) -> DataFrame:
    """Group ``seeds`` by document, source and word offset (``shift``), with the byte range to read from each side."""
    first_occurrences = (
        anchors.groupBy("anchor")
        .agg(
            *alias_exprs(
                source="min(struct(doc_id, variant, word, first_byte, end_byte))",
                last_id="max(doc_id)",
            )
        )
        .where("source.doc_id < last_id")
        .select("anchor", "source")
    )
    diagonal_keys = alias_exprs(
        source_id="source.doc_id",
        source_variant="source.variant",
        shift="source.word - word",
    )
    diagonals = (
        anchors.join(stored(first_occurrences, "first-anchors"), "anchor")
        .where(
            "(doc_id, variant, word) != (source.doc_id, source.variant, source.word)"
        )
        .groupBy(*_DOCUMENT_KEYS, *diagonal_keys)
        .agg(
            *alias_exprs(
                seeds="sort_array(collect_set(struct(word, first_window, last_window)))",
                first_byte="min(first_byte)",
                end_byte="max(end_byte)",
                source_first_byte="min(source.first_byte)",
                source_end_byte="max(source.end_byte)",
            )
        )
    )
    return stored(diagonals, "diagonals")


def _with_excerpts(diagonals: DataFrame, texts: DataFrame) -> DataFrame:
    """Add both excerpts of each diagonal in a single join, keeping only the bytes that its seeds can extend into."""
    diagonal_key = struct(
        *_DOCUMENT_KEYS, "source_id", "source_variant", "shift"
    ).alias("diagonal")
    unpivot_expr = """stack(2, seeds, doc_id, variant, first_byte, end_byte,
                        NULL, source_id, source_variant, source_first_byte, source_end_byte)
               AS (seeds, doc_id, variant, first_byte, end_byte)"""
    return (
        diagonals.select(diagonal_key, expr(unpivot_expr))
        .hint(_SORT_MERGE_HINT)
        .join(texts, _DOCUMENT_KEYS)
        .selectExpr(
            "diagonal",
            "seeds",
            "substring(text, first_byte + 1, end_byte - first_byte) AS excerpt",
        )
        .groupBy("diagonal")
        .agg(
            *alias_exprs(
                seeds="first(seeds, true)",
                excerpt="first(excerpt) FILTER (WHERE seeds IS NOT NULL)",
                source_excerpt="first(excerpt) FILTER (WHERE seeds IS NULL)",
            )
        )
        .select("diagonal.*", "seeds", "excerpt", "source_excerpt")
    )


def _match_boundary_windows(windows: DataFrame) -> DataFrame:
    """Match each window that crosses a match boundary to the first document with the same boundary window."""
    first_occurrences = (
        windows.groupBy("fingerprint")
        .agg(*alias_exprs(source="min(struct(doc_id, start))", last_id="max(doc_id)"))
        .where("source.doc_id < last_id")
    )
    return (
        windows.join(stored(first_occurrences, "first-windows"), "fingerprint")
        .where("source.doc_id < doc_id")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start",
            "end",
            "source.doc_id AS source_id",
            "source.start - start AS shift",
        )
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches on the same diagonal and collect them into each document's ``repeats``."""
    window_spec = "PARTITION BY doc_id, variant, source_id, shift ORDER BY start, end"
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.repartition(*_DOCUMENT_KEYS)
        .selectExpr("*", f"if(start <= {previous_max_end}, NULL, start) AS opening")
        .selectExpr("*", f"max(opening) OVER ({window_spec}) AS merged_start")
        .groupBy(
            *_DOCUMENT_KEYS, "source_id", "shift", col("merged_start").alias("start")
        )
        .agg(*alias_exprs(end="max(end)"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            *alias_exprs(
                repeats="sort_array(collect_list(struct(start, end, source_id, start + shift AS source_start)))"
            )
        )
    )
