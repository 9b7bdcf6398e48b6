"""Group rare spelling variants under common words at edit distance one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.llm.frames import stored
from racetrace.llm.trie import find_one_edit_neighbours

LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 5


def extract_word_occurrences(
    docs: DataFrame, letter_pattern: str = LATIN_LETTER_PATTERN, min_length: int = 1
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row per maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts have no words. Duplicate rows and rows with a null id are processed like any other, and other
    columns are ignored.
    """
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    # For pure ASCII, lower() gives the same result and is much faster.
    lowercase_expr = (
        f"if(octet_length(run) = length(run), lower(run), {translate_expr})"
    )
    pattern = literal(f"{letter_pattern}{{{max(min_length, 1)},}}")
    tokens = docs.selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {pattern}, 0)) AS run"
    )
    return tokens.select("doc_id", *alias_exprs(word=lowercase_expr))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 3,
    min_frequency_ratio: float = 2,
) -> DataFrame:
    """Return one row per ``word`` of at least ``min_length`` code points that occurs ``n >= min_count`` times.

    ``n_near`` counts the other such words at edit distance one. The most frequent of them, with ties broken by code
    point order, is the word's preferred ``form`` if its count ``form_n`` is at least ``min_frequency_ratio`` times
    ``n``; otherwise both are null. Following ``form`` transitively gives the ``root``, which identifies the group.

    Null and empty words are ignored, as are other columns. Long words are not truncated. Empty input gives empty
    output.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could lead in a circle"
        )
    word_counts = (
        occurrences.where(f"length(word) >= {max(min_length, 1)}")
        .groupBy("word")
        .agg(*alias_exprs(n="count(*)"))
    )
    words = stored(word_counts.where(f"n >= {min_count}"), "words")
    neighbour_stats = (
        find_one_edit_neighbours(words)
        .join(words.toDF("neighbour", "near_n"), "neighbour")
        .groupBy("word")
        .agg(
            *alias_exprs(
                n_near="count(*)",
                best="min_by(neighbour, struct(-near_n, neighbour))",
                best_n="max(near_n)",
            )
        )
    )
    is_variant = f"best_n >= {min_frequency_ratio} * n"
    forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"if({is_variant}, best, NULL) AS form",
        f"if({is_variant}, best, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_variant}, best_n, NULL) AS form_n",
    )
    return _resolve_roots(stored(forms, "forms"))


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping until convergence. Each iteration doubles the path length covered."""
    variants = words.where("form IS NOT NULL")
    while True:
        next_roots = variants.selectExpr("word AS root", "root AS further")
        joined = stored(variants.join(next_roots, "root", "left"), "roots")
        if joined.where("further IS NOT NULL").isEmpty():
            return words.where("form IS NULL").union(variants)
        variants = joined.withColumn("root", coalesce("further", "root")).select(
            *words.columns
        )
