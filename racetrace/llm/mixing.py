"""Interleave sources at target weights using Pfair scheduling.

A mix is a sequence of slots that each hold one block of documents, and :mod:`racetrace.llm.pfair` assigns a source to
each slot. With integer weights the schedule is periodic, with a period equal to their sum, so at most one period is
computed. Each document's slot is then derived from its rank within its source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from racetrace.functions.expressions import alias_exprs, quoted
from racetrace.llm.frames import (
    pack_passthrough_columns,
    hash_bucket,
    literal_table,
    stored,
    with_exclusive_prefix_sum,
)
from racetrace.llm.pfair import MAX_PERIOD, schedule_earliest_deadline_first

# Capped because tables with one row per source are broadcast.
MAX_SOURCES = 500_000

_ADDED_COLUMNS = ("slot", "position", "block", "release", "deadline", "epoch", "weight")


class MixRecipe(NamedTuple):
    """Mix configuration: the target weight per source, the total number of slots, and the block quota per source."""

    weights: dict[str | None, int]
    slots: int
    quotas: dict[str | None, int]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    slots: int,
    quotas: Mapping[str | None, int] | None = None,
    block_size: int = 1,
    repeat: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Sample and interleave documents into a mix of ``slots`` blocks of ``block_size`` documents each.

    Adds each document's ``position`` in the mix; the ``slot``, ``release`` and ``deadline`` of its ``block``; its
    source's normalized ``weight``; and its ``epoch``. Weights are converted by :func:`to_integer_weights`. Each source
    is read in a random order determined by ``seed``. An exhausted source starts another epoch if ``repeat`` is set, and
    otherwise leaves its remaining slots empty. In both cases, ``quotas`` caps the number of blocks per listed source.

    A null ``source`` maps to the key ``None``. Sources without a positive weight are excluded. Deadline ties are broken
    by descending weight and then by source name. Document text is not inspected; rows with null ids and duplicate rows
    are treated as ordinary documents. Empty input gives an empty mix.
    """
    if slots < 0 or block_size < 1:
        raise ValueError(
            "a mix needs a length of at least 0 and blocks of at least one document"
        )
    int_weights = to_integer_weights(weights)
    period = max(sum(int_weights.values()), 1)

    df = pack_passthrough_columns(
        docs, _ADDED_COLUMNS, "source", "doc_id", f"{_shuffle_key(seed)} AS draw"
    )
    df = _with_source_weights(
        df, int_weights, {name: (quotas or {}).get(name, slots) for name in int_weights}
    )
    df = df.selectExpr(
        "*", hash_bucket(docs.sparkSession, "draw"), "xxhash64(string(row)) AS tie"
    )
    ranked = with_exclusive_prefix_sum(
        df, "rank", lit(1), ["source_no"], ["draw", "doc_id", "tie"]
    )
    if repeat:
        source_counts = df.groupBy("source_no").count()
        last_epoch = f"(({_widen_bigint(slots)} * part DIV {period} + 1) * {block_size}) DIV count"
        ranked = ranked.join(broadcast(source_counts), "source_no")
        ranked = ranked.selectExpr("*", f"explode(sequence(0, {last_epoch})) AS epoch")
        ranked = ranked.withColumn("rank", F.expr("rank + epoch * count"))
    else:
        ranked = ranked.selectExpr("*", "0L AS epoch")

    blocks = ranked.selectExpr("*", f"rank DIV {block_size} AS block").where(
        "block < quota"
    )
    return _with_slots(blocks, int_weights, slots).selectExpr(
        "row.*",
        "slot",
        f"slot * {block_size} + rank % {block_size} AS position",
        "block",
        f"{_widen_bigint('block')} * {period} DIV part AS release",
        f"({_widen_bigint('block + 1')} * {period} + part - 1) DIV part AS deadline",
        "epoch",
        f"part / {period} AS weight",
    )


def select_mix_documents(
    docs: DataFrame, recipe: MixRecipe, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows selected by the recipe's mix, unchanged and unordered. Only ids and sources are shuffled.

    The mix takes each source's documents in random sort key order, so the last selected key is a cutoff for the
    source. Rows with the same source and id, including nulls, are kept or dropped together.
    """
    sort_key = f"struct({_shuffle_key(seed)} AS draw, doc_id)"
    mixed = mix_sources(
        docs.select("doc_id", "source"), *recipe, block_size=block_size, seed=seed
    )
    cutoffs = stored(
        mixed.groupBy(*alias_exprs(name="source")).agg(
            *alias_exprs(last_place=f"max({sort_key})")
        ),
        "ends",
    )
    df = pack_passthrough_columns(docs, [], "source", f"{sort_key} AS place")
    return df.join(
        broadcast(cutoffs),
        F.expr("source <=> name AND place <= last_place"),
        "left_semi",
    ).select("row.*")


def interleave_blocks(df: DataFrame, block_col: str) -> DataFrame:
    """Renumber ``block_col`` from a zero-based index per ``source`` to a contiguous global index.

    Order within each source is preserved. In every prefix, each source deviates from its proportional share by less
    than one block.
    """
    block_counts = _aggregate_by_source(df, f"max({quoted(block_col)}) + 1")
    int_weights = to_integer_weights(block_counts)
    blocks = _with_source_weights(
        pack_passthrough_columns(df, [], "source", f"{quoted(block_col)} AS block"),
        int_weights,
        block_counts,
    )
    columns = (
        f"slot AS {quoted(name)}" if name == block_col else f"row.{quoted(name)}"
        for name in df.columns
    )
    return _with_slots(blocks, int_weights, sum(block_counts.values())).selectExpr(
        *columns
    )


def build_tempered_recipe(
    docs: DataFrame, exponent: float = 0.5, block_size: int = 1
) -> MixRecipe:
    """Build a recipe that downsamples large sources, with no empty slots and no repeated documents.

    Sources up to the mean size are used in full. A source ``n`` times the mean size gets a quota of ``n ** exponent``
    times the mean size. The quotas also serve as the weights, so every source contributes exactly its quota.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("the exponent must lie from 0 to 1")
    sizes = _aggregate_by_source(
        docs, f"(count(*) + {block_size - 1}) DIV {block_size}"
    )
    mean = sum(sizes.values()) / max(len(sizes), 1)
    quotas = {
        source: min(size, round(mean * (size / mean) ** exponent))
        for source, size in sizes.items()
    }
    return MixRecipe(quotas, sum(quotas.values()), quotas)


def to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers in the same ratio, sorted by descending weight, then name.

    Floats are interpreted by their decimal string representation. Only ratios that need more than fifteen digits are
    rounded, which shifts a source by less than one block per hundred trillion slots.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"cannot weight more than {MAX_SOURCES} sources; group them first"
        )
    fractions = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    scale, total = math.lcm(
        *(weight.denominator for weight in fractions.values())
    ), sum(fractions.values())
    if scale * total > MAX_PERIOD:
        scale = (MAX_PERIOD - len(fractions)) / total
    int_weights = {
        name: max(1, round(weight * scale)) for name, weight in fractions.items()
    }
    divisor = math.gcd(*int_weights.values())
    sorted_names = sorted(
        int_weights, key=lambda name: (-int_weights[name], name is not None, name or "")
    )
    return {name: int_weights[name] // divisor for name in sorted_names}


def _aggregate_by_source(df: DataFrame, agg_expr: str) -> dict[str | None, int]:
    rows = df.groupBy("source").agg(F.expr(agg_expr)).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weight more than {MAX_SOURCES} sources; group them first"
        )
    return {source: value for source, value in rows}


def _with_source_weights(
    df: DataFrame,
    int_weights: Mapping[str | None, int],
    quotas: Mapping[str | None, int],
) -> DataFrame:
    """Filter to the sources in ``int_weights`` and add ``source_no``, ``part`` (the integer weight) and ``quota``."""
    sources = literal_table(
        df.sparkSession,
        [
            (source_no, name, weight, quotas[name])
            for source_no, (name, weight) in enumerate(int_weights.items())
        ],
        "source_no int, name string, part bigint, quota bigint",
    )
    return df.join(broadcast(sources), df.source.eqNullSafe(sources.name))


def _with_slots(
    blocks: DataFrame, int_weights: Mapping[str | None, int], slots: int
) -> DataFrame:
    """Add the ``slot`` of each row's ``block`` and drop the rows that fall past the end of the mix."""
    period = sum(int_weights.values())
    schedule = stored(
        schedule_earliest_deadline_first(
            blocks.sparkSession, list(int_weights.values()), min(period, slots)
        ),
        "schedule",
    )
    # Force a sort-merge join: the schedule compresses so well that its file size could wrongly trigger a broadcast.
    return (
        blocks.selectExpr("*", "block % part AS turn")
        .join(schedule.hint("merge"), ["source_no", "turn"])
        .selectExpr("*", f"block DIV part * {period} + step AS slot")
        .where(f"slot < {slots}")
    )


def _shuffle_key(seed: int) -> str:
    return f"xxhash64(doc_id, {seed})"


def _widen_bigint(expr: int | str) -> str:
    """Return SQL that casts a bigint to a decimal so that multiplying it by another bigint cannot overflow."""
    return f"CAST({expr} AS DECIMAL(19))"
