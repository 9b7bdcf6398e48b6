"""TF-IDF weighted word shingles, with exact document frequencies over all distinct texts.

Texts are processed in *blocks*. Each block pre-aggregates its shingle counts, which are partitioned by hash range
and summed. Only frequencies above one are joined back to the blocks. This limits skew, since even a very common
shingle has one entry per block, and shingles are shuffled as arrays instead of individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from racetrace.llm.arrays import (
    combine,
    build_list_array,
    get_list_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    split_batches_by_bytes,
)
from racetrace.llm.frames import get_bucket_count, stored
from racetrace.llm.words import TokenizedTexts, hash_ngrams
from racetrace.session import get_shuffle_partitions

_TEXTS_PER_BLOCK = 512
_TEXT_BYTES_PER_BATCH = 4 << 20
_TEXT_BYTES_PER_RANGE = 4 << 20

_BAGS_SCHEMA = "text_no bigint, elements array<bigint>, weights array<float>, shared double, total double, centrality double"


@dataclass(frozen=True)
class ShingleConfig:
    """Settings for shingles of ``words`` lower-case words. A shorter text produces a single shingle.

    A shingle that occurs in ``df`` of ``n`` texts has weight ``1 + ln((1 + n) / (1 + df))`` per occurrence, with a
    minimum of ``idf_floor`` times the weight of a shingle unique to one text. Without that floor, the shingles of a
    heavily copied text would have negligible weight, and its near-duplicates would look dissimilar.
    """

    words: int = 5
    idf_floor: float = 0.5

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of shingle hashes, sorted within each text."""
        words = TokenizedTexts(pc.utf8_lower(texts))
        counts = words.counts()
        padded_offsets = lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, self.words), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ranges(padded_offsets[:-1], counts)] = words.hashes()
        offsets = lengths_to_offsets(
            np.maximum(np.diff(padded_offsets) - self.words + 1, 0)
        )
        shingles = hash_ngrams(padded, self.words)[
            ranges(padded_offsets[:-1], np.diff(offsets))
        ].view(np.int64)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        return offsets, shingles

    def idf(self, frequencies: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the IDF weights for the given document frequencies in a corpus of ``num_texts`` texts."""
        floor = self.idf_floor * (1 + math.log((1 + num_texts) / 2))
        return np.maximum(
            1 + np.log((1 + num_texts) / (1 + frequencies)), floor
        ).astype(np.float32)


def build_weighted_bags(
    texts: DataFrame, config: ShingleConfig, min_shared: float
) -> DataFrame:
    """Build a weighted bag for each text that shares at least a ``min_shared`` fraction of its shingles with others.

    ``texts`` must be materialised, with distinct ``text``, its ``size`` and a consecutive ``text_no``. In the result,
    ``elements`` has one entry per shingle occurrence and ``weights`` has the corresponding IDFs. ``total`` counts the
    elements, ``shared`` counts those that also occur in other texts, and ``centrality`` is the mean document frequency.
    """
    num_texts, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    blocks = texts.selectExpr(
        f"text_no DIV {_TEXTS_PER_BLOCK} AS block", "text_no", "text"
    )
    num_hash_ranges = max(
        get_shuffle_partitions(texts.sparkSession), total_bytes // _TEXT_BYTES_PER_RANGE
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_offsets = find_run_offsets(batch["block"].to_numpy())
            block_batches = (
                batch[start:end]
                for start, end in zip(
                    block_offsets[:-1], block_offsets[1:], strict=True
                )
            )
            for chunk in split_batches_by_bytes(
                block_batches, "text", _TEXT_BYTES_PER_BATCH
            ):
                yield _build_postings(
                    chunk["block"][0].as_py(),
                    *config.of(chunk["text"]),
                    num_hash_ranges,
                )

    def build_block_bags(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        shared_shingles, first_indices = np.unique(
            get_list_buffers(shingle_counts["shingles"])[1], return_index=True
        )
        frequencies = np.append(
            get_list_buffers(shingle_counts["counts"])[1][first_indices], 1
        )
        chunks = split_batches_by_bytes(
            block.to_batches(), "text", _TEXT_BYTES_PER_BATCH
        )
        bags = (
            _compute_bag_columns(
                chunk, config, pa.array(shared_shingles), frequencies, num_texts
            )
            for chunk in chunks
        )
        meets_min_shared = pc.field("shared") >= pc.field("total") * min_shared
        return pa.concat_tables(
            pa.table(bag).filter(meets_min_shared & (pc.field("total") > 0))
            for bag in bags
        )

    counts_schema = "block bigint, shingles array<bigint>, counts array<bigint>"
    num_partitions = min(num_hash_ranges, get_bucket_count(texts.sparkSession))
    postings = blocks.select("block", "text").mapInArrow(
        emit_postings, f"hash_range int, {counts_schema}"
    )
    postings_by_range = postings.repartitionById(num_partitions, "hash_range").groupBy(
        "hash_range"
    )
    block_frequencies = stored(
        postings_by_range.applyInArrow(_compute_block_frequencies, counts_schema),
        "frequencies",
    )
    texts_by_block, frequencies_by_block = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, block_frequencies)
    )
    return texts_by_block.cogroup(frequencies_by_block).applyInArrow(
        build_block_bags, _BAGS_SCHEMA
    )


def hash_occurrences(offsets: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index within its bag, converting multisets to sets."""
    run_offsets = find_run_offsets(elements, offsets_to_parent_indices(offsets))
    return combine(
        elements, ranges(np.zeros(len(run_offsets) - 1, np.int64), np.diff(run_offsets))
    )


def _build_postings(
    block_id: int, offsets: np.ndarray, shingles: np.ndarray, num_hash_ranges: int
) -> pa.RecordBatch:
    """Return a block's distinct shingles and their document frequencies within the block, one row per hash range."""
    deduplicated_per_text = np.sort(
        shingles[find_run_offsets(shingles, offsets_to_parent_indices(offsets))[:-1]]
    )
    run_offsets = find_run_offsets(deduplicated_per_text)
    distinct_shingles = deduplicated_per_text[run_offsets[:-1]]
    range_ids = ((distinct_shingles >> 32) + (1 << 31)) * num_hash_ranges >> 32
    row_offsets = find_run_offsets(range_ids)
    return pa.record_batch(
        {
            "hash_range": np.int32(range_ids[row_offsets[:-1]]),
            "block": np.full(len(row_offsets) - 1, block_id),
            "shingles": build_list_array(row_offsets, distinct_shingles),
            "counts": build_list_array(row_offsets, np.diff(run_offsets)),
        }
    )


def _compute_block_frequencies(postings: pa.Table) -> pa.Table:
    """Return the global document frequencies of each block's shingles, keeping only frequencies above one."""
    offsets, shingles = get_list_buffers(postings["shingles"])
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    frequencies = np.empty(len(shingles), np.int64)
    frequencies[order] = np.repeat(
        np.add.reduceat(
            get_list_buffers(postings["counts"])[1][order], run_offsets[:-1]
        ),
        np.diff(run_offsets),
    )
    shared_indices = np.flatnonzero(frequencies > 1)
    row_offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "shingles": build_list_array(row_offsets, shingles[shared_indices]),
        "counts": build_list_array(row_offsets, frequencies[shared_indices]),
    }
    return pa.table({"block": postings["block"], **columns}).filter(
        np.diff(row_offsets) > 0
    )


def _compute_bag_columns(
    texts: pa.RecordBatch,
    config: ShingleConfig,
    shared_shingles: pa.Array,
    frequencies: np.ndarray,
    num_texts: int,
) -> dict[str, pa.Array | np.ndarray]:
    """Compute a batch's bag columns. ``frequencies`` aligns with ``shared_shingles``, plus a trailing default."""
    offsets, shingles = config.of(texts["text"])
    lookup_indices = np.asarray(
        pc.index_in(shingles, shared_shingles).fill_null(len(shared_shingles))
    )
    weights = config.idf(frequencies, num_texts)[lookup_indices]
    row_indices = offsets_to_parent_indices(offsets)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)).astype(float)

    return {
        "text_no": texts["text_no"],
        "elements": build_list_array(offsets, shingles),
        "weights": build_list_array(offsets, weights),
        "shared": sum_by_text(lookup_indices < len(shared_shingles)),
        "total": np.diff(offsets).astype(float),
        "centrality": sum_by_text(frequencies[lookup_indices])
        / np.maximum(np.diff(offsets), 1),
    }
