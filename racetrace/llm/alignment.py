"""Executor-side steps of substring deduplication: anchor selection, seed extension and duplicate span removal.

Positions are zero-based word offsets within a document. A *window* is ``min_words`` consecutive words, identified by
its start position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from racetrace.llm.arrays import (
    build_binary_array,
    combine,
    lengths_to_offsets,
    find_previous_occurrences,
    ranges,
    find_run_offsets,
    split_batches_by_bytes,
)
from racetrace.llm.words import TokenizedTexts, hash_ngrams

ANCHORS_SCHEMA = """doc_id bigint, variant bigint, anchor bigint, word int, first_window int, last_window int,
             first_byte int, end_byte int"""
MATCHES_SCHEMA = "doc_id bigint, variant bigint, start int, end int, source_id bigint, shift int, fingerprint binary"
REMAINDER_SCHEMA = "text string, n_words bigint, n_removed bigint"


@dataclass(frozen=True)
class Aligner:
    """Finds duplicate spans of at least ``min_words`` words by seed-and-extend from ``anchor_words``-word anchors."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words between the start of a window and its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Select anchors by winnowing: each window takes its minimum-hash n-gram, so equal windows share an anchor.

        Each output row has the ``anchor`` hash, its start position (``word``), the range of windows that selected it,
        and the byte range that any window containing it can span. Only the first occurrence of a window within a
        document selects an anchor.
        """
        for batch in split_batches_by_bytes(batches, "text"):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            text_indices = words.owners()
            windows = words.window_starts(self.min_words)
            windows = windows[
                find_previous_occurrences(
                    self._fingerprints(hashes, text_indices)[windows]
                )
                < 0
            ]
            selected = _sliding_argmin(
                ngram_hashes := hash_ngrams(hashes, self.anchor_words), self.reach + 1
            )[windows]
            run_offsets = find_run_offsets(selected)
            anchor_pos = selected[run_offsets[:-1]]
            doc_idx = text_indices[anchor_pos]
            first_word = words.offsets[doc_idx]
            end_word = words.offsets[doc_idx + 1]
            first_byte = words.byte_offsets[doc_idx]
            yield _build_keyed_batch(
                batch.select(["doc_id", "variant"]).take(doc_idx),
                anchor=ngram_hashes[anchor_pos].view(np.int64),
                word=np.int32(anchor_pos - first_word),
                first_window=np.int32(windows[run_offsets[:-1]] - first_word),
                last_window=np.int32(windows[run_offsets[1:] - 1] - first_word),
                first_byte=np.int32(
                    words.starts[np.maximum(anchor_pos - self.reach, first_word)]
                    - first_byte
                ),
                end_byte=np.int32(
                    words.ends[np.minimum(anchor_pos + self.min_words, end_word) - 1]
                    - first_byte
                ),
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend each seed in both directions along its diagonal, up to the first mismatch between the two excerpts.

        Yields matches of at least ``min_words`` words. Windows that selected a seed but are not fully covered by its
        match are also yielded, with a ``fingerprint`` instead of a source.
        """
        for batch in split_batches_by_bytes(batches, "excerpt"):
            target = TokenizedTexts(batch["excerpt"])
            source = TokenizedTexts(batch["source_excerpt"])
            hashes = target.hashes()
            shifts = batch["shift"].to_numpy()
            pair_idx = pc.list_parent_indices(batch["seeds"]).to_numpy()
            seed_pos, first_window, last_window = (
                field.to_numpy() for field in batch["seeds"].flatten().flatten()
            )

            # An excerpt begins ``reach`` words before the first seed, clamped to the start of its document.
            first_seed = seed_pos[find_run_offsets(pair_idx)[:-1]]
            target_origin = target.offsets[:-1] - np.maximum(first_seed - self.reach, 0)
            source_origin = (
                source.offsets[:-1]
                - np.maximum(first_seed + shifts - self.reach, 0)
                + shifts
            )
            text_indices = target.owners()
            source_pos = (
                np.arange(len(hashes)) + (source_origin - target_origin)[text_indices]
            )
            is_match = (source_pos >= source.offsets[text_indices]) & (
                source_pos < source.offsets[text_indices + 1]
            )
            is_match &= hashes == source.hashes().take(source_pos, mode="clip")

            mismatches = np.concatenate(
                [[-1], np.flatnonzero(~is_match), [len(is_match)]]
            )
            origin = target_origin[pair_idx]
            next_mismatch = np.searchsorted(mismatches, origin + seed_pos)
            start = (
                np.maximum(mismatches[next_mismatch - 1] + 1, target.offsets[pair_idx])
                - origin
            )
            end = (
                np.minimum(mismatches[next_mismatch], target.offsets[pair_idx + 1])
                - origin
            )
            is_duplicate = (end - start >= self.min_words) & np.asarray(
                pc.less(batch["source_id"], batch["doc_id"])
            )[pair_idx]

            match_idx = find_run_offsets(pair_idx, start, end)[:-1]
            match_idx = match_idx[is_duplicate[match_idx]]
            yield _build_keyed_batch(
                batch.select(["doc_id", "variant"]).take(pair_idx[match_idx]),
                start=np.int32(start[match_idx]),
                end=np.int32(end[match_idx]),
                source_id=batch["source_id"].take(pair_idx[match_idx]),
                shift=shifts[pair_idx[match_idx]],
                fingerprint=pa.nulls(len(match_idx), pa.binary()),
            )

            window_counts = last_window - first_window + 1
            seed_idx = np.repeat(np.arange(len(seed_pos)), window_counts)
            windows = ranges(first_window, window_counts)
            is_uncovered = (
                ~is_duplicate[seed_idx]
                | (windows < start[seed_idx])
                | (windows + self.min_words > end[seed_idx])
            )
            seed_idx = seed_idx[is_uncovered]
            windows = windows[is_uncovered]
            yield _build_keyed_batch(
                batch.select(["doc_id", "variant"]).take(pair_idx[seed_idx]),
                start=np.int32(windows),
                end=np.int32(windows + self.min_words),
                source_id=pa.nulls(len(seed_idx), pa.int64()),
                shift=pa.nulls(len(seed_idx), pa.int32()),
                fingerprint=self._wide_fingerprints(hashes, origin[seed_idx] + windows),
            )

    def remainder(self, texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
        """Remove every window inside a duplicate span, along with its other occurrences in the same text."""
        words = TokenizedTexts(texts)
        text_indices = words.owners()
        windows = words.window_starts(self.min_words)
        spans = duplicate_spans.flatten()
        start = spans.field("start").to_numpy()
        end = spans.field("end").to_numpy()
        first_word = words.offsets[pc.list_parent_indices(duplicate_spans).to_numpy()]
        span_windows = ranges(first_word + start, end - start - self.min_words + 1)

        fingerprints = self._fingerprints(words.hashes(), text_indices)
        windows = windows[np.asarray(duplicate_spans.is_valid())[text_indices[windows]]]
        duplicate_windows = windows[
            np.asarray(
                pc.is_in(fingerprints[windows], pa.array(fingerprints[span_windows]))
            )
        ]
        is_removed = _coverage_mask(
            duplicate_windows, duplicate_windows + self.min_words, len(text_indices)
        )

        # Remove each word together with its trailing whitespace; preserve all other whitespace.
        removed_idx = np.flatnonzero(is_removed)
        next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
        byte_counts = (
            np.minimum(
                next_word_starts, words.byte_offsets[text_indices[removed_idx] + 1]
            )
            - words.starts[removed_idx]
        )
        removed_offsets = np.searchsorted(removed_idx, words.offsets)
        deduplicated = build_binary_array(
            words.byte_offsets - lengths_to_offsets(byte_counts)[removed_offsets],
            np.delete(words.data, ranges(words.starts[removed_idx], byte_counts)),
        )
        deduplicated = pc.if_else(
            texts.is_valid(), deduplicated.view(pa.string()), None
        )
        columns = {
            "text": deduplicated,
            "n_words": words.counts(),
            "n_removed": np.diff(removed_offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    def _wide_fingerprints(self, hashes: np.ndarray, windows: np.ndarray) -> pa.Array:
        """Return a 128-bit fingerprint per window. These are compared corpus-wide, where 64 bits would collide."""
        halves = [
            hash_ngrams(word_hashes, self.min_words)[windows]
            for word_hashes in (hashes, combine(hashes, 1))
        ]
        return build_binary_array(
            2 * np.arange(len(windows) + 1), np.stack(halves, axis=1).ravel()
        )

    def _fingerprints(self, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Hash each window together with the index of its text."""
        window_hashes = hash_ngrams(hashes, self.min_words)
        return combine(window_hashes, text_indices[: len(window_hashes)])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _build_keyed_batch(
    keys: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(keys.column_names, keys.columns, strict=True)) | columns
    )
