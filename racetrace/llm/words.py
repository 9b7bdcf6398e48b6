"""Vectorised tokenisation of a batch of texts into flat arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from racetrace.llm.arrays import (
    combine,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    get_text_buffers,
)

# The mask at index n keeps the first n bytes of a little-endian 64-bit value.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words in ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.byte_offsets, self.data = get_text_buffers(texts)
        boundary_before = np.ones(len(self.data) + 1, bool)
        boundary_before[1:] = (self.data == 32) | (self.data - np.uint8(9) < 5)
        boundary_after = np.roll(boundary_before, -1)
        in_word = ~boundary_before[1:]
        boundary_before[self.byte_offsets] = boundary_after[self.byte_offsets] = True
        self.starts = np.flatnonzero(in_word & boundary_before[:-1])
        self.ends = np.flatnonzero(in_word & boundary_after[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` consecutive words within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts() - window_size + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = combine(
            lengths, uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
        remaining = lengths[word_idx] - offset
        parts = combine(
            -remaining,
            uint64_view[self.starts[word_idx] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)],
        )
        hashes[long_words] += np.add.reduceat(
            parts, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete n-gram: entry ``i`` of the result is a hash of ``hashes[i : i + n]``."""
    ngram_hashes, width = hashes, 1
    for bit in f"{n:b}"[1:]:
        ngram_hashes = combine(ngram_hashes[:-width], ngram_hashes[width:])
        width = 2 * width
        if bit == "1":
            ngram_hashes = combine(ngram_hashes[:-1], hashes[width:])
            width = width + 1
    return ngram_hashes
