"""Vectorized feature hashing of word n-grams over a batch of texts.

The texts are concatenated with a non-word sentinel and tokenized in a single regex pass. A binary search over the text
offsets maps each word to its text, which is used to mask out n-grams that cross a text boundary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa

from racetrace.llm.arrays import SLICE_BYTES, lengths_to_offsets, get_text_buffers

_SENTINEL = 0
# Matches words in lowercased UTF-8: runs of digits, letters and non-ASCII code points.
_WORD_PATTERN = re.compile(rb"([0-9a-z\x80-\xff]+)")
# A batch normally fits in one chunk. Only very long texts span several, which bounds the size of the word lists.
_STRETCH_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``longest`` words into buckets using CRC-32.

    Only A to Z are lowercased. Words are delimited by non-alphanumeric ASCII characters.
    """

    buckets: int = 10_000
    longest: int = 2

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.longest < 1:
            raise ValueError("features need at least one bucket and one word")

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield all n-grams in groups of ``(n, text indices, bucket indices)``."""
        offsets, data = get_text_buffers(texts)
        joined = np.insert(data, offsets[1:], _SENTINEL).tobytes().lower()
        text_starts = offsets + np.arange(len(offsets))

        words, text_ids = [], np.empty(0, np.int64)
        for new_words, starts in _iter_word_chunks(joined):
            # Carry over the previous chunk's last words to complete n-grams that span the chunk boundary.
            overlap = min(len(words), self.longest - 1)
            text_ids = np.append(
                text_ids[len(text_ids) - overlap :],
                np.searchsorted(text_starts, starts, "right") - 1,
            )
            words = words[len(words) - overlap :] + new_words
            checksums = list(map(crc32, words))
            for n in range(1, min(self.longest, len(words)) + 1):
                if n > 1:
                    checksums = list(
                        map(crc32, words[n - 1 :], map(crc32, repeat(b" "), checksums))
                    )
                ngram_text_ids = text_ids[: len(checksums)]
                is_valid = ngram_text_ids == text_ids[n - 1 :]
                is_valid[: max(overlap - n + 1, 0)] = False
                yield n, ngram_text_ids[is_valid], np.array(checksums, np.int64)[
                    is_valid
                ] % self.buckets


def _iter_word_chunks(joined: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the words and their byte offsets, one chunk at a time."""
    start = 0
    while start < len(joined):
        boundary_word = _WORD_PATTERN.match(joined, start + _STRETCH_BYTES)
        end = boundary_word.end() if boundary_word else start + _STRETCH_BYTES
        separators_and_words = _WORD_PATTERN.split(joined[start:end])
        lengths = np.fromiter(
            map(len, separators_and_words), np.int64, len(separators_and_words)
        )
        yield separators_and_words[1::2], start + lengths_to_offsets(lengths)[1:-1:2]
        start = end
