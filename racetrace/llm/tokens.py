"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from racetrace.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    ranges,
    get_text_buffers,
)

# When the cache exceeds the first limit, truncate it to the second. The oldest entries are kept because they include
# the common words.
_REMEMBERED_PIECES = 500_000
_KEPT_PIECES = 300_000
_PIECES_PER_STRING = 128


def _build_byte_mask(*byte_ranges: range | bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*byte_ranges)))


_IS_VISIBLE_ASCII = _build_byte_mask(range(0x21, 0x7F))
_IS_ASCII_LETTER = _build_byte_mask(
    range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1)
)
# In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
_IS_VISIBLE_LEAD_BYTE = _build_byte_mask(
    range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
)


class TokenEncoder:
    """Encode texts using a ``tokenizers`` JSON definition, treating special token strings as ordinary text.

    A byte-level BPE tokenizer never merges across certain boundaries, such as the space before a word. With
    ``by_pieces``, texts are split at those boundaries and the token ids of each piece are cached. The result is
    identical to encoding the whole text. Other tokenizers must encode whole texts.
    """

    def __init__(self, tokenizer_json: str, by_pieces: bool) -> None:
        # Spark already runs one task per core, so a thread pool in each task would only add per-thread cache memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._definition = tokenizer_json
        self._by_pieces = by_pieces
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int64
        )
        self._numbers: dict[bytes, int] = {}
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments. A broadcast encoder is built once per worker and reused by its tasks."""
        return type(self), (self._definition, self._by_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids. Null texts produce no tokens."""
        if not self._by_pieces:
            lengths, ids = self._encode_each(texts.fill_null("").to_pylist())
            return lengths_to_offsets(lengths), ids
        if len(self._numbers) > _REMEMBERED_PIECES:
            self._forget()
        text_offsets, data = get_text_buffers(texts)
        split_offsets = _find_safe_split_offsets(text_offsets, data)
        pieces = build_binary_array(split_offsets, data).dictionary_encode()
        cache_indices = self._numbers_of(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, text_offsets)],
            self._ids[ranges(starts, lengths)],
        )

    def _forget(self) -> None:
        self._numbers = dict(islice(self._numbers.items(), _KEPT_PIECES))
        self._offsets, self._ids = (
            self._offsets[: _KEPT_PIECES + 1],
            self._ids[: self._offsets[_KEPT_PIECES]],
        )

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses first."""
        cache_indices = np.fromiter(
            map(self._numbers.get, _to_list(pieces), repeat(-1)), np.int64, len(pieces)
        )
        offsets, data = get_text_buffers(pieces)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_concat = (data[offsets[:-1]] == 32) & _IS_VISIBLE_LEAD_BYTE[second_bytes]
        for mask, encode in (
            (can_concat, self._encode_joined),
            (~can_concat, self._encode_apart),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._numbers) + np.arange(len(misses))
            lengths, ids = encode(uncached_pieces := pieces.take(misses))
            self._numbers.update(
                zip(
                    _to_list(uncached_pieces),
                    cache_indices[misses].tolist(),
                    strict=True,
                )
            )
            self._offsets = np.concatenate(
                [self._offsets, self._offsets[-1] + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate and encode pieces that start at a safe split point, then assign ids to pieces by byte offset."""
        offsets, data = get_text_buffers(pieces)
        _, ids = self._encode_apart(
            build_binary_array(
                np.append(offsets[:-1:_PIECES_PER_STRING], offsets[-1]), data
            )
        )
        return (
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
            ids,
        )

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(_to_list(pieces.cast(pa.string())))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), 64):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + 64], add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return np.array(lengths, np.int64), np.concatenate(ids)


def is_plain_byte_level_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, which makes it safe to encode texts piece by piece."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_offsets(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return offsets where the GPT-2 regex always splits and both sides can be pre-tokenized independently."""
    is_split = np.zeros(len(data) + 1, bool)
    # Only bytes below "A" are split candidates: whitespace, digits and most punctuation.
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data[positions - 1]
    byte = data[positions]
    is_split[positions] = (
        _IS_ASCII_LETTER[prev_byte]
        | (byte == 10) & _IS_VISIBLE_ASCII[prev_byte]
        | (byte == 32) & _IS_VISIBLE_LEAD_BYTE[data[positions + 1]]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _to_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
