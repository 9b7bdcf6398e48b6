"""NumPy views of Arrow batches, and array utilities shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this many bytes of text at a time, so memory use scales with the longest text, not the batch size.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a well-mixed unsigned 64-bit hash of each ordered pair of integers."""
    mixed = left.astype(np.uint64, copy=False) * np.uint64(_GOLDEN) + np.asarray(
        right
    ).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to Arrow-style offsets: the start of each segment, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's previous occurrence, or -1 if there is none.

    Hashes are sorted with their index packed into the low bits, which is several times faster than a stable sort. An
    occurrence is missed in the rare case that a different hash with the same high bits lies in between.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    previous = np.full(len(hashes), -1)
    previous[order[duplicate_idx + 1]] = order[duplicate_idx]
    return previous


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def get_list_buffers(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return lengths_to_offsets(lengths), np.asarray(pc.list_flatten(lists))


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return get_list_buffers(lists)[1].reshape(len(lists), -1)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column into consecutive row slices of about ``target_bytes`` bytes each."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0))
    # Applying a minimum length to short texts also bounds the number of rows in a slice.
    boundaries = find_run_offsets(
        lengths_to_offsets(np.maximum(lengths, 512))[:-1] // target_bytes
    ).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in the given column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch[column], target_bytes)
    )


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal integer keys. Far cheaper than a grouped map for many small groups."""
    buffered, current_key = [], None
    for batch in batches:
        key_columns = np.stack([batch[key].to_numpy() for key in keys])
        for start, end in pairwise(find_run_offsets(*key_columns).tolist()):
            key = key_columns[:, start].tolist()
            if buffered and key != current_key:
                yield pa.concat_batches(buffered) if len(buffered) > 1 else buffered[0]
                buffered = []
            buffered.append(batch[start:end])
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)
