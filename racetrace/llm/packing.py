"""Pack documents into training sequences along a space-filling curve, so that similar documents are adjacent.

Each document's hashed bag of tokens is projected to a few dimensions. Documents are range-sorted by the Hilbert
key of that point, concatenated, and split every ``sequence_length`` tokens. Only the last sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from tokenizers import Tokenizer

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import (
    build_binary_array,
    offsets_to_parent_indices,
    ranges,
    split_batches_by_bytes,
    get_text_buffers,
)
from racetrace.llm.frames import get_bucket_count, stored, with_exclusive_prefix_sum
from racetrace.llm.hilbert import compute_hilbert_keys
from racetrace.llm.tokens import TokenEncoder, is_plain_byte_level_bpe
from racetrace.workers import broadcast_with_code

_HASHED_FEATURES = 512
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 9
# Hash bits that salt the key, so that copies of one text can span range buckets. The 52-bit result fits in a double.
_TIEBREAK_BITS = 16
_TEXT_BYTES_PER_BATCH = 2 << 20

_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
             hilbert_key bigint, token_bytes binary"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    seed: int = 0,
    per_source: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and return one row per packed document piece.

    A piece holds ``length`` of the ``doc_tokens`` token ids of ``doc_id``, beginning at ``start``, as little-endian
    32-bit ``token_bytes``. It is placed at ``offset`` in ``sequence_id``. ``tokenizer_path`` is read on the driver.
    With ``per_source``, each ``source``, including null, is packed into its own sequences, numbered from 0, and the
    ``source`` column is included in the output.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed. Documents with
    the same ``hilbert_key`` are ordered by a hash of their id and text. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    group_cols = ["source"] if per_source else []
    encoded = stored(
        _tokenize_documents(
            docs, group_cols, tokenizer_json, eos_token_id, id_dtype, seed
        ),
        "tokens",
    )
    encoded = encoded.selectExpr(
        "*",
        f"shiftleft(hilbert_key, {_TIEBREAK_BITS}) + pmod(tie, {1 << _TIEBREAK_BITS}) AS sort_key",
    )
    # Wrap the group columns in structs to make the keys null-safe.
    group_keys = {f"{name}_key": struct(name) for name in group_cols}
    bucketed = _with_range_buckets(encoded).withColumns(group_keys)
    positioned = with_exclusive_prefix_sum(
        bucketed,
        "first",
        col("doc_tokens"),
        list(group_keys),
        ["sort_key", "tie", "doc_id"],
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pieces(batch, group_cols, id_dtype, sequence_length)
            for batch in split_batches_by_bytes(batches, "ids")
        )

    return positioned.select(
        "doc_id", "hilbert_key", "first", "ids", *group_cols
    ).mapInArrow(split_into_pieces, _add_string_fields(_PIECES_SCHEMA, group_cols))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``token_bytes``, unpadded ``length``, and its pieces' ``doc_ids`` and ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = "array_sort(collect_list(struct(offset, doc_id, token_bytes)))"
    pad_length = f"int(if(bit_count(length) = 1, 0, {sequence_length} - length))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*alias_exprs(parts=sorted_pieces, length="sum(length)"))
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"aggregate(parts.token_bytes, X'', (joined, part) -> joined || part) || {padding} AS token_bytes",
        )
    )


def compute_locality_keys(
    offsets: np.ndarray, token_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Return the Hilbert key of each document's 32-bit token ids, as delimited by ``offsets``."""
    # Fibonacci hashing: multiply by 2 ** 32 divided by the golden ratio and take the top bits.
    features = (
        token_ids * np.uint32(0x9E3779B9) // np.uint32((1 << 32) // _HASHED_FEATURES)
    )
    num_bins = (len(offsets) - 1) * _HASHED_FEATURES
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * _HASHED_FEATURES + features,
        minlength=num_bins,
    )
    unit_vectors = np.sqrt(
        counts.reshape(-1, _HASHED_FEATURES) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    points = unit_vectors @ np.random.default_rng(seed).standard_normal(
        (_HASHED_FEATURES, _DIMENSIONS)
    )
    grid_coords = (np.tanh(points / 2) + 1) / 2 * ((1 << _BITS_PER_DIMENSION) - 1)
    return compute_hilbert_keys(np.rint(grid_coords), _BITS_PER_DIMENSION)


def _add_string_fields(schema: str, names: Sequence[str]) -> str:
    return ", ".join([schema, *(f"{name} string" for name in names)])


def _tokenize_documents(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    tokenizer_json: str,
    eos_token_id: int,
    id_dtype: np.dtype,
    seed: int,
) -> DataFrame:
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession,
        TokenEncoder(tokenizer_json, is_plain_byte_level_bpe(tokenizer_json)),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            offsets, token_ids = broadcast_encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(
                token_ids.astype(id_dtype), offsets[1:], eos_token_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tie": batch["tie"],
                    "hilbert_key": compute_locality_keys(offsets, token_ids, seed),
                    "doc_tokens": np.diff(offsets) + 1,
                    "ids": build_binary_array(
                        offsets + np.arange(len(offsets)), ids_with_eos
                    ),
                    **{name: batch[name] for name in passthrough_cols},
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(doc_id, text) AS tie",
        "text",
        *passthrough_cols,
    )
    schema = (
        "doc_id bigint, tie bigint, hilbert_key bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(encode, _add_string_fields(schema, passthrough_cols))


def _with_range_buckets(encoded: DataFrame) -> DataFrame:
    """Add ``bucket``, splitting ``sort_key`` into ranges of similar row count. Boundaries do not affect the packing."""
    num_buckets = get_bucket_count(encoded.sparkSession)
    boundaries = encoded.approxQuantile(
        "sort_key", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    reaches_boundary = f"sort_key >= try_element_at(from_json('{list(map(int, boundaries))}', 'array<bigint>'), found + stride)"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(num_buckets.bit_length()))
    )
    binary_search = f"aggregate(array({strides}), 0, (found, stride) -> if({reaches_boundary}, found + stride, found))"
    return encoded.selectExpr("*", f"coalesce({binary_search}, 0) AS bucket")


def _pieces(
    batch: pa.RecordBatch,
    passthrough_cols: Sequence[str],
    id_dtype: np.dtype,
    sequence_length: int,
) -> pa.RecordBatch:
    byte_offsets, data = get_text_buffers(batch["ids"])
    offsets = byte_offsets // id_dtype.itemsize
    doc_starts = batch["first"].to_numpy()
    doc_ends = doc_starts + np.diff(offsets)
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = ranges(doc_starts // sequence_length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    piece_offsets = np.append(
        offsets[doc_idx] + piece_starts - doc_starts[doc_idx], offsets[-1]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": (doc_ends - doc_starts)[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "hilbert_key": batch["hilbert_key"].take(doc_idx),
            "token_bytes": build_binary_array(
                piece_offsets, data.view(id_dtype).astype("<u4")
            ),
            **{name: batch[name].take(doc_idx) for name in passthrough_cols},
        }
    )
