"""Format conversations for fine-tuning, with a loss mask aligned to the tokens by their offsets.

A conversation is rendered in full and tokenized once, as it will be at inference time. A binary search over the
sorted turn spans then determines which tokens contribute to the loss.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.arrays import (
    SLICE_BYTES,
    build_list_array,
    get_list_buffers,
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_bytes,
)
from racetrace.llm.chat_template import ChatFormat
from racetrace.llm.frames import stored
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import group_max, running_sum
from racetrace.workers import broadcast_with_code

PART_CHARS = 1 << 18
# Fixed overhead for a turn's markers, so that empty turns also count toward the part size.
_CHARS_PER_TURN = 16

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, is_last boolean, text string, token_ids array<int>, loss_mask array<boolean>"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "learned"}


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_chars: int = PART_CHARS
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text``, ``token_ids`` and ``loss_mask``.

    A conversation produces one row, with ``part`` 0 and ``is_last`` set. One longer than ``part_chars`` characters
    continues in rows with higher part numbers, which are formatted by separate tasks. Splits occur only between turns,
    at control tokens, so concatenating the parts reproduces the full conversation exactly.

    A null text or role is treated as empty, and a very long text is never split. Rows with a null ``conv_id`` form one
    conversation, and rows with a null ``turn`` sort first. Duplicate rows are kept as separate turns; ties on the turn
    number are broken by role, text prefix and text hash. Other columns are ignored. Empty input produces no
    conversations.
    """
    if part_chars < 1:
        raise ValueError("a part holds at least one character")
    broadcast_format = broadcast_with_code(turns.sparkSession, chat_format)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = find_run_offsets(
                lengths_to_offsets(batch["size"].to_numpy())[:-1] // SLICE_BYTES
            )
            yield from (
                _format_batch(batch[start:end], broadcast_format.value)
                for start, end in pairwise(boundaries)
            )

    return _split_conversations(turns, part_chars).mapInArrow(
        format_batches, _FORMATTED_SCHEMA
    )


def audit_conversations(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Parse formatted conversations and return metrics per ``conv_id`` for reconciliation with the raw turns.

    ``n_turns`` and ``turns_sha256`` come from parsing the text; the digest covers each role and text, both followed by
    a newline. ``loss_chars`` and ``loss_sha256`` come from decoding the tokens selected by the loss mask.
    ``formatted_chars``, ``n_tokens`` and ``loss_tokens`` measure the output. Only multi-part conversations are
    shuffled, and their digests are computed incrementally, one part at a time.
    """
    broadcast_format = broadcast_with_code(formatted.sparkSession, chat_format)
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _parse_formatted_batch(batch, broadcast_format.value)
            for batch in split_batches_by_bytes(batches, "text")
        )

    parsed = formatted.mapInArrow(
        parse_batches,
        f"conv_id bigint, part bigint, is_last boolean, transcript string, learned string, {counts_ddl}",
    )
    is_single_part = "part = 0 AND is_last"
    digests_or_texts = {
        name: f"if({is_single_part}, sha2({column}, 256), {column})"
        for name, column in _DIGEST_SOURCE_COLUMNS.items()
    }
    parts = stored(
        parsed.select(
            "conv_id",
            "part",
            *_COUNT_COLUMNS,
            *alias_exprs(is_whole=is_single_part, **digests_or_texts),
        ),
        "chats",
    )
    single_part = parts.where("is_whole").select(
        "conv_id", *_COUNT_COLUMNS, *_DIGEST_SOURCE_COLUMNS
    )
    multi_part = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(_aggregate_digests, single_part.schema)
    )


def _split_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Split conversations into parts, returning each part's ordered ``turns`` and their total ``size``."""
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    size_expr = f"bigint(length(role)) + length(text) + {_CHARS_PER_TURN}"
    with_tiebreakers = normalized.select(
        "*", *alias_exprs(opening="left(text, 16)", tie="xxhash64(text)")
    )
    return (
        OrderedGroups.of(
            with_tiebreakers, ["conv_id"], ["turn", "role", "opening", "tie"]
        )
        .with_columns(size=size_expr)
        .over(reached=running_sum("size"))
        .with_columns(part=f"(reached - size) DIV {part_chars:d}")
        .over(last_part=group_max("part"))
        .aggregate(
            "part",
            is_last="part = max(last_part)",
            size="sum(size)",
            turns="sort_array(collect_list(struct(reached, role, text)))",
        )
        .rows()
    )


def _format_batch(parts: pa.RecordBatch, chat_format: ChatFormat) -> pa.RecordBatch:
    rendered = [
        chat_format.render(
            ((turn["role"], turn["text"]) for turn in row["turns"]),
            begins=row["part"] == 0,
        )
        for row in parts.to_pylist()
    ]
    offsets, token_ids, loss_mask = chat_format.encode(rendered)
    return pa.record_batch(
        {
            **{name: parts[name] for name in ("conv_id", "part", "is_last")},
            "text": [text for text, _ in rendered],
            "token_ids": build_list_array(offsets, token_ids),
            "loss_mask": build_list_array(offsets, loss_mask),
        }
    )


def _parse_formatted_batch(
    formatted: pa.RecordBatch, chat_format: ChatFormat
) -> pa.RecordBatch:
    texts = formatted["text"].to_pylist()
    turns_by_row = list(map(chat_format.parse, texts))
    (offsets, token_ids), (_, loss_mask) = get_list_buffers(
        formatted["token_ids"]
    ), get_list_buffers(formatted["loss_mask"])
    spans = map(slice, offsets[:-1], offsets[1:])
    loss_texts = [
        "".join(chat_format.learned_texts(token_ids[span], loss_mask[span]))
        for span in spans
    ]
    return pa.record_batch(
        {
            **{name: formatted[name] for name in ("conv_id", "part", "is_last")},
            "transcript": [
                "".join(f"{role}\n{text}\n" for role, text in turns)
                for turns in turns_by_row
            ],
            "learned": loss_texts,
            "n_turns": list(map(len, turns_by_row)),
            "loss_chars": list(map(len, loss_texts)),
            "formatted_chars": list(map(len, texts)),
            "n_tokens": np.diff(offsets),
            "loss_tokens": np.diff(lengths_to_offsets(loss_mask)[offsets]),
        }
    )


def _aggregate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate counts and digests per conversation from sorted parts whose digest columns still hold raw text."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        metrics = counts | {
            name: digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.record_batch(
            {"conv_id": pa.array([conv_id], pa.int64())}
            | {name: [metrics[name]] for name in metrics}
        )
