"""Test that sequence packing preserves token IDs, leaves no gaps and groups similar documents together."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from racetrace.llm.corpus import resolve_tokenizer_path
from racetrace.llm.packing import assemble_sequences, pack_documents
from racetrace.llm.queries import packed_pieces
from racetrace.llm.tokens import TokenEncoder, is_plain_byte_level_bpe
from racetrace.session import temporary_settings
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    with_conflicting_columns,
    documents,
    random_words,
    records,
    read_parquet_rows,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　'.!7é中😀\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
]


def make_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sort_pieces(pieces: list[dict]) -> list[dict]:
    return sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))


@pytest.mark.parametrize(
    ("name", "by_pieces"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_pieces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    reference_encode = make_reference_encoder(path)
    assert is_plain_byte_level_bpe(tokenizer_json) == by_pieces
    encoder = TokenEncoder(tokenizer_json, by_pieces)

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("racetrace.llm.tokens._REMEMBERED_PIECES", 50)
    monkeypatch.setattr("racetrace.llm.tokens._KEPT_PIECES", 30)
    encoder = TokenEncoder(
        Path(resolve_tokenizer_path()).read_text(encoding="utf-8"), True
    )
    reference_encode = make_reference_encoder(resolve_tokenizer_path())
    for seed in range(20):
        text = " ".join(random_words(random.Random(seed), 80, 200))
        assert encoder.encode(pa.array([text]))[1].tolist() == reference_encode(text)


def test_packs_stored_documents_without_gaps(spark, small_dir):
    encode = make_reference_encoder(resolve_tokenizer_path())
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4")
        for row in read_parquet_rows(small_dir, "documents")
    }
    position = 0
    packed_counts = Counter()
    pieces = sort_pieces(records(packed_pieces(spark, small_dir)))
    assert all(
        prev["hilbert_key"] <= curr["hilbert_key"]
        for prev, curr in itertools.pairwise(pieces)
    )
    for piece in pieces:
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert 0 < length <= 2048 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[doc_id][start : start + length]
        )
        position, packed_counts[doc_id] = position + length, start + length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "long é " * 30_000),
        (4, "twice"),
        (4, "twice"),
        (4, "other"),
    ]
    rows += [(doc_id, "one of many copies") for doc_id in range(10, 41)]
    docs = with_conflicting_columns(documents(spark, rows))
    eos_id = 70_000
    encode = make_reference_encoder(resolve_tokenizer_path())
    pieces_df = pack_documents(docs, resolve_tokenizer_path(), eos_id, 100)
    sequences = sorted(
        records(assemble_sequences(pieces_df, 0, 100)),
        key=lambda row: row["sequence_id"],
    )
    assert all(len(row["token_bytes"]) == 400 for row in sequences)

    stream = np.concatenate(
        [np.frombuffer(row["token_bytes"], "<u4")[: row["length"]] for row in sequences]
    )
    unpacked = [
        part[:-1].tolist()
        for part in np.split(stream, np.flatnonzero(stream == eos_id)[:-1] + 1)
    ]
    assert sorted(unpacked) == sorted(encode(text) for _, text in rows)
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        repartitioned_pieces = records(
            pack_documents(docs.repartition(3), resolve_tokenizer_path(), eos_id, 100)
        )
    assert sort_pieces(repartitioned_pieces) == sort_pieces(records(pieces_df))


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(2)
    topics = [
        "tyre lap pit flag grid",
        "flour oven salt dough yeast",
        "sail mast keel wind port",
        "atom ion mass bond",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4].split(), k=200))) for n in range(200)
    ]
    pieces = sort_pieces(
        records(pack_documents(documents(spark, rows), resolve_tokenizer_path(), 1))
    )
    assert len(list(itertools.groupby(piece["doc_id"] % 4 for piece in pieces))) < 25


def test_power_of_two_sequence_is_not_padded_and_empty_table_yields_no_rows(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "one two three")]), resolve_tokenizer_path(), 1
    )
    assert [
        len(row["token_bytes"]) for row in records(assemble_sequences(pieces_df, 0))
    ] == [16]
    assert (
        records(pack_documents(documents(spark, []), resolve_tokenizer_path(), 1)) == []
    )
