"""Test vectorised array operations against pure-Python equivalents."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racetrace.llm.arrays import find_previous_occurrences, iter_text_slices
from racetrace.llm.hilbert import compute_hilbert_keys
from racetrace.llm.words import TokenizedTexts, hash_ngrams

TEXTS = st.lists(st.none() | st.text("ab\0é 𝄞 \t\n\v\f\r\x1c", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    words = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += [
        "".join(blocks)
        for blocks in itertools.permutations(["a" * 8, "b" * 8, "c" * 8, "d" * 8])
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == len(variants)


@pytest.mark.parametrize("length", [1, 2, 5, 13, 50, 400])
def test_ngram_hashes_match_iff_ngrams_are_equal(length):
    tokens = [bin(index).count("1") % 2 for index in range(300)]
    ngrams = [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
    hashes = hash_ngrams(
        TokenizedTexts(pa.array([" ".join(map(str, tokens))])).hashes(), length
    ).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_finds_previous_occurrences():
    assert find_previous_occurrences(
        TokenizedTexts(pa.array(["a b a a c b"])).hashes()
    ).tolist() == [-1, -1, 0, 2, -1, 1]


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 3000, None, "", "b" * 10, "c" * 9000, "d"])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 2000)
    ]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()
    assert list(iter_text_slices(texts[:0])) == []


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
