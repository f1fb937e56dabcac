"""Tests for word splitting, word hashing and the array helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from wardveil.llm.arrays import (
    chunk_slices,
    from_binary_array,
    merge_spans,
    to_binary_array,
)
from wardveil.llm.words import LETTERS_AND_DIGITS, Words

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x1c\x00,é 😀", max_size=90), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    case_folded = Words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, fold=True)
    joined = " ".join(text or "" for text in texts).replace("B", "b")
    assert case_folded.strings().to_pylist() == re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", joined
    )


def test_word_hash_depends_on_every_byte():
    texts = ["a" * size for size in range(1, 150)] + ["a\x00", "a\x00\x00"]
    texts += [
        "a" * i + "b" + "a" * (size - i)
        for size in (7, 63, 99)
        for i in range(size + 1)
    ]
    hashes = Words(pa.array(texts + texts)).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(texts) and (hashes[0] == hashes[1]).all()


def test_short_text_yields_one_shingle_independent_of_adjacent_rows():
    shingles, offsets = Words(
        pa.array(["a b", "c d e f", None, "a b", "d e f"])
    ).shingles(3)
    assert offsets.tolist() == [0, 1, 3, 3, 4, 5]
    assert (
        shingles[0] == shingles[3]
        and shingles[2] == shingles[4]
        and len(set(shingles)) == 3
    )


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 2, 5, 1]), np.array([11, 4, 3, 7, 5]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 11])


def test_each_text_belongs_to_exactly_one_chunk():
    texts = pa.array(["abc", None, "d" * 50, "", "ef", "g"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 4)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


def test_decodes_sliced_binary_array():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])
