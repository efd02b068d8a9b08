"""Tests for the word splitting, n-gram hashing and integer packing used by the operators."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import tallies
from reelmill.llm.words import Words

BYTE_FRAGMENTS = [
    b" ",
    b"\n",
    b"a",
    b"A",
    b"b",
    b"\x00",
    "é".encode(),
    b"12345678",
    b"y" * 95,
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=25).map(b"".join), max_size=6
    ),
    st.integers(1, 4),
)
def test_hashes_match_iff_ngrams_match(texts, ngram_size):
    words = Words(texts)
    (hashes,) = words.ngrams([ngram_size])
    ngrams = [
        tuple(doc_words[i : i + ngram_size])
        for doc_words in map(bytes.split, texts)
        for i in range(len(doc_words))
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_integer_packing_round_trip(numbers):
    assert (
        tallies._unpack(tallies._pack(np.array(numbers, np.int64))).tolist() == numbers
    )
