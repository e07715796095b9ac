"""Tests for vectorized tokenization and word hashing, checked against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import split_words
from tillhouse.llm.words import Words, slice_by_size, window_hashes

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "12345678", "é", "😀", "\0", " ", "\n", "\r", "\v", "\x1c", "\u00a0"]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    tokenized_texts = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized_texts]
    windows = [
        tuple(tokens[start : start + window_size])
        for tokens in tokenized_texts
        for start in range(len(tokens) - window_size + 1)
    ]
    hashes = window_hashes(words.hashes(), window_size)[
        words.window_starts(window_size)
    ].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_terms_ignore_unicode_case_and_punctuation():
    punctuated_hashes, plain_hashes = (
        Words.terms(pa.array([text])).hashes()
        for text in ("“ÉTÉ”—it's 4.5!", "été it s 4 5")
    )
    assert punctuated_hashes.tolist() == plain_hashes.tolist()


def test_slice_by_size_respects_limit_without_splitting_rows():
    assert [
        (chunk.start, chunk.stop)
        for chunk in slice_by_size(np.array([3, 3, 9, 0, 1, 5]), 6)
    ] == [(0, 2), (2, 3), (3, 6)]
