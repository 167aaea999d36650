"""Tests for the array helpers shared by all operators, against pure Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.llm import words as spellings
from listingflow.llm.arrays import HashIndex, sizes_to_offsets, slices
from listingflow.llm.words import split_words
from tests.llm.corpus import alphanumeric_words, windows, words_of

TEXTS = st.lists(st.none() | st.text("aAbé_\0\xa0 \t\n.", max_size=30), max_size=6)


def assert_hashes_match_values(hashes: np.ndarray, values: list) -> None:
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@pytest.mark.parametrize(
    "spelling, split",
    [
        (spellings.VERBATIM, words_of),
        (spellings.LOWER_CASE, lambda text: words_of(text, lower=True)),
        (spellings.ALPHANUMERIC, alphanumeric_words),
    ],
    ids=["verbatim", "lower case", "alphanumeric"],
)
@settings(deadline=None)
@given(texts=TEXTS, width=st.integers(1, 7))
def test_word_and_window_hashes_are_equal_iff_values_are_equal(
    spelling, split, texts, width
):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], spelling)
    expected = [split(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.rolling_hashes(width)[words.window_starts(width)]
    assert_hashes_match_values(
        hashes, [window for tokens in expected for window in windows(tokens, width)]
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    variants += ["a" + "\0" * count for count in range(20)]
    words = split_words(pa.array(variants * 2), spellings.VERBATIM)
    assert_hashes_match_values(words.hashes, variants * 2)


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    keys = sorted(keys)
    positions = HashIndex.of(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_slices_respect_budget_without_dropping_oversized_sequences():
    groups = slices(sizes_to_offsets(np.array([2, 2, 9, 0, 1, 4])), budget=4)
    assert [(group.start, group.stop) for group in groups] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
