"""Tests for word hashing, using Python's ``bytes.split`` as the reference tokenizer."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from demandloom.llm.words import WHITESPACE_DELIMITED, hash_words

FRAGMENTS = ["a", "A", "b", "é", "\0", " ", "\n", "12345678", "87654321"]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def compute_word_hashes(texts):
    return hash_words(pa.array(texts, pa.string()), WHITESPACE_DELIMITED)


@given(st.lists(TEXTS, max_size=12))
@example(
    [
        "--------1234567887654321 --------8765432112345678",
        "a a\0 \0a",
        "x" * 100_000,
        "x" * 99_999 + "y",
    ]
)
@settings(deadline=None, max_examples=300)
def test_hashes_map_one_to_one_to_words_regardless_of_batching(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    hashes, offsets = compute_word_hashes(texts)
    assert np.diff(offsets).tolist() == list(map(len, words))
    assert (
        len(set(zip(chain(*words), hashes)))
        == len(set(chain(*words)))
        == len(set(hashes))
    )
    assert list(hashes) == [
        value for text in texts for value in compute_word_hashes([text])[0]
    ]
