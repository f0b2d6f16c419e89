"""Convert texts to sets of word shingles."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from demandloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    mix64,
)
from demandloom.llm.words import WHITESPACE_DELIMITED, hash_words, split_words


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` has the distinct elements ``elements[offsets[i]:offsets[i + 1]]``."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.offsets)


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are comparable across batches."""
    hashes, offsets = hash_words(texts, WHITESPACE_DELIMITED)
    return _build_shingles(
        hashes,
        offsets,
        width,
        lambda prefixes, next_words: mix64(prefixes * np.uint64(3) + next_words),
    )


def encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as collision-free integer codes that are comparable only within this batch."""
    words = split_words(texts, WHITESPACE_DELIMITED)
    codes = words.codes.astype(np.int64) + 1
    base = len(words.vocabulary) + 1
    return _build_shingles(
        codes,
        words.offsets,
        width,
        lambda prefixes, next_words: pd.factorize(prefixes * base + next_words)[0],
    )


def _build_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    extend: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> ShingleSets:
    """Build each text's shingle set. Texts with 1 to ``width - 1`` words are zero-padded to produce one shingle."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    shingles = words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    for shift in range(1, width):
        shingles = extend(shingles[:-1], words[shift:])

    counts = np.maximum(lengths + padding - width + 1, 0)
    shingles = shingles[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    unique_indices = find_run_starts(offsets_to_segment_ids(offsets), shingles)
    return ShingleSets(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )
