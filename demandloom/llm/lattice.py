"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from demandloom.llm.arrays import split_segments, lengths_to_offsets, concat_ranges
from demandloom.llm.words import flatten_bytes

# Together, these limits keep the ratio of any two nearby path sums within the range of a double.
MAX_PIECE_BYTES = 24
MIN_LOG_PROBABILITY = -28.0
# A forward pass takes one step per byte of the longest word, so longer words are split into chunks of this size.
MAX_WORD_BYTES = 1024


class Vocabulary:
    """A trie of byte-level subword pieces. All single bytes are included so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        valid_pieces = {piece for piece in pieces if 0 < len(piece) <= MAX_PIECE_BYTES}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        )
        states = {b"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and id of every piece in ``data``, limited to ``max_lengths`` at each position."""
        matches = []
        positions = np.arange(len(data))
        states = np.full(len(data), -1)
        for length in range(1, MAX_PIECE_BYTES + 1):
            states = self._moves.get_indexer(
                states * 256 + data[positions + (length - 1)]
            )
            positions = positions[states >= 0]
            states = states[states >= 0]
            piece_ids = self._piece_at[states]
            match_indices = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    positions[match_indices],
                    np.full(len(match_indices), length),
                    piece_ids[match_indices],
                )
            )
            can_extend = max_lengths[positions] > length
            positions = positions[can_extend]
            states = states[can_extend]
        return tuple(np.concatenate(column) for column in zip(*matches))


class SegmentationLattice:
    """All segmentations of one or more words. Each word is prefixed with a space as a start-of-word marker."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        self._words, _, self._lengths = split_segments(
            np.diff(offsets) + 1, MAX_WORD_BYTES
        )
        chunk_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        chunk_positions = concat_ranges(0, self._lengths)
        positions, piece_lengths, self._pieces = vocabulary.occurrences(
            data, self._lengths[chunk_ids] - chunk_positions
        )
        self._stretches = chunk_ids[positions]
        self._starts = chunk_positions[positions]
        self._ends = self._starts + piece_lengths
        self._forward = _ForwardPass(
            self._lengths, self._stretches, self._starts, self._ends, self._pieces
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under a unigram model, marginalised over all of its segmentations."""
        return np.bincount(
            self._words, self._forward.run(log_probabilities)[self._forward.last_nodes]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by ``word_counts``."""
        lengths = self._lengths[self._stretches]
        backward = _ForwardPass(
            self._lengths,
            self._stretches,
            lengths - self._ends,
            lengths - self._starts,
            self._pieces,
        )
        log_alpha = self._forward.run(log_probabilities)
        log_beta = backward.run(log_probabilities)
        edge_scores = (
            log_alpha[self._forward.sources]
            + log_probabilities[self._pieces]
            + log_beta[backward.sources]
        )
        posteriors = np.exp(
            edge_scores - log_alpha[self._forward.last_nodes][self._stretches]
        )
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._words][self._stretches],
            len(log_probabilities),
        )


class _ForwardPass:
    """The forward algorithm, vectorised over a batch of words.

    Nodes are ordered by position within the word, longest words first, so each step fills one contiguous row.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        word_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
    ) -> None:
        columns = np.empty(len(lengths), np.int64)
        columns[np.argsort(-lengths)] = np.arange(len(lengths))
        self._rows = lengths_to_offsets(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        self.sources = self._rows[starts] + columns[word_ids]
        self.last_nodes = self._rows[lengths] + columns
        edges_by_end = np.argsort(ends.astype(np.uint16), kind="stable")
        steps = np.split(edges_by_end, np.cumsum(np.bincount(ends))[1:-1])
        self._steps = [
            (self.sources[edges], piece_ids[edges], columns[word_ids[edges]])
            for edges in steps
        ]

    def run(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths to each node."""
        log_alpha = np.zeros(self._rows[-1])
        rows = [log_alpha[start:end] for start, end in pairwise(self._rows)]
        for (sources, piece_ids, columns), (prev_row, row) in zip(
            self._steps, pairwise(rows)
        ):
            ratios = np.exp(
                log_alpha[sources] + log_probabilities[piece_ids] - prev_row[columns]
            )
            row[:] = prev_row[: len(row)] + np.log(np.bincount(columns, ratios))
        return log_alpha
