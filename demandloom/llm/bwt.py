"""Longest common prefix (LCP) array construction from a Burrows-Wheeler transform (Beller et al., 2013).

The text is treated as cyclic, and LCP values are capped at a threshold, since deduplication only needs to know
whether two adjacent suffixes share at least that many symbols.
"""

import numpy as np

from demandloom.llm.arrays import concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty cyclic text, sorted by their first ``depth`` symbols."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each row's suffix and the previous row's, capped at ``max_lcp``.

    ``bwt`` holds the symbol preceding each suffix. Suffixes with a given prefix form an interval of rows, and
    prepending each BWT symbol in that interval gives the intervals of prefixes one symbol longer. Intervals are
    traversed breadth-first: one whose end boundary is unvisited sets the LCP at that boundary and is extended,
    while the rest are pruned. Boundaries that are never visited have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _compute_lf_mapping(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last rows bound its new interval. These are disjoint, so sorting aligns starts and ends.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:size]


def _compute_lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Return each row's last-to-first (LF) mapping and the previous and next rows with the same symbol."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_same_symbol = np.diff(bwt[order]) == 0
    mappings = np.empty((3, size), np.int32)
    mappings[0][order] = np.arange(size)
    mappings[1][order] = np.append(-1, np.where(is_same_symbol, order[:-1], -1))
    mappings[2][order] = np.append(np.where(is_same_symbol, order[1:], size), size)
    return mappings
