"""Partition-based signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

Two sets that meet the similarity threshold differ in at most ``slack`` elements. Elements are hashed into segments, and
the probing set assigns each segment an allowance of 0, 1 or 2 such that the total exceeds the slack. By the pigeonhole
principle, the sets differ by less than the allowance in some segment: their subsets there are either equal or one
deletion apart. Allowances are allocated to the segments with the shortest posting lists.

Set sizes are bucketed into power-of-two bands, each with its own segments. A pair is matched in the band of its larger
set, so a set probes only its own band but is indexed in every band that could contain a larger match.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from demandloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from demandloom.llm.shingles import ShingleSets


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. A *placement* is a (set, band) pair.

    A subset's signature is its segment's hash plus the sum of its elements, so deleting an element is one subtraction.
    """

    placed_sets: np.ndarray
    in_own_band: np.ndarray
    segment_offsets: np.ndarray
    subsets: np.ndarray
    elements: np.ndarray
    element_segments: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return each element's deletion signature: the signature of its subset with that element removed."""
        return self.subsets[self.element_segments] - self.elements

    def segment_sets(self) -> np.ndarray:
        """Return the index of the set that each subset belongs to."""
        return np.repeat(self.placed_sets, np.diff(self.segment_offsets))


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds derived from a Jaccard threshold, computed with integer arithmetic."""

    threshold: Fraction

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return whether ``numerator / denominator`` is at least the threshold."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a similar set that is no larger."""
        return _multiply_floor(sizes, 2 * (1 - self.threshold) / (1 + self.threshold))

    def slack_to_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a similar set of any size."""
        return _multiply_floor(sizes, (1 - self.threshold) / self.threshold)

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given at most ``max_overlap`` shared elements."""
        return (
            _multiply_floor(max_overlap, (1 + self.threshold) / self.threshold) - sizes
        )

    def partition(self, sets: ShingleSets) -> SegmentedSets:
        """Assign every non-empty set of hashes to its size bands and compute its subset signatures in each."""
        sizes = sets.sizes
        own_bands = _get_size_bands(sizes)
        band_counts = np.where(
            sizes > 0,
            _get_size_bands(_multiply_floor(sizes, 1 / self.threshold)) - own_bands + 1,
            0,
        )
        set_ids = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(own_bands, band_counts)
        # Use a third more segments than the band's largest set needs, so that allocation can choose the cheapest.
        segment_counts = self.slack((1 << bands) - 1) * 4 // 3 + 1
        offsets = lengths_to_offsets(segment_counts)

        elements = sets.elements[concat_ranges(sets.offsets[set_ids], sizes[set_ids])]
        segment_ids = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            segment_counts, sizes[set_ids]
        ) >> 31
        segment_ids += np.repeat(offsets[:-1], sizes[set_ids])
        subsets = mix64(concat_ranges(bands << 40, segment_counts))
        np.add.at(subsets, segment_ids, elements)
        return SegmentedSets(
            set_ids,
            bands == own_bands[set_ids],
            offsets,
            subsets,
            elements,
            segment_ids,
        )

    def allocate(
        self,
        segmented: SegmentedSets,
        sizes: np.ndarray,
        equal_costs: np.ndarray,
        deletion_costs: np.ndarray,
    ) -> np.ndarray:
        """Compute each segment's allowance by greedily choosing the increments that add the fewest candidates.

        A segment's first increment costs ``equal_costs`` and its second an additional ``deletion_costs``. The second
        requires the first, so it is ranked by the higher of the two costs.
        """
        own_band_segments = np.flatnonzero(
            segmented.in_own_band[offsets_to_segment_ids(segmented.segment_offsets)]
        )
        segment_ids = np.tile(own_band_segments, 2)
        set_ids = np.tile(segmented.segment_sets()[own_band_segments], 2)
        costs = np.concatenate(
            [
                equal_costs[own_band_segments],
                np.maximum(equal_costs, deletion_costs)[own_band_segments],
            ]
        )
        cost_order = np.lexsort((costs, set_ids))
        required_increments = np.where(sizes > 0, self.slack(sizes) + 1, 0)
        selected = cost_order[
            concat_ranges(
                lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))[:-1],
                required_increments,
            )
        ]
        return np.bincount(segment_ids[selected], minlength=len(segmented.subsets))


def _multiply_floor(sizes: np.ndarray, factor: Fraction) -> np.ndarray:
    return sizes * factor.numerator // factor.denominator


def _get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
