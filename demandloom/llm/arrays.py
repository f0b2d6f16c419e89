"""NumPy helpers for ragged arrays, stored as one flat array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def split_segments(
    lengths: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of up to ``chunk_size``. Return each chunk's segment ID, local offset and length."""
    chunk_counts = -(-lengths // chunk_size)
    segment_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * chunk_size
    return segment_ids, starts, np.minimum(chunk_size, lengths[segment_ids] - starts)


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive items. A batch may exceed ``target_size``, but by less than the size of its last item."""
    batch_starts = find_run_starts(
        lengths_to_offsets(sizes)[:-1] // target_size
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(sizes)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a well-mixed bijection."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes
