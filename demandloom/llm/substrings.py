"""Exact substring deduplication: use suffix arrays to remove text that also occurs in an earlier document.

A corpus-wide suffix array would not fit on one machine, but identical windows only need to be co-located:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so identical windows share it.
2. An aggregation finds anchors shared by multiple documents and assigns each a *home*: a partition key derived from
   one of its occurrences.
3. Consecutive windows with the same home are merged into a *passage*. Passages are deduplicated and shuffled by home.
4. The passages of several homes go through one Burrows-Wheeler transform, and ``bwt`` finds the identical windows.

Hashes are used only for partitioning. Removal is always based on an exact byte comparison.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.llm.arrays import (
    iter_batch_slices,
    split_segments,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    mix64,
)
from demandloom.llm.bwt import build_bounded_lcp_array, build_suffix_array
from demandloom.llm.census import (
    COUNT_AGG,
    KEYS_PER_BUCKET,
    MIN_AGG,
    HashBlocks,
    KeyAggregator,
)
from demandloom.llm.runtime import (
    apply_to_groups,
    checkpoint,
    fingerprint,
    hash_bucket,
    select_id_and_text,
    compute_num_partitions,
    compute_num_tasks,
    count_text_bytes,
)
from demandloom.llm.words import to_binary_array, flatten_bytes

_NULL_DOC_RANK = np.iinfo(np.int64).max
_SEPARATOR = 256
_HASH_BATCH_SIZE = 1 << 15
_HOME_BYTES = 512

_PASSAGES_SCHEMA = "block int, home long, lanes int, passage binary, first_doc long, rows array<int>, starts array<int>"
_RANGES_SCHEMA = (
    "passage binary, stretches array<struct<start: int, end: int, first_doc: long>>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class PartitionConfig(NamedTuple):
    """Partition sizes and skew thresholds. These do not affect the results.

    An anchor in more than ``crowd`` documents is a hot key and becomes its own home. Its windows are salted by their
    full content, with one salt bucket (lane) per ``docs_per_lane`` documents.
    """

    block_bytes: int = 8 << 20
    transform_bytes: int = 256 << 10
    crowd: int = 2048
    docs_per_lane: int = 16384


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row in the block, byte offset in the text, and window count."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, sizing: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove all substrings of at least ``min_length`` bytes that also occur in a document with a smaller id.

    Texts are compared as unmodified UTF-8, and matches never cross document boundaries. For each row, returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte ranges ``[start, end)``) and the ``kept`` bytes, which
    may begin or end inside a character. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last.
    """
    if min_length < 1:
        raise ValueError("The minimum length is one byte at least.")
    docs = select_id_and_text(docs)
    total_bytes = count_text_bytes(docs)
    blocks = HashBlocks(
        docs,
        compute_num_partitions(total_bytes + 64 * docs.count(), sizing.block_bytes),
        "doc_id",
        "text",
    )
    expected_runs = 2 * total_bytes / (min_length - _anchor_length(min_length) + 2)
    num_buckets = compute_num_partitions(expected_runs, KEYS_PER_BUCKET)
    aggregator = KeyAggregator(
        num_buckets,
        {"docs": COUNT_AGG, "home": MIN_AGG},
        matters=lambda totals: totals["docs"] > 1,
    )

    shared_anchors = aggregator.tally(
        blocks.each(
            partial(_emit_anchor_counts, aggregator, min_length), aggregator.schema
        )
    )
    passages = blocks.each_with(
        shared_anchors,
        partial(_extract_passages, aggregator, min_length, sizing),
        _PASSAGES_SCHEMA,
    )
    passages = checkpoint(passages, "passages")
    ranges = _find_first_occurrences(
        passages,
        min_length,
        compute_num_partitions(total_bytes, 8 * sizing.transform_bytes),
        sizing,
    )
    occurrences = passages.select(
        fingerprint("passage").alias("passage"), "block", "rows", "starts"
    )
    matches = occurrences.join(
        ranges.withColumn("passage", fingerprint("passage")), "passage"
    ).drop("passage")
    return blocks.each_with(
        checkpoint(matches, "repeats"), _remove_repeated_spans, _RESULT_SCHEMA
    )


def _find_first_occurrences(
    passages: DataFrame, min_length: int, num_shards: int, sizing: PartitionConfig
) -> DataFrame:
    """Return each distinct passage's window ranges, labeled with the smallest document id containing the windows."""

    def compute_salt(start: Column) -> Column:
        return hash_bucket(F.col("lanes"), F.substring("passage", start, min_length))

    window_starts = F.sequence(F.lit(1), F.length("passage") - (min_length - 1))
    salts = F.when(F.col("lanes") == 1, F.lit([0])).otherwise(
        F.array_distinct(F.transform(window_starts, compute_salt))
    )
    sharded = (
        passages.groupBy("home", "lanes", "passage")
        .agg(F.min("first_doc").alias("first_doc"))
        .withColumn("lane", F.explode(salts))
        .select(F.xxhash64("home", "lane").alias("meeting"), "passage", "first_doc")
        .withColumn("shard", hash_bucket(num_shards, "meeting"))
        .repartition(compute_num_tasks(passages.sparkSession, num_shards, 4), "shard")
    )
    match_func = partial(_match_shard, min_length, sizing.transform_bytes)
    return apply_to_groups(sharded.groupBy("shard"), match_func, _RANGES_SCHEMA)


def _emit_anchor_counts(
    census: KeyAggregator, min_length: int, block: pa.Table
) -> pa.Table:
    runs = _find_anchor_runs(_sort_block(block)["text"], min_length)
    doc_hashes = mix64(runs.rows + ((block["block"][0].as_py() + 1) << 32))
    _, unique_indices = np.unique(runs.anchors + doc_hashes, return_index=True)
    # Anchors shared by the same set of documents all have their minimum location in the same document.
    locations = (
        (doc_hashes >> np.uint64(32)).view(np.int64) + runs.starts // _HOME_BYTES
    ).astype(np.uint32)
    anchors = runs.anchors[unique_indices]
    return census.report(
        block,
        anchors,
        docs=np.ones(len(anchors), np.float32),
        home=locations[unique_indices],
    )


def _extract_passages(
    census: KeyAggregator,
    min_length: int,
    sizing: PartitionConfig,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = _sort_block(block)
    runs = _find_anchor_runs(block["text"], min_length)
    totals = census.reader(answers)(runs.anchors)
    shared_indices = np.flatnonzero(totals["docs"])
    rows, starts, counts, anchors = (column[shared_indices] for column in runs)
    doc_counts = totals["docs"][shared_indices]
    partition_keys = np.where(
        doc_counts > sizing.crowd,
        anchors.view(np.int64),
        totals["home"][shared_indices],
    )
    num_salts = np.where(
        doc_counts > sizing.crowd, np.ceil(doc_counts / sizing.docs_per_lane), 1
    ).astype(np.int32)

    first_runs = find_run_starts(
        rows, partition_keys, starts - lengths_to_offsets(counts)[:-1]
    )
    segment_ids, chunk_starts, counts = split_segments(
        np.add.reduceat(counts, first_runs), 2 * _HOME_BYTES
    )
    first_runs = first_runs[segment_ids]
    rows = rows[first_runs]
    starts = starts[first_runs] + chunk_starts
    data, offsets = flatten_bytes(block["text"])
    buffer = data.tobytes()
    buffer_starts = offsets[rows] + starts
    texts = [
        buffer[start:end]
        for start, end in zip(
            buffer_starts.tolist(), (buffer_starts + counts + min_length - 1).tolist()
        )
    ]
    occurrences = pa.table(
        {
            "block": block["block"].take(rows),
            "home": partition_keys[first_runs],
            "lanes": num_salts[first_runs],
            "passage": pa.array(texts, pa.binary()),
            "doc": _get_doc_ranks(block)[rows],
            "row": rows.astype(np.int32),
            "start": starts.astype(np.int32),
        }
    )
    grouped = occurrences.group_by(
        ["block", "home", "lanes", "passage"], use_threads=False
    )
    passages = grouped.aggregate([("doc", "min"), ("row", "list"), ("start", "list")])
    return passages.rename_columns(
        {"doc_min": "first_doc", "row_list": "rows", "start_list": "starts"}
    )


def _match_shard(min_length: int, transform_bytes: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("meeting")
    bounds = np.append(find_run_starts(shard["meeting"].to_numpy()), shard.num_rows)
    sizes = np.diff(flatten_bytes(shard["passage"])[1][bounds])
    batches = (
        shard[bounds[batch_slice.start] : bounds[batch_slice.stop]]
        for batch_slice in iter_batch_slices(sizes, transform_bytes)
    )
    return pa.concat_tables(
        [_match_passages(passages, min_length) for passages in batches]
    )


def _match_passages(passages: pa.Table, min_length: int) -> pa.Table:
    data, offsets = flatten_bytes(passages["passage"])
    lengths = np.diff(offsets)
    symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)
    suffixes = build_suffix_array(symbols, min_length)
    group_starts = np.flatnonzero(
        build_bounded_lcp_array(symbols[suffixes - 1], min_length) < min_length
    )

    first_docs = np.repeat(passages["first_doc"].to_numpy(), lengths + 1)
    min_doc_ids = np.minimum.reduceat(first_docs[suffixes], group_starts)
    first_docs[suffixes] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(suffixes))
    )

    window_counts = lengths - min_length + 1
    window_offsets = lengths_to_offsets(window_counts)
    first_docs = first_docs[
        concat_ranges(lengths_to_offsets(lengths + 1)[:-1], window_counts)
    ]
    passage_ids = offsets_to_segment_ids(window_offsets)
    run_starts = find_run_starts(passage_ids, first_docs)
    starts = run_starts - window_offsets[passage_ids[run_starts]]
    ends = starts + np.diff(run_starts, append=len(passage_ids)) + min_length - 1
    fields = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        "first_doc": first_docs[run_starts],
    }
    return pa.table(
        {
            "passage": passages["passage"],
            "stretches": _build_struct_lists(
                passage_ids[run_starts], len(lengths), fields
            ),
        }
    )


def _remove_repeated_spans(block: pa.Table, found: pa.Table) -> pa.Table:
    block = _sort_block(block)
    data, offsets = flatten_bytes(block["text"])
    rows, starts, ends = _merge_spans(
        *_find_repeated_ranges(found, _get_doc_ranks(block))
    )
    bounds = np.concatenate(
        [
            [0],
            np.column_stack([starts, ends]).ravel() + np.repeat(offsets[rows], 2),
            [len(data)],
        ]
    )
    kept_bytes = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
    removed_lengths = np.bincount(rows, ends - starts, block.num_rows).astype(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": _build_struct_lists(
                rows, block.num_rows, {"start": starts, "end": ends}
            ),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(removed_lengths)
            ).cast(pa.binary()),
        }
    )


def _find_repeated_ranges(
    found: pa.Table, doc_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map each passage's ranges onto all of its occurrences and return those found in an earlier document."""
    rows, starts, ranges = (
        found[name].combine_chunks() for name in ("rows", "starts", "stretches")
    )
    passage_ids = offsets_to_segment_ids(
        lengths_to_offsets(rows.value_lengths().to_numpy())
    )
    counts = ranges.value_lengths().to_numpy()
    occurrence_ids = np.repeat(np.arange(len(passage_ids)), counts[passage_ids])
    exploded_ranges = ranges.flatten().take(
        concat_ranges(lengths_to_offsets(counts)[passage_ids], counts[passage_ids])
    )
    range_starts, range_ends, first_docs = (
        field.to_numpy() for field in exploded_ranges.flatten()
    )
    rows, starts = (
        column.flatten().to_numpy().astype(np.int64)[occurrence_ids]
        for column in (rows, starts)
    )
    is_duplicate = first_docs < doc_ranks[rows]
    return (
        rows[is_duplicate],
        (starts + range_starts)[is_duplicate],
        (starts + range_ends)[is_duplicate],
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _find_anchor_runs(texts: pa.ChunkedArray, min_length: int) -> _AnchorRuns:
    data, offsets = flatten_bytes(texts)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            data[start : start + _HASH_BATCH_SIZE + min_length - 1], min_length
        )
        batch_run_starts = find_run_starts(batch_anchors)
        change_points.append(start + batch_run_starts)
        anchors.append(batch_anchors[batch_run_starts])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, offsets, window_ends]))
    bounds = bounds[find_run_starts(bounds)]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(bounds[:-1] < window_ends[rows])
    rows = rows[valid_indices]
    run_starts = bounds[valid_indices]
    anchors = anchors[np.searchsorted(change_points, run_starts, "right") - 1]
    return _AnchorRuns(
        rows,
        run_starts - offsets[rows],
        bounds[valid_indices + 1] - run_starts,
        anchors,
    )


def _compute_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of every sliding window in ``data``."""
    length = _anchor_length(min_length)
    width = min(8, length)
    count = len(data) - length + 1
    packed = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(7), strides=(1,)
    ) & np.uint64((1 << 8 * width) - 1)
    packed = mix64(packed)
    hashes = np.zeros(count, np.uint64)
    for offset in sorted({*range(0, length - width, width), length - width}):
        hashes += packed[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    num_covered = 1
    num_candidates = min_length - length + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes


def _anchor_length(min_length: int) -> int:
    """Return the anchor substring length. Shorter substrings give fewer anchors but more coincidental matches."""
    return max(1, min_length * 3 // 5)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically. Rows are referenced by index, which must be stable across passes and retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_doc_ranks(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(_NULL_DOC_RANK).to_numpy()


def _build_struct_lists(
    row_indices: np.ndarray, num_rows: int, fields: dict[str, np.ndarray]
) -> pa.ListArray:
    """Build one list of structs for each of ``num_rows`` rows. Elements must be sorted by ``row_indices``."""
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), elements
    )
