"""Index for the Jaccard similarity join: prefilter texts that cannot match, then build posting and probe keys."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from demandloom.llm.census import COUNT_AGG, KEYS_PER_BUCKET, HashBlocks, KeyAggregator
from demandloom.llm.pigeonhole import JaccardBounds
from demandloom.llm.runtime import (
    checkpoint,
    fingerprint,
    compute_num_partitions,
    ship_package,
    count_text_bytes,
)
from demandloom.llm.shingles import hash_shingles
from demandloom.llm.words import slice_by_bytes

_SLICE_BYTES = 512 << 10
_BYTES_PER_WORD = 6
_NUM_LANDMARKS = 3

_TEXTS_SCHEMA = "digest binary, node long, size long, text string"
_ENTRIES_SCHEMA = (
    "node long, size long, text string, reach long, probes array<long>, postings array<long>,"
    " landmarks array<long>, standing long"
)


def prefilter_texts(
    docs: DataFrame, scheme: JaccardBounds, width: int, block_bytes: int
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``node`` id, shingle set ``size`` and nullable ``text``.

    Each subset unique to a text implies at least one difference from every other text. A text with more unique
    subsets than its slack could allocate its entire probe allowance to empty posting lists, so it cannot match and
    its ``text`` is set to null. This prunes most texts before the far more numerous deletion signatures are indexed.
    """
    ship_package(docs.sparkSession)
    total_bytes = count_text_bytes(docs)
    texts = docs.filter(F.col("text").isNotNull()).select(
        fingerprint("text").alias("digest"), "text"
    )
    blocks = HashBlocks(
        texts.mapInArrow(_deduplicate_partition, texts.schema),
        compute_num_partitions(total_bytes, block_bytes),
        "digest",
    )
    expected_subsets = (
        total_bytes / _BYTES_PER_WORD * max(3 * float(1 - scheme.threshold), 0.05)
    )
    aggregator = KeyAggregator(
        compute_num_partitions(expected_subsets, KEYS_PER_BUCKET),
        {"texts": COUNT_AGG},
        lambda totals: totals["texts"] > 1,
    )
    subset_counts = aggregator.tally(
        blocks.each(
            partial(_emit_subset_counts, aggregator, scheme, width), aggregator.schema
        )
    )
    return checkpoint(
        blocks.each_with(
            subset_counts,
            partial(_prefilter_block, aggregator, scheme, width),
            _TEXTS_SCHEMA,
        ),
        "screened-texts",
    )


def index_texts(
    texts: DataFrame, scheme: JaccardBounds, width: int, block_bytes: int
) -> DataFrame:
    """Index the subset and deletion signatures of the prefiltered texts, and allocate each text's probes.

    Returns ``node``, ``size`` and ``text`` with the posting list keys that each text looks up (``probes``) and is
    indexed under (``postings``). For any similar pair, the larger text probes a list containing the other. Keys that
    cannot match another text are omitted. Two more columns only affect processing order: ``landmarks`` holds a text's
    most frequent subsets, and ``standing`` is a priority that is highest for the text that overlaps most with others,
    such as an original among its near-duplicates.

    Shingles unique to a text bound the size of its matches. ``reach`` is the largest set size a text must probe for,
    and a text that can only match smaller ones gets no postings. This avoids comparing template variants that are too
    different to match with each other or with the template's near-duplicates.
    """
    texts = texts.filter(F.col("text").isNotNull()).select("node", "size", "text")
    total_bytes, num_shingles = (
        total or 0
        for total in texts.agg(F.sum(F.octet_length("text")), F.sum("size")).first()
    )
    blocks = HashBlocks(
        texts, compute_num_partitions(4 * total_bytes, block_bytes), "node"
    )
    aggregator = KeyAggregator(
        compute_num_partitions(3 * num_shingles, KEYS_PER_BUCKET),
        {"subsets": COUNT_AGG, "deletions": COUNT_AGG},
        matters=lambda totals: (totals["subsets"] > 0)
        & (totals["subsets"] + totals["deletions"] > 1),
    )
    entry_counts = aggregator.tally(
        blocks.each(
            partial(_emit_entry_counts, aggregator, scheme, width), aggregator.schema
        )
    )
    return checkpoint(
        blocks.each_with(
            entry_counts,
            partial(_plan_probes, aggregator, scheme, width),
            _ENTRIES_SCHEMA,
        ),
        "jaccard-index",
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition so that a heavily duplicated text does not skew its block."""
    seen: set[bytes] = set()
    for batch in batches:
        new_rows = {
            digest: row_idx
            for row_idx, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(new_rows)
        yield batch.take(np.fromiter(new_rows.values(), np.int64))


def _deduplicate_block(block: pa.Table) -> pa.Table:
    """Deduplicate and sort by digest so that row order is deterministic across passes and task retries."""
    return block.take(pc.index_in(block["digest"].unique().sort(), block["digest"]))


def _emit_subset_counts(
    census: KeyAggregator, scheme: JaccardBounds, width: int, block: pa.Table
) -> pa.Table:
    texts = _deduplicate_block(block)["text"]
    slices = slice_by_bytes(texts, _SLICE_BYTES)
    subsets = np.concatenate(
        [scheme.partition(hash_shingles(texts[rows], width)).subsets for rows in slices]
    )
    return census.report(block, subsets, texts=np.ones(len(subsets), np.float32))


def _prefilter_block(
    census: KeyAggregator,
    scheme: JaccardBounds,
    width: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = _deduplicate_block(block)
    sizes = np.zeros(block.num_rows, np.int64)
    is_candidate = np.zeros(block.num_rows, bool)
    lookup_totals = census.reader(answers)
    for rows in slice_by_bytes(block["text"], _SLICE_BYTES):
        sets = hash_shingles(block["text"][rows], width)
        segmented = scheme.partition(sets)
        unique_counts = np.diff(
            lengths_to_offsets(lookup_totals(segmented.subsets)["texts"] == 0)[
                segmented.segment_offsets
            ]
        )
        within_slack = (
            unique_counts <= scheme.slack_to_any(sets.sizes)[segmented.placed_sets]
        )
        sizes[rows] = sets.sizes
        is_candidate[rows.start + segmented.placed_sets[within_slack]] = True
    return pa.table(
        {
            "digest": block["digest"],
            "node": (block["block"][0].as_py() << 32) + np.arange(block.num_rows),
            "size": sizes,
            "text": pc.if_else(is_candidate, block["text"], None),
        }
    )


def _emit_entry_counts(
    census: KeyAggregator, scheme: JaccardBounds, width: int, block: pa.Table
) -> pa.Table:
    """Emit a block's subset and deletion signature counts. Individual shingles are counted as subsets."""
    sets = hash_shingles(block["text"], width)
    segmented = scheme.partition(sets)
    keys = np.concatenate([sets.elements, segmented.subsets, segmented.deletions()])
    is_subset = np.arange(len(keys)) < len(sets.elements) + len(segmented.subsets)
    return census.report(block, keys, subsets=is_subset, deletions=~is_subset)


def _plan_probes(
    census: KeyAggregator,
    scheme: JaccardBounds,
    width: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    sets = hash_shingles(block["text"], width)
    segmented = scheme.partition(sets)
    subsets = segmented.subsets
    deletions = segmented.deletions()
    segment_ids = segmented.element_segments
    text_ids = segmented.segment_sets()

    # Count the other texts whose subset is identical, has one extra element, or lacks only this element.
    lookup_totals = census.reader(answers)
    subset_totals = lookup_totals(subsets)
    smaller_counts = lookup_totals(deletions)["subsets"]
    equal_counts = np.maximum(subset_totals["subsets"] - 1, 0)
    larger_counts = subset_totals["deletions"]
    allowances = scheme.allocate(
        segmented,
        sets.sizes,
        equal_counts,
        larger_counts + np.bincount(segment_ids, smaller_counts, len(subsets)),
    )

    shared_counts = np.diff(
        lengths_to_offsets(lookup_totals(sets.elements)["subsets"] > 1)[sets.offsets]
    )
    max_match_sizes = np.minimum(
        scheme.largest_partner(sets.sizes, shared_counts), sets.sizes
    )
    is_candidate = scheme.reaches(max_match_sizes, sets.sizes)

    # Subset posting lists are keyed by the signature, and deletion posting lists by its bitwise complement.
    probes = _build_key_lists(
        is_candidate,
        (text_ids, subsets, (allowances > 0) & (equal_counts > 0)),
        (text_ids, ~subsets, (allowances > 1) & (larger_counts > 0)),
        (
            text_ids[segment_ids],
            deletions,
            (allowances > 1)[segment_ids] & (smaller_counts > 0),
        ),
    )
    postings = _build_key_lists(
        max_match_sizes == sets.sizes,
        (text_ids, subsets, equal_counts + larger_counts > 0),
        (text_ids[segment_ids], ~deletions, smaller_counts > 0),
    )

    # Downweight subsets with fewer than three elements: they match by chance too often to indicate a text's cluster.
    popularity = (
        np.log1p(equal_counts)
        * np.minimum(np.bincount(segment_ids, minlength=len(subsets)) / 3, 1) ** 6
    )
    is_landmark = np.zeros(len(subsets), bool)
    is_landmark[np.lexsort((-popularity, text_ids))] = (
        concat_ranges(0, np.bincount(text_ids)) < _NUM_LANDMARKS
    )
    mean_popularity = np.bincount(text_ids, popularity) / np.bincount(text_ids)
    tie_break = (mix64(block["node"].to_numpy()) >> np.uint64(24)).view(np.int64)
    return pa.table(
        {name: block[name] for name in ("node", "size", "text")}
        | {
            "reach": max_match_sizes,
            "probes": probes,
            "postings": postings,
            "landmarks": _build_key_lists(
                is_candidate, (text_ids, subsets, is_landmark & (popularity > 0))
            ),
            "standing": (1000 * mean_popularity).astype(np.int64) << 40 | tie_break,
        }
    )


def _build_key_lists(
    text_mask: np.ndarray, *key_groups: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> pa.ListArray:
    """Build a key list per text from ``(text_ids, keys, mask)`` groups, empty where ``text_mask`` is false."""
    key_groups = [
        (text_ids, keys, mask & text_mask[text_ids])
        for text_ids, keys, mask in key_groups
    ]
    text_ids = np.concatenate([text_ids[mask] for text_ids, _, mask in key_groups])
    keys = np.concatenate([keys[mask] for _, keys, mask in key_groups]).view(np.int64)
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(text_mask)))
    return pa.ListArray.from_arrays(offsets, keys[np.argsort(text_ids, kind="stable")])
