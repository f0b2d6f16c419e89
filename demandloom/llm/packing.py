"""Pack pieces into fixed-length sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the length histogram, whose size depends on the sequence length and not on the corpus.
The plan consists of patterns: lists of lengths, each with the number of sequences that use it. Each piece is then
assigned to a slot in a pattern by its rank among the pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.runtime import all_columns, checkpoint, compute_num_partitions
from demandloom.session import default_settings

MAX_CAPACITY = 1 << 14

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)
_MIN_SALT_BUCKETS = 256
_PIECES_PER_SALT_BUCKET = 1_000_000
# Checkpointed pieces share disk space with their shuffle files, and Spark's default codec compresses token ids poorly.
_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, each holding pieces of ``lengths`` that sum to ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``repeats`` more pieces of ``length`` appended."""
        return Pattern(
            self.used + length * repeats, self.lengths + (length,) * repeats, count
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs with enough capacity, creating new packs as needed.

    Each length either splits one pattern or creates up to two, so there are at most ``2 * capacity`` patterns.
    """
    pattern_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pattern_heap and pattern_heap[0].used + length <= capacity:
            pattern = heapq.heappop(pattern_heap)
            num_assigned = min(remaining, pattern.count)
            heapq.heappush(pattern_heap, pattern.extended(length, 1, num_assigned))
            if num_assigned < pattern.count:
                heapq.heappush(
                    pattern_heap, pattern._replace(count=pattern.count - num_assigned)
                )
            remaining -= num_assigned
        num_full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, num_full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    pattern_heap, Pattern(0, (), 0).extended(length, repeats, count)
                )
    return sorted(pattern_heap, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign every row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length`` column.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0. Other columns are passed through;
    existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows each get their own slot, the result
    is independent of input order, and empty input gives empty output. Raises ``ValueError`` if a length is not between
    1 and ``capacity``.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must lie between 1 and {MAX_CAPACITY}.")
    with default_settings(pieces.sparkSession, _STORAGE_CONF):
        checkpointed = checkpoint(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    slot_rows = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _iter_slots(plan_patterns(histogram, capacity))
    ]
    slot_schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slots = checkpointed.sparkSession.createDataFrame(
        pa.Table.from_pylist(slot_rows, slot_schema)
    )

    # Temporarily alias the input columns to avoid name collisions with the packing plan's columns.
    alias_to_name = {
        f"carried_{i}": name for i, name in enumerate(checkpointed.columns)
    }
    aliased_columns = [
        column.alias(alias)
        for column, alias in zip(all_columns(checkpointed), alias_to_name)
    ]
    with_sort_key = checkpointed.select(
        *aliased_columns,
        "length",
        F.xxhash64(*all_columns(checkpointed)).alias("order"),
    )
    ranked = _rank_within_length(
        with_sort_key,
        max(
            _MIN_SALT_BUCKETS,
            compute_num_partitions(sum(histogram.values()), _PIECES_PER_SALT_BUCKET),
        ),
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *[F.col(alias).alias(name) for alias, name in alias_to_name.items()],
            F.expr("first_sequence + (rank - first_rank) DIV repeats").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % repeats * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' start ``offsets`` (for attention masks) and ``ids``,
    padded to ``capacity`` unless the sequence's length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    num_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _iter_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range for each distinct length in each pattern (fewer than sqrt(2 * capacity) per pattern)."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            repeats = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += pattern.count


def _rank_within_length(pieces: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Assign a 0-based rank within each length. The window is salted so that frequent lengths are ranked in parallel."""
    pieces = pieces.withColumn("lane", F.pmod("order", F.lit(num_salt_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .withColumn("lane_start", running_count - F.col("count"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("order")) - 1
    )
    ranked = pieces.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", F.col("lane_start") + F.col("in_lane"))
