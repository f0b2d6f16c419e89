"""Corpus-wide aggregation over large numbers of hashed keys.

Deduplication derives a key from every few bytes of text, and most keys are unique. One row per key would be
several times larger than the corpus. Instead, texts are hash-partitioned into blocks once, each block
pre-aggregates its keys and shuffles them to hash buckets as packed arrays, and each bucket returns only the totals
that pass a filter. Even a hot key found in a third of all texts produces just one entry per block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from demandloom.llm.arrays import offsets_to_segment_ids, find_run_starts, mix64
from demandloom.llm.runtime import (
    apply_to_groups,
    hash_bucket,
    release_memory,
    ship_package,
    compute_num_tasks,
)
from demandloom.llm.words import to_binary_array, flatten_bytes

KEYS_PER_BUCKET = 1_000_000

Metrics = Mapping[str, np.ndarray]
# A metric's dtype and reduce function. Counts are floats, which lose precision where integers would overflow.
COUNT_AGG = (np.float32, np.add)
MIN_AGG = (np.uint32, np.minimum)


class HashBlocks:
    """Rows hash-partitioned by ``columns`` into ``count`` blocks. All passes in a query plan reuse one shuffle."""

    def __init__(self, rows: DataFrame, count: int, *columns: str) -> None:
        ship_package(rows.sparkSession)
        self._tasks = compute_num_tasks(rows.sparkSession, 2 * count, 2)
        self._groups = self._grouped(
            rows.withColumn("block", hash_bucket(count, *columns))
        )

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block."""
        return apply_to_groups(
            self._groups, lambda block: _release_memory_and_return(func(block)), schema
        )

    def each_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other_df`` on the ``block`` column and apply ``func`` to each pair of groups."""
        cogrouped = self._groups.cogroup(self._grouped(other_df))
        return cogrouped.applyInArrow(
            lambda block, rows: _release_memory_and_return(func(block, rows)), schema
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return rows.repartition(self._tasks, "block").groupBy("block")


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates the metrics in ``figures`` by key: per block with ``report``, then globally with ``tally``.

    Only totals that satisfy the ``matters`` predicate are returned. Keys are truncated to a bucket plus 32 bits, so
    hash collisions can inflate totals. Use them to generate candidates, never to make a final decision.
    """

    buckets: int
    figures: Mapping[str, tuple[type, np.ufunc]]
    matters: Callable[[Metrics], np.ndarray]

    @property
    def schema(self) -> str:
        """The schema shared by partial and global aggregates."""
        return ", ".join(
            [
                "bucket int",
                "block int",
                "keys binary",
                *[f"{name} binary" for name in self.figures],
            ]
        )

    def report(
        self, block: pa.Table, keys: np.ndarray, **metrics: np.ndarray
    ) -> pa.Table:
        """Pre-aggregate a block's metrics by key and pack them into one row per bucket."""
        keys = self._shortened(keys)
        order, run_starts, totals = self._combined(keys, metrics)
        keys = keys[order[run_starts]]
        return _pack_metrics(
            keys >> 32, np.full(len(keys), block["block"][0].as_py()), keys, totals
        )

    def tally(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into filtered global totals for each contributing block."""
        by_bucket = partials.repartition(
            compute_num_tasks(partials.sparkSession, 2 * self.buckets, 4), "bucket"
        )
        return apply_to_groups(by_bucket.groupBy("bucket"), self._answers, self.schema)

    def reader(self, aggregates: pa.Table) -> Callable[[np.ndarray], Metrics]:
        """Return a function that looks up global totals for a block's keys, with zero for filtered-out keys."""
        aggregated_keys, _, totals = self._unpacked(aggregates)
        index = pd.Index(aggregated_keys)
        padded_totals = {
            name: np.append(values, values.dtype.type(0))
            for name, values in totals.items()
        }

        def lookup_totals(keys: np.ndarray) -> Metrics:
            positions = index.get_indexer(self._shortened(keys))
            return {name: values[positions] for name, values in padded_totals.items()}

        return lookup_totals

    def _answers(self, partials: pa.Table) -> pa.Table:
        keys, blocks, metrics = self._unpacked(partials)
        order, run_starts, totals = self._combined(keys, metrics)
        group_ids = np.empty(len(keys), np.int64)
        group_ids[order] = offsets_to_segment_ids(np.append(run_starts, len(keys)))
        selected = np.flatnonzero(self.matters(totals)[group_ids])
        selected_totals = {
            name: values[group_ids[selected]] for name, values in totals.items()
        }
        return _pack_metrics(
            keys[selected] >> 32, blocks[selected], keys[selected], selected_totals
        )

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.buckets << 32)).view(np.int64)

    def _combined(
        self, keys: np.ndarray, metrics: Metrics
    ) -> tuple[np.ndarray, np.ndarray, Metrics]:
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        totals = {
            name: reducer.reduceat(metrics[name][order], run_starts, dtype=dtype)
            for name, (dtype, reducer) in self.figures.items()
        }
        return order, run_starts, totals

    def _unpacked(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, Metrics]:
        low_bits, offsets = flatten_bytes(rows["keys"])
        counts = np.diff(offsets) // 4
        keys = np.repeat(
            rows["bucket"].to_numpy().astype(np.int64) << 32, counts
        ) | low_bits.view(np.uint32)
        metrics = {
            name: flatten_bytes(rows[name])[0].view(dtype)
            for name, (dtype, _) in self.figures.items()
        }
        return keys, np.repeat(rows["block"].to_numpy(), counts), metrics


def _pack_metrics(
    buckets: np.ndarray, blocks: np.ndarray, keys: np.ndarray, metrics: Metrics
) -> pa.Table:
    run_starts = find_run_starts(buckets, blocks)
    offsets = np.append(run_starts, len(keys))
    arrays = {"keys": keys.astype(np.uint32), **metrics}
    return pa.table(
        {
            "bucket": buckets[run_starts].astype(np.int32),
            "block": blocks[run_starts].astype(np.int32),
        }
        | {
            name: to_binary_array(values, offsets * values.itemsize).cast(pa.binary())
            for name, values in arrays.items()
        }
    )


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to process a block, then return its result."""
    release_memory()
    return result
