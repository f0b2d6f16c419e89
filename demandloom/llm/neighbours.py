"""Approximate maximum inner product search (MIPS) with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots, and is added to each pivot's posting list along with
that pivot's rank. Vectors with similar directions rank the pivots similarly, so a query reads the posting lists of
its own nearest pivots, orders the entries by Spearman's footrule distance, and computes exact inner products in that
order until the scores suggest that no neighbours remain.

The index is sharded by id, so popular pivots and duplicate vectors cannot skew shard sizes, and recall does not
degrade as the table grows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.runtime import (
    checkpoint,
    hash_bucket,
    compute_num_partitions,
    ship_package,
    compute_num_tasks,
)

MAX_DIMENSIONS = 8192
MAX_PIVOTS = 4096

_GROUP_BYTES = 32 << 20
_BATCH_ROWS = 1024
_CALIBRATION_ENTRIES = 16


@dataclass(frozen=True)
class PermutationIndex:
    """``entries`` has ``vec_id``, ``embedding`` and ``permutation``; ``pivots`` are unit vectors, one per row."""

    entries: DataFrame
    pivots: np.ndarray


def build_index(
    vectors: DataFrame, n_pivots: int = 1024, prefix: int = 64
) -> PermutationIndex:
    """Index every row (``vec_id``, ``embedding``) by its ``prefix`` nearest pivots.

    The pivots are ``n_pivots`` distinct vectors, sampled by hash and L2-normalised. Rows are dropped if their id is
    null, or if their vector is null, zero, or has a null or non-finite component. Duplicate ids are resolved by keeping
    the lexicographically greatest vector. Shorter vectors are treated as zero-padded.
    """
    if not 0 < n_pivots <= MAX_PIVOTS:
        raise ValueError(f"The number of pivots must lie between 1 and {MAX_PIVOTS}.")
    valid_vectors = _filter_valid_vectors(vectors)
    if (valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) > MAX_DIMENSIONS:
        raise ValueError(f"A vector may have {MAX_DIMENSIONS} components at most.")
    sample = (
        valid_vectors.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"), "embedding")
        .limit(n_pivots)
    )
    pivots = _to_matrix(sample.toArrow()["embedding"])
    pivots /= _l2_norms(pivots)[:, None]
    return PermutationIndex(
        checkpoint(_with_permutations(valid_vectors, pivots, prefix), "permutations"),
        pivots,
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    prefix: int = 192,
    rerank: int = 600,
    shard_size: int = 8192,
) -> DataFrame:
    """Find the top ``k`` entries by inner product for each query (``vec_id``, ``embedding``).

    Each query reads the posting lists of its ``prefix`` nearest pivots. In each shard of up to about ``shard_size``
    entries, the top ``rerank`` candidates by footrule are scored exactly. More batches are scored, up to the whole
    shard, while the footrule fails to separate the top candidates from the rest, as in a dense cluster. Queries are
    filtered and deduplicated like index entries, and an entry with the same id as the query is excluded.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score`` in double precision.
    A query gets fewer than ``k`` rows only if there are fewer entries.
    """
    encoded_queries = checkpoint(
        _with_permutations(_filter_valid_vectors(queries), index.pivots, prefix),
        "queries",
    )
    group_size = _GROUP_BYTES // (8 * index.pivots.shape[1] + 2 * prefix + 24 * k)
    num_shards = compute_num_partitions(
        index.entries.count(), min(shard_size, group_size)
    )
    num_blocks = compute_num_partitions(encoded_queries.count(), group_size)
    num_tasks = compute_num_tasks(queries.sparkSession, 4 * num_shards * num_blocks, 8)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(bucket_col, hash_bucket(num_buckets, "vec_id"))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")

    shard_results = (
        bucket_and_replicate(index.entries, "shard", num_shards, "block", num_blocks)
        .cogroup(
            bucket_and_replicate(
                encoded_queries, "block", num_blocks, "shard", num_shards
            )
        )
        .applyInArrow(
            partial(_search_shard, k, max(k, rerank)),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class InvertedIndex:
    """Maps each pivot to the entries whose permutation contains it, along with its rank in each permutation."""

    def __init__(self, permutations: np.ndarray) -> None:
        self._size, self._prefix = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        split_points = np.cumsum(
            np.bincount(permutations.ravel(), minlength=MAX_PIVOTS)
        )[:-1]
        self._members = np.split(postings // self._prefix, split_points)
        self._positions = np.split(
            (postings % self._prefix).astype(np.int16), split_points
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each entry's footrule distance to ``permutation``. Missing pivots rank just past the longer list."""
        missing_rank = max(len(permutation), self._prefix)
        disjoint_distance = sum(
            length * missing_rank - length * (length - 1) // 2
            for length in (len(permutation), self._prefix)
        )
        pivots = permutation.tolist()
        posting_lists = [self._members[pivot] for pivot in pivots]
        entry_ranks = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(len(pivots), dtype=np.int16), list(map(len, posting_lists))
        )
        # A shared pivot costs |query_ranks - entry_ranks| instead of (missing_rank - query_ranks) + (missing_rank - entry_ranks).
        return disjoint_distance - 2 * np.bincount(
            np.concatenate(posting_lists),
            missing_rank - np.maximum(query_ranks, entry_ranks),
            self._size,
        )


def _search_shard(
    k: int, rerank: int, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if entries.num_rows and queries.num_rows:
        entries = entries.sort_by("vec_id")
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"])
        norms = _l2_norms(vectors)
        inverted_index = InvertedIndex(_to_matrix(entries["permutation"]))
        unit_vectors = vectors / norms[:, None]
        centroid = unit_vectors.mean(axis=0)
        query_vectors = _to_matrix(queries["embedding"], vectors.shape[1])
        for query_id, query, permutation in zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            _to_matrix(queries["permutation"]),
        ):
            estimated_scores = norms * _estimate_projections(
                inverted_index.footrule(permutation), unit_vectors, centroid, query
            )
            candidates, scores = _rerank_candidates(
                np.flatnonzero(ids != query_id),
                estimated_scores,
                vectors,
                norms,
                query,
                k,
                rerank,
            )
            top_k = _top_k_indices(scores, k)
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _rerank_candidates(
    pending: np.ndarray,
    estimated_scores: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
    query: np.ndarray,
    k: int,
    initial_batch_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score ``pending`` entries exactly, best estimate first. Return the scored indices, ascending, and their scores.

    After the initial batch, the number of scored entries doubles while either condition suggests a missed neighbour:

    - A top-``k`` result is in the lower half of the scored entries by estimate, so the estimated order is unreliable.
      This happens inside a dense, high-scoring cluster.
    - A pending entry would make the top ``k`` if its projection were underestimated by the largest error seen so far.
      This happens when a dense, low-scoring cluster has filled the earlier batches.
    """
    scored = np.empty(0, np.int64)
    scores = np.empty(0)
    optimistic_scores = estimated_scores[pending]
    while len(pending):
        batch = _top_k_indices(optimistic_scores, max(initial_batch_size, len(scored)))
        # Overflowed estimates cannot be ranked, so fall back to scoring all pending entries.
        batch = batch if len(batch) else np.arange(len(pending))
        scored = np.append(scored, pending[batch])
        scores = np.append(scores, (vectors[pending[batch]] * query).sum(axis=1))
        pending = np.delete(pending, batch)
        kth_score = scores[_top_k_indices(scores, k)].min(initial=np.inf)
        has_low_ranked_hit = (
            scores[estimated_scores[scored] <= np.median(estimated_scores[scored])]
            >= kth_score
        ).any()
        max_underestimate = ((scores - estimated_scores[scored]) / norms[scored]).max()
        optimistic_scores = (
            estimated_scores[pending] + max_underestimate * norms[pending]
        )
        if not has_low_ranked_hit and (optimistic_scores < kth_score).all():
            break
    sort_order = np.argsort(scored)
    return scored[sort_order], scores[sort_order]


def _estimate_projections(
    distances: np.ndarray,
    unit_vectors: np.ndarray,
    centroid: np.ndarray,
    query: np.ndarray,
) -> np.ndarray:
    """Estimate the query's projection onto each entry from footrule distances, so it can be scaled by the entry's norm.

    The estimate decreases linearly with distance, calibrated on two points: the mean of all entries and of the nearest few.
    """
    margins = distances.mean() - distances
    mean_projection = centroid @ query
    nearest = _top_k_indices(margins, _CALIBRATION_ENTRIES)
    projection_gap = abs((unit_vectors[nearest] @ query).mean() - mean_projection)
    return mean_projection + margins * projection_gap / max(margins[nearest].mean(), 1)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values in ascending index order. Ties are broken by lower index."""
    if len(values) <= k:
        return np.arange(len(values))
    kth_value = np.partition(values, -k)[-k]
    mask = values > kth_value
    mask[np.flatnonzero(values == kth_value)[: k - np.count_nonzero(mask)]] = True
    return np.flatnonzero(mask)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed_vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    ship_package(vectors.sparkSession)
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<short>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        nearest = np.empty(
            (len(embeddings), min(prefix, len(pivots_bc.value))), np.int16
        )
        for start in range(0, len(embeddings), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            similarities = (
                _to_matrix(embeddings[rows], pivots_bc.value.shape[1])
                @ pivots_bc.value.T
            )
            nearest[rows] = np.argsort(-similarities, axis=1)[:, :prefix]
        return pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
        )

    deduplicated = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumn("permutation", find_nearest_pivots("embedding"))


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``width`` (default: the length of the longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors), axis=1)
