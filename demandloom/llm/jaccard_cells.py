"""Exact verification of Jaccard join candidates without materialising candidate pairs.

*Indexed* texts are partitioned into cells of bounded size, with similar texts co-located. Each text is also sent as
a *query* to the cells holding entries of the posting lists it probes, and compared with the texts on those lists.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from demandloom.llm.arrays import lengths_to_offsets, concat_ranges
from demandloom.llm.components import connected_components
from demandloom.llm.pigeonhole import JaccardBounds
from demandloom.llm.runtime import (
    checkpoint_ids,
    hash_bucket,
    merge_join,
    compute_num_partitions,
    compute_num_tasks,
    with_group_aggregate,
)
from demandloom.llm.shingles import encode_shingles

# Fixed overhead added to each text's byte size, which limits how many tiny texts fit in a cell.
_LOAD_PER_TEXT = 300
_MIXED_CLUSTER = -1


@dataclass(frozen=True)
class _CellOperation:
    """A function to apply to each cell, and its output schema."""

    work: Callable[["_Cell"], pa.Table]
    schema: str


class CandidateVerifier:
    """Verifies candidates among the ``entries`` from ``index_texts`` to compute clusters and link counts."""

    def __init__(
        self,
        entries: DataFrame,
        bounds: JaccardBounds,
        shingle_words: int,
        cell_bytes: int,
    ) -> None:
        self._entries = entries
        self._scheme = bounds
        self._width = shingle_words
        self._cell_bytes = cell_bytes
        hubs = checkpoint_ids(_with_hubs(entries), "hubs")
        self._hubs = hubs.withColumns({"class": F.col("node"), "copies": F.lit(1)})
        self._cells = compute_num_partitions(
            self._hubs.agg(F.sum("load")).first()[0] or 0, cell_bytes
        )

    def roots(self) -> DataFrame:
        """Map each ``node`` to its ``root``, the smallest node in its connected component.

        A first pass compares each text with its hub only, which clusters most near-duplicates at linear cost. The
        second pass then only has to verify candidates that are still in different clusters.
        """
        spokes = self._hubs.filter("node != hub").withColumn(
            "cell", hash_bucket(self._cells, "hub")
        )
        hubs = spokes.selectExpr(
            "hub AS node", "hub AS class", "copies", "cell"
        ).distinct()
        merge_op = _CellOperation(_find_merge_links, "node long, root long")
        initial_roots = connected_components(self._meet(hubs, spokes, merge_op))
        clustered = merge_join(self._hubs, initial_roots, "node", "left").withColumn(
            "class", F.coalesce("root", "node")
        )
        merged = connected_components(
            self._meet_other_classes(clustered, merge_op)
        ).toDF("class", "merged")
        return merge_join(clustered, merged, "class", "left").selectExpr(
            "node", "coalesce(merged, class) AS root"
        )

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        """Return ``n_links`` for each linked ``node``: the sum of ``copies`` over the other nodes similar to it."""
        weighted = self._hubs.drop("copies").join(copy_counts, "node")
        counts = self._meet_other_classes(
            weighted, _CellOperation(_count_cell_links, "node long, n_links long")
        )
        return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _meet_other_classes(
        self, texts: DataFrame, operation: _CellOperation
    ) -> DataFrame:
        indexed = checkpoint_ids(self._in_cells(texts), "cells")
        return self._meet(
            indexed, checkpoint_ids(self._open_visits(indexed), "visits"), operation
        )

    def _in_cells(self, texts: DataFrame) -> DataFrame:
        """Assign texts to cells by hub. Oversized hubs are salted, and their already merged texts hashed separately."""
        texts = with_group_aggregate(
            texts, "hub", "hub_load", F.sum, F.col("load"), spread_by="node"
        )
        num_splits = F.ceil(F.col("hub_load") / self._cell_bytes)
        cell = hash_bucket(
            self._cells,
            "hub",
            hash_bucket(num_splits, "node"),
            (num_splits > 1) & (F.col("class") != F.col("node")),
        )
        return texts.select("node", "load", "class", "copies", cell.alias("cell"))

    def _open_visits(self, indexed: DataFrame) -> DataFrame:
        """Route each text to cells where a probed posting list has another cluster and a size within its ``reach``."""
        entries = merge_join(
            self._entries.select("node", "size", "reach", "probes", "postings"),
            indexed,
            "node",
        )
        cluster_label = F.when(
            F.min("class") == F.max("class"), F.min("class")
        ).otherwise(_MIXED_CLUSTER)
        postings = entries.select(
            F.explode("postings").alias("key"), "cell", "class", "size"
        )
        posting_stats = postings.groupBy("key", "cell").agg(
            cluster_label.alias("holder"), F.min("size").alias("smallest")
        )
        by_cluster = posting_stats.groupBy("key", "holder")
        cluster_stats = by_cluster.agg(F.min("smallest").alias("smallest"))
        cluster_cells = by_cluster.agg(
            F.sort_array(F.collect_list(F.struct("cell", "smallest"))).alias("held")
        )
        probes = entries.select(
            F.explode("probes").alias("key"), "node", "load", "class", "copies", "reach"
        )
        # Join at cluster level first to prune all cells of a text's own cluster in one step.
        candidate_probes = merge_join(probes, cluster_stats, "key").filter(
            "holder != class AND smallest <= reach"
        )
        # Among near-duplicates, most of a text's probes lead to the same cells, so deduplicate routes before exploding.
        route = F.filter(
            "held", lambda cell_stats: cell_stats["smallest"] <= F.col("reach")
        )["cell"]
        query_cols = ["node", "load", "class", "copies"]
        routes = merge_join(candidate_probes, cluster_cells, ["key", "holder"]).select(
            *query_cols, route.alias("route")
        )
        return (
            routes.distinct()
            .select(*query_cols, F.explode("route").alias("cell"))
            .distinct()
        )

    def _meet(
        self, indexed: DataFrame, queries: DataFrame, operation: _CellOperation
    ) -> DataFrame:
        """Apply ``operation`` to each queried cell, replicating hot cells and salting their queries to limit skew."""
        split_counts = queries.groupBy("cell").agg(
            F.ceil(F.sum("load") / self._cell_bytes).cast("int").alias("parts")
        )
        split_counts = checkpoint_ids(split_counts, "cell-parts")
        queries = queries.join(split_counts, "cell").withColumn(
            "part", hash_bucket(F.col("parts"), "node")
        )
        indexed = indexed.join(split_counts, "cell").withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        num_tasks = compute_num_tasks(queries.sparkSession, 2 * self._cells, 4)
        bounds = self._scheme
        shingle_words = self._width

        def group_by_cell(texts: DataFrame, keys_col: str) -> GroupedData:
            enriched = merge_join(
                texts,
                self._entries.select("node", "text", F.col(keys_col).alias("keys")),
                "node",
            )
            # Both sides share the same lineage, so Spark needs fresh aliases to disambiguate their columns.
            columns = [
                F.col(name).alias(name)
                for name in ("cell", "part", "class", "copies", "text", "keys")
            ]
            return (
                enriched.select(columns)
                .repartition(num_tasks, "cell", "part")
                .groupBy("cell", "part")
            )

        cogrouped = group_by_cell(indexed, "postings").cogroup(
            group_by_cell(queries, "probes")
        )
        return cogrouped.applyInArrow(
            lambda left, right: operation.work(
                _Cell(bounds, shingle_words, left, right)
            ),
            operation.schema,
        )


def _with_hubs(entries: DataFrame) -> DataFrame:
    """Return each text's ``load`` and ``hub``, the text with the highest ``standing`` that shares a landmark with it."""
    keys = F.explode(F.array_append("landmarks", F.col("node")))
    load = F.octet_length("text") + _LOAD_PER_TEXT
    landmarks = entries.withColumn("load", load).select(
        "node", "load", "standing", keys.alias("key")
    )
    landmarks = with_group_aggregate(
        landmarks, "key", "best", F.max, F.struct("standing", "node"), spread_by="node"
    )
    return landmarks.groupBy("node", "load").agg(F.max("best")["node"].alias("hub"))


class _Cell:
    """The texts in one cell, addressed by position: indexed texts first, then queries (``visitors``)."""

    def __init__(
        self,
        bounds: JaccardBounds,
        shingle_words: int,
        indexed: pa.Table,
        queries: pa.Table,
    ) -> None:
        texts = pa.concat_tables([indexed, queries], promote_options="default")
        self.visitors = range(indexed.num_rows, texts.num_rows)
        self.classes = texts["class"].to_numpy()
        self.copies = texts["copies"].to_numpy()
        self._scheme = bounds
        self._sets = encode_shingles(texts["text"], shingle_words)
        self._keys = texts["keys"].to_numpy()
        self.sizes = self._sets.sizes
        self._is_marked = np.zeros(self._sets.elements.max(initial=0) + 1, bool)

        postings = indexed["keys"].combine_chunks()
        key_order = np.argsort(postings.flatten())
        self._posted_keys = postings.flatten().to_numpy()[key_order]
        self._posted_texts = postings.value_parent_indices().to_numpy()[key_order]

    def candidates(self, query: int) -> np.ndarray:
        """Return the indexed texts that are on the posting lists probed by ``query`` and pass the size filter."""
        starts, ends = (
            np.searchsorted(self._posted_keys, self._keys[query], side)
            for side in ("left", "right")
        )
        candidates = np.flatnonzero(
            np.bincount(self._posted_texts[concat_ranges(starts, ends - starts)])
        )
        sizes = self.sizes[candidates]
        query_size = self.sizes[query]
        return candidates[
            self._scheme.reaches(
                np.minimum(sizes, query_size), np.maximum(sizes, query_size)
            )
        ]

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with ``query`` meets the threshold."""
        (elements, offsets), sizes = self._sets, self.sizes[candidates]
        query_shingles = elements[offsets[query] : offsets[query + 1]]
        self._is_marked[query_shingles] = True
        is_shared = self._is_marked[elements[concat_ranges(offsets[candidates], sizes)]]
        self._is_marked[query_shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self._scheme.reaches(overlap, sizes + len(query_shingles) - overlap)
        ]


def _find_merge_links(cell: _Cell) -> pa.Table:
    """Link each cluster to the smallest cluster id it merges with in this cell, skipping already merged pairs."""
    cluster_ids = cell.classes.copy()
    for query in cell.visitors:
        candidates = cell.candidates(query)
        matches = cell.similar(
            query, candidates[cluster_ids[candidates] != cluster_ids[query]]
        )
        if len(matches):
            ids_to_merge = cluster_ids[np.append(matches, query)]
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    is_relabelled = cluster_ids != cell.classes
    return pa.table(
        {"node": cell.classes[is_relabelled], "root": cluster_ids[is_relabelled]}
    )


def _count_cell_links(cell: _Cell) -> pa.Table:
    """Count each link for both endpoints when the larger text queries the smaller. Assumes single-node clusters."""
    counts = np.zeros(len(cell.sizes), np.int64)
    ranks = np.argsort(np.lexsort((cell.classes, cell.sizes)))
    for query in cell.visitors:
        candidates = cell.candidates(query)
        is_smaller = (ranks[candidates] < ranks[query]) & (
            cell.classes[candidates] != cell.classes[query]
        )
        matches = cell.similar(query, candidates[is_smaller])
        counts[query] += cell.copies[matches].sum()
        counts[matches] += cell.copies[query]
    return pa.table({"node": cell.classes[counts > 0], "n_links": counts[counts > 0]})
