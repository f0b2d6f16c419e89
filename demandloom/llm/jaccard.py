"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

``jaccard_index`` generates candidates by the pigeonhole principle, and ``jaccard_cells`` verifies them against their
actual words. Identical texts are processed once, and a group of duplicates is never expanded into one row per pair.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.jaccard_cells import CandidateVerifier
from demandloom.llm.jaccard_index import index_texts, prefilter_texts
from demandloom.llm.pigeonhole import JaccardBounds
from demandloom.llm.runtime import (
    all_columns,
    checkpoint_ids,
    fingerprint,
    select_id_and_text,
    merge_join,
    row_key,
    with_group_aggregate,
)


class PartitionConfig(NamedTuple):
    """Partition sizes for the similarity join. These do not affect the results."""

    block_bytes: int = 8 << 20
    cell_bytes: int = 1 << 20


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` words forms a
    single shingle. A text that is null or has no words has no shingles and is never linked.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row, including duplicates. ``component_id`` is
    the smallest non-null id in the row's connected component, including its own. Rows are linked by text only.
    Empty input gives an empty result.
    """
    clustered = _assign_clusters(docs, shingle_words, threshold, config)
    members = checkpoint_ids(clustered.select("doc_id", "size", "class"), "members")
    labelled = with_group_aggregate(
        members, "class", "component_id", F.min, F.col("doc_id"), spread_by="doc_id"
    )
    with_words = labelled.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )
    return with_words.union(
        select_id_and_text(docs)
        .filter(~_has_words())
        .select("doc_id", F.lit(0), "doc_id")
    )


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

    Links are defined as in ``near_duplicate_classes``, but here every link must be verified. Total runtime is
    therefore quadratic in the size of a group of distinct near-duplicates, although the work per task is not.
    """
    members, verifier = _build_similarity_join(docs, shingle_words, threshold, config)
    members = checkpoint_ids(members.select("doc_id", "node"), "members")
    copy_counts = members.groupBy("node").agg(F.count("*").alias("copies"))
    link_counts = copy_counts.join(verifier.link_counts(copy_counts), "node", "left")
    link_counts = checkpoint_ids(
        link_counts.selectExpr("node", "copies - 1 + coalesce(n_links, 0) AS n_links"),
        "link-counts",
    )
    with_words = members.join(link_counts, "node").select("doc_id", "n_links")
    return with_words.union(
        select_id_and_text(docs).filter(~_has_words()).select("doc_id", F.lit(0))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Keep one row with the smallest id per ``near_duplicate_classes`` cluster, preserving all columns.

    Rows with no words belong to no cluster and are always kept.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    representatives = (
        _assign_clusters(docs, shingle_words, threshold, config)
        .groupBy("class")
        .agg(F.min(sort_key).alias("first"))
    )
    keys = representatives.select("first.*").select(
        row_key(F.col("digest")).alias("key")
    )
    rows = docs.filter(_has_words()).select(
        row_key().alias("key"), F.struct(*all_columns(docs)).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = merge_join(
        rows.withColumn("repeat", row_number).filter("repeat = 1"),
        keys,
        "key",
        "left_semi",
    )
    return deduplicated.select("row.*").union(docs.filter(~_has_words()))


def _build_similarity_join(
    docs: DataFrame, shingle_words: int, threshold: float, config: PartitionConfig
) -> tuple[DataFrame, CandidateVerifier]:
    """Return the rows that have words (``doc_id``, ``digest``, ``node``, ``size``) and their candidate verifier."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has one word at least, and the threshold lies above 0 and up to 1."
        )
    docs = select_id_and_text(docs).filter(_has_words())
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(10_000))
    texts = prefilter_texts(docs, bounds, shingle_words, config.block_bytes)
    verifier = CandidateVerifier(
        index_texts(texts, bounds, shingle_words, config.block_bytes),
        bounds,
        shingle_words,
        config.cell_bytes,
    )
    digests = docs.select("doc_id", fingerprint("text").alias("digest"))
    return merge_join(digests, texts.drop("text"), "digest"), verifier


def _assign_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, config: PartitionConfig
) -> DataFrame:
    members, verifier = _build_similarity_join(docs, shingle_words, threshold, config)
    return merge_join(members, verifier.roots(), "node", "left").withColumn(
        "class", F.coalesce("root", "node")
    )


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
