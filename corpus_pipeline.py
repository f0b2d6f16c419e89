"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the corpus directory with the auxiliary tables.
All stages but the last preserve the input columns. Null and empty texts are scored normally, are never treated as
duplicates, and are packed as a single end-of-document token. An empty input produces no sequences.

Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandloom.llm.contamination import drop_contaminated
from demandloom.llm.jaccard import drop_near_duplicates
from demandloom.llm.packing import pack_pieces
from demandloom.llm.pii import redact_pii
from demandloom.llm.quality import drop_low_quality
from demandloom.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_LENGTH,
    build_pii_model,
    build_quality_model,
    read_corpus,
    build_training_pieces,
)
from demandloom.llm.runtime import checkpoint
from demandloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if there are no labels."""
    return drop_low_quality(
        docs,
        build_quality_model(docs, read_corpus(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"), window=10)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changes."""
    return redact_pii(
        docs,
        build_pii_model(spark),
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row of ``ids`` per piece, partitioned by sequence and sorted by offset."""
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each result to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
