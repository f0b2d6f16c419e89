"""Named queries over a corpus folder, each running one operator with its production settings.

A corpus folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
The queries return counts and hashes instead of full text, so that two runs can be compared cheaply.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.llm import credentials, jaccard, neighbours, warc
from demandloom.llm.contamination import find_contamination
from demandloom.llm.language import (
    identify_languages,
    read_vocabulary,
    train_language_model,
)
from demandloom.llm.packing import pack_pieces
from demandloom.llm.pii import PiiModel, find_pii, train_pii_model
from demandloom.llm.pii_candidates import CERTAIN_KINDS
from demandloom.llm.pii_examples import generate_labelled_sentences
from demandloom.llm.quality import QualityModel, score_quality, train_quality_model
from demandloom.llm.substrings import remove_repeated_substrings
from demandloom.llm.tokenizing import tokenize_pieces
from demandloom.sources.files import create_temp_dir

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
QUERY_STRIDE = 20
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; report counts and a hash of the rest per document."""
    return remove_repeated_substrings(
        read_corpus(spark, folder, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's position in a training sequence and a checksum of its token ids."""
    return build_packing_manifest(read_corpus(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's record metadata after WARC export, normalisation and lookup through the sidecar index."""
    temp_dir = create_temp_dir(spark, "warc")
    stream_archives = warc.export_pages(
        read_corpus(spark, folder, "pages"),
        f"{temp_dir}/streams",
        min_revisit_bytes=1000,
    )
    seekable_archives = warc.normalise_archives(stream_archives, f"{temp_dir}/seekable")
    pages = warc.records_to_pages(warc.read_records(warc.read_index(seekable_archives)))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_id(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = read_corpus(spark, folder, "documents")
    vocabulary = read_vocabulary(get_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    model = train_language_model(docs.filter(~held_out()), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.near_duplicate_classes(
        read_corpus(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's high-confidence secret spans, plus all credential span offsets."""
    spans_df = credentials.find_credentials(read_corpus(spark, folder, "documents"))
    return _build_span_report(spans_df, credentials.STRONG_KINDS)


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a hash of each document's rule-based PII spans, plus the offsets of all detected spans."""
    return _build_span_report(
        find_pii(read_corpus(spark, folder, "documents"), build_pii_model(spark)),
        CERTAIN_KINDS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label with a model trained without the 20% held-out split."""
    docs = read_corpus(spark, folder, "documents")
    scores = score_quality(
        docs, build_quality_model(docs, read_corpus(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    docs = read_corpus(spark, folder, "documents")
    benchmark = read_corpus(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _array_sum(F.col("spans.n_words")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is a multiple of ``QUERY_STRIDE``, excluding itself."""
    vectors = read_corpus(spark, folder, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k=20)


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def held_out() -> Column:
    """Return whether a document is in the 20% test split. Documents with a null id are in neither split."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on ``labels.quality``, excluding held-out documents."""
    return train_quality_model(
        docs,
        labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def build_pii_model(spark: SparkSession) -> PiiModel:
    """Train the PII model on the built-in synthetic sentences."""
    return train_pii_model(generate_labelled_sentences(spark))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids that each fit in one training sequence."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences. Each chunk's token ids are replaced by a checksum before the shuffle."""
    chunks = build_training_pieces(docs, tokenizer_dir)
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunk_checksums, SEQUENCE_LENGTH)


def _build_span_report(
    spans_df: DataFrame, high_confidence_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
