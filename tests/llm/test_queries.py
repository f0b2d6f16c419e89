"""Tests for the corpus reports on the sample corpus, checked against reference SQL or held-out rows."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandloom.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm.test_neighbours import compute_recall
from tests.llm.texts import documents


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "warc_round_trip",
        "near_duplicate_classes",
        "benchmark_overlap",
    ],
)
def test_report_matches_reference_sql(spark, samples, name):
    folder = str(samples / "sf0.001")
    ctes = ", ".join(
        f"{table} AS (FROM '{folder}/{table}.parquet')"
        for table in ("documents", "pages", "benchmark")
    )
    statement = f"WITH {ctes} FROM ({getattr(queries_sql, name.upper())})"
    assert (
        assert_matches_sql(getattr(queries, name)(spark, folder), folder, statement) > 0
    )


def test_sequence_packing_has_correct_checksums_and_low_padding(spark, folder):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    encodings = dict(
        zip(
            docs["doc_id"],
            tokenizer.encode_batch(docs["text"], add_special_tokens=False),
        )
    )
    pieces = queries.sequence_packing(spark, folder).collect()
    for piece in pieces:
        ids = np.array([*encodings[piece.doc_id].ids, 1], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(len(encoding) + 1 for encoding in encodings.values())
    assert total_tokens > 0.99 * queries.SEQUENCE_LENGTH * len(
        {piece.sequence_id for piece in pieces}
    )


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    docs_df = queries.read_corpus(spark, folder, "documents")
    predictions = queries.language_id(spark, folder).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_quality_accuracy_on_held_out_documents_without_label_leakage(
    spark, folder, tmp_path
):
    labels_df = queries.read_corpus(spark, folder, "labels")
    scores_df = queries.quality_scores(spark, folder)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97

    flipped_label = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_corpus(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_nearest_neighbour_recall_on_sample_embeddings(spark, samples):
    embeddings = (
        pq.read_table(samples / "sf0.1/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = queries.nearest_neighbours(spark, str(samples / "sf0.1")).collect()
    assert (
        compute_recall(
            results,
            np.array(embeddings),
            range(0, len(embeddings), queries.QUERY_STRIDE),
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("report", "counts", "certain", "everything"),
    [
        (queries.secret_scan, (1, 0, 0), "assign:10:24", "login:2:9,assign:10:24"),
        (
            queries.pii_scan,
            (1, 1, 0, 0),
            "email:25:37,ip:25:32",
            "email:25:37,ip:25:32,national_id:42:53",
        ),
    ],
)
def test_span_reports_hash_only_high_confidence_spans(
    spark, tmp_path, report, counts, certain, everything
):
    # The token, address and number are synthetic test data.
    text = "😀 user=al token=abcdefgh 1.2.3.4@b.cd ssn 123-45-6789"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(report(spark, str(tmp_path)).collect()) == [
        (1, *counts, hashlib.sha256(certain.encode()).hexdigest(), everything),
        (2, *[0] * len(counts), hashlib.sha256().hexdigest(), ""),
    ]
