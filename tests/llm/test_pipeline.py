"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from demandloom.llm.packing import assemble_sequences
from demandloom.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from demandloom.llm.tokenizing import TOKEN_DTYPE
from tests.llm.test_quality import sample
from tests.llm.texts import documents, sort_rows, make_df

HIGH_QUALITY_IDS = [n for n in range(120) if n % 6 >= 3]
LONG_TEXT = " ".join(sample(6 * n + 3) for n in range(1000, 1400))
LEAKED_TEXT = sample(903)
INJECTED_DOCS = {
    200: sample(3),
    201: sample(4) + " and",
    202: f"{sample(909)} {LEAKED_TEXT.encode().upper().decode()[:150]} {sample(915)}",
    203: f"{sample(921)} made.up@example.com",
    204: LONG_TEXT,
    205: None,
    206: "",
    None: sample(927),
}


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        *[(n, sample(n)) for n in range(120)],
        (5, sample(5)),
        *INJECTED_DOCS.items(),
    ]
    labels = [
        *[(n, int(n in HIGH_QUALITY_IDS)) for n in range(120)],
        (205, 1),
        (206, 1),
        (None, None),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        labels,
        [(1, LEAKED_TEXT), (None, None)],
    )
    outputs = {
        "input": (docs_df := spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        outputs[name] = docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
    return outputs


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [5, 200, 201, 202, 203, 204, 205, 206, None]),
        ("near_duplicates", [202, 203, 204, 205, 206, None]),
        ("decontamination", [203, 204, 205, 206, None]),
        ("pii", [203, 204, 205, 206, None]),
    ],
)
def test_stage_drops_expected_documents_and_preserves_schema(outputs, stage, kept):
    assert outputs[stage].dtypes == outputs["input"].dtypes
    assert sort_rows(outputs[stage].select("doc_id").collect()) == sort_rows(
        [n] for n in HIGH_QUALITY_IDS + kept
    )


def test_only_documents_with_pii_are_modified(outputs):
    changed_rows = (
        outputs["pii"]
        .subtract(outputs["input"])
        .select("doc_id", "text", "n_chars")
        .collect()
    )
    assert changed_rows == [(203, f"{sample(921)} [EMAIL]", len(sample(921)) + 8)]


def test_retained_documents_are_fully_packed(outputs):
    token_counts = (
        outputs["packing"]
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .collect()
    )
    assert len(token_counts) == outputs["pii"].count()
    assert all(row.packed == row.doc_tokens for row in token_counts)


def test_sequences_match_tokenized_redacted_text(outputs):
    packed_df = outputs["packing"]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {}
    for piece in packed_df.orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    assert tokens_by_doc == {
        doc.doc_id: [
            *tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        for doc in outputs["pii"].collect()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
