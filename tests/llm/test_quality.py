"""Tests for the quality classifier on unseen synthetic high- and low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.texts import documents, generate_text, make_df


def sample(seed):
    """Generate prose if ``seed % 6 >= 3``, otherwise one of three kinds of low-quality text."""
    words = generate_text(seed, 60).split()
    low_quality_texts = (
        "$$$ ".join(words),
        " | ".join(words),
        f"{words[0]}{seed} " * 60,
    )
    return (
        low_quality_texts[seed % 6]
        if seed % 6 < 3
        else ". The ".join(" ".join(words[n : n + 6]) for n in range(0, 60, 6))
    )


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, sample(n)) for n in range(240)] + [
        (3, sample(3)),
        (None, "no id"),
        (300, None),
        (301, ""),
    ]
    label_rows = [(n, int(n % 6 >= 3)) for n in range(240)] + [
        (3, 1),
        (4, None),
        (None, 1),
        (300, 0),
        (301, 0),
        (999, 1),
    ]
    return train_quality_model(documents(spark, rows), labels(spark, label_rows))


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark, model):
    docs_df = documents(spark, [(n, sample(n)) for n in range(1200, 1320)])
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.select("doc_id", "score").collect()) == [
        (n, "score") for n in range(1200, 1320) if n % 6 >= 3
    ]
    assert 0 < np.count_nonzero(model.weights) < 5000


def test_score_depends_only_on_full_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, sample(5)),
        (4, sample(5)),
        (None, sample(5)),
    ]
    rows += [(5, sample(5) * 20 + sample(0) * 2000)]
    results = score_quality(documents(spark, rows), model).collect()
    scores = dict(results)
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert scores[1] == scores[2] == scores[3]
    assert scores[5] < 0.3 < scores[4] == scores[None]
    assert score_quality(documents(spark, []), model).collect() == []


def test_weights_after_two_updates_match_manual_calculation(spark):
    config = TrainingConfig(
        mixings=1, passes=2, alpha=1, beta=1, l1=0.1, l2=0.5, hash_bits=4
    )
    model = train_quality_model(
        documents(spark, [(1, "")]), labels(spark, [(1, 1)]), config
    )
    first_weight = (0.5 - 0.1) / (1 + 0.5 + 0.5)
    gradient = 1 / (1 + np.exp(-first_weight)) - 1
    gradient_norm = np.hypot(0.5, gradient)
    z = -0.5 + gradient - (gradient_norm - 0.5) * first_weight
    assert model.weights.tolist() == pytest.approx(
        [(-z - 0.1) / (1 + gradient_norm + 0.5)] + [0] * 15
    )


def test_score_is_one_half_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, []))
    ).collect() == [(1, 0.5)]
