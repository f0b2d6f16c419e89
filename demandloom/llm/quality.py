"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). In each round, shards of the examples are trained in parallel from the
same global state, and their deltas are averaged to update that state.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.llm.arrays import offsets_to_segment_ids, find_run_starts, mix64
from demandloom.llm.runtime import (
    apply_to_groups,
    checkpoint,
    hash_bucket,
    select_id_and_text,
    compute_num_partitions,
    release_memory,
    ship_package,
    step_settings,
    count_text_bytes,
)
from demandloom.llm.words import (
    WORDS_AND_SYMBOLS,
    slice_by_bytes,
    flatten_bytes,
    split_words,
)

_BIAS_INDEX = 0
# Sentinel hash for a word that repeats the previous one, so repetition is detected even for unseen words.
_REPEATED_WORD_HASH = 1 << 63
_SLICE_BYTES = 1 << 20
_SHARD_BYTES = 16 << 20
# The optimiser state is split into this many blocks, which are averaged in parallel.
_NUM_PARAMETER_BLOCKS = 32
_DELTAS_SCHEMA = "slab long, shard int, change binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality classifier.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. Features are n-grams of up to
    ``max_ngram`` words, hashed to ``hash_bits`` bits. Training runs ``mixings`` rounds of parameter averaging, each
    with ``passes`` epochs per shard. ``alpha`` and ``beta`` control the learning rates; ``l1`` and ``l2`` are the
    regularisation strengths.
    """

    max_examples: int = 20_000
    max_ngram: int = 2
    hash_bits: int = 20
    mixings: int = 2
    passes: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. Most weights are zero."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1, the sigmoid of a sparse dot product. Null text is treated as empty."""
        ship_package(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        training = self.training

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for batch_slice in slice_by_bytes(texts, _SLICE_BYTES):
                indices, values, offsets = _vectorize_texts(
                    texts[batch_slice], training
                )
                margins[batch_slice] = np.add.reduceat(
                    broadcast_weights.value[indices] * values, offsets[:-1]
                )
            release_memory()
            return pa.array(_sigmoid(margins))

        return predict_probability(text.cast("string"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the documents listed in ``labels`` (``doc_id``, and ``label`` of 0 or 1).

    Rows with a null id or label are dropped, multiple labels for a document are averaged, and documents are
    deduplicated. If there are no examples, all weights are zero and every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    mean_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label"))
    )
    sampled_labels = (
        mean_labels.toDF("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    examples = checkpoint(
        select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id").distinct(),
        "examples",
    )
    num_shards = compute_num_partitions(count_text_bytes(examples), _SHARD_BYTES)
    sharded_df = examples.withColumn("order", F.xxhash64("text", "doc_id")).withColumn(
        "shard", hash_bucket(num_shards, "order")
    )
    by_shard = sharded_df.repartition(4 * num_shards, "shard").groupBy("shard")

    state = np.zeros((2, 1 << training.hash_bits), np.float32)
    for _ in range(training.mixings):
        broadcast_state = spark.sparkContext.broadcast(state)
        deltas = apply_to_groups(
            by_shard, partial(_train_shard, broadcast_state, training), _DELTAS_SCHEMA
        )
        with step_settings(spark):
            for block_id, _, delta in apply_to_groups(
                deltas.groupBy("slab"), _average_deltas, _DELTAS_SCHEMA
            ).collect():
                state.reshape(_NUM_PARAMETER_BLOCKS, -1)[block_id] += np.frombuffer(
                    delta, np.float32
                )
        broadcast_state.destroy()
    return QualityModel(_compute_ftrl_weights(*state, training), training)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row, including duplicates.

    Text with no words is scored by the bias term alone.
    """
    return select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= min_score)


def _vectorize_texts(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR arrays (indices, values, offsets). Each row has a bias term, then L2-normalised n-gram counts."""
    words = split_words(texts, WORDS_AND_SYMBOLS)
    bits = training.hash_bits
    hashes = words.hashes()
    row_prefixes = offsets_to_segment_ids(words.offsets) << bits
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (row_prefixes[1:] == row_prefixes[:-1])
    ] = _REPEATED_WORD_HASH
    flat_indices = [(np.arange(len(texts)) << bits) + _BIAS_INDEX]
    ngram_hashes = hashes
    for shift in range(training.max_ngram):
        if shift:
            ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[shift:]
        indices = np.maximum(
            (ngram_hashes >> np.uint64(64 - bits)).view(np.int64), _BIAS_INDEX + 1
        )
        flat_indices.append(
            (row_prefixes[shift:] + indices)[
                row_prefixes[shift:] == row_prefixes[: len(ngram_hashes)]
            ]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts = find_run_starts(flat_indices)
    counts = np.diff(run_starts, append=len(flat_indices)).astype(np.float64)
    indices = flat_indices[run_starts] & ((1 << bits) - 1)
    offsets = np.append(np.flatnonzero(indices == _BIAS_INDEX), len(indices))
    norms = np.sqrt(np.maximum(np.add.reduceat(counts**2, offsets[:-1]) - 1, 1))
    values = counts / np.repeat(norms, np.diff(offsets))
    values[offsets[:-1]] = 1
    return indices, values, offsets


def _train_shard(
    common: Broadcast, training: TrainingConfig, shard: pa.Table
) -> pa.Table:
    """Run FTRL updates on one shard and return the deltas of the ``z`` and ``n`` accumulators."""
    shard = shard.sort_by("order")
    vectors = []
    for batch_slice in slice_by_bytes(shard["text"], _SLICE_BYTES):
        indices, values, offsets = _vectorize_texts(
            shard["text"][batch_slice], training
        )
        split_points = offsets[1:-1]
        vectors += zip(
            np.split(indices.astype(np.int32), split_points),
            np.split(values.astype(np.float32), split_points),
        )

    z, n = state = common.value.copy()
    for _ in range(training.passes):
        for (indices, values), label in zip(vectors, shard["label"].to_numpy()):
            old_z, old_n = z[indices], n[indices]
            weights = _compute_ftrl_weights(old_z, old_n, training)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
            )
    state -= common.value
    delta_blocks = [
        block.tobytes() for block in state.reshape(_NUM_PARAMETER_BLOCKS, -1)
    ]
    return pa.table(
        {
            "slab": np.arange(_NUM_PARAMETER_BLOCKS),
            "shard": [shard["shard"][0]] * _NUM_PARAMETER_BLOCKS,
            "change": delta_blocks,
        }
    )


def _average_deltas(of_slab: pa.Table) -> pa.Table:
    deltas = (
        flatten_bytes(of_slab.sort_by("shard")["change"])[0]
        .view(np.float32)
        .reshape(of_slab.num_rows, -1)
    )
    return (
        of_slab[:1]
        .drop_columns("change")
        .append_column("change", [[deltas.mean(axis=0).tobytes()]])
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss; exactly zero where ``|z| <= l1``."""
    soft_thresholded_z = z - np.clip(z, -training.l1, training.l1)
    return -soft_thresholded_z / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
