"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Instead of choosing a single tokenization, a word's likelihood is summed over all of its segmentations into vocabulary
pieces. Piece probabilities are trained by expectation maximisation (EM) over the same segmentations. Text is split
into words on non-letter ASCII characters, and A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from demandloom.llm.arrays import offsets_to_segment_ids
from demandloom.llm.lattice import MIN_LOG_PROBABILITY, SegmentationLattice, Vocabulary
from demandloom.llm.runtime import (
    checkpoint,
    select_id_and_text,
    compute_num_partitions,
    ship_package,
)
from demandloom.llm.words import LETTERS, slice_by_bytes, split_words

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24

_SLICE_BYTES = 4 << 20
_LATTICE_BYTES = 64 << 10
_WORDS_PER_TASK = 100_000
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per language and one column per piece."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece vocabulary without its control, unknown and byte pieces. Scores and merges are ignored."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    return Vocabulary(
        piece.replace("\u2581", " ").encode()
        for piece in model.id_to_piece(regular_ids)
    )


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the rows with non-null ``lang`` and ``text``. Duplicate rows are counted each time.

    A language with more than ``docs_per_language`` rows is downsampled to about that many by hashing id and text.
    The model is broadcast, so the number of languages times the vocabulary size must not exceed ``MAX_MODEL_CELLS``.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled = labelled.dropna(subset=["text", "lang"])
    max_languages = MAX_MODEL_CELLS // len(vocabulary)
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model over this vocabulary holds {max_languages} languages at most."
        )
    log_probabilities = _to_log_probabilities(
        np.zeros((len(doc_counts), len(vocabulary)))
    )
    if not doc_counts:
        return LanguageModel(vocabulary, (), log_probabilities)

    ship_package(spark)
    language_lookup = pa.table(
        {
            "lang": list(doc_counts),
            "language": np.arange(len(doc_counts)),
            "size": list(doc_counts.values()),
        }
    )
    sample = labelled.join(F.broadcast(spark.createDataFrame(language_lookup)), "lang")
    sample = sample.filter(
        F.pmod(F.xxhash64("doc_id", "text"), "size") < docs_per_language
    )
    partial_word_counts = sample.select("language", "text").mapInArrow(
        _count_words, "language long, word binary, n long"
    )
    word_counts = checkpoint(
        partial_word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "words",
    )
    word_counts = word_counts.repartition(
        compute_num_partitions(word_counts.count(), _WORDS_PER_TASK), "word"
    ).sortWithinPartitions("language")

    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    for _ in range(iterations):
        log_probabilities_bc = spark.sparkContext.broadcast(log_probabilities)
        partial_piece_counts = word_counts.mapInArrow(
            partial(_count_pieces, vocabulary_bc, log_probabilities_bc),
            "language long, piece long, n double",
        )
        totals = (
            partial_piece_counts.groupBy("language", "piece")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        log_probabilities_bc.destroy()
        counts = np.zeros_like(log_probabilities)
        counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        log_probabilities = _to_log_probabilities(counts)
    vocabulary_bc.destroy()
    return LanguageModel(vocabulary, tuple(doc_counts), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its posterior ``score`` for every input row.

    Duplicate rows are kept. The prior over languages is uniform, and ties are broken alphabetically. Texts that are
    null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has no languages.
    """
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return select_id_and_text(docs).mapInArrow(
        partial(_identify_batches, model_bc),
        "doc_id long, lang_pred string, score double",
    )


def _identify_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            texts = batch["text"][rows]
            predicted_ids = np.full(len(texts), len(model.languages))
            scores = np.zeros(len(texts))
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            if model.languages and has_letters.any():
                log_likelihoods = _compute_log_likelihoods(model, texts)[:, has_letters]
                predicted_ids[has_letters] = log_likelihoods.argmax(axis=0)
                scores[has_letters] = 1 / np.exp(
                    log_likelihoods - log_likelihoods.max(axis=0)
                ).sum(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "lang_pred": labels.take(predicted_ids),
                    "score": scores,
                }
            )


def _compute_log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return log-likelihoods of shape (languages, texts). Pieces never span words, so each distinct word is scored once."""
    words = split_words(texts, LETTERS)
    word_scores = np.empty((len(model.languages), len(words.vocabulary)))
    for word_slice in slice_by_bytes(words.vocabulary, _LATTICE_BYTES):
        lattice = SegmentationLattice(model.vocabulary, words.vocabulary[word_slice])
        word_scores[:, word_slice] = [
            lattice.log_likelihoods(log_probabilities)
            for log_probabilities in model.log_probabilities
        ]
    text_ids = offsets_to_segment_ids(words.offsets)
    return np.stack(
        [
            np.bincount(text_ids, language_scores[words.codes], len(texts))
            for language_scores in word_scores
        ]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _group_by_language(batches):
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words = split_words(batch["text"][rows], LETTERS)
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language_id),
                    "word": words.vocabulary.cast(pa.binary()),
                    "n": counts,
                }
            )


def _count_pieces(
    pieces: Broadcast, current: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(current.value)
    for language_id, batch in _group_by_language(batches):
        for rows in slice_by_bytes(batch["word"], _LATTICE_BYTES):
            lattice = SegmentationLattice(pieces.value, batch["word"][rows])
            counts[language_id] += lattice.expected_counts(
                current.value[language_id], batch["n"][rows].to_numpy()
            )
    language_ids, piece_ids = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": language_ids,
            "piece": piece_ids,
            "n": counts[language_ids, piece_ids],
        }
    )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in batch["language"].unique().to_pylist():
            yield language_id, batch.filter(pc.equal(batch["language"], language_id))


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.maximum(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), MIN_LOG_PROBABILITY
    )
