"""Tests for language identification: the lattice against brute force, and the model on unseen synthetic text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm.language import (
    identify_languages,
    read_vocabulary,
    train_language_model,
)
from demandloom.llm.lattice import SegmentationLattice, Vocabulary
from demandloom.llm.queries import LANGUAGE_VOCABULARY, get_tokenizer_path
from tests.llm.texts import documents, generate_text, make_df, with_conflicting_columns

SMALL_VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aba", b" ab", b"bb", b"abab"])
LANGUAGE_SYLLABLES = {
    "aa": ("th", "ing", "er", "an"),
    "bb": ("ht", "gni", "re", "na"),
    "cc": ("ст", "во", "漢", "ми"),
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"ababab", b"bb", b"xyz", b"abbaabab"]
    counts = np.array([1, 2, 3, 4, 5])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(SMALL_VOCABULARY)))
    likelihoods, piece_counts = [], Counter()
    for word, count in zip(words, counts):
        path_probabilities = {
            tuple(path): math.prod(probabilities[path])
            for path in enumerate_segmentations(b" " + word)
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            for piece_id in path:
                piece_counts[piece_id] += count * probability / likelihoods[-1]
    lattice = SegmentationLattice(SMALL_VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        [piece_counts[n] for n in range(len(SMALL_VOCABULARY))]
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(40)
    ]
    rows += [(None, "thing", "aa"), (1, None, "dd"), (2, "unlabelled", None)]
    vocabulary = read_vocabulary(get_tokenizer_path(LANGUAGE_VOCABULARY))
    model = train_language_model(
        make_labelled_df(spark, rows), vocabulary, docs_per_language=25
    )
    assert model.languages == ("aa", "bb", "cc")

    cases = [
        (generate_text(n, 8, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(100, 120)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + ½ — 😀", "und"),
        ("THING ANTH", "aa"),
        ("htgnire" * 3000, "bb"),
    ]
    cases += [
        (
            generate_text(1, 2000, LANGUAGE_SYLLABLES["aa"])
            + " "
            + generate_text(1, 60_000, LANGUAGE_SYLLABLES["bb"]),
            "bb",
        )
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)] * 2)
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == 2 * len(cases)
    for row in predictions:
        assert row.lang_pred == cases[row.doc_id][1]
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_ties_resolve_to_alphabetically_first_language(spark):
    model = train_language_model(
        make_labelled_df(spark, [(1, "abab", "yy"), (2, "abab", "xx")]),
        SMALL_VOCABULARY,
        iterations=1,
    )
    assert identify_languages(documents(spark, [(None, "ab")]), model).collect() == [
        (None, "xx", 0.5)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_labelled_df(spark, []), SMALL_VOCABULARY)
    assert identify_languages(documents(spark, [(1, "ab")]), model).collect() == [
        (1, "und", 0.0)
    ]
