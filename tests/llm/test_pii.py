"""Tests for PII detection and redaction. All addresses, numbers and dates are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandloom.llm import boosting
from demandloom.llm.pii import PiiModel, find_pii, redact_pii, train_pii_model
from demandloom.llm.pii_candidates import CERTAIN_KINDS, KINDS, generate_candidates
from demandloom.llm.pii_examples import generate_labelled_sentences
from tests.llm.texts import documents, sort_rows, make_df


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_labelled_sentences(spark))


def find_high_confidence_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (m.start(), n, m.end())
        for n, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [(CERTAIN_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def test_high_confidence_spans_match_reference_on_random_and_edge_case_rows(
    spark, model
):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "0255",
        "256",
        ".7.8",
        "4242",
        "424242",
        "😀",
        "\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=80))) for n in range(300)]
    rows += [
        rows[0],
        (0, "a@b.c_x@d.e"),
        (None, "1.2.3.4"),
        (300, None),
        (301, ""),
        (302, "4242 4242 4242 4242"),
    ]
    results = find_pii(documents(spark, rows), model).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind in CERTAIN_KINDS])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_high_confidence_spans(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(CERTAIN_KINDS)


def test_redacts_based_on_format_and_context(spark, model):
    expected_redactions = {
        "\ufeff😀 Mail ann@example.com\ufeff or +1 (988) 555-2485.": "\ufeff😀 Mail [EMAIL]\ufeff or [PHONE].",
        "10.0.0.1@example.org paid with 4242-4242-4242-4242": "[EMAIL] paid with [CARD]",
        "Please call her at 5550123456 tonight": "Please call her at [LOCAL_PHONE] tonight",
        "His SSN is 123456789.": "His SSN is [NATIONAL_ID].",
        "She was born 03.04.1985 in a village": "She was born [BIRTH_DATE] in a village",
        "Pay into GB82 WEST 1234 5698 7654 32 soon": "Pay into [IBAN] soon",
        "Ask jo.doe [at] example [dot] org about it": "Ask [MASKED_EMAIL] about it",
        "The laptop has 3c:22:fb:0a:9e:71 now": "The laptop has [DEVICE_ADDRESS] now",
    }
    non_pii_texts = [
        "Your order 5550123456 has shipped",
        "It has 123456789 bytes",
        "Published 03.04.1985",
        "At 12:30:45",
    ]
    non_pii_texts += [
        "Licensed under version 2.0.",
        "From 1999-2004 we had 256.1.1.1",
        "Look at the dot there",
        "",
        None,
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    docs_df = documents(
        spark, [(n, text) for n, (text, _) in enumerate(cases)] * 2
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = redact_pii(docs_df, model, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, new, -1 if new == old else len(new), "key")
        for n, (old, new) in enumerate(cases)
    ] * 2
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars", "key").collect()
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Pandas|InArrow",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_detects_device_addresses_in_text_without_digits(spark, model):
    addresses = ["de:ad:be:ef:ca:fe", "DE:AD:BE:EF:CA:FE", "feed::cafe", "a::"]
    texts = [f"MAC address {address} was seen" for address in addresses]
    candidates = (
        generate_candidates(
            make_df(spark, enumerate(texts), key=pa.int64(), text=pa.string())
        )
        .orderBy("key")
        .collect()
    )
    assert [(KINDS[row.generator], row.value) for row in candidates] == [
        ("device_address", a) for a in addresses
    ]
    assert (
        redact_pii(documents(spark, [(1, texts[0])]), model).first().text
        == "MAC address [DEVICE_ADDRESS] was seen"
    )


def test_precision_and_recall_on_held_out_sentences(spark):
    sentences_df = (
        generate_labelled_sentences(spark)
        .withColumn("doc_id", F.xxhash64("text"))
        .dropDuplicates(["doc_id"])
    )
    held_out_df = sentences_df.where("doc_id % 4 = 0")
    predicted = find_pii(
        held_out_df, train_pii_model(sentences_df.where("doc_id % 4 != 0"))
    )
    expected, predicted = (
        {(row.doc_id, *s[:3]) for row in df.collect() for s in row.spans}
        for df in (held_out_df, predicted)
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_handles_long_character_runs_and_many_spans(spark, model):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " 1"),
        (3, "1 " * 100_000),
        (4, "é a@b.co " * 20_000),
    ]
    redacted_rows = (
        redact_pii(documents(spark, rows), model).select("doc_id", "text").collect()
    )
    assert sorted(redacted_rows) == [*rows[:3], (4, "é [EMAIL] " * 20_000)]


def test_handles_empty_input(spark):
    untrained_model = train_pii_model(generate_labelled_sentences(spark, 0))
    assert untrained_model == PiiModel()
    assert find_pii(documents(spark, []), untrained_model).collect() == []


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.array([(a, b) for a in range(4) for b in range(4)], float)
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 2)
    trees = boosting.fit_trees(
        boosting.AggregatedExamples(features, np.full(16, 10), 10 * labels), 10, 2, 0.5
    )
    margins = boosting.predict_margins(trees, features)
    assert ((margins > 0) == labels).all()
    features_df = make_df(
        spark, features.tolist(), a=pa.float64(), b=pa.float64()
    ).orderBy("a", "b")
    assert [
        row[0]
        for row in features_df.select(boosting.margin_column(trees, "ab")).collect()
    ] == pytest.approx(margins)
