"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
import string
from collections import defaultdict

import pyarrow as pa
import pytest

from demandloom.llm.contamination import drop_contaminated, find_contamination
from tests.llm.texts import documents, sort_rows, generate_text, make_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(1, len(words) - ngram_size + 1)):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        )


def benchmark(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def make_random_text(length):
        words = rng.choices(["a", "B", "é", "É", "ab"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_"]) for word in words)

    items = [(n, make_random_text(rng.randint(2, 7))) for n in range(5, 25)]
    items += [
        items[0],
        (30, items[0][1]),
        (None, "nameless"),
        (31, None),
        (32, "?!"),
        (33, "7"),
    ]
    rows = [(n, make_random_text(rng.randint(0, 30))) for n in range(80)]
    rows += [
        rows[1],
        (None, "7 77 7"),
        (80, None),
        (81, "Nameless"),
        (82, f"{generate_text(1, 80_000)} {items[3][1]}"),
    ]
    result = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        4,
        automaton_bytes=automaton_bytes,
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [s.first_word + n for s in row.spans for n in range(s.n_words)],
            row.item_ids,
        )
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items, 4))


def test_question_and_answer_spans_use_original_text_offsets(spark):
    items = make_df(
        spark,
        [("q", "What is 2+2?", "Four é")],
        item_id=pa.string(),
        asked=pa.string(),
        answer=pa.string(),
    )
    text = "😀 ... WHAT\n\nis 2 + 2 -- well, (four,   é)!"
    result = find_contamination(
        documents(spark, [(1, text)]), items, fields=["asked", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT\n\nis 2 + 2",
        "four,   é",
    ]


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = documents(
        spark,
        [(1, "a leaked item"), (2, "leaked items"), (2, "leaked items"), (3, None)],
    )
    leaked_items = benchmark(spark, [(1, "Leaked item")])
    assert sorted(drop_contaminated(docs, leaked_items).collect()) == sorted(
        docs.filter("doc_id > 1").collect()
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert find_contamination(documents(spark, []), leaked_items).collect() == []
