"""Tests comparing substring deduplication with a brute-force sliding-window reference."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm.bwt import build_bounded_lcp_array, build_suffix_array
from demandloom.llm.substrings import PartitionConfig, remove_repeated_substrings
from tests.llm.texts import documents, sort_rows, generate_text

TINY_SIZING = PartitionConfig(
    block_bytes=4000, transform_bytes=600, crowd=3, docs_per_lane=2
)


def brute_force_deduplicate(rows, min_length):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked_docs, key=lambda row: row[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def run_deduplication(spark, rows, *args):
    results = remove_repeated_substrings(documents(spark, rows), *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 255, 256]), min_size=1, max_size=60),
    st.integers(1, 25),
)
@settings(deadline=None, max_examples=300)
def test_lcp_array_from_bwt_matches_common_prefixes_of_adjacent_suffixes(text, limit):
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert (
        build_bounded_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected
    )


@pytest.mark.parametrize("sizing", [PartitionConfig(), TINY_SIZING])
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, sizing
):
    passage = generate_text(1, 30)
    original = generate_text(2, 300)
    rows = [
        (100 - n, f"{generate_text(n + 10, 15)} {passage} {generate_text(n + 50, 15)}")
        for n in range(25)
    ]
    rows += [
        (7, original),
        (7, original),
        (8, original),
        (-3, original[400:900]),
        (9, original.replace("ka ", "ko ")),
    ]
    rows += [
        (None, original),
        (None, generate_text(3, 40)),
        (None, generate_text(3, 40)),
        (1, None),
        (2, ""),
        (3, "a" * 5000),
    ]
    rows += [
        (4, "a" * 49),
        (5, "b" + "a" * 50 + "b"),
        (6, "\0😀" * 40),
        (10, "😀\0" * 11),
        (3, "ab" * 900),
    ]
    assert run_deduplication(spark, rows, 50, sizing) == sort_rows(
        brute_force_deduplicate(rows, 50)
    )


@pytest.mark.parametrize("min_length", [1, 11])
def test_matches_brute_force_on_random_texts_with_frequent_repeats(spark, min_length):
    rng = random.Random(min_length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    assert run_deduplication(spark, rows, min_length, TINY_SIZING) == sort_rows(
        brute_force_deduplicate(rows, min_length)
    )


def test_handles_long_text_and_ignores_matches_spanning_document_boundaries(spark):
    long_text = generate_text(4, 60_000)
    short_text = "".join(map(chr, range(40, 120)))
    rows = [
        (0, long_text[200_000:201_000]),
        (1, long_text),
        (2, long_text[-60:]),
        (3, short_text[:40]),
        (4, short_text[40:]),
        (5, short_text),
    ]
    assert run_deduplication(spark, rows) == sort_rows(
        brute_force_deduplicate(rows, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert run_deduplication(spark, rows) == [(1, 0, [], b"")] * len(rows)
