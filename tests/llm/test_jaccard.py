"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm.arrays import lengths_to_offsets, mix64
from demandloom.llm.components import connected_components
from demandloom.llm.jaccard import (
    PartitionConfig,
    count_links,
    drop_near_duplicates,
    near_duplicate_classes,
)
from demandloom.llm.jaccard_cells import CandidateVerifier
from demandloom.llm.pigeonhole import JaccardBounds
from demandloom.llm.runtime import merge_join
from demandloom.llm.shingles import ShingleSets
from tests.llm.texts import documents, sort_rows, generate_text, make_df

TINY_SIZING = PartitionConfig(block_bytes=30_000, cell_bytes=6000)


def compute_shingles_and_edges(rows, width, percent):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        (
            {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))}
            if w
            else set()
        )
        for w in words
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return shingle_sets, [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_clusters(rows, width, percent):
    (shingle_sets, edges), labels = compute_shingles_and_edges(
        rows, width, percent
    ), list(range(len(rows)))
    for src, dst in edges:
        labels = [labels[src] if label == labels[dst] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_near_duplicates(seed):
    """Generate groups of texts, each a small edit of an earlier one, so that many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate([3, 8, 15, 17, 30, 33, 60, 66, 125, 135]):
        variants = [generate_text(100 * seed + group_id, length).split()]
        for _ in range(22):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randint(0, 2)] = generate_text(
                    rng.random(), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


EDGE_CASE_ROWS = [
    (500, None),
    (501, ""),
    (502, " \t\n"),
    (502, " \t\n"),
    (503, "One two"),
    (504, "one\n\x0bTWO "),
    (505, "Éa b"),
    (506, "éa b"),
    (507, "one two"),
    (None, "one two"),
    (None, "quite alone"),
    (508, "twice the same row"),
    (508, "twice the same row"),
    (508, "one id with another text"),
]


@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 90, 100]),
    st.randoms(use_true_random=True),
)
@settings(deadline=None, max_examples=300)
def test_larger_set_probes_similar_smaller_set_for_any_costs(union_size, percent, rng):
    intersection_size = -(-union_size * percent // 100)
    num_smaller_only = rng.randint(0, (union_size - intersection_size) // 2)
    elements = mix64(np.arange(union_size) + rng.getrandbits(40))
    larger = elements[num_smaller_only:]
    smaller = elements[: num_smaller_only + intersection_size]
    shingle_sets = ShingleSets(
        np.concatenate([larger, smaller]),
        lengths_to_offsets(np.array([len(larger), len(smaller)])),
    )
    bounds = JaccardBounds(Fraction(percent, 100))
    partition = bounds.partition(shingle_sets)
    costs = np.random.default_rng(rng.getrandbits(32)).integers(
        0, 5, (2, len(partition.subsets))
    )
    allocations = bounds.allocate(partition, shingle_sets.sizes, *costs)
    is_indexed = partition.segment_sets() == 1

    subsets = partition.subsets
    deletions = partition.deletions()
    segments = partition.element_segments
    assert allocations[~is_indexed].sum() == bounds.slack(len(larger)) + 1
    assert (
        set(subsets[~is_indexed & (allocations > 0)]) & set(subsets[is_indexed])
        or set(subsets[~is_indexed & (allocations > 1)])
        & set(deletions[is_indexed[segments]])
        or set(deletions[(~is_indexed & (allocations > 1))[segments]])
        & set(subsets[is_indexed])
    )


@pytest.mark.parametrize(
    ("width", "percent", "sizing"),
    [(3, 90, PartitionConfig()), (5, 80, TINY_SIZING), (1, 90, TINY_SIZING)],
)
def test_clusters_match_brute_force(spark, width, percent, sizing):
    rows = generate_near_duplicates(width) + EDGE_CASE_ROWS
    actual = near_duplicate_classes(
        documents(spark, rows), width, percent / 100, sizing
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows, width, percent))


def test_counts_each_edge_once_per_endpoint(spark):
    rows = generate_near_duplicates(7) + EDGE_CASE_ROWS
    degrees = Counter(
        node for edge in compute_shingles_and_edges(rows, 2, 80)[1] for node in edge
    )
    expected = [
        (doc_id, degrees[row_index]) for row_index, (doc_id, _) in enumerate(rows)
    ]
    assert sort_rows(
        count_links(documents(spark, rows), 2, 0.8, TINY_SIZING).collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    long_text = generate_text(1, 40_000)
    shared_prefix = generate_text(2, 150)
    rows = [
        (3, long_text),
        (2, long_text + " more"),
        (1, long_text[: len(long_text) // 2]),
        *EDGE_CASE_ROWS,
    ]
    rows += [(1000 + n, f"{shared_prefix} ending{n}") for n in range(400)]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [1, 2, 500, 501, 502, 502, 503, 505, 506, 507, None, 508, 508, 1000]
    assert sort_rows(deduplicated.select("doc_id", "class").collect()) == sort_rows(
        (n, "class") for n in expected_ids
    )


def test_dissimilar_template_variants_probe_no_cells(spark, monkeypatch):
    rng = random.Random(1)
    rows = []
    cell_probes = []
    original_open_visits = CandidateVerifier._open_visits
    for doc_id, num_edits in enumerate([0] + [1] * 40 + [6] * 40):
        edit_positions = rng.sample(range(5, 195, 5), num_edits)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}x{n}" if n in edit_positions else f"word{n}"
                    for n in range(200)
                ),
            )
        )

    def spy_open_visits(verifier, cell_assignments):
        singleton_clusters = (
            cell_assignments.groupBy("class")
            .count()
            .filter("count = 1")
            .select("class")
        )
        result = original_open_visits(verifier, cell_assignments)
        cell_probes.extend(
            result.join(singleton_clusters, "class", "left_semi").collect()
        )
        return result

    monkeypatch.setattr(CandidateVerifier, "_open_visits", spy_open_visits)
    actual = near_duplicate_classes(
        documents(spark, rows), 5, 0.8, TINY_SIZING
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows, 5, 80))
    assert cell_probes == []


def test_posting_lists_sharing_cells_do_not_fan_out_probes(spark, monkeypatch):
    num_docs = 60
    num_keys = 20
    num_cells = 12
    join_results = []
    key_exprs = [
        f"sequence(1L, {num_keys}L) AS {name}"
        for name in ("probes", "postings", "landmarks")
    ]
    size_exprs = [f"100 + id % {num_cells} AS {name}" for name in ("size", "reach")]
    entries = spark.range(num_docs).selectExpr(
        "id AS node", "'' AS text", "id AS standing", *size_exprs, *key_exprs
    )
    assignment_exprs = (
        "id AS node",
        "1 AS load",
        "id DIV 30 AS class",
        "1 AS copies",
        f"id % {num_cells} + id DIV 30 * 100 AS cell",
    )
    verifier = CandidateVerifier(entries, JaccardBounds(Fraction(4, 5)), 5, 1 << 20)

    def spy_merge_join(*args):
        join_results.append(merge_join(*args))
        return join_results[-1]

    monkeypatch.setattr("demandloom.llm.jaccard_cells.merge_join", spy_merge_join)
    cell_probes = (
        verifier._open_visits(spark.range(num_docs).selectExpr(*assignment_exprs))
        .select("node", "cell")
        .collect()
    )
    assert sorted(cell_probes) == [
        (n, cell + 100 * (n < 30))
        for n in range(num_docs)
        for cell in range(n % num_cells + 1)
    ]
    # Each probe joins to each of the two clusters once, regardless of how many cells they span.
    assert max(df.count() for df in join_results) == 2 * num_docs * num_keys


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, n) for n in range(100, 120)],
        (300, 300),
        (301, None),
        (100, 200),
    ]
    roots = connected_components(
        make_df(spark, edges, a=pa.int64(), b=pa.int64())
    ).collect()
    assert sorted(roots) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 120), 200]
    ]
