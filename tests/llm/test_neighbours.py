"""Tests comparing the permutation index with an exhaustive nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm.neighbours import InvertedIndex, build_index, search
from tests.llm.texts import make_df, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def compute_recall(results, matrix, query_ids, k=20):
    """Return recall@k against exact search. Each vector's id is its row index in ``matrix``."""
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    nearest = np.argsort(-scores, kind="stable")[:, :k].tolist()
    ground_truth = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(query_ids, nearest)
        for vec_id in vec_ids
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    entries = np.array([rng.permutation(12)[:4] for _ in range(50)])
    query = rng.permutation(12)[:7]

    def get_rank(pivot, permutation):
        return list(permutation).index(pivot) if pivot in permutation else 7

    expected = [
        sum(abs(get_rank(pivot, entry) - get_rank(pivot, query)) for pivot in range(12))
        for entry in entries
    ]
    assert InvertedIndex(entries).footrule(query).tolist() == expected


@pytest.mark.parametrize(("spread", "shift"), [(0, 0), (0.5, 0), (0.2, 1)])
def test_recall_on_unclustered_vectors_with_equal_and_unequal_norms(
    spark, spread, shift
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(shift, size=(16_000, 64))
    matrix *= rng.lognormal(0, spread, (len(matrix), 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    embeddings_df = make_embeddings_df(spark, enumerate(matrix))
    results = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 200 = 0")
    ).collect()
    assert compute_recall(results, matrix, range(0, len(matrix), 200)) >= 0.9
    assert [row.score for row in results] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in results]
    )


@pytest.mark.parametrize("spread", [0.02, 0])
def test_recall_when_one_third_of_vectors_are_near_duplicates(spark, spread):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(16_000, 64))
    near_duplicates = matrix[0] + rng.normal(0, 0.01, matrix[::3].shape)
    matrix[::3] = near_duplicates * rng.uniform(
        1 - spread, 1 + spread, (len(near_duplicates), 1)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(matrix))
    results = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    ).collect()
    query_ids = range(0, len(matrix), 100)
    assert compute_recall(results, matrix, [n for n in query_ids if n % 3 == 0]) >= 0.98
    assert compute_recall(results, matrix, [n for n in query_ids if n % 3]) >= 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    embeddings = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [2, 1]),
        (4, [2, -1]),
        (3, [-1]),
        (6, [0, 1]),
        (6, [1, 1, 1]),
        (None, [9, 9]),
    ]
    embeddings = make_embeddings_df(
        spark, embeddings + list(enumerate(invalid_vectors, 10))
    )
    results = search(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(results) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, 1.0),
        (0, 4, 3, -1.0),
    ]


def test_returns_lowest_ids_among_identical_vectors(spark):
    embeddings_df = make_embeddings_df(spark, [(n, [1, 2, 3]) for n in range(900)])
    results_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 2"),
        k=4,
        rerank=10,
        shard_size=200,
    )
    assert [row.vec_id for row in results_df.orderBy("rank").collect()] == [0, 1, 3, 4]


def test_empty_index_returns_no_results(spark):
    assert (
        search(
            build_index(make_embeddings_df(spark, [])),
            make_embeddings_df(spark, [(1, [1, 2])]),
        ).collect()
        == []
    )
