"""Tests comparing nearest neighbour search with brute force."""

from math import inf, nan

import numpy as np
import pytest

from curbcast.llm import jobs
from curbcast.llm.neighbours import nearest_neighbours
from tests.llm.support import table
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, matrix, k):
    """Return mean recall@k, asserting each query has ``k`` exact scores in descending order."""
    neighbours, recalls = sorted(neighbours), []
    for start in range(0, len(neighbours), k):
        query_ids, ranks, ids, scores = zip(*neighbours[start : start + k])
        exact_scores = matrix @ matrix[query_ids[0]]
        exact_scores[query_ids[0]] = -inf
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        recalls.append(np.isin(np.argsort(-exact_scores)[:k], ids).mean())
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors = sorted(
        rows(jobs.read_table(spark, sample_data, "embeddings"), "vec_id", "embedding")
    )
    neighbours = rows(jobs.embedding_neighbours(spark, sample_data))
    assert {query_id for query_id, *_ in neighbours} == set(range(0, len(vectors), 20))
    assert (
        compute_recall(neighbours, np.array([vector for _, vector in vectors]), 20)
        >= 0.9
    )


def test_narrow_window_meets_recall_on_clusters_regardless_of_block_size(spark):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(150, 32)), 20, axis=0) + rng.normal(
        0, 0.1, (3000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    default_result, small_block_result = (
        rows(
            nearest_neighbours(
                vectors,
                vectors.filter("vec_id % 50 = 0"),
                5,
                window=20,
                **block_options
            )
        )
        for block_options in ({}, {"block_rows": 16, "curves_at_once": 3})
    )
    assert sorted(default_result) == sorted(small_block_result)
    assert compute_recall(default_result, matrix, 5) >= 0.9


def test_calibrated_window_generalizes_to_unsampled_queries_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 4 = 0"), 10, sample_queries=64
    )
    assert 0.9 <= compute_recall(rows(neighbours), matrix, 10) < 1


def test_ranking_resolves_differences_below_single_precision(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=24) + rng.normal(0, 1e-8, (400, 24))
    vectors = table(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 7"), 5, n_curves=1, window=400
    )
    assert compute_recall(rows(neighbours), matrix, 5) == 1


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    records = [(900 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    records += [(n, [0.1, 0.7]) for n in range(300)] + [(500, [2.0])] * 2
    vectors = table(spark, records, VECTOR_SCHEMA)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id IN (1, 250) OR vec_id >= 500"), 3
    )
    top_ids = {1: [0, 2, 3], 250: [0, 1, 2], 500: [0, 1, 2]}
    expected = [
        (query_id, rank, n)
        for query_id in top_ids
        for rank, n in enumerate(top_ids[query_id], 1)
    ]
    assert sorted(rows(neighbours, "query_id", "rank", "vec_id")) == expected


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    vectors = table(spark, [(n, [1.0, -n]) for n in range(n_rows)], VECTOR_SCHEMA)
    assert nearest_neighbours(vectors, vectors).count() == n_rows * (n_rows - 1)
