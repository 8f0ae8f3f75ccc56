"""Test nearest-neighbour results against a brute-force search."""

import math

import numpy as np
import pytest

from tagtide.llm import neighbours, queries
from tests.support import assert_same_rows, create_df, rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, is_query, k):
    valid_vectors = [
        (i, v)
        for i, v in vectors
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    scores_by_query = {}
    for query_id, query in valid_vectors:
        for vec_id, vector in valid_vectors if is_query(query_id) else []:
            if vec_id != query_id and len(vector) == len(query):
                score = math.sumprod(query, vector) / (
                    math.hypot(*query) * math.hypot(*vector)
                )
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(scores.get(vec_id, -2), float(f"{score:.10g}"))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], start=1
        )
    ]


def edge_case_vectors():
    valid_vectors = (
        np.random.default_rng(0).normal(size=(400, 8)).astype(np.float32).tolist()
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] + [1.0] * 7,
        [math.inf] + [1.0] * 7,
    ]
    return [
        *enumerate(valid_vectors),
        *[(vec_id, valid_vectors[0]) for vec_id in range(400, 600)],
        *[(1000 + 50 * i, vector) for i, vector in enumerate(invalid_vectors)],
        *[
            (401, valid_vectors[0]),
            (None, valid_vectors[50]),
            (7, valid_vectors[100]),
            (150, valid_vectors[3]),
        ],
        *[(2000, [1.0, 2.0]), (2001, [-2.0, 1.5]), (2050, [1.0])],
    ]


def test_search_matches_brute_force_on_edge_case_vectors(spark, dataset):
    result_df = queries.nearest_neighbours(
        spark, dataset(embeddings=(SCHEMA, edge_case_vectors()))
    )

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        rows(result_df),
        brute_force(edge_case_vectors(), lambda vec_id: vec_id % 50 == 0, 5),
    )


def test_multi_block_search_matches_brute_force(spark, medium_rows):
    vectors = medium_rows("embeddings", "vec_id", "embedding")
    embeddings_df = create_df(spark, SCHEMA, vectors)

    result_df = neighbours.nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, k=7, block_values=2500
    )

    assert_same_rows(
        rows(result_df), brute_force(vectors, lambda vec_id: vec_id % 5 == 0, 7)
    )


@pytest.mark.parametrize(
    ("length", "scale"), [(2, 1.0), (64, 1e-200), (64, 1e200), (3000, 1.0)]
)
def test_cosine_similarity_bounds_are_valid_and_tight(length, scale):
    vectors = np.random.default_rng(1).standard_t(5, size=(60, length))
    block = neighbours.Block.of(np.arange(60), vectors * scale)

    lower, upper = block.bounds(block)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (lower <= normalized @ normalized.T).all() and (
        normalized @ normalized.T <= upper
    ).all()
    assert np.median(upper - lower) < 0.1


def test_empty_input_returns_no_rows(spark, dataset):
    assert (
        rows(queries.nearest_neighbours(spark, dataset(embeddings=(SCHEMA, [])))) == []
    )
