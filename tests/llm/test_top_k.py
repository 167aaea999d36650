"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from listingflow.llm.top_k import ImpactIndex, quantise_vector, top_k
from tests.support import collect_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def best(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        )
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_top_k_matches_brute_force_with_blocks_ties_and_edge_cases(spark):
    rng = random.Random(1)
    valid = [(n, [rng.randint(-90, 90) for _ in range(12)]) for n in range(400)]
    valid += [(n, valid[0][1]) for n in range(400, 600)]
    valid += [
        (600, []),
        (601, [0] * 12),
        (602, [5]),
        (603, [7] * 5000),
        (604, [2**31, 1 - 2**30]),
    ]
    valid += [(605, [2**31, -(2**30)]), (606, [2**31, 2 - 2**30]), valid[20]]
    invalid = [(700, None), (720, [1, None]), (None, [90] * 12)]
    queries = [row for row in valid[:-1] if row[0] % 20 == 0 or row[0] > 600]
    vectors_df = spark.createDataFrame(valid + invalid, SCHEMA).selectExpr(
        "*", "1 pair", "2 score"
    )
    queries_df = spark.createDataFrame([*queries, queries[0], *invalid], SCHEMA)
    result_df = top_k(vectors_df, queries_df, k=5, block_components=3000)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(collect_tuples(result_df)) == best(valid, queries, 5)


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [1, 2]), (2, [-3, 1])], SCHEMA)
    assert sorted(collect_tuples(top_k(vectors_df, vectors_df))) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()


def test_search_terminates_early_with_exact_results():
    vectors = np.random.default_rng(0).normal(0, 128, (5000, 64)).astype(np.int64)
    index = ImpactIndex(vectors.ravel(), np.arange(5001) * 64)
    for query in vectors[:20]:
        rows, scores = index.best(query, np.arange(5000), 10)
        assert (
            rows.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
        )
        assert scores.tolist() == (vectors[rows] @ query).tolist()
    assert index.postings_read < 0.7 * 20 * vectors.size


def test_quantise_vector_floors_components_and_nulls_non_finite_values(spark):
    values = [0.5, -0.0001, math.nan, math.inf, None, -(2.0**100)]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    expected = [512, -1, None, None, None, -(2**110)]
    assert collect_tuples(df.select(quantise_vector("embedding", 1024))) == [
        (expected,)
    ]


def test_large_magnitude_vectors_raise_only_if_a_returned_score_overflows(spark):
    huge = 2.0**100
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [3e6, 0.0]),
        (2, [0.5, 0.0]),
        (3, [huge, 7.0, -huge]),
    ]
    rows += [
        (4, [-huge]),
        (5, [0.0, 0.0, 0.25, huge]),
        *((n, [-1.0 * n]) for n in range(6, 99)),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors_df = embeddings_df.select(
        "vec_id", quantise_vector("embedding", 1024).alias("vector")
    )
    quantised = [(n, [int(1024 * x) for x in vector]) for n, vector in rows]
    queries_df = vectors_df.where("vec_id = 0")
    assert sorted(collect_tuples(top_k(vectors_df, queries_df, 5))) == best(
        quantised, quantised[:1], 5
    )
    with pytest.raises(PySparkException, match="score of 4 for 0 does not fit"):
        top_k(vectors_df, queries_df, 98).collect()


def test_ranking_is_exact_when_products_overflow_double():
    vectors = np.array([[1e300, -1e300, 3], [1, -1, 2], [-1e300, 0, 0], [2, -2, 5]])
    index = ImpactIndex(vectors.ravel(), np.arange(5) * 3)
    rows, scores = index.best(np.array([1e300, 1e300, 1]), np.arange(4), 3)
    assert (rows.tolist(), scores.tolist()) == ([3, 0, 1], [5, 3, 2])
