"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from listingflow.llm import signature_search
from listingflow.llm.arrays import Sparse, distinct
from listingflow.llm.signature_search import (
    Block,
    Bm25,
    TopKAccumulator,
    QueryBatch,
    search,
    build_signature_index,
)
from listingflow.llm.words import ALPHANUMERIC, term_counts
from listingflow.workspace import checkpoint
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    edge_case_documents,
    random_skewed_words,
)
from tests.support import create_df, collect_tuples

BENCHMARK_SCHEMA = "item_id string, text string"


def expected_bm25_rankings(
    rows: list[tuple], items: list[tuple], k: int, k1: int = 8, b: int = 90
) -> Counter:
    doc_terms = [
        (n, Counter(alphanumeric_words(text))) for n, text in rows if n is not None
    ]
    doc_terms = [(doc_id, terms) for doc_id, terms in doc_terms if terms]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def score(query_terms: set[str], terms: Counter) -> int:
        length_norm = k1 * (100 - b + b * terms.total() * num_docs // total_terms)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
            for term in query_terms.intersection(terms)
        )

    rankings = Counter()
    for item_id, text in set(items):
        query_terms = set(alphanumeric_words(text))
        top_k = sorted(
            (-score(query_terms, terms), doc_id) for doc_id, terms in doc_terms
        )[:k]
        rankings.update(
            (item_id, rank, n, -s) for rank, (s, n) in enumerate(top_k, 1) if s
        )
    return rankings


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(24)
    texts = [
        " ".join(random_skewed_words(rng, rng.choice([3, 30, 400]))) for _ in range(500)
    ]
    texts += ["Tied, TIED; tied-again"] * 40
    return [*zip(rng.sample(range(5000), len(texts)), texts), *edge_case_documents()]


@pytest.fixture(scope="module")
def items(rows) -> list[tuple]:
    rng = random.Random(25)
    queries = [(f"q{n}", " ".join(random_skewed_words(rng, n))) for n in range(25)]
    edge_cases = [
        ("null", None),
        ("none", "?! unheard"),
        ("tie", "tied tied"),
        (None, "ONE é 世界"),
    ]
    return [
        *queries,
        *edge_cases,
        queries[3],
        ("q4", "w1"),
        ("long", edge_case_documents()[8][1]),
    ]


def test_rankings_match_brute_force(spark, rows, items):
    index_df = checkpoint(build_signature_index(documents(spark, rows).repartition(3)))
    queries_df = create_df(spark, BENCHMARK_SCHEMA, items).selectExpr(
        "*", "1 AS query", "2 AS score", "3 AS doc_id"
    )
    result_df = search(index_df, queries_df, k=7)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(collect_tuples(result_df)) == expected_bm25_rankings(rows, items, 7)


def test_stored_index_supports_appends_and_batched_queries(
    spark, rows, items, tmp_path
):
    for batch in (rows[:200], rows[200:]):
        build_signature_index(documents(spark, batch)).write.mode("append").parquet(
            str(tmp_path)
        )
    queries_df = create_df(spark, BENCHMARK_SCHEMA, items[:-1])
    result_df = search(
        spark.read.parquet(str(tmp_path)),
        queries_df,
        3,
        Bm25(12, 100),
        query_bytes=1500,
    )
    assert Counter(collect_tuples(result_df)) == expected_bm25_rankings(
        rows, items[:-1], 3, k1=12, b=100
    )


def test_signature_collisions_and_small_blocks_do_not_change_results(
    spark, rows, items, monkeypatch
):
    monkeypatch.setattr(signature_search, "_BITS_PER_KEY", 1)
    monkeypatch.setattr(signature_search, "_BLOCK_DOCUMENTS", 50)
    result_df = search(
        build_signature_index(documents(spark, rows)),
        create_df(spark, BENCHMARK_SCHEMA, items[:-1]),
    )
    assert Counter(collect_tuples(result_df)) == expected_bm25_rankings(
        rows, items[:-1], 10
    )


def test_score_bounds_prune_most_documents_before_exact_scoring():
    rng = random.Random(26)
    texts = pa.array([" ".join(random_skewed_words(rng, 200)) for _ in range(2000)])
    vectors = term_counts(texts, ALPHANUMERIC)
    terms, doc_freqs = distinct(vectors.terms)
    term_indices = np.array(rng.sample(range(len(terms)), 200))
    weights = Sparse(
        term_indices, Bm25().weights(2000, doc_freqs[term_indices]), np.arange(11) * 20
    )
    top_k = TopKAccumulator(QueryBatch(terms, weights, Bm25(), 2000, 2000 * 200), k=10)
    top_k.challenge(Block.of(np.arange(2000), vectors))
    assert top_k.scores.all() and top_k.rescored < 0.03 * 10 * 2000


def test_empty_input_returns_no_rows(spark):
    queries_df = create_df(spark, BENCHMARK_SCHEMA, [("q", "a")])
    assert search(
        build_signature_index(documents(spark, [(1, "a")])), queries_df.limit(0)
    ).isEmpty()
    assert search(
        build_signature_index(documents(spark, [(1, None)])), queries_df
    ).isEmpty()
