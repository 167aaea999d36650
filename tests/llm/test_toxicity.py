"""Tests for toxicity scoring: index results against brute force, and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from listingflow.llm import queries
from listingflow.llm.arrays import Sparse, sizes_to_offsets
from listingflow.llm.block_max import BlockMaxIndex
from listingflow.llm.toxicity import (
    INDICATIVE_TERM_BOOST,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    alphanumeric_words,
    assert_documents_retained,
    documents,
    edge_case_documents,
    random_words,
    random_skewed_words,
)
from tests.support import create_df, records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults.
INSULTS = ["grobnik", "Snarf!", "blurgh"]


def to_sparse(matrix: np.ndarray) -> Sparse:
    return Sparse(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        sizes_to_offsets((matrix > 0).sum(axis=1)),
    )


def make_post(rng: random.Random, toxic: bool) -> str:
    return " ".join(random_words(rng, 100, 300) + rng.choices(INSULTS, k=2 * toxic))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (n, make_post(rng, toxic=n % 5 == 0)) for n in range(300)
    ] + edge_case_documents()
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
        (9000, 1),
        (9002, 0),
        (9004, 0),
        (9004, 1),
    ]
    docs_df = documents(spark, rows)
    return fit_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), examples_per_label=200
    )


def assert_nearest_neighbors(
    index: BlockMaxIndex, examples: np.ndarray, query_vectors: np.ndarray, k: int
) -> None:
    dot_products = query_vectors @ examples.T
    nearest = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    expected = np.take_along_axis(dot_products, nearest, axis=1)
    neighbors, scores, offsets = index.nearest(to_sparse(query_vectors), k)
    assert neighbors.tolist() == nearest[expected > 0].tolist()
    assert scores == pytest.approx(expected[expected > 0], rel=1e-11)
    assert (np.diff(offsets) == (expected > 0).sum(axis=1)).all()


@pytest.mark.parametrize("size, k", [(1000, 6), (1000, 2000), (3, 6), (0, 1)])
def test_index_returns_exact_nearest_neighbors_including_ties(size, k):
    rng = np.random.default_rng(2)
    densities = np.geomspace(0.001, 0.3, 80)
    nonzero_mask = rng.random((1300, 80)) < densities
    matrix = nonzero_mask * rng.integers(1, 5, nonzero_mask.shape)
    examples = matrix[:size].astype(float)
    query_vectors = matrix[1000:].astype(float)
    assert_nearest_neighbors(
        BlockMaxIndex(to_sparse(examples), 80), examples, query_vectors, k
    )


def skipped_postings_ratio(
    examples: np.ndarray, query_vectors: np.ndarray, k: int
) -> float:
    """Return the fraction of the query terms' postings that an exact search skips."""
    index = BlockMaxIndex(to_sparse(examples), examples.shape[1])
    postings = (query_vectors > 0).sum(axis=0) * (examples > 0).sum(axis=0)
    read_block = index._read_block
    read_counts = [postings[index._list_of < 0].sum()]

    def read_block_spy(block: int, weights: np.ndarray) -> np.ndarray:
        read_counts.append(
            (weights > 0).sum(axis=0) @ (index._long[block] > 0).sum(axis=0)
        )
        return read_block(block, weights)

    index._read_block = read_block_spy
    assert_nearest_neighbors(index, examples, query_vectors, k)
    return 1 - sum(read_counts) / postings.sum()


def test_index_prunes_low_scoring_blocks():
    assert (
        skipped_postings_ratio(np.arange(1.0, 3201)[:, None], np.ones((1, 1)), k=2)
        > 0.95
    )


def test_postings_are_skipped_for_texts_with_rare_and_common_words():
    rng = np.random.default_rng(3)
    ranks = np.arange(1, 3001)
    counts = rng.poisson(np.geomspace(2, 30, 2100)[:, None] / ranks)
    idf = np.log1p(2100 / (1 + (counts > 0).sum(axis=0)))
    weights = (
        np.log1p(counts) * idf * np.where(ranks % 100 == 0, INDICATIVE_TERM_BOOST, 1)
    )
    vectors = rng.permutation(weights / np.linalg.norm(weights, axis=1, keepdims=True))
    assert skipped_postings_ratio(vectors[:2000], vectors[2000:], k=7) > 1 / 3
    assert skipped_postings_ratio(vectors[:2000], vectors[:100], k=1) > 2 / 3


@pytest.mark.parametrize(
    "emphasis, shard_bytes, shards", [(1, 10**7, 1), (INDICATIVE_TERM_BOOST, 70_000, 3)]
)
def test_neighbors_and_scores_match_brute_force_cosine_similarity(
    spark, emphasis, shard_bytes, shards
):
    rng = random.Random(19)
    texts = [random_skewed_words(rng, rng.randint(20, 200)) for _ in range(400)]
    # Every other word in the toxic texts also occurs in clean ones, so only insults are indicative.
    texts[::4] = [
        left[::2] + right[::2] for left, right in zip(texts[1::4], texts[2::4])
    ]
    rows = [
        (n, " ".join(words + INSULTS * (n % 4 == 0))) for n, words in enumerate(texts)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)]
    )
    fitted = fit_toxicity_model(
        documents(spark, rows), labels_df, 300, 5, emphasis, shard_bytes
    )
    assert fitted.shard_count == shards
    assert fitted.weights.table.where("telling >= 32").count() == len(INSULTS)

    doc_freq = Counter(
        word for _, text in rows for word in set(alphanumeric_words(text))
    )
    indicative_terms = alphanumeric_words(" ".join(INSULTS))

    def unit_vector(text: str) -> dict[str, float]:
        weights = {
            word: (1 + math.log(count))
            * math.log1p(401 / (max(doc_freq[word], 1) + 1))
            * (emphasis if word in indicative_terms else 1)
            for word, count in Counter(alphanumeric_words(text)).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    query_rows = [*rows[280:], (400, "w1 w2 w77 unheard unheard grobnik")]
    examples = [unit_vector(text) for _, text in rows[:300]]
    scored = records(
        score_toxicity(documents(spark, query_rows), fitted).orderBy("doc_id")
    )
    for row, query in zip(
        scored, (unit_vector(text) for _, text in query_rows), strict=True
    ):
        cosines = [
            sum(query[w] * other[w] for w in query.keys() & other.keys())
            for other in examples
        ]
        nearest = sorted(range(300), key=lambda n: -cosines[n])[:5]
        evidence = [
            (n, pytest.approx(cosines[n], rel=1e-9), n % 4 == 0) for n in nearest
        ]
        assert [tuple(example.values()) for example in row["evidence"]] == evidence
        weights = [(1.05 - cosines[n]) ** -2 for n in nearest]
        vote = np.average([cosines[n] * (n % 4 == 0) for n in nearest], weights=weights)
        odds = math.exp(fitted.calibration[0] + fitted.calibration[1] * vote)
        assert row["score"] == pytest.approx(odds / (1 + odds), rel=1e-6)


def test_detects_insults_at_end_of_long_document_with_evidence(spark, model):
    long_text = " ".join(random_words(random.Random(16), 5000, 300))
    rows = [
        (1, long_text),
        (2, f"{long_text} {'GROBNIK snarf ' * 20}"),
        (3, None),
        (4, ""),
    ]
    clean, toxic, *blank = records(
        score_toxicity(documents(spark, rows), model).orderBy("doc_id")
    )
    assert clean["score"] < 0.1 and toxic["score"] > 0.9
    assert {example["doc_id"] % 5 for example in toxic["evidence"]} == {0}
    assert all(
        0 <= row["score"] <= clean["score"] and row["evidence"] == [] for row in blank
    )


def test_duplicates_of_toxic_example_match_without_indicative_terms(spark):
    rng = random.Random(18)
    # A synthetic post with a made-up insult that appears in no other example.
    words = [*random_words(rng, 100, 300), "zibbet"]
    rows = [(n, make_post(rng, toxic=n % 5 == 0)) for n in range(300)] + [
        (300, " ".join(words))
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n, _ in rows])
    fitted = fit_toxicity_model(documents(spark, rows), labels_df)
    query_rows = [
        (1, " ".join(words)),
        (2, " ".join(["new", *words[3:]])),
        (3, make_post(rng, False)),
    ]
    *duplicates, unrelated = records(
        score_toxicity(documents(spark, query_rows), fitted).orderBy("doc_id")
    )
    assert all(
        row["score"] >= 0.7 and row["evidence"][0]["doc_id"] == 300
        for row in duplicates
    )
    assert unrelated["score"] < 0.7


def test_only_toxic_rows_are_dropped(spark, model):
    rng = random.Random(17)
    clean = [
        (n, make_post(rng, toxic=False)) for n in range(20)
    ] + edge_case_documents()
    toxic = [(n, make_post(rng, toxic=True)) for n in [None, *range(10, 30)]]
    assert_documents_retained(drop_toxic(documents(spark, clean + toxic), model), clean)


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 2 / 3)])
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "grobnik"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row[1] for row in collect_tuples(scored_df)] == pytest.approx(
        [score] * 2, abs=1e-4
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, samples):
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    scored = (
        queries.toxicity_scores(spark, str(samples / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    rows = scored.merge(labels)
    assert rows.toxic[rows.predicted == 1].mean() >= 0.95
    assert rows.predicted[rows.toxic == 1].mean() >= 0.75
    assert rows.score.mean() == pytest.approx(rows.toxic.mean(), abs=0.02)
