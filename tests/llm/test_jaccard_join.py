"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from listingflow.llm.arrays import sizes_to_offsets
from listingflow.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from listingflow.llm.overlap_search import InvertedIndex
from listingflow.llm.parity_filter import sketch, iter_candidate_masks
from tests.llm import corpus
from tests.llm.corpus import (
    assert_documents_retained,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)
from tests.support import collect_tuples


def make_clustered_and_chained_documents() -> list[tuple]:
    rng = random.Random(8)
    original = random_words(rng, 120)
    texts = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for length in range(1, 60):
        words = random_words(rng, length, vocabulary=30)
        texts += [words, words + random_words(rng, 1), words[1:]]
    texts += [random_words(rng, rng.randint(1, 40), vocabulary=2) for _ in range(60)]
    return list(zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", ["0.3", "0.75", "0.9", "1"])
def test_inverted_index_search_matches_brute_force(threshold):
    rng = random.Random(7)
    min_similarity = Fraction(threshold)
    sizes = [rng.choice([3, 10, 40, 44, 300]) for _ in range(200)]
    token_sets = sorted(
        ({0} | {n for n in range(s) if rng.random() < 0.93} for s in sizes), key=len
    )
    sizes = list(map(len, token_sets))
    index = InvertedIndex(
        np.array([n for token_set in token_sets for n in token_set]),
        sizes_to_offsets(sizes),
        sizes,
    )
    for query in token_sets[::3]:
        actual = index.matches(
            np.array(list(query)), len(query), min_similarity, lambda member: member
        )
        expected = [
            n
            for n, s in enumerate(token_sets)
            if len(s & query) >= min_similarity * len(s | query)
        ]
        assert list(actual) == expected


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8")])
def test_clusters_and_link_counts_match_brute_force_across_many_blocks(
    spark, width, threshold
):
    rows = make_clustered_and_chained_documents() + edge_case_documents()
    clusters_df = cluster_by_jaccard(
        documents(spark, rows),
        width,
        float(threshold),
        count_links=True,
        part_bytes=100_000,
        block_shingles=2000,
    )
    actual_df = clusters_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )
    assert Counter(collect_tuples(actual_df)) == Counter(
        corpus.similarity_clusters(rows, width, threshold)
    )


def make_template_pages(num_pages: int, slots: int) -> list[list[str]]:
    """Generate pages from a 300-word template, filling each slot with one of three values."""
    rng = random.Random(6)
    template = random_words(rng, 300)
    pages = [list(template) for _ in range(num_pages)]
    for page in pages:
        page[5 : 12 * slots : 12] = (
            f"slot{n}value{rng.randrange(3)}" for n in range(slots)
        )
    return pages


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9", "1"])
def test_sketches_have_no_false_negatives_and_prune_dissimilar_template_pages(
    threshold,
):
    pages = make_template_pages(300, slots=24)
    texts = pages + [pages[0][:length] for length in range(3, 300, 4)]
    shingle_sets = [
        {hash(shingle) for shingle in corpus.windows(words, 3)} for words in texts
    ]
    sizes = list(map(len, shingle_sets))
    min_similarity = Fraction(threshold)
    tokens = np.array([token for shingles in shingle_sets for token in shingles]).view(
        np.uint64
    )
    sketches = sketch(tokens, sizes_to_offsets(sizes), min_similarity)
    table = pa.table({"size": sizes, "shared": sizes, "sketch": sketches})
    is_candidate = np.vstack(
        [mask for _, mask in iter_candidate_masks(table, table, min_similarity)]
    )
    overlaps = np.array(
        [[len(left & right) for right in shingle_sets] for left in shingle_sets]
    )
    similarity = overlaps / (np.add.outer(sizes, sizes) - overlaps)
    assert is_candidate[similarity >= float(min_similarity)].all()
    assert is_candidate[similarity < float(min_similarity) - 0.05].mean() < 0.002


def test_template_page_clusters_match_brute_force(spark):
    rows = list(enumerate(map(" ".join, make_template_pages(500, slots=17))))
    clusters_df = cluster_by_jaccard(documents(spark, rows), 3, 0.9)
    expected = sorted(row[:4] for row in corpus.similarity_clusters(rows, 3, "0.9"))
    assert (
        sorted(collect_tuples(clusters_df.select(clusters_df.columns[:4]))) == expected
    )
    assert 100 < len({row[2] for row in expected}) < 450


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    representatives = [
        (1, "a b c d e f g h"),
        (4, "p q r s t u v"),
        (5, "p q r s t u v w"),
    ]
    edge_cases = [(6, None), (7, None), (8, ""), (None, "alone")]
    duplicates = [(2, "a b c d e f g h i"), (3, "A  B c d e f g h i j")]
    duplicates += [representatives[0], (None, representatives[1][1])]
    assert_documents_retained(
        drop_near_duplicates(
            documents(spark, duplicates + representatives + edge_cases)
        ),
        representatives + edge_cases,
    )
