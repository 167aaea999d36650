"""Tests for title similarity matching and product clustering against brute-force references."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from listingflow.operators.components import connected_components
from listingflow.operators.similarity import (
    BLOCK_SIZE,
    _match_blocks,
    build_candidate_blocks,
    match_similar_titles,
)
from listingflow.queries import prices
from tests import brute_force
from tests.brute_force import jaccard, tokenize_title
from tests.support import assert_same_rows, create_df, records, run_sql, collect_tuples


def assert_best_matches(matches_df, offers: list[dict], threshold: float = 0.7) -> None:
    tokens = {offer["row_id"]: tokenize_title(offer["name"]) for offer in offers}
    sources = {offer["row_id"]: offer["source"] for offer in offers}
    max_similarity = {
        a: max(
            (jaccard(tokens[a], tokens[b]) for b in tokens if sources[a] != sources[b]),
            default=0,
        )
        for a in tokens
    }
    actual = records(matches_df)
    assert sorted((row["row_id"], row["similarity"]) for row in actual) == sorted(
        (row_id, similarity)
        for row_id, similarity in max_similarity.items()
        if similarity >= threshold
    )
    for row in actual:
        offer_id = row["row_id"]
        match_id = row["match_row_id"]
        assert (
            row["source"]
            == sources[offer_id]
            != sources[match_id]
            == row["match_source"]
        )
        assert row["similarity"] == jaccard(tokens[offer_id], tokens[match_id])


def test_matches_each_offer_to_most_similar_title(spark, data_dir):
    assert_best_matches(
        prices.similar_titles(spark, data_dir), run_sql("current_offers", data_dir)
    )


@pytest.mark.parametrize("threshold, signature_words", [(0.7, 2), (0.5, 3)])
def test_matching_is_exact_for_any_title_length(
    spark, monkeypatch, threshold, signature_words
):
    monkeypatch.setattr("listingflow.operators.similarity._WORDS_PER_PRODUCT", 32)
    rng = random.Random(11)
    offers = [
        {
            "row_id": row_id,
            "source": rng.choice("ABC"),
            "name": " ".join(f"w{n}" for n in range(length) if rng.random() < 0.8),
        }
        for row_id, length in enumerate([0, 1, 2, 3, 5, 10, 13, 20, 60, 80, 90] * 25)
    ]
    offers_df = create_df(spark, "row_id bigint, source string, name string", offers)
    matches_df = match_similar_titles(
        offers_df, threshold, signature_words, block_size=4
    )
    assert_best_matches(matches_df, offers, threshold)


def test_splitting_oversized_groups_preserves_matches(spark):
    rng = random.Random(12)
    names = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 9))) for _ in range(500)
    ]
    names += [f"Kel Go slim grey laptop with bag KG{n % 150}" for n in range(250)]
    offers = [
        {"row_id": row_id, "source": rng.choice("ABC"), "name": name}
        for row_id, name in enumerate(names)
    ]
    offers_df = create_df(spark, "row_id bigint, source string, name string", offers)
    assert_best_matches(match_similar_titles(offers_df, block_size=40), offers)


def make_long_titles(count: int) -> list[dict]:
    """Generate near-duplicate title pairs, using 40 of 120 words per title so no word is rare."""
    rng, offers = random.Random(13), []
    for row_id in range(0, count, 2):
        words = [f"w{n}" for n in rng.sample(range(120), 47)]
        num_changed = rng.randint(1, 7)
        offers.append({"row_id": row_id, "source": "A", "name": " ".join(words[:40])})
        offers.append(
            {
                "row_id": row_id + 1,
                "source": "B",
                "name": " ".join(words[num_changed:][:40]),
            }
        )
    return offers


def test_pooling_long_titles_bounds_candidate_pairs_and_preserves_best_matches(spark):
    options = {"threshold": 0.7, "signature_words": 8, "block_size": 50}
    offers_df = create_df(
        spark, "row_id bigint, source string, name string", make_long_titles(4000)
    )
    [pair_count] = (
        build_candidate_blocks(offers_df, **options)[1]
        .selectExpr("sum(size(block) * size(block))")
        .first()
    )
    assert pair_count <= 2.2 * 4000**2
    actual = collect_tuples(
        match_similar_titles(offers_df, **options).select("row_id", "match_row_id")
    )
    assert sorted(actual) == [(row_id, row_id ^ 1) for row_id in range(4000)]


def test_large_unsplittable_group_preserves_best_matches(spark):
    # Each synthetic title uses 54 of 60 words, so over 30,000 titles share even the rarest word.
    rng = random.Random(14)
    titles = [rng.sample(range(60), 54) for _ in range(34_000)]
    offers = [
        (n, "AB"[n % 2], " ".join(f"w{w}" for w in title))
        for n, title in enumerate(titles)
    ]
    offers_df = create_df(spark, "row_id bigint, source string, name string", offers)
    actual = dict(
        collect_tuples(match_similar_titles(offers_df).select("row_id", "similarity"))
    )
    bitmasks = np.array([sum(1 << word for word in title) for title in titles])
    max_overlaps = [
        int(np.bitwise_count(mask & bitmasks[1 - n % 2 :: 2]).max())
        for n, mask in enumerate(bitmasks)
    ]
    assert (
        sum(
            actual.get(n) != overlap / (108 - overlap)
            for n, overlap in enumerate(max_overlaps)
        )
        == 0
    )


def test_full_block_peak_memory_is_close_to_one_matrix():
    members = [
        {"signature": "", "member": n, "row_id": n, "source": offer["source"]}
        | {"size": 40, "shared": 0, "rest": offer["name"]}
        for n, offer in enumerate(make_long_titles(BLOCK_SIZE))
    ]
    batch = pa.record_batch({"block": [members]})
    tracemalloc.start()
    try:
        [matches] = _match_blocks(0.7, [batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches["match_row_id"].to_pylist() == [n ^ 1 for n in range(BLOCK_SIZE)]
    assert peak_bytes < 8 * BLOCK_SIZE**2


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_nodes = rng.sample(range(3000), 3000)
    star_edges = [(-1, -leaf) for leaf in range(2, 1500)]
    random_edges = [tuple(rng.sample(range(5000, 7000), 2)) for _ in range(900)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:50],
    ]
    edges_df = create_df(
        spark, "node bigint, neighbour bigint", rng.sample(edges, len(edges))
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(edges_df, edges_at_once=200)
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_clusters_listings_by_shared_title_or_image(spark, data_dir):
    edges, first_row_ids = [], {}
    for sighting in sorted(
        run_sql("sightings", data_dir), key=lambda row: row["row_id"]
    ):
        listing_key = sighting["source"], sighting["listing_url"]
        first_row_ids.setdefault(listing_key, sighting["row_id"])
        edges.append((listing_key, listing_key))
        if sighting["name"].strip().lower() not in (
            "",
            "nan",
            "not specified",
            "__unknown__",
        ):
            edges.append(
                (listing_key, "title " + " ".join(sighting["name"].lower().split()))
            )
        if (sighting["image"] or "").startswith("http"):
            edges.append((listing_key, "photo " + sighting["image"]))
    offers = run_sql("current_offers", data_dir)
    price_by_listing = {
        (offer["source"], offer["listing_url"]): offer["price"] for offer in offers
    }
    expected = []
    for component in brute_force.components(edges):
        cluster = component & first_row_ids.keys()
        cluster_stats = {
            "cluster_id": min(map(first_row_ids.get, cluster)),
            "cluster_listings": len(cluster),
            "cluster_sources": len({source for source, _ in cluster}),
            "lowest_price": min(map(price_by_listing.get, cluster)),
        }
        expected += [
            {"source": source, "listing_url": url, **cluster_stats}
            for source, url in cluster
        ]
    assert_same_rows(prices.product_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("query", [prices.similar_titles, prices.product_clusters])
def test_empty_input_returns_no_matches(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
