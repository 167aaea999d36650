"""Test spot signatures and clustering against reference word chains and all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from listingflow.llm import spot_matching
from listingflow.llm.spot_matching import cluster_by_signatures
from listingflow.llm.spot_signatures import (
    ChainConfig,
    fingerprint_texts,
    length_partition,
    parse_fingerprint,
    extract_signatures,
)
from tests import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    jaccard,
    edge_case_documents,
    random_words,
    spot_signatures,
)
from tests.support import evaluate_expression, create_df, records, collect_tuples


def random_sentence(rng: random.Random, length: int) -> list[str]:
    stopwords = ["the", "Of", "is", "und"]
    return [
        rng.choice(stopwords) if rng.random() < 0.3 else w
        for w in random_words(rng, length)
    ]


@pytest.mark.parametrize(
    "chains", [ChainConfig(), ChainConfig(2, 3), ChainConfig(1, 1, ["is"])]
)
def test_similarity_matches_jaccard_of_signature_sets(spark, chains):
    rng = random.Random(27)
    originals = [random_sentence(rng, length) for length in [*range(1, 60), 30_000]]
    pairs = [
        (" ".join(words), ", ".join(apply_random_edits(rng, words, 1)))
        for words in originals
    ]
    pairs += [
        (text, other)
        for _, text in edge_case_documents()
        for other in (text, "one", None)
    ]
    pairs += [("the is", "w1 w2 the"), ("ÄRGER und Öl", "ärger UND öl!")]
    pairs_df = create_df(spark, "text string, old string", pairs)
    for row in records(fingerprint_texts(pairs_df, ["old"], chains=chains)):
        signatures = spot_signatures(row["text"], chains)
        old_signatures = spot_signatures(row["old"], chains)
        assert (row["n_signatures"], row["near_old"]) == (
            len(signatures),
            jaccard(signatures, old_signatures),
        )
        assert (row["fingerprint"] == row["old_fingerprint"]) == (
            signatures == old_signatures
        )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The harbour is closed to small boats until further notice tonight"
    rows = [
        (1, f"Home News Sport {article}"),
        (2, f"Login | Shop\n{article}.\nImprint"),
        (3, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"fingerprint": F.lit(1), "text_spots": F.lit(2)}
    )
    first_row, second_row, null_row = records(
        fingerprint_texts(docs_df).orderBy("doc_id")
    )
    assert (
        first_row["fingerprint"] == second_row["fingerprint"]
        and first_row["n_signatures"] == 3
    )
    assert (null_row["fingerprint"], null_row["text_spots"]) == ("", 2)
    assert all(first_row[name] == f"own {name}" for name in CONFLICTING_COLUMN_NAMES)


def test_parse_fingerprint_round_trips_signatures(spark):
    texts = [" ".join(random_sentence(random.Random(28), 500)), None]
    fingerprints_df = fingerprint_texts(
        create_df(spark, "text string", [(text,) for text in texts])
    )
    assert collect_tuples(
        fingerprints_df.select(
            parse_fingerprint("fingerprint") == extract_signatures("text")
        )
    ) == [(True,)] * len(texts)


def test_length_filter_prunes_pairs_below_threshold(spark):
    pairs_df = create_df(spark, "text string, old string", [("the w1", "a w2 the w1")])
    assert [
        fingerprint_texts(pairs_df, ["old"], t).first()["near_old"] for t in (0.5, 0.6)
    ] == [0.5, 0]
    sizes = range(1, 400)
    partitions = evaluate_expression(
        spark, length_partition(F.col("text").cast("int")), list(map(str, sizes))
    )
    pruned_pairs = [
        (a, b)
        for a, b in combinations(sizes, 2)
        if partitions[b - 1] - partitions[a - 1] > 1
    ]
    assert len(pruned_pairs) > 50_000 and all(a / b < 0.8 for a, b in pruned_pairs)


def brute_force_clusters(rows: list[tuple], threshold: float) -> Counter:
    signatures = [spot_signatures(text) for _, text in rows]
    indices = range(len(rows))
    edges = [
        (a, b) for a, b in combinations(indices, 2) if signatures[a] and signatures[b]
    ]
    edges = [
        (a, b) for a, b in edges if jaccard(signatures[a], signatures[b]) >= threshold
    ]
    expected = Counter()
    for members in brute_force.components([*edges, *zip(indices, indices)]):
        cluster_id = min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )
        expected.update(
            (rows[n][0], len(signatures[n]), cluster_id, len(members)) for n in members
        )
    return expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force_without_python_udfs(
    spark, threshold, monkeypatch, capsys
):
    rng = random.Random(29)
    original = random_sentence(rng, 150)
    footer = random_sentence(rng, 30)
    texts = [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(80)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for length in range(1, 60, 2):
        body = random_sentence(rng, length)
        texts += [body, body + footer, body[2:] + footer]
    rows = [
        *zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)),
        *edge_case_documents(),
    ]

    original_settle = spot_matching.settle
    monkeypatch.setattr(
        spot_matching, "settle", lambda df: df.explain() or original_settle(df)
    )
    clusters_df = cluster_by_signatures(documents(spark, rows), threshold, tile_nodes=7)
    assert Counter(collect_tuples(clusters_df)) == brute_force_clusters(rows, threshold)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_templated_pages_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(30)
    template = random_sentence(rng, 300)
    pages = [list(template) for _ in range(300)]
    for page in pages:
        page[5:288:12] = (f"slot{n}value{rng.randrange(3)}" for n in range(24))
    pages += [apply_random_edits(rng, page, 3) for page in pages[:20]]
    rows = list(enumerate(map(" ".join, pages)))

    candidate_counts = []
    original_links = spot_matching._links

    def links_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(spot_matching, "_links", links_spy)
    clusters_df = cluster_by_signatures(documents(spark, rows), tile_nodes=50)
    assert Counter(collect_tuples(clusters_df)) == brute_force_clusters(rows, 0.8)
    assert 20 <= sum(candidate_counts) < 0.01 * comb(len(rows), 2)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).isEmpty()
    assert cluster_by_signatures(documents(spark, [])).isEmpty()
