"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import random
from collections import Counter

import pytest

from listingflow.llm.decontamination import (
    MAX_INDEX_BYTES,
    find_benchmark_overlap,
    drop_contaminated,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_documents_retained,
    documents,
    edge_case_documents,
    random_words,
)
from tests.support import create_df, records, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the following is the largest planet of the solar system?"


@pytest.mark.parametrize(
    "index_bytes", [MAX_INDEX_BYTES, 1500], ids=["at once", "in shares"]
)
def test_benchmark_overlap_matches_brute_force(spark, index_bytes):
    rng = random.Random(11)
    passages = [
        random_words(rng, length, vocabulary=40)
        for length in [*range(1, 14), *[30] * 20]
    ]
    items = list(enumerate(map(" ".join, passages)))
    items += [(100, items[20][1]), items[21], (21, "Don't 🔥")]
    items += [(None, "one"), (101, None), (102, "?!")]
    rows = edge_case_documents()
    for doc_id in range(150):
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage)) // 2 :][
            : rng.choice([9, 10, 11, 30])
        ]
        words = (
            random_words(rng, rng.randrange(4), 40)
            + excerpt * 2
            + random_words(rng, doc_id % 3, 40)
        )
        rows.append((doc_id, rng.choice([" ", "_", ", ", "\n"]).join(words).upper()))
    # An n-gram split across two documents must not match.
    rows += [(200, " ".join(passages[-1][:5])), (201, " ".join(passages[-1][5:10]))]

    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    overlap_df = find_benchmark_overlap(
        documents(spark, rows), benchmark, index_bytes=index_bytes
    )
    actual = Counter()
    for row in records(overlap_df):
        matched_positions = frozenset(
            pos for span in row["spans"] for pos in range(*span.values())
        )
        assert row["n_hit"] == len(matched_positions)
        actual[
            row["doc_id"], row["n_words"], matched_positions, tuple(row["item_ids"])
        ] += 1
    assert actual == Counter(corpus.find_benchmark_matches(rows, items, 10))


def test_lower_containment_matches_passage_with_one_changed_word(spark):
    edited_question = QUESTION.replace("largest", "biggest")
    docs = documents(
        spark,
        [
            (1, f"Quiz: {edited_question}"),
            (2, edited_question.replace("following", "next")),
        ],
    )
    overlap_df = find_benchmark_overlap(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(7, QUESTION)]), containment=0.75
    )
    actual = sorted(collect_tuples(overlap_df.select("doc_id", "n_hit", "item_ids")))
    assert actual == [(1, 12, ["7"]), (2, 0, [])]


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (1, "the largest planet"),
        (2, None),
        (3, ""),
        (None, "ok"),
        (4, "ok"),
        (4, "ok"),
    ]
    contaminated_rows = [
        (1, f"Quiz: {QUESTION}"),
        (None, QUESTION),
        (5, QUESTION),
        (5, QUESTION),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    assert_documents_retained(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [(7, QUESTION)])),
        clean_rows,
    )
    assert_documents_retained(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [])),
        clean_rows + contaminated_rows,
    )
