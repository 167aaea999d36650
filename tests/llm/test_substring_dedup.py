"""Test substring deduplication against a brute-force lookup of every window."""

import random
from collections import Counter

import pytest

from listingflow.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import corpus
from tests.llm.corpus import (
    assert_documents_retained,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
    words_of,
)
from tests.support import records


def make_overlapping_documents(window: int) -> list[tuple]:
    """Generate near-duplicates and shared excerpts at varied offsets, with lengths near ``window``."""
    rng = random.Random(window)
    passages = [random_words(rng, 3 * window) for _ in range(3)]
    texts = [
        apply_random_edits(rng, passages[0] * 2, num_edits) for num_edits in range(5)
    ]
    texts += [random_words(rng, 2 * window, vocabulary=2) for _ in range(10)]
    for _ in range(120):
        start = rng.randrange(2 * window)
        length = window + rng.choice([-1, 0, 0, 1, 20])
        excerpt = rng.choice(passages)[start : start + length]
        prefix, suffix = (random_words(rng, rng.randrange(limit)) for limit in (30, 3))
        texts.append(prefix + excerpt + suffix)
    return list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("window, fan_out", [(50, 100), (7, 100), (1, 100), (50, 3)])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr("listingflow.llm.exchange.MAX_FAN_OUT", fan_out)
    rows = make_overlapping_documents(window) + edge_case_documents()
    actual = records(
        remove_duplicate_substrings(documents(spark, rows), window, part_bytes=60_000)
    )
    expected = Counter(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
            *retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, corpus.deduplicate_substrings(rows, window)
        )
    )
    assert expected == Counter(
        (
            row["doc_id"],
            row["cut"]["n_words"],
            row["cut"]["n_removed"],
            *words_of(row["text"]),
        )
        for row in actual
    )

    words_by_id = {doc_id: words_of(text) for doc_id, text in reversed(rows)}
    for row in actual:
        for start, length, source_id, source_start in map(
            dict.values, row["cut"]["repeats"]
        ):
            assert length >= window and source_id < row["doc_id"]
            duplicate_span = words_by_id[row["doc_id"]][start : start + length]
            assert (
                duplicate_span
                == words_by_id[source_id][source_start : source_start + length]
            )


def test_duplicate_spans_are_maximal_and_remaining_bytes_are_preserved(spark):
    rows = [
        (1, "x a b c d e"),
        (2, " Hi\tthere\na b\nc d e  bye \n"),
        (3, "A b c"),
        (4, "c d e"),
    ]
    rows += [(5, None), (6, "p q r p q r")]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window=3, report="report"
    )
    assert_documents_retained(
        deduped_df.drop("report"),
        list((dict(rows) | {2: " Hi\tthere\nbye \n", 4: ""}).items()),
    )
    assert list(map(tuple, deduped_df.where("doc_id = 2").first().report.repeats)) == [
        (2, 5, 1, 1)
    ]


def test_texts_are_shuffled_once(spark, tmp_path, capsys):
    documents(spark, make_overlapping_documents(7)).write.parquet(
        str(tmp_path / "docs")
    )
    deduped_df = remove_duplicate_substrings(
        spark.read.parquet(str(tmp_path / "docs")), window=7, part_bytes=10_000
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
