"""Test periodic run detection against a brute-force search over all periods and offsets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingflow.llm.arrays import mix64
from listingflow.llm.periodic_runs import (
    Runs,
    SquareDetector,
    collapse_runs,
    most_repeated_run,
)
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_documents,
    random_words,
    words_of,
)
from tests.support import records, collect_tuples


def to_run_tuples(*run_batches: Runs) -> list[tuple]:
    runs = zip(*(column.tolist() for column in Runs.joined(*run_batches)))
    return sorted((start, end - start, period) for start, end, period in runs)


def hash_symbols(symbols: list[int]) -> np.ndarray:
    return mix64(np.array(symbols, np.uint64) + np.uint64(1))


def repetitive_sequences() -> list[list[int]]:
    rng = random.Random(21)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 300:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(2100)]
    nested = (([0] * 5 + [1]) * 4 + [2]) * 5
    interrupted_run = [0] * 70 + [1] + [0] * 70
    random_sequences = [
        rng.choices(range(alphabet_size), k=n)
        for alphabet_size in (1, 2, 3)
        for n in range(0, 120, 7)
    ]
    return [fibonacci, thue_morse, nested, interrupted_run, *random_sequences]


@pytest.mark.parametrize("stride", [5, 64, 10_000])
def test_finds_all_runs_regardless_of_chunk_size(stride):
    for symbols in repetitive_sequences():
        detector = SquareDetector(len(symbols), len(symbols) // 2)
        chunks = (symbols[i : i + stride] for i in range(0, len(symbols), stride))
        completed_runs = [detector.append(hash_symbols(chunk)) for chunk in chunks]
        assert to_run_tuples(*completed_runs, detector.growing) == sorted(
            corpus.find_periodic_runs(symbols, 2, 2)
        )


def test_reports_square_as_soon_as_it_is_complete():
    symbols = random.Random(22).choices(range(2), k=60) * 2
    detector = SquareDetector(len(symbols), len(symbols) // 2)
    completed_runs = []
    for prefix_length, symbol in enumerate(symbols, 1):
        completed_runs.append(detector.append(hash_symbols([symbol])))
        expected = corpus.find_periodic_runs(symbols[:prefix_length], 2, 2)
        assert to_run_tuples(*completed_runs, detector.growing) == sorted(expected)


@pytest.mark.parametrize("period", [1, 2, 3, 6, 7, 14, 15, 30, 31])
def test_detects_single_square_at_every_offset(period):
    for offset in range(17):
        symbols = [*range(100, 100 + offset), *range(period), *range(period), 99]
        runs = SquareDetector(len(symbols), period).append(hash_symbols(symbols))
        assert to_run_tuples(runs) == [(offset, 2 * period, period)]


@pytest.mark.parametrize("min_length, min_exponent", [(6, 4), (1, 2), (10, 2.5)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length, min_exponent):
    rng = random.Random(23)
    texts = [[f"w{n}" for n in symbols[:400]] for symbols in repetitive_sequences()]
    for period in range(1, 40):
        repeated_words = random_words(rng, period) * 6
        texts += [
            random_words(rng, rng.randrange(9))
            + repeated_words[: rng.randint(3, 5) * period]
        ] * 2
    rows = [*enumerate(map(" ".join, texts)), (-1, "a A a a\ta\n\na a\xa0a")]
    rows += [row for row in edge_case_documents() if len(row[1] or "") < 30_000]
    result_df = collapse_runs(
        documents(spark, rows), min_length, min_exponent, report="cut"
    )
    assert set(result_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMN_NAMES}

    expected = Counter()
    for doc_id, text in rows:
        runs = corpus.find_periodic_runs(words_of(text), min_length, min_exponent)
        retained_words = corpus.collapsed(words_of(text), runs)
        expected[
            doc_id,
            text is None,
            *retained_words,
            len(words_of(text)) - len(retained_words),
            *runs,
        ] += 1
    actual = Counter()
    for row in records(result_df):
        runs = (tuple(run.values()) for run in row["cut"]["runs"])
        text = row["text"]
        actual[
            row["doc_id"], text is None, *words_of(text), row["cut"]["n_dropped"], *runs
        ] += 1
    assert actual == expected


def test_collapses_very_long_and_interrupted_runs(spark):
    phrase = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (1, "go " * 300_000),
        (2, f"{phrase} " * 4),
        (3, "stop ".join(["go " * 100_000] * 2)),
    ]
    actual = records(collapse_runs(documents(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in actual] == ["go ", f"{phrase} ", "go stop go "]
    assert actual[1]["repetition"]["runs"] == [
        {"start": 0, "length": 200_000, "period": 50_000}
    ]


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    rows = [(1, "a b " * 5 + "c d " * 7 + "e " * 7), (2, "nothing repeats")]
    top_run_col = most_repeated_run(F.col("repetition.runs"))
    result_df = (
        collapse_runs(documents(spark, rows))
        .select("doc_id", top_run_col)
        .orderBy("doc_id")
    )
    assert collect_tuples(result_df) == [
        (1, {"start": 10, "length": 14, "period": 2}),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
