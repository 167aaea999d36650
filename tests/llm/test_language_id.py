"""Test language identification against a reference kernel and on held-out documents."""

import random
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from listingflow.llm import language_id, queries
from listingflow.llm.language_id import fit_language_classifier, predict_languages
from listingflow.llm.sampling import stratified_sample
from tests.llm.corpus import documents, edge_case_documents
from tests.support import create_df, records, collect_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["str", "öng", "ka"],
    "cc": ["да", "нет", "же"],
}


def random_sentence(rng: random.Random, lang: str, length: int = 6) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(length))


def cosine_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def byte_ngrams(text: str) -> set[bytes]:
        data = text.lower().encode()
        return {data[i : i + n] for n in (1, 2, 3, 4) for i in range(len(data) - n + 1)}

    rows = list(map(byte_ngrams, left_texts))
    columns = list(map(byte_ngrams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(12)
    return [
        (n, random_sentence(rng, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
    ]


@pytest.fixture(scope="module")
def classifier(spark, examples):
    invalid_rows = [
        (50, None, "dd"),
        (51, "kalo", None),
        (52, "123", "ee"),
        (None, "x", "ff"),
    ]
    return fit_language_classifier(
        create_df(spark, LABELLED_SCHEMA, [*examples, examples[0], *invalid_rows]),
        ridge=0.1,
    )


@pytest.mark.parametrize("folded_cells", [10**6, 60])
def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, examples, classifier, monkeypatch, folded_cells
):
    monkeypatch.setattr(language_id, "_CELLS", folded_cells)
    rng = random.Random(13)
    test_texts = [random_sentence(rng, lang, 2).upper() for lang in [*SYLLABLES] * 5]
    train_texts = [text for _, text, _ in examples]
    targets = np.array(
        [[lang == name for name in SYLLABLES] for _, _, lang in examples], float
    )
    duals = np.linalg.solve(
        cosine_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    expected_scores = cosine_kernel(test_texts, train_texts) @ duals

    predictions_df = predict_languages(
        documents(spark, list(enumerate(test_texts))), classifier
    )
    _, langs, scores = zip(*sorted(collect_tuples(predictions_df)))
    assert list(langs) == [*SYLLABLES] * 5
    assert scores == pytest.approx(expected_scores.max(axis=1).clip(0, 1), abs=1e-3)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    mixed_language_text = "lo " * 50_000 + random_sentence(random.Random(1), "cc", 40)
    rows = [
        *edge_case_documents(),
        (1, "12 + ١٢ 🔥"),
        (2, mixed_language_text),
        (3, "д"),
    ]
    actual = collect_tuples(predict_languages(documents(spark, rows), classifier))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, _, score in actual)
    expected_undetermined = [
        (n, "und", 0) for n, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert sorted((row for row in actual if row[1] == "und"), key=str) == sorted(
        expected_undetermined, key=str
    )
    assert [lang for n, lang, _ in actual if n in (2, 3)] == ["cc", "cc"]


def test_predicts_undetermined_without_training_examples(spark):
    untrained_model = fit_language_classifier(
        create_df(spark, LABELLED_SCHEMA, [(1, "kalo", None)])
    )
    assert collect_tuples(
        predict_languages(documents(spark, [(1, "kalo")]), untrained_model)
    ) == [(1, "und", 0)]


def test_fits_100_languages_with_bounded_memory(spark):
    rng = random.Random(14)
    letters = [chr(code) for code in range(0x100, 0x250)]
    # Each synthetic language has its own randomly sampled alphabet.
    alphabets = [rng.sample(letters, 25) + [" "] * 4 for _ in range(100)]
    sizes = [400_000] * 3 + [900] * 2597
    rows = [
        (n, "".join(rng.choices(alphabets[n % 100], k=size)), f"l{n % 100}")
        for n, size in enumerate(sizes)
    ]
    docs_df = create_df(spark, LABELLED_SCHEMA, rows)
    tracemalloc.start()
    model = fit_language_classifier(docs_df.where("doc_id < 2400"))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 250 * 1024**2
    assert sum(array.nbytes for array in (*model.landmarks, model.duals)) < 20 * 1024**2
    actual = collect_tuples(predict_languages(docs_df.where("doc_id >= 2400"), model))
    assert sorted(row[:2] for row in actual) == [row[::2] for row in rows[2400:]]


def test_stratified_sample_is_capped_per_label_and_weighted(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 5 AS label"
    )
    counts_df = (
        stratified_sample(docs_df, docs_df, per_label=20)
        .groupBy("label", "weight")
        .count()
    )
    assert sorted(collect_tuples(counts_df)) == [(False, 2995 / 20, 20), (True, 1, 5)]


def test_accuracy_on_held_out_documents(spark, samples):
    ground_truth = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pydict()
    lang_by_doc_id = dict(zip(ground_truth["doc_id"], ground_truth["lang"]))
    predictions = records(
        queries.languages(spark, str(samples / "sf0.01")).where("held_out")
    )
    assert (
        np.mean(
            [row["lang_pred"] == lang_by_doc_id[row["doc_id"]] for row in predictions]
        )
        >= 0.98
    )
