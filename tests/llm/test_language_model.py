"""Test the GRU language model's gradients, probabilities and training."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from listingflow.llm import gru
from listingflow.llm.gru import END, Network, ModelShape
from listingflow.llm.language_model import score_documents, train_language_model
from listingflow.llm.words import LOWER_CASE, split_words
from tests.llm.corpus import documents, edge_case_documents, words_of
from tests.support import assert_same_rows, records

SMALL_SHAPE = ModelShape(classes=3, members=4, hidden=5)


@pytest.fixture
def network() -> Network:
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(0, 0.5, len(Network(SMALL_SHAPE).flat)),
    )


def make_long_range_dependency_lines(rng: random.Random) -> list[str]:
    """Generate synthetic lines whose first word determines the last, across two filler words."""
    topics = rng.choices(range(6), k=10)
    return [
        word
        for topic in topics
        for word in (f"open{topic}", "and", "then", f"close{topic}")
    ]


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(9)
    return [
        (n, " ".join(make_long_range_dependency_lines(rng))) for n in range(8000)
    ] + edge_case_documents()


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        documents(spark, training_rows).coalesce(2), ModelShape(4, 8, 16)
    )


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([3, 7, END, 11, 3, 5, END], np.uint8)
    offsets = np.array([0, 3, 7])
    state = np.zeros((1, SMALL_SHAPE.hidden), np.float32)
    grad, _ = network.gradient(np.roll(symbols, 1)[:, None], symbols[:, None], state)

    def loss(weights: np.ndarray) -> float:
        return (
            -Network(SMALL_SHAPE, weights)
            .log_probabilities(symbols, offsets)
            .mean(dtype=float)
        )

    steps = np.eye(len(network.flat)) * 0.01
    numerical_grad = [
        (loss(network.flat + step) - loss(network.flat - step)) / 0.02 for step in steps
    ]
    assert grad.flat == pytest.approx(numerical_grad, abs=2e-4)


def test_batch_gradient_is_mean_of_per_sequence_gradients(network, monkeypatch):
    inputs, targets = np.random.default_rng(3).integers(
        0, SMALL_SHAPE.symbols, (2, 9, 4)
    )
    state = (
        np.random.default_rng(4)
        .uniform(-1, 1, (4, SMALL_SHAPE.hidden))
        .astype(np.float32)
    )
    sequence_grads = [
        network.gradient(inputs[:, [n]], targets[:, [n]], state[[n]])[0]
        for n in range(4)
    ]
    monkeypatch.setattr(gru, "_LOGITS_AT_ONCE", 5)
    monkeypatch.setattr(gru, "_SAFE_LOGIT", 0)
    batch_grad, _ = network.gradient(inputs, targets, state)
    assert batch_grad.flat == pytest.approx(
        sum(grad.flat for grad in sequence_grads) / 4, abs=1e-6
    )


def test_large_logits_do_not_overflow(network):
    symbols = np.array([5, 9, 2, END])
    offsets = np.array([0, 4])
    expected = network.log_probabilities(symbols, offsets)
    network.to_class[:, -1] += 200
    network.to_member[:, -1] -= 150
    assert network.log_probabilities(symbols, offsets) == pytest.approx(
        expected, abs=1e-3
    )


def test_factored_softmax_sums_to_one(network):
    sequences = np.array([[5, 9, symbol, END] for symbol in range(SMALL_SHAPE.symbols)])
    log_probs = network.log_probabilities(
        sequences.ravel(), np.arange(len(sequences) + 1) * 4
    )
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1, abs=1e-5)


def test_document_probability_is_independent_of_windowing_and_batching(
    network, monkeypatch
):
    symbols = np.append(
        np.random.default_rng(1).integers(1, SMALL_SHAPE.symbols, 50), END
    )
    single_log_probs = network.log_probabilities(symbols, np.array([0, 51]))
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    batch_log_probs = network.log_probabilities(
        np.r_[4, END, symbols, END], np.array([0, 2, 53, 54])
    )
    assert batch_log_probs[2:53] == pytest.approx(single_log_probs, abs=1e-5)


def test_token_counts_and_unigram_score_are_exact(spark, training_rows, model):
    def tokenize(text: str | None) -> list:
        return [*words_of(text, lower=True), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    rows = [*edge_case_documents(), (1, "AND never seen")]
    scored_df = score_documents(documents(spark, rows), model, part_bytes=100_000)
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokenize(text)
            ),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(-math.inf < row["score"] < 0 for row in records(scored_df))


def test_model_learns_long_range_dependency(spark, model):
    rng = random.Random(10)
    valid_words = make_long_range_dependency_lines(rng)
    corrupted_words = [
        word if i % 4 == 3 else valid_words[i]
        for i, word in enumerate(make_long_range_dependency_lines(rng))
    ]
    rows = [(1, " ".join(valid_words)), (2, " ".join(corrupted_words))]
    valid_row, corrupted_row = records(
        score_documents(documents(spark, rows), model).orderBy("doc_id")
    )
    assert valid_row["score"] > 0.4 * valid_row["base_score"]
    assert valid_row["score"] > corrupted_row["score"] + 5


def test_scores_match_word_by_word_reference(spark, training_rows, model):
    network = Network(model.shape, model.weights)
    counts = Counter(
        word for _, text in training_rows for word in words_of(text, lower=True)
    )

    def encode_words(words: list[str]) -> list[int]:
        text = pa.array([" ".join(words)])
        return model.symbols.of(text, split_words(text, LOWER_CASE)).tolist()

    symbol_counts = Counter(range(1, 1 + model.symbols.groups))
    for symbol, count in zip(encode_words(list(counts)), counts.values()):
        symbol_counts[symbol] += count + 1

    def softmax_probability(logits: np.ndarray, index: int) -> float:
        return math.exp(logits[index]) / np.exp(logits).sum()

    def log10_probability(words: list[str]) -> float:
        state = np.zeros(model.shape.hidden)
        prev_symbol = END
        total = 0.0
        for word, symbol in zip([*words, None], [*encode_words(words), END]):
            input_proj = (
                np.append(network.embeddings[prev_symbol], 1.0) @ network.inputs
            )
            hidden_proj = state @ network.recurrent
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            (class_id, member_id), prev_symbol = (
                divmod(symbol, model.shape.members),
                symbol,
            )
            prob = softmax_probability(
                np.append(state, 1) @ network.to_class[0], class_id
            )
            prob *= softmax_probability(
                np.append(state, 1) @ network.to_member[class_id], member_id
            )
            total += math.log10(
                prob * (counts[word] + 1) / symbol_counts[symbol] if word else prob
            )
        return total

    texts = [
        " ".join(make_long_range_dependency_lines(random.Random(11))) + " AND unseen",
        *dict(edge_case_documents()).values(),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = records(score_documents(docs_df, model).orderBy("doc_id"))
    expected = [log10_probability(words_of(text, lower=True)) for text in texts]
    assert [row["score"] for row in actual] == pytest.approx(expected, rel=1e-4)


def test_weights_are_independent_of_input_partitioning(spark, training_rows):
    docs_df = documents(spark, training_rows[7000:])
    baseline, *other_models = (
        train_language_model(
            docs_df.repartition(num_partitions),
            SMALL_SHAPE,
            turns=2,
            lesson_tokens=20_000,
        )
        for num_partitions in (1, 4, 16)
    )
    assert (
        baseline.weights != Network.from_counts(SMALL_SHAPE, baseline.masses).flat
    ).any()
    for other in other_models:
        assert (other.weights == baseline.weights).all() and (
            other.masses == baseline.masses
        ).all()


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    untrained_model = train_language_model(documents(spark, []))
    [row] = records(
        score_documents(documents(spark, [(1, "new words")]), untrained_model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert -math.inf < row["score"] < 0
