"""Document scoring with a recurrent language model trained on the corpus itself.

The network predicts *symbols*: an end-of-document marker, one symbol per frequent word, and suffix
groups for all other words. Within a group, a word's probability is proportional to its add-one
smoothed count in the training corpus, so the model supports any vocabulary size. The counts stay in
a distributed table; only the fixed-size network is broadcast.

Training runs for one epoch, split into a few rounds. Documents are hash-partitioned into *shards*
of roughly equal size, in a deterministic order. In each round, replicas of the network train on one
shard each and their weights are averaged. The model therefore depends only on the documents, not on
the file layout or the number of tasks or cores.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import HashIndex, distinct, segment_sums
from listingflow.llm.exchange import PARTITION_BYTES, PartitionedCorpus, Entries
from listingflow.llm.gru import END, Network, ModelShape
from listingflow.llm.tasks import (
    broadcast,
    select_id_and_text,
    map_batches,
    map_partitions,
    settle,
    sum_vectors,
)
from listingflow.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    to_binary_array,
    hash_spans,
    split_words,
    get_text_buffer,
)
from listingflow.session import MAX_SHUFFLE_PARTITIONS
from listingflow.workspace import keep_as_parquet

TRAINING_ROUNDS = 4
TOKENS_PER_SHARD = 600_000
WINDOW_TOKENS = 16
LEARNING_RATE = 0.02

_SUFFIX_BYTES = 3

# The batch size (parallel sequences, or lanes) is chosen to give about this many updates per shard.
_NUM_UPDATES = 100
_FEWEST_LANES, _MOST_LANES = 32, 500

# Each replica's contribution is rounded to a multiple of this, so the sum is order-independent.
_QUANTIZATION_STEP = 2.0**-40

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class SymbolVocabulary(NamedTuple):
    """Maps words to symbol ids: 0 is ``END``, then the suffix ``groups``, then ``common`` words."""

    groups: int
    common: HashIndex

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every symbol id."""
        return np.min_scalar_type(self.groups + len(self.common.keys))

    def of(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return the symbol id of each word."""
        symbols = self.common.find(words.hashes) + 1 + self.groups
        rare_indices = np.flatnonzero(symbols == self.groups)
        symbols[rare_indices] = _assign_group_symbols(
            self.groups, texts, words, rare_indices
        )
        return symbols.astype(self.dtype)


class LanguageModel(NamedTuple):
    """A trained model: word ``counts`` by hashed ``key``, corpus totals and network weights.

    ``masses`` holds, for each symbol, the sum of the add-one smoothed counts of its words.
    """

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    symbols: SymbolVocabulary
    masses: np.ndarray
    shape: ModelShape
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    turns: int = TRAINING_ROUNDS,
    window: int = WINDOW_TOKENS,
    learning_rate: float = LEARNING_RATE,
    lesson_tokens: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network for one epoch.

    Texts are split on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit
    hashes. Each row also contributes one end token. Null texts are treated as empty, and duplicate
    rows are counted each time. Texts are not truncated, other columns are ignored, and empty input
    produces a model with an empty vocabulary.
    """
    docs = select_id_and_text(docs)
    groups = max(shape.symbols // 4, 1)
    partial_counts = map_batches(
        docs, partial(_count_words, groups), "key bigint, symbol int, n bigint"
    )
    counts = settle(partial_counts.groupBy("key", "symbol").agg(F.sum("n").alias("n")))
    symbol_totals = np.zeros((2, shape.symbols), np.int64)
    for symbol, *totals in (
        counts.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    ):
        symbol_totals[:, symbol] = totals
    n_tokens, vocab_size = symbol_totals.sum(axis=1).tolist()

    counts = counts.where(F.col("symbol") != END)
    top_words = _get_most_frequent_words(counts, shape.symbols - groups - 1)
    keys, top_groups, top_counts = (column.to_numpy() for column in top_words.columns)
    order = np.argsort(keys.view(np.uint64))
    symbols = SymbolVocabulary(groups, HashIndex.of(keys.view(np.uint64)[order]))
    masses = symbol_totals.sum(axis=0) - np.bincount(
        top_groups, top_counts + 1, shape.symbols
    )
    masses[1 + groups :][: len(keys)] = top_counts[order] + 1
    # Reserve probability mass for one unseen word in each group.
    masses[1 : 1 + groups] += 1
    masses[END] = symbol_totals[0, END] + 1

    weights = Network.from_counts(shape, masses).flat
    rates = np.linspace(learning_rate, learning_rate / 10, turns + 1)
    shards = _build_training_shards(
        docs, symbols, turns, ceil(n_tokens / turns / lesson_tokens) or 1
    )
    for round_index in range(turns):
        shared = broadcast(docs.sparkSession, (symbols.dtype, shape, weights))
        train = partial(
            _train_partition,
            shared,
            window,
            tuple(rates[round_index : round_index + 2]),
            n_tokens,
        )
        round_shards = shards.where(F.col("turn") == round_index).select("symbols")
        total = sum_vectors(
            map_partitions(round_shards, train, "vector binary", heavy="symbols")
        )
        shared.destroy()
        if total[0]:
            weights = (total[1:] / total[0]).astype(np.float32)
    n_documents = int(symbol_totals[0, END])
    return LanguageModel(
        counts.select("key", "n"),
        n_documents,
        n_tokens,
        vocab_size,
        symbols,
        masses,
        shape,
        weights,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, part_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text and its end token, with the hidden
    state carried across the whole text. ``base_score`` is the log10 probability under an add-one
    unigram model with the same counts, and ``n_known`` is the number of tokens seen in training. A
    null or empty text consists of just the end token. Scores depend only on the row's untruncated
    text, not its id, so duplicate rows get identical results. Other columns are ignored, and empty
    input returns no rows.
    """
    corpus = PartitionedCorpus(select_id_and_text(docs), part_bytes)
    counts = corpus.answer(
        corpus.ask(_distinct_word_hashes), _look_up_counts, model.counts
    )
    shared = broadcast(docs.sparkSession, model._replace(counts=None))
    return corpus.apply(partial(_score_partition, shared), _SCORES_SCHEMA, counts)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, using a count histogram to prune the rest before sorting."""
    histogram = (
        counts.groupBy(F.floor(8 * F.log2("n"))).agg(F.min("n"), F.count("*")).collect()
    )
    min_count, n_covered = 0, 0
    for _, bin_min, n_words in sorted(histogram, reverse=True):
        if n_covered < limit:
            min_count = bin_min
            n_covered = n_covered + n_words
    return (
        counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "key")
        .limit(limit)
        .toArrow()
    )


def _assign_group_symbols(
    groups: int, texts: pa.Array, words: TokenizedTexts, indices: np.ndarray
) -> np.ndarray:
    sizes = np.minimum(words.sizes[indices], _SUFFIX_BYTES)
    starts = words.starts[indices] + words.sizes[indices] - sizes
    suffix_hashes = hash_spans(bytes(get_text_buffer(texts)[0]).lower(), starts, sizes)
    return 1 + (suffix_hashes % np.uint64(groups)).astype(np.int32)


def _count_words(groups: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each distinct word's suffix group and count, preceded by one row for end tokens."""
    words = split_words(batch["text"], LOWER_CASE)
    keys, counts = distinct(words.hashes)
    occurrence_indices = np.empty(len(keys), np.int64)
    occurrence_indices[HashIndex.of(keys).find(words.hashes)] = np.arange(
        len(words.hashes)
    )
    return pa.record_batch(
        {
            "key": np.insert(keys.view(np.int64), 0, 0),
            "symbol": np.insert(
                _assign_group_symbols(groups, batch["text"], words, occurrence_indices),
                0,
                END,
            ),
            "n": np.insert(counts, 0, len(batch)),
        }
    )


def _build_training_shards(
    docs: DataFrame, symbols: SymbolVocabulary, turns: int, shards_per_round: int
) -> DataFrame:
    """Persist one row per shard with its concatenated ``symbols`` and training round (``turn``)."""
    hashed_docs = docs.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    n_shards = turns * shards_per_round
    shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
    concatenated = F.expr("listagg(symbols) WITHIN GROUP (ORDER BY draw)").alias(
        "symbols"
    )
    shards = (
        map_batches(
            hashed_docs, partial(_encode_batch, symbols), "draw bigint, symbols binary"
        )
        .withColumn("lesson", shard_id)
        .repartitionById(min(n_shards, MAX_SHUFFLE_PARTITIONS), F.col("lesson"))
        .groupBy("lesson")
        .agg(concatenated)
    )
    return keep_as_parquet(shards.withColumn("turn", F.col("lesson") % turns), "turn")


def _encode_batch(symbols: SymbolVocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], LOWER_CASE)
    stream = np.insert(symbols.of(batch["text"], words), words.bounds[1:], END)
    offsets = (words.bounds + np.arange(len(words.bounds))) * stream.itemsize
    encoded = to_binary_array(stream, offsets).cast(pa.binary())
    return pa.record_batch({"draw": batch["draw"], "symbols": encoded})


def _train_partition(
    shared: Broadcast,
    window: int,
    rates: tuple[float, float],
    all_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one replica per shard and yield the partial sums for a token-weighted average.

    The vector holds the sum of the shards' token fractions, followed by the sum of their network
    weights scaled by those fractions, both in units of ``_QUANTIZATION_STEP``.
    """
    dtype, shape, weights = shared.value
    total = np.zeros(1 + len(weights))
    for shard in (shard for batch in batches for shard in batch["symbols"].to_pylist()):
        network = Network(shape, weights)
        stream = np.frombuffer(shard, dtype)
        batch_size = min(
            max(len(stream) // (window * _NUM_UPDATES), _FEWEST_LANES), _MOST_LANES
        )
        network.train(stream, batch_size, window, rates)
        total += np.rint(
            np.append(1.0, network.flat)
            * (len(stream) / all_tokens / _QUANTIZATION_STEP)
        )
    yield pa.record_batch({"vector": [total.tobytes()]})


def _distinct_word_hashes(docs: pa.Table) -> Entries:
    return distinct(split_words(docs["text"], LOWER_CASE).hashes)[:1]


def _look_up_counts(entries: Entries, counts: pa.Table) -> tuple[np.ndarray, Entries]:
    keys = counts["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    indices = HashIndex.of(keys[order]).find(entries[0])
    return indices >= 0, [np.append(counts["n"].to_numpy()[order], 0)[indices]]


def _score_partition(
    shared: Broadcast, docs: pa.Table, answers: Entries | None
) -> pa.Table:
    model = shared.value
    words = split_words(docs["text"], LOWER_CASE)
    keys, counts = answers or np.empty((2, 0), np.int64)
    indices = HashIndex.of(keys.view(np.uint64)).find(words.hashes)
    log_counts = np.log10(np.append(counts, 0) + 1)[indices]
    base_scores = segment_sums(log_counts, words.bounds, float) + np.log10(
        model.documents + 1
    )
    base_scores -= (words.counts + 1) * np.log10(
        model.tokens + model.distinct_tokens + 1
    )

    symbols = model.symbols.of(docs["text"], words)
    word_log_probs = log_counts - np.log10(np.maximum(model.masses, 1))[symbols]
    stream = np.insert(symbols, words.bounds[1:], END)
    offsets = words.bounds + np.arange(len(words.bounds))
    symbol_log_probs = Network(model.shape, model.weights).log_probabilities(
        stream, offsets
    )
    scores = segment_sums(symbol_log_probs, offsets, float) / np.log(10) + segment_sums(
        word_log_probs, words.bounds, float
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": words.counts + 1,
            "n_known": segment_sums(indices >= 0, words.bounds) + (model.documents > 0),
            "base_score": base_scores,
            "score": scores,
        }
    )
