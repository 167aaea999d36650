"""Toxicity scoring by k-nearest neighbours, using exact cosine similarity of TF-IDF vectors.

Every word is a term, weighted as described in :mod:`listingflow.llm.word_weights`. The labelled
examples are serialized into size-bounded *shards* stored in a table. Each task indexes one shard at
a time and queries it with its input texts, and the per-shard neighbours are then merged. Terms
missing from the first shard still count towards a text's norm, so their weights come from a join.

The neighbours cast a distance-weighted vote: a toxic example contributes its similarity, and any
other contributes 0. Platt scaling converts the vote to a probability. It is fitted on out-of-fold
votes, and each held-out fold is also excluded from indicative term selection to avoid leakage.
"""

import io
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    HashIndex,
    Sparse,
    sizes_to_offsets,
    slices,
    segment_sums,
)
from listingflow.llm.block_max import BlockMaxIndex
from listingflow.llm.sampling import stratified_sample
from listingflow.llm.tasks import (
    select_id_and_text,
    identity,
    to_list_array,
    map_partitions,
    release_memory,
    settle,
    unique_column_name,
)
from listingflow.llm.word_weights import (
    NUM_FOLDS,
    WordWeights,
    compute_word_weights,
    partial_document_frequencies,
)
from listingflow.llm.words import ALPHANUMERIC, term_counts
from listingflow.operators.skew import broadcast_if_small, skew_safe_join

EXAMPLES_PER_LABEL = 2_000
NUM_NEIGHBOURS = 7
TOXICITY_THRESHOLD = 0.7

# Weight multiplier for indicative terms, relative to other terms with the same IDF.
INDICATIVE_TERM_BOOST = 15.0

# Bytes of example text per shard. The serialized shard is about this size; its index is 5x larger.
SHARD_BYTES = 16 * 1024**2

# Added to every distance, so that an identical example does not get infinite weight.
MIN_DISTANCE = 0.05

# Count terms in chunks of this size to leave most of a task's memory for the index.
_CHUNK_BYTES = 1024**2

# Dot products are negated so that an ascending sort puts the nearest first and breaks ties by id.
_NEAREST_FIELD = (
    "nearest array<struct<negated: double, doc_id: bigint, toxic: boolean>>"
)
_SEARCH_RESULT_SCHEMA = (
    f"doc_id bigint, text_hash bigint, {_NEAREST_FIELD}, squares double, "
    "other_terms array<bigint>, other_counts array<int>"
)


class ToxicityModel(NamedTuple):
    """A fitted k-NN model: serialized ``shards`` and the ``calibration`` intercept and slope."""

    weights: WordWeights
    emphasis: float
    shards: DataFrame
    shard_count: int
    neighbours: int
    calibration: tuple[float, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    neighbours: int = NUM_NEIGHBOURS,
    emphasis: float = INDICATIVE_TERM_BOOST,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit a model on at most ``examples_per_label`` documents per class (toxic and non-toxic).

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); extra columns in either table are ignored. A
    term with frequency tf has weight (1 + ln tf) times its IDF over all ``docs``, labelled or not,
    times ``emphasis`` if it is indicative of toxicity. An emphasis of 1 gives plain TF-IDF.

    Examples are never truncated; more text only produces more shards. Null ids, labels and texts
    are ignored, duplicate labels and texts count once, and documents with conflicting labels are
    treated as unlabelled. Empty inputs produce a model that scores every text 0.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    unanimous_label = F.when(F.min("label") == F.max("label"), F.max("label")).alias(
        "label"
    )
    examples = stratified_sample(
        docs, binary_labels.groupBy("doc_id").agg(unanimous_label), examples_per_label
    )
    [total_bytes] = examples.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    shard_count = ceil(total_bytes / shard_bytes)
    examples = examples.withColumns(
        {
            "fold": F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)),
            "shard": F.pmod(F.hash("doc_id"), F.lit(max(shard_count, 1))),
        }
    )
    weights = compute_word_weights(select_id_and_text(docs), examples)
    shard_terms = (
        partial_document_frequencies(examples, F.col("shard"))
        .select("group", "term")
        .distinct()
    )
    cogrouped = examples.groupBy("shard").cogroup(
        weights.added_to(shard_terms).groupBy("group")
    )
    shards = settle(
        cogrouped.applyInArrow(_serialize_shard, "shard int, packed binary")
    )
    model = ToxicityModel(
        weights, emphasis, shards, shard_count, neighbours, (-np.inf, 0.0)
    )
    return model._replace(calibration=_fit_calibration(model)) if shard_count else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1), ``evidence`` and ``text_hash``.

    ``evidence`` lists the nearest examples with their ``similarity`` and ``toxic`` label, nearest
    first, with ties broken by ascending id. A text that shares no term with any example, such as a
    null or empty one, has no evidence and gets the lowest score.

    A score depends only on the row's full, untruncated text, so duplicate rows get equal results.
    Other columns are ignored, and an empty input returns no rows. The texts are scanned once per
    shard and never shuffled.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    shards = (
        model.shards.where(F.col("shard") == shard_id).take(1)
        for shard_id in range(model.shard_count)
    )
    shard_results = [
        _search_shard(texts, bytes(row.packed), model)
        for rows in shards
        for row in rows
    ]
    if shard_results:
        results = _complete_squared_norms(shard_results[0], model)
    else:
        empty_neighbours = F.array().cast(_NEAREST_FIELD.removeprefix("nearest "))
        results = texts.withColumns(
            {"nearest": empty_neighbours, "squares": F.lit(1.0)}
        )
    if other_results := [
        settle(df.select("doc_id", "text_hash", "nearest")) for df in shard_results[1:]
    ]:
        by_text = reduce(DataFrame.union, other_results).groupBy("doc_id", "text_hash")
        merged = by_text.agg(
            _top_neighbours(F.flatten(F.collect_set("nearest")), model).alias("further")
        )
        results = skew_safe_join(results, merged, ["doc_id", "text_hash"])
        results = results.withColumn(
            "nearest", _top_neighbours(F.concat("nearest", "further"), model)
        )

    intercept, slope = model.calibration
    score = 0.5 + 0.5 * F.tanh((intercept + slope * _weighted_vote("evidence")) / 2)
    with_evidence = results.withColumn(
        "evidence", _build_evidence(F.col("nearest"), F.col("squares"))
    )
    return with_evidence.select("doc_id", score.alias("score"), "evidence", "text_hash")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, with all columns."""
    join_key = unique_column_name(docs, "identity")
    toxic_docs = score_toxicity(docs, model).where(F.col("score") >= threshold)
    toxic_keys = broadcast_if_small(
        toxic_docs.select(identity(F.col("text_hash")).alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, identity())
        .join(toxic_keys, join_key, "left_anti")
        .drop(join_key)
    )


class _Shard(NamedTuple):
    """A subset of the examples, with their term counts by term id and per-term statistics."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    folds: np.ndarray
    stands_for: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    telling: np.ndarray

    @classmethod
    def unpacked(cls, serialized: bytes) -> "_Shard":
        return cls(**np.load(io.BytesIO(serialized)))

    def packed(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def word_weights(self, emphasis: float, excluded_fold: int) -> np.ndarray:
        return self.idf * np.where(self.telling >> excluded_fold & 1, emphasis, 1)

    def word_counts(self, rows: np.ndarray) -> Sparse:
        return Sparse(self.numbers, self.counts, self.bounds).take(rows)


def _split_into_chunks(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    return (
        rows[row_slice] for row_slice in slices(sizes_to_offsets(sizes), _CHUNK_BYTES)
    )


def _serialize_shard(examples: pa.Table, words: pa.Table) -> pa.Table:
    terms, idf, indicative_mask = (
        words[name].to_numpy() for name in ("term", "idf", "telling")
    )
    order = np.argsort(terms.view(np.uint64))
    vocabulary = HashIndex.of(terms.view(np.uint64)[order])
    parts = []
    for chunk in _split_into_chunks(examples):
        hashes, counts, offsets = term_counts(chunk["text"], ALPHANUMERIC)
        parts.append(
            (vocabulary.find(hashes), counts.astype(np.int32), np.diff(offsets))
        )
    term_ids, counts, sizes = map(np.concatenate, zip(*parts))
    shard = _Shard(
        *(examples[name].to_numpy() for name in ("doc_id", "label", "fold", "weight")),
        *(
            term_ids,
            counts.astype(np.min_scalar_type(counts.max(initial=0))),
            sizes_to_offsets(sizes),
        ),
        *(vocabulary.keys, idf[order], indicative_mask[order].astype(np.uint8)),
    )
    return pa.table({"shard": examples["shard"][:1], "packed": [shard.packed()]})


def _tf_idf(counts: Sparse, weights: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """Return the TF-IDF vectors for the given term counts, and their squared norms."""
    values = (1 + np.log(counts.values, dtype=float)) * weights[counts.terms]
    return counts._replace(values=values), segment_sums(values**2, counts.bounds, float)


class _NeighbourIndex:
    """A nearest-neighbour index over a shard's examples, optionally excluding one fold."""

    def __init__(self, shard: _Shard, emphasis: float, excluded_fold: int = NUM_FOLDS):
        rows = np.argsort(shard.doc_ids)
        rows = rows[shard.folds[rows] != excluded_fold]
        self._doc_ids = shard.doc_ids[rows]
        self._toxic = shard.toxic[rows]
        self._words = HashIndex.of(shard.terms)
        self._weights = shard.word_weights(emphasis, excluded_fold)
        vectors, squared_norms = _tf_idf(shard.word_counts(rows), self._weights)
        vectors.values[:] /= np.repeat(np.sqrt(squared_norms), np.diff(vectors.bounds))
        self._index = BlockMaxIndex(vectors, len(shard.terms))

    def search(self, words: Sparse, k: int) -> tuple[pa.Array, np.ndarray, Sparse]:
        """Return each text's neighbours, in-vocabulary squared norm and out-of-vocabulary terms."""
        term_ids = self._words.find(words.terms)
        vectors, squared_norms = _tf_idf(
            words._replace(terms=term_ids).where(term_ids >= 0), self._weights
        )
        rows, dot_products, offsets = self._index.nearest(vectors, k)
        columns = {
            "negated": -dot_products,
            "doc_id": self._doc_ids[rows],
            "toxic": self._toxic[rows],
        }
        nearest = to_list_array(offsets, pa.record_batch(columns).to_struct_array())
        return nearest, squared_norms, words.where(term_ids < 0)


def _search_shard(
    texts: DataFrame, serialized_shard: bytes, model: ToxicityModel
) -> DataFrame:
    shard_broadcast = texts.sparkSession.sparkContext.broadcast(serialized_shard)
    search = partial(_search_batches, shard_broadcast, model.emphasis, model.neighbours)
    return map_partitions(texts, search, _SEARCH_RESULT_SCHEMA)


def _search_batches(
    shared: Broadcast, emphasis: float, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = None
    for batch in (
        chunk for input_batch in batches for chunk in _split_into_chunks(input_batch)
    ):
        if not index:
            index = _NeighbourIndex(_Shard.unpacked(shared.value), emphasis)
            release_memory()
        nearest, squared_norms, oov_terms = index.search(
            term_counts(batch["text"], ALPHANUMERIC), k
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "nearest": nearest,
                "squares": squared_norms,
                "other_terms": to_list_array(
                    oov_terms.bounds, oov_terms.terms.view(np.int64)
                ),
                "other_counts": to_list_array(
                    oov_terms.bounds, oov_terms.values.astype(np.int32)
                ),
            }
        )


def _complete_squared_norms(results: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the squared weights of each row's out-of-vocabulary terms to its ``squares`` column."""
    results = settle(results.withColumn("row", F.monotonically_increasing_id()))
    oov_terms = results.select(
        "row", F.inline(F.arrays_zip("other_terms", "other_counts"))
    )
    oov_terms = model.weights.added_to(oov_terms.toDF("row", "term", "count"))
    boost = F.when(
        F.getbit("telling", F.lit(NUM_FOLDS)) == 1, model.emphasis
    ).otherwise(1.0)
    weight = (1 + F.log("count")) * F.col("idf") * boost
    oov_squared_norms = oov_terms.groupBy("row").agg(
        F.sum(weight * weight).alias("rest")
    )
    joined = results.join(oov_squared_norms, "row", "left")
    return joined.withColumn("squares", F.col("squares") + F.zeroifnull("rest"))


def _top_neighbours(nearest: Column, model: ToxicityModel) -> Column:
    return F.slice(F.sort_array(nearest), 1, model.neighbours)


def _build_evidence(nearest: Column, squared_norm: Column) -> Column:
    def to_evidence(example: Column) -> Column:
        similarity = F.least(-example.negated / F.sqrt(squared_norm), F.lit(1.0)).alias(
            "similarity"
        )
        return F.struct(
            example.doc_id.alias("doc_id"), similarity, example.toxic.alias("toxic")
        )

    return F.transform(nearest, to_evidence)


def _weighted_vote(evidence_col: str) -> Column:
    """Return the mean of the neighbours' votes, weighted by inverse squared distance."""

    def weight(example: Column) -> Column:
        return (1 - example.similarity + MIN_DISTANCE) ** -2

    toxic_neighbours = F.filter(evidence_col, lambda example: example.toxic)
    weighted_sum = F.aggregate(
        toxic_neighbours, F.lit(0.0), lambda acc, x: acc + weight(x) * x.similarity
    )
    total_weight = F.aggregate(evidence_col, F.lit(0.0), lambda acc, x: acc + weight(x))
    return F.zeroifnull(F.try_divide(weighted_sum, total_weight))


def _fit_calibration(model: ToxicityModel) -> tuple[float, float]:
    """Fit Platt scaling on out-of-fold votes. Each pair of shards is searched in its own task."""
    other_shard_id = F.explode(F.sequence(F.lit(0), F.lit(model.shard_count - 1)))
    query_shards = model.shards.select("shard", other_shard_id, "packed").toDF(
        "asker", "voter", "packed"
    )
    index_shards = model.shards.select(other_shard_id, "shard", "packed").toDF(
        "asker", "voter", "packed"
    )
    search = partial(_search_folds, model.emphasis, model.neighbours)
    shard_pairs = query_shards.groupBy("asker", "voter").cogroup(
        index_shards.groupBy("asker", "voter")
    )
    results = shard_pairs.applyInArrow(
        lambda query_table, index_table: search(query_table, index_table),
        f"doc_id bigint, toxic boolean, stands_for double, squares double, {_NEAREST_FIELD}",
    )
    evidence = _build_evidence(
        _top_neighbours(F.flatten(F.collect_list("nearest")), model), F.col("squares")
    )
    merged = results.groupBy(results.columns[:-1]).agg(evidence.alias("evidence"))
    votes = merged.select(
        _weighted_vote("evidence"), "toxic", "stands_for", "doc_id"
    ).toArrow()
    return _fit_platt_scaling(
        *(column.to_numpy() for column in votes.sort_by("doc_id").columns[:3])
    )


def _search_folds(emphasis: float, k: int, *pair: pa.Table) -> pa.Table:
    """For each example in the first shard, find its nearest out-of-fold neighbours in the second."""
    query_shard, index_shard = (
        _Shard.unpacked(table["packed"][0].as_py()) for table in pair
    )
    fold_results = []
    for fold in range(NUM_FOLDS):
        rows = np.flatnonzero(query_shard.folds == fold)
        counts = query_shard.word_counts(rows)
        counts_by_hash = counts._replace(terms=query_shard.terms[counts.terms])
        columns = {
            "doc_id": query_shard.doc_ids[rows],
            "toxic": query_shard.toxic[rows],
            "stands_for": query_shard.stands_for[rows],
            "squares": _tf_idf(counts, query_shard.word_weights(emphasis, fold))[1],
            "nearest": _NeighbourIndex(index_shard, emphasis, fold).search(
                counts_by_hash, k
            )[0],
        }
        fold_results.append(pa.table(columns))
        release_memory()
    return pa.concat_tables(fold_results)


def _fit_platt_scaling(
    votes: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slope finite."""
    if not is_toxic.any():
        return -np.inf, 0.0
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(coefficients @ features / 2)
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (weights * (targets - probs)))
        coefficients += step / max(np.abs(step).max() / 2, 1)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
