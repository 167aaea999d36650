"""TF-IDF term weights, based on corpus document frequency and association with toxic labels.

A few insults make a long text toxic, but its other rare terms would outweigh them. Terms that are
far more likely in toxic texts are therefore marked *indicative* and have their weight boosted.
Labelled examples are split into folds. Each term is tested once with each fold held out, and once
on all folds.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import distinct
from listingflow.llm.tasks import flatten_list_array, map_batches, settle
from listingflow.llm.words import ALPHANUMERIC, term_counts

NUM_FOLDS = 5

# Minimum G statistic (p = 0.001) and minimum toxic-to-clean rate ratio for an indicative term.
MIN_SIGNIFICANCE = 10.83
MIN_RATE_RATIO = 20

# More examples mean more terms can pass by chance, so the G threshold grows with log sample size.
_SIGNIFICANCE_GROWTH = 2


class WordWeights(NamedTuple):
    """A lookup ``table`` of each hashed ``term``, its ``idf`` and its ``telling`` bitmask.

    Bit f is set if the term is indicative with fold f held out, and bit ``NUM_FOLDS`` if it is
    indicative on all folds. A term missing from the table occurs in at most one document; it
    defaults to ``highest_idf`` and is not indicative.
    """

    table: DataFrame
    highest_idf: float

    def added_to(self, df: DataFrame) -> DataFrame:
        """Join ``idf`` and ``telling`` on ``term``. Spark handles skew from very common terms."""
        joined = df.join(self.table, "term", "left")
        return joined.fillna({"idf": self.highest_idf, "telling": 0})


def compute_word_weights(texts: DataFrame, examples: DataFrame) -> WordWeights:
    """Compute IDF over all ``texts`` and find the indicative terms in ``examples``.

    ``examples`` needs ``label`` and ``fold`` columns. The IDF of a term that occurs in df of N
    texts is ln(1 + (N + 1) / (df + 1)).
    """
    num_docs = texts.count()
    doc_freqs = (
        partial_document_frequencies(texts, F.lit(0))
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    idf = F.log1p((num_docs + 1) / (F.col("n") + 1)).alias("idf")
    term_idfs = doc_freqs.where("n > 1").select("term", idf)
    table = term_idfs.join(_find_indicative_terms(examples), "term", "left")
    return WordWeights(settle(table), math.log1p((num_docs + 1) / 2))


def partial_document_frequencies(texts: DataFrame, group: Column) -> DataFrame:
    """Return per-batch document frequencies ``n`` for each ``group`` and ``term``."""
    grouped = texts.select("text", group.cast("int").alias("group"))
    return map_batches(
        grouped, _count_document_frequencies, "group int, term bigint, n bigint"
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_terms = term_counts(batch["text"], ALPHANUMERIC)
    groups = batch["group"].to_numpy()
    parts = []
    for group in np.unique(groups):
        terms, counts = distinct(doc_terms.take(np.flatnonzero(groups == group)).terms)
        parts.append((np.full(len(terms), group), terms.view(np.int64), counts))
    return pa.record_batch(
        list(map(np.concatenate, zip(*parts))), ["group", "term", "n"]
    )


def _find_indicative_terms(examples: DataFrame) -> DataFrame:
    stratum = 2 * F.col("fold") + F.col("label").cast("int")
    strata = range(2 * NUM_FOLDS)
    stratum_sizes = dict(examples.groupBy(stratum).count().collect())
    stratum_counts = (
        F.sum(F.when(F.col("group") == s, F.col("n")).otherwise(0)) for s in strata
    )
    doc_freqs = (
        partial_document_frequencies(examples, stratum)
        .groupBy("term")
        .agg(F.array(*stratum_counts).alias("n"))
    )
    test_terms = partial(
        _test_term_significance, np.array([stratum_sizes.get(s, 0) for s in strata])
    )
    return map_batches(
        doc_freqs, test_terms, "term bigint, telling bigint", heavy="n"
    ).where("telling > 0")


def _test_term_significance(sizes: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each term's bitmask from document frequencies and totals by fold and label."""
    fold_mask = 1 - np.eye(NUM_FOLDS + 1, NUM_FOLDS)
    doc_freqs = np.tensordot(
        fold_mask, flatten_list_array(batch["n"])[0].reshape(-1, NUM_FOLDS, 2), (1, 1)
    )
    totals = fold_mask @ sizes.reshape(NUM_FOLDS, 2)
    test_results = (
        _is_toxicity_indicator(*freqs.T, *total)
        for freqs, total in zip(doc_freqs, totals)
    )
    bitmask = sum(
        passed.astype(np.int64) << fold for fold, passed in enumerate(test_results)
    )
    return pa.record_batch({"term": batch["term"], "telling": bitmask})


def _is_toxicity_indicator(
    clean: np.ndarray, toxic: np.ndarray, total_clean: int, total_toxic: int
) -> np.ndarray:
    """Apply the G-test and rate ratio check to each term's clean and toxic document counts."""

    def scaled_entropy(*counts: np.ndarray | int) -> np.ndarray:
        n_log_n = (
            count * np.log(np.maximum(count, 1)) for count in (sum(counts), *counts)
        )
        return next(n_log_n) - sum(n_log_n)

    absent_entropy = scaled_entropy(total_toxic - toxic, total_clean - clean)
    g_statistic = 2 * (
        scaled_entropy(total_toxic, total_clean)
        - scaled_entropy(toxic, clean)
        - absent_entropy
    )
    meets_rate_ratio = toxic * total_clean >= MIN_RATE_RATIO * clean * total_toxic
    threshold = max(
        MIN_SIGNIFICANCE, _SIGNIFICANCE_GROWTH * math.log1p(total_toxic + total_clean)
    )
    return meets_rate_ratio & (g_statistic >= threshold)
