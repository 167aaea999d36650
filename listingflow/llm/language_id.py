"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of distinct n-grams they share, over several n-gram lengths
(a blended spectrum presence kernel), normalized so that a text's kernel with itself is 1. With the
Nystrom approximation, each language's regression is a weighted sum of kernel values against a small
set of *landmark* texts.

A classifier stores only an inverted index from n-grams to landmarks, and the dual coefficients.
Each task precomputes per-language weights for the most frequent n-grams, so a batch is scored with
a matrix multiplication. Any remaining n-grams are scored through their short posting lists.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find,
    segment_ids,
    concat_ranges,
    slices,
)
from listingflow.llm.sampling import stratified_sample
from listingflow.llm.tasks import (
    broadcast,
    flatten_list_array,
    select_id_and_text,
    to_list_array,
    map_batches,
    map_partitions,
    sum_vectors,
)
from listingflow.llm.words import get_text_buffer
from listingflow.operators.skew import top_n_per_group

UNDETERMINED = "und"

EXAMPLES_PER_LANGUAGE = 2_000
LANDMARKS_PER_LANGUAGE = 32

# These limits are split across all languages, but each language gets at least one landmark.
MAX_LANDMARKS = 2048
MAX_LANDMARK_BYTES = 4 * 1024**2

# N-gram length is measured in lowercased UTF-8 bytes. N-grams are identified by their hash alone.
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 22
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Texts are processed in groups of _GROUP_BYTES, with each text counted as at least _MIN_TEXT_BYTES.
_GROUP_BYTES = 128 * 1024
_MIN_TEXT_BYTES = 2 * 1024

# Per-task limit on precomputed weights, and on kernel values held in memory at once.
_CELLS = 2_000_000


class Landmarks(NamedTuple):
    """Inverted index from n-grams to landmark texts.

    ``grams`` is sorted by descending frequency, ``holders`` stores their posting lists delimited by
    ``bounds``, and ``scales`` holds each landmark's normalization factor.
    """

    grams: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, flat_grams: np.ndarray, offsets: np.ndarray) -> "Landmarks":
        """Build the index from the flattened n-gram sets of the landmark texts."""
        grams, counts = distinct(flat_grams)
        by_frequency = np.argsort(-counts, kind="stable")
        order = np.argsort(flat_grams)[
            concat_ranges(sizes_to_offsets(counts)[by_frequency], counts[by_frequency])
        ]
        postings = segment_ids(offsets).astype(np.min_scalar_type(len(offsets)))[order]
        posting_offsets = sizes_to_offsets(counts[by_frequency]).astype(np.int32)
        return cls(
            grams[by_frequency], postings, posting_offsets, np.diff(offsets) ** -0.5
        )


class LanguageClassifier(NamedTuple):
    """A fitted classifier. ``duals`` holds the dual coefficients, shaped (landmarks, languages)."""

    languages: list[str]
    landmarks: Landmarks
    duals: np.ndarray


def fit_language_classifier(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit on ``text`` and ``lang``, using up to ``examples_per_language`` documents per language.

    Rows with a null id, text or language and texts without letters are skipped, and duplicate texts
    count once. Examples are not truncated, but very long ones are selected as landmarks last. Other
    columns are ignored, and empty input produces a classifier with no languages.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    examples = stratified_sample(docs, labels, examples_per_language)
    examples = examples.withColumn("text", F.make_valid_utf8("text"))
    examples = examples.where(F.col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("key", F.xxhash64("text", "label"))
    label_rows = examples.select("label").distinct().take(MAX_LANDMARKS + 1)
    languages = sorted(row.label for row in label_rows)
    if len(languages) > MAX_LANDMARKS:
        raise ValueError(f"There are more than {MAX_LANDMARKS} languages")
    keys, landmarks = _select_landmarks(
        examples, max(len(languages), 1), landmarks_per_language
    )
    if not languages:
        return LanguageClassifier([], landmarks, np.zeros((0, 0)))

    shared = broadcast(docs.sparkSession, (languages, keys, landmarks))
    equations = map_partitions(
        examples, partial(_accumulate_normal_equations, shared, ridge), "vector binary"
    )
    matrix, targets = np.split(
        sum_vectors(equations).reshape(len(keys), -1), [len(keys)], axis=1
    )
    shared.destroy()
    return LanguageClassifier(languages, landmarks, np.linalg.lstsq(matrix, targets)[0])


def predict_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` in [0, 1] per row.

    The score is the regression's probability estimate for the predicted language. Ties are broken
    alphabetically. Null texts and texts without letters get ``und`` and 0, as do all rows if the
    classifier has no languages. Each prediction depends only on the row's full, untruncated text,
    so duplicate rows get identical results. Other columns are ignored, and empty input returns no
    rows.
    """
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    predict = partial(_predict, broadcast(docs.sparkSession, classifier))
    return map_partitions(
        texts, predict, "doc_id bigint, lang_pred string, score double"
    )


def _select_landmarks(
    examples: DataFrame, n_languages: int, per_language: int
) -> tuple[np.ndarray, Landmarks]:
    """Return the sorted landmark keys and their n-gram index, without collecting any text."""
    limit = min(per_language, MAX_LANDMARKS // n_languages)
    byte_budget = MAX_LANDMARK_BYTES // n_languages
    size = F.octet_length("text")
    candidates = top_n_per_group(
        examples,
        ["label"],
        [F.greatest(size, F.lit(byte_budget // limit)), "key"],
        limit,
    )
    cumulative_bytes = F.sum(size).over(Window.partitionBy("label").orderBy("place"))
    selected = candidates.withColumn(
        "fits", (cumulative_bytes <= byte_budget) | (F.col("place") == 1)
    ).where("fits")
    ngram_sets = map_batches(
        selected.select("key", "text"), _extract_ngrams, "key bigint, grams array<int>"
    )
    ngram_sets = ngram_sets.toArrow().sort_by("key")
    return ngram_sets["key"].to_numpy(), Landmarks.of(
        *flatten_list_array(ngram_sets["grams"])
    )


def _extract_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    ngram_sets = [
        (group.start + rows, grams)
        for group, rows, grams in _iter_ngram_sets(batch["text"])
    ]
    rows, grams = map(np.concatenate, zip(*ngram_sets))
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return pa.record_batch(
        {"key": batch["key"], "grams": to_list_array(offsets, grams.view(np.int32))}
    )


def _iter_ngram_sets(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each group of texts with its distinct (row within the group, n-gram hash) pairs."""
    data, offsets = get_text_buffer(pc.utf8_lower(texts))
    padded_offsets = sizes_to_offsets(np.maximum(np.diff(offsets), _MIN_TEXT_BYTES))
    for group in slices(padded_offsets, _GROUP_BYTES):
        group_offsets = offsets[group.start : group.stop + 1]
        codes = np.frombuffer(
            data[group_offsets[0] : group_offsets[-1]], np.uint8
        ) + np.uint32(1)
        rows = segment_ids(group_offsets).view(np.uint32) << _NGRAM_HASH_BITS
        hashes = np.zeros(len(codes) + 1, np.uint32)
        pairs = []
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + codes[shift:]) * _NGRAM_HASH_MULTIPLIER
            packed = rows[shift:] | hashes >> (32 - _NGRAM_HASH_BITS)
            pairs.append(packed[rows[shift:] == rows[: len(hashes)]])
        pairs = distinct(np.concatenate(pairs))[0]
        yield group, (pairs >> _NGRAM_HASH_BITS).astype(np.intp), pairs & (
            2**_NGRAM_HASH_BITS - 1
        )


class _KernelMultiplier:
    """Computes ``K @ matrix``, where K is the kernel matrix between texts and landmarks."""

    def __init__(self, landmarks: Landmarks, matrix: np.ndarray):
        grams, self._holders, self._bounds, scales = landmarks
        self._matrix = (matrix * scales[:, None]).astype(np.float32)
        self._numbers = np.full(2**_NGRAM_HASH_BITS, len(grams), np.int32)
        self._numbers[grams] = np.arange(len(grams))
        frequent_ids = np.arange(min(len(grams), _CELLS // matrix.shape[1]))
        chunk_size = _CELLS // len(matrix) + 1
        chunks = np.split(
            frequent_ids, range(chunk_size, len(frequent_ids), chunk_size)
        )
        rows = (
            self._by_landmarks(np.arange(len(chunk)), chunk, len(chunk))
            for chunk in chunks
        )
        # The last row is a zero placeholder for all n-grams without precomputed weights.
        self._folded = np.vstack([*rows, np.zeros_like(self._matrix[0])])

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return the matrix product, with one row per text."""
        products = []
        columns = np.empty(len(self._folded), np.intp)
        for group, rows, grams in _iter_ngram_sets(texts):
            gram_ids = self._numbers[grams]
            size = group.stop - group.start
            weight_rows = np.minimum(gram_ids, len(self._folded) - 1)
            active = np.flatnonzero(np.bincount(weight_rows))
            columns[active] = np.arange(len(active))
            presence = np.zeros((size, len(active)), np.float32)
            presence[rows, columns[weight_rows]] = 1
            product = presence @ self._folded[active]
            if len(self._folded) < len(self._bounds):
                is_rare = (gram_ids >= len(self._folded) - 1) & (
                    gram_ids < len(self._bounds) - 1
                )
                product += self._by_landmarks(rows[is_rare], gram_ids[is_rare], size)
            gram_counts = np.diff(np.searchsorted(rows, np.arange(size + 1)))
            products.append(product / np.sqrt(np.maximum(gram_counts, 1))[:, None])
        return np.concatenate(products)

    def _by_landmarks(
        self, rows: np.ndarray, grams: np.ndarray, size: int
    ) -> np.ndarray:
        """Count the given n-grams each row shares with each landmark and multiply by the matrix."""
        counts = self._bounds[grams + 1] - self._bounds[grams]
        n_landmarks = len(self._matrix)
        flat_indices = (
            np.repeat(rows * n_landmarks, counts)
            + self._holders[concat_ranges(self._bounds[grams], counts)]
        )
        overlaps = np.bincount(flat_indices, minlength=size * n_landmarks).reshape(
            size, n_landmarks
        )
        return overlaps.astype(np.float32) @ self._matrix


def _accumulate_normal_equations(
    shared: Broadcast, ridge: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of K'K + ridge * W and K'Y.

    K is the kernel matrix between examples and landmarks, and W is K restricted to landmark rows.
    """
    languages, keys, landmarks = shared.value
    multiplier = None
    total = np.zeros((len(keys), len(keys) + len(languages)))
    for batch in batches:
        multiplier = multiplier or _KernelMultiplier(landmarks, np.eye(len(keys)))
        for chunk in pa.table(batch).to_batches(_CELLS // len(keys) + 1):
            kernels = multiplier.of(chunk["text"])
            targets = np.eye(len(languages))[
                pc.index_in(chunk["label"], pa.array(languages))
            ]
            total += kernels.T @ np.hstack([kernels, targets])
            landmark_ids = find(keys, chunk["key"].to_numpy())
            total[landmark_ids[landmark_ids >= 0], : len(keys)] += (
                ridge * kernels[landmark_ids >= 0]
            )
    if multiplier:
        yield pa.record_batch({"vector": [total.tobytes()]})


def _predict(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    languages, landmarks, duals = shared.value
    multiplier = _KernelMultiplier(landmarks, duals) if languages else None
    for batch in batches:
        label_ids = np.full(len(batch), len(languages))
        scores = np.zeros(len(batch))
        if multiplier:
            estimates = multiplier.of(batch["text"])
            has_letter = np.asarray(
                pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
            )
            label_ids[has_letter] = estimates.argmax(axis=1)[has_letter]
            scores[has_letter] = estimates.max(axis=1).clip(0, 1)[has_letter]
        labels = pa.array([*languages, UNDETERMINED]).take(label_ids)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
        )
