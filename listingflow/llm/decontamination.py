"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, and each window is represented as a set of word
bigrams (shingles) with their offsets. A document span that contains enough of that set must include
one of the window's rarest shingles, its *prefix*. For full containment, the prefix is just the
single rarest shingle. Documents are joined on prefixes only. The matched shingle's offset aligns
the window with the document, and candidates that fit within the document are then verified against
the full window.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    span_coverage_mask,
    distinct,
    concat_ranges,
    runs,
    slices,
)
from listingflow.llm.tasks import (
    broadcast,
    select_id_and_text,
    identity,
    to_list_array,
    map_batches,
    map_partitions,
    unique_column_name,
)
from listingflow.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.workspace import checkpoint

WINDOW_WORDS = 10

# Bytes of benchmark text to index per pass. The index itself is about 12 times this size.
MAX_INDEX_BYTES = 8 * 1024**2

_SHINGLE_WORDS = 2
_MAX_CANDIDATES_PER_CHUNK = 200_000

_MATCHES_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is split on non-alphanumeric
    ASCII characters, and A-Z is lowercased. An item shorter than ``window`` forms a single window.
    If ``containment`` is below 1, only that fraction of a window's bigrams must match by position.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids``
    as strings, the half-open ``spans`` of matched words, and ``text_hash``. Null texts in either
    input have no words. Items that share an id are listed once; items with a null id still match
    but are not listed. Texts are searched in full regardless of length, duplicate rows get
    identical results, and other columns are ignored. An empty benchmark produces no matches, and
    empty ``docs`` produces no rows.

    Document texts are never shuffled. A benchmark larger than ``index_bytes`` is split into shards
    of that size, with one pass over the documents each. Spans from different shards may overlap.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs at least one word, and containment must lie in (0, 1]"
        )
    docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    items = items.where(F.col("text") != "").distinct()
    [total_bytes] = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    num_shards = ceil((total_bytes or 1) / index_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    ratio = Fraction(containment).limit_denominator(10**6)
    shard_dfs = (
        _match_documents(docs, items.where(shard_id == n).toArrow(), window, ratio)
        for n in range(num_shards)
    )
    matches = (
        next(shard_dfs)
        if num_shards == 1
        else _combine_passes([checkpoint(df) for df in shard_dfs])
    )

    hit_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(hit_positions)).cast("bigint").alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        "spans",
        "text_hash",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_overlap` finds a match, keeping all columns."""
    join_key = unique_column_name(docs, "identity")
    matches = find_benchmark_overlap(docs, benchmark, **options).where(
        F.size("spans") > 0
    )
    contaminated_keys = broadcast_if_small(
        matches.select(identity(F.col("text_hash")).alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, identity())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _combine_passes(shard_dfs: list[DataFrame]) -> DataFrame:
    array_columns = ("item_ids", "spans")
    matches = reduce(DataFrame.union, shard_dfs).where(F.size("spans") > 0)
    merged = matches.groupBy("doc_id", "text_hash").agg(
        *(
            F.sort_array(F.flatten(F.collect_set(name))).alias(name)
            for name in array_columns
        )
    )
    joined = skew_safe_join(
        shard_dfs[0].drop(*array_columns), merged, ["doc_id", "text_hash"], "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


class _WindowIndex(NamedTuple):
    """The distinct windows of one width, with an inverted index of their prefixes."""

    width: int
    required: int
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    prefix_tokens: np.ndarray
    prefix_windows: np.ndarray
    prefix_offsets: np.ndarray


class _ShingleIndex(NamedTuple):
    """The benchmark's shingles of one length. A *token* is a shingle's index in ``known``."""

    length: int
    known: HashIndex
    tokens: np.ndarray
    windows: list[_WindowIndex]


def _match_documents(
    docs: DataFrame, items: pa.Table, window: int, containment: Fraction
) -> DataFrame:
    words = split_words(items["text"], ALPHANUMERIC)
    widths = np.minimum(words.counts, window)
    lengths = np.minimum(widths, _SHINGLE_WORDS)
    shingle_indexes = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        hashes = words.rolling_hashes(length)
        hash_index = HashIndex.of(distinct(hashes)[0])
        tokens, counts = hash_index.find(hashes), _count_corpus_shingles(
            docs, hash_index, length
        )
        window_indexes = [
            _build_window_index(
                words, widths == width, width, tokens, counts, containment
            )
            for width in np.unique(widths[lengths == length]).tolist()
        ]
        shingle_indexes.append(
            _ShingleIndex(length, hash_index, tokens, window_indexes)
        )
    shared = broadcast(
        docs.sparkSession, (items["item_id"].combine_chunks(), shingle_indexes)
    )
    return map_batches(docs, partial(_find_windows, shared), _MATCHES_SCHEMA)


def _count_corpus_shingles(
    docs: DataFrame, hash_index: HashIndex, length: int
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    shared = broadcast(docs.sparkSession, hash_index)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            words = split_words(batch["text"], ALPHANUMERIC)
            tokens = shared.value.find(
                words.rolling_hashes(length)[words.window_starts(length)]
            )
            counts += np.bincount(tokens[tokens >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_partitions(
        docs.select("text"), count_partition, "token bigint, n bigint"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    counts = np.zeros(len(hash_index.keys), np.int64)
    counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_window_index(
    words: TokenizedTexts,
    item_mask: np.ndarray,
    width: int,
    tokens: np.ndarray,
    counts: np.ndarray,
    containment: Fraction,
) -> _WindowIndex:
    """Index the windows of the items selected by ``item_mask`` on their rarest shingles."""
    starts = concat_ranges(
        words.bounds[:-1][item_mask], words.counts[item_mask] - width + 1
    )
    hashes = words.rolling_hashes(width)[starts]
    order = np.argsort(hashes)
    item_bounds = runs(hashes[order])
    items = words.rows[starts[order]]
    starts = starts[order[item_bounds[:-1]]]

    num_shingles = width - min(width, _SHINGLE_WORDS) + 1
    min_overlap = ceil(containment * num_shingles)
    prefix_size = num_shingles - min_overlap + 1
    chunks = np.array_split(starts, ceil(len(starts) / _MAX_CANDIDATES_PER_CHUNK))
    chunk_freqs = (
        counts[tokens[chunk[:, None] + np.arange(num_shingles)]] for chunk in chunks
    )
    offsets = np.concatenate(
        [np.argsort(freqs)[:, :prefix_size].ravel() for freqs in chunk_freqs]
    )
    window_ids = np.repeat(np.arange(len(starts), dtype=np.int32), prefix_size)
    prefix_tokens = tokens[starts[window_ids] + offsets]
    order = np.argsort(prefix_tokens)
    postings = prefix_tokens[order], window_ids[order], offsets[order].astype(np.int32)
    return _WindowIndex(width, min_overlap, starts, item_bounds, items, *postings)


def _find_occurrences(
    words: TokenizedTexts, shingles: _ShingleIndex
) -> Iterator[tuple]:
    """Yield chunks of verified matches as ``(window index, window ids, start positions)``."""
    tokens = shingles.known.find(words.rolling_hashes(shingles.length))
    rows = words.rows
    known_positions = np.flatnonzero(tokens >= 0)
    for windows in shingles.windows:
        posting_starts = np.searchsorted(windows.prefix_tokens, tokens[known_positions])
        posting_counts = (
            np.searchsorted(windows.prefix_tokens, tokens[known_positions], "right")
            - posting_starts
        )
        shingle_offsets = np.arange(windows.width - shingles.length + 1)
        for chunk in slices(
            sizes_to_offsets(posting_counts), _MAX_CANDIDATES_PER_CHUNK
        ):
            positions = np.repeat(known_positions[chunk], posting_counts[chunk])
            postings = concat_ranges(posting_starts[chunk], posting_counts[chunk])
            starts = positions - windows.prefix_offsets[postings]
            doc_starts = words.bounds[rows[positions]]
            doc_ends = words.bounds[rows[positions] + 1]
            in_bounds = (starts >= doc_starts) & (starts + windows.width <= doc_ends)
            starts = starts[in_bounds]
            window_ids = windows.prefix_windows[postings[in_bounds]]
            expected = shingles.tokens[
                windows.starts[window_ids][:, None] + shingle_offsets
            ]
            overlap = np.count_nonzero(
                tokens[starts[:, None] + shingle_offsets] == expected, axis=1
            )
            yield windows, window_ids[overlap >= windows.required], starts[
                overlap >= windows.required
            ]


def _find_windows(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    item_ids, shingle_indexes = shared.value
    words = split_words(batch["text"], ALPHANUMERIC)
    rows = words.rows.astype(np.int64)
    is_hit, row_item_keys = np.zeros(len(rows), bool), np.empty(0, np.int64)
    for shingles in shingle_indexes:
        for windows, window_ids, match_starts in _find_occurrences(words, shingles):
            if not len(match_starts):
                continue
            is_hit |= span_coverage_mask(
                match_starts, match_starts + windows.width, len(rows)
            )
            hit_rows, window_ids = np.divmod(
                distinct(rows[match_starts] << 32 | window_ids)[0], 2**32
            )
            item_starts = windows.item_bounds[window_ids]
            sizes = windows.item_bounds[window_ids + 1] - item_starts
            for chunk in slices(
                sizes_to_offsets(sizes), 10 * _MAX_CANDIDATES_PER_CHUNK
            ):
                items = windows.items[concat_ranges(item_starts[chunk], sizes[chunk])]
                row_item_keys = distinct(
                    np.append(
                        row_item_keys,
                        np.repeat(hit_rows[chunk], sizes[chunk]) << 32 | items,
                    )
                )[0]

    run_offsets = runs(rows, is_hit)
    starts, ends = (
        offsets[is_hit[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    doc_starts = words.bounds[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    hit_rows, hit_items = np.divmod(row_item_keys, 2**32)
    item_bounds = np.searchsorted(hit_rows, np.arange(len(words.bounds)))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "item_ids": to_list_array(item_bounds, pc.take(item_ids, hit_items)),
            "spans": to_list_array(np.searchsorted(starts, words.bounds), spans),
        }
    )
