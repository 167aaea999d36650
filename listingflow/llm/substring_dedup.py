"""Cross-document substring deduplication using fixed-block anchors.

Every document is split into non-overlapping blocks of half a window, so any duplicate of a full
window contains a complete block of its source. Only these *anchors* are indexed.

1. Every block-length rolling window probes the index with a short fingerprint.
2. Each hit is expanded left and right, one word at a time, to the full windows that contain it.
   These are grouped by their 96-bit hash instead of compared pairwise, so the cost is linear, not
   quadratic, in the number of documents that share a passage.
3. Consecutive matching windows from the same source are merged into maximal duplicate spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from listingflow.llm.arrays import (
    HashIndex,
    span_coverage_mask,
    distinct,
    segment_ids,
    runs,
    segment_sums,
)
from listingflow.llm.exchange import PARTITION_BYTES, PartitionedCorpus, Entries
from listingflow.llm.tasks import to_list_array
from listingflow.llm.words import VERBATIM, split_words, remove_words

WINDOW_WORDS = 50

# With these extra bits, about 1 in 5,000 probes is a false positive and is expanded unnecessarily.
_EXTRA_HASH_BITS = 5

_REPORT_SCHEMA = (
    "n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    report: str = "cut",
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove from ``text`` every ``window``-word span that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, and spans are matched against the
    original input. Every row is returned with all its columns, plus a struct named ``report``
    (replacing any column of that name) with ``n_words``, ``n_removed`` and ``repeats``. Each repeat
    has a ``start`` and ``length`` in words and its first occurrence: ``source_id``, ``source_start``.

    Removed words lose their trailing whitespace; all other bytes are preserved. Null, empty and
    short texts are unchanged. Rows with equal ids are not deduplicated against each other, so
    duplicate rows get identical results. A row with a null id is neither modified nor used as a
    source. Texts of any length are searched in full, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    docs = docs.drop(report)
    corpus = PartitionedCorpus(docs, part_bytes)
    mask = corpus.fingerprint_mask(_EXTRA_HASH_BITS)
    hits = corpus.answer(
        corpus.ask(partial(_build_probes, window, mask)), _match_probes_to_anchors
    )
    sources = corpus.answer(
        corpus.ask(partial(_expand_hits_to_windows, window, mask), hits),
        _find_first_occurrences,
    )
    schema = StructType(list(docs.schema)).add(
        report, StructType.fromDDL(_REPORT_SCHEMA)
    )
    return corpus.apply(
        partial(_remove_duplicate_spans, window, report), schema, sources
    )


def _words_per_block(window: int) -> int:
    return (window + 1) // 2


def _get_ids_and_validity(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = docs["doc_id"].cast(pa.int64())
    return ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()


def _build_probes(window: int, mask: np.uint64, docs: pa.Table) -> Entries:
    """Return a partition's distinct fingerprints, each with an anchor flag and a repeat flag."""
    words = split_words(docs["text"], VERBATIM)
    block_size = _words_per_block(window)
    starts = words.window_starts(block_size)
    is_anchor = (starts - words.bounds[words.rows[starts]]) % block_size == 0
    tagged_hashes = np.sort(words.rolling_hashes(block_size)[starts] & mask | is_anchor)
    bounds = runs(tagged_hashes & mask)
    last_in_group = tagged_hashes[bounds[1:] - 1]
    return last_in_group & mask, last_in_group & np.uint64(1), np.diff(bounds) > 1


def _match_probes_to_anchors(entries: Entries) -> tuple[np.ndarray, Entries]:
    """Index a bucket's anchors and flag the probes that match one and occur more than once."""
    fingerprints, is_anchor, is_repeated = entries
    anchor_idx = HashIndex.of(distinct(fingerprints[is_anchor > 0])[0]).find(
        fingerprints
    )
    occurrences = np.bincount(anchor_idx + 1, is_repeated + 1)
    return (anchor_idx >= 0) & (occurrences[anchor_idx + 1] > 1), []


def _expand_hits_to_windows(
    window: int, mask: np.uint64, docs: pa.Table, hits: Entries | None
) -> Entries:
    """Return the distinct windows around a partition's hits, each with its first local occurrence.

    The columns are two hashes, the document id and word offset of that occurrence, and whether the
    window also occurs under a larger id.
    """
    words = split_words(docs["text"], VERBATIM)
    block_size = _words_per_block(window)
    (ids, has_id), rows = _get_ids_and_validity(docs), words.rows
    starts = words.window_starts(block_size)
    index = HashIndex.of(hits[0] if hits else np.empty(0, np.uint64))
    hit_starts = starts[
        index.find(words.rolling_hashes(block_size)[starts] & mask) >= 0
    ]

    leftmost = np.maximum(
        hit_starts - (window - block_size), words.bounds[rows[hit_starts]]
    )
    rightmost = np.minimum(hit_starts, words.bounds[rows[hit_starts] + 1] - window)
    is_valid = (leftmost <= rightmost) & has_id[rows[hit_starts]]
    starts = np.flatnonzero(
        span_coverage_mask(leftmost[is_valid], rightmost[is_valid] + 1, len(rows))
    )

    keys = words.rolling_hashes(window)[starts]
    checksums = words.rolling_hashes(window, seed=1)[starts] >> np.uint64(32)
    columns = keys, checksums, ids[rows[starts]], starts - words.bounds[rows[starts]]
    order = np.lexsort(columns[::-1])
    bounds = runs(keys[order], checksums[order])
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    return *(column[first] for column in columns), columns[2][last] > columns[2][first]


def _find_first_occurrences(entries: Entries) -> tuple[np.ndarray, Entries]:
    """Find each window's first occurrence in the corpus, for partitions with a later duplicate."""
    keys, checksums, ids, offsets, has_later_duplicate = entries
    order = np.lexsort((offsets, ids, checksums, keys))
    bounds = runs(keys[order], checksums[order])
    first = np.empty_like(order)
    first[order] = order[bounds[segment_ids(bounds)]]
    return (ids[first] < ids) | (has_later_duplicate > 0), [ids[first], offsets[first]]


def _remove_duplicate_spans(
    window: int, report: str, docs: pa.Table, sources: Entries | None
) -> pa.Table:
    words = split_words(docs["text"], VERBATIM)
    (ids, has_id), rows = _get_ids_and_validity(docs), words.rows
    keys, source_ids, source_starts = sources or np.empty((3, 0), np.int64)
    starts = words.window_starts(window)
    source_idx = HashIndex.of(keys.view(np.uint64)).find(
        words.rolling_hashes(window)[starts]
    )
    starts = starts[source_idx >= 0]
    source_idx = source_idx[source_idx >= 0]
    is_duplicate = (source_ids[source_idx] < ids[rows[starts]]) & has_id[rows[starts]]
    starts = starts[is_duplicate]
    source_idx = source_idx[is_duplicate]

    match_idx = np.arange(len(starts))
    span_bounds = runs(
        rows[starts],
        source_ids[source_idx],
        starts - match_idx,
        source_starts[source_idx] - match_idx,
    )
    starts = starts[span_bounds[:-1]]
    source_idx = source_idx[span_bounds[:-1]]
    lengths = np.diff(span_bounds) + window - 1
    repeats = pa.StructArray.from_arrays(
        [
            starts - words.bounds[rows[starts]],
            lengths,
            source_ids[source_idx],
            source_starts[source_idx],
        ],
        ["start", "length", "source_id", "source_start"],
    )
    is_removed = span_coverage_mask(starts, starts + lengths, len(rows))
    report_fields = {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.bounds),
        "repeats": to_list_array(np.searchsorted(starts, words.bounds), repeats),
    }
    texts = remove_words(docs["text"], words, is_removed)
    docs = docs.set_column(docs.column_names.index("text"), docs.field("text"), texts)
    return docs.append_column(report, pa.record_batch(report_fields).to_struct_array())
