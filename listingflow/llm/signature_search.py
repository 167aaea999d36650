"""Exact top-k BM25 search over bit-sliced Bloom filter signatures (Goodwin et al., 2017).

A document's signature is a Bloom filter of its terms, with an extra key for each term frequency
*tier* a term reaches. The signatures of 32 similarly sized documents form a *band*, which is stored
bit-sliced: one machine word holds the same bit of all 32 signatures. ANDing a key's slices gives a
bitmap of every document that contains the key, plus a few false positives.

Summing those bitmaps, weighted by the query terms, gives an upper bound on each document's score.
Documents are then scored exactly in descending order of bound, until the remaining bounds fall
below the k-th best score. Queries are broadcast, so the index blocks are never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    Sparse,
    sizes_to_offsets,
    distinct,
    find_in_segments,
    mix64,
    segment_ids,
    segment_sums,
)
from listingflow.llm.tasks import (
    broadcast,
    select_id_and_text,
    map_partitions,
    sum_vectors,
)
from listingflow.llm.words import ALPHANUMERIC, term_counts
from listingflow.operators.skew import top_n_per_group
from listingflow.workspace import checkpoint

# Bytes of query text per batch, and the minimum size that each query counts towards it.
QUERY_BATCH_BYTES = 1024**2
_MIN_QUERY_BYTES = 128

_DOCUMENTS_PER_BAND = 32
_BLOCK_DOCUMENTS = 64 * _DOCUMENTS_PER_BAND

# Minimum term frequency of each tier.
_TERM_FREQUENCY_TIERS = np.array([1, 2, 3, 6])

# These settings limit the Bloom filter false positive rate to about 0.1%.
_BITS_PER_KEY = 16
_NUM_PROBES = 6

_MAX_CELLS_PER_CHUNK = 500_000

# Dtypes of a block's arrays, each of which is serialized as raw bytes.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i8",
    "terms": "<u8",
    "counts": "<i4",
    "term_bounds": "<i8",
    "slices": "<u4",
    "band_bounds": "<i8",
}


class Bm25(NamedTuple):
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in hundredths, so that ties are exact."""

    k1: int = 8
    b: int = 90

    def weights(self, documents: int, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        return np.floor(
            1000 * np.log((2 * documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def damping(
        self, lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths."""
        relative_lengths = self.b * documents * lengths.astype(object) // total_terms
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))

    def gains(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation, ``tf / (tf + length_norm)``, in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // np.maximum(1000 * counts + length_norms, 1)


def build_signature_index(docs: DataFrame) -> DataFrame:
    """Build a signature index with one block per row. Persist it before calling :func:`search`.

    Text is split on non-alphanumeric ASCII characters, A-Z is lowercased, and terms are identified
    by 64-bit hashes. Texts are never truncated. Rows with a null id or no terms are dropped,
    duplicate rows are indexed as separate documents, and other columns are ignored. Blocks store no
    corpus-level statistics, so the union of two indexes is also a valid index.
    """
    valid_docs = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    return map_partitions(
        valid_docs,
        _index_batches,
        ", ".join(f"{name} binary" for name in _ARRAY_DTYPES),
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scorer: Bm25 = Bm25(),
    query_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return up to ``k`` documents with the highest positive scores for each query.

    ``queries`` needs ``item_id`` and ``text``; other columns are ignored, and repeated query terms
    count once. The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``, with ties
    broken by the smaller id. Identical queries are deduplicated, while different texts with the
    same id, including null, are ranked separately. Queries without terms and empty inputs produce
    no rows.

    Queries are processed in batches of about ``query_bytes``. Each batch scans the index twice:
    once to compute corpus statistics for its terms, and once to rank the documents.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    deduped = (
        queries.select("item_id", F.col("text").cast("string"))
        .where("text != ''")
        .distinct()
    )
    query_size = F.greatest(F.octet_length("text"), F.lit(_MIN_QUERY_BYTES))
    [total_bytes] = deduped.agg(F.sum(query_size)).first()
    num_batches = ceil((total_bytes or 1) / query_bytes)
    deduped = deduped.withColumn("query", F.xxhash64("item_id", "text"))
    batches = (
        deduped.where(F.pmod("query", F.lit(num_batches)) == i)
        for i in range(num_batches)
    )
    results = (_search_query_batch(index, batch, k, scorer) for batch in batches)
    return (
        next(results)
        if num_batches == 1
        else reduce(DataFrame.union, map(checkpoint, results))
    )


class Block(NamedTuple):
    """An index block: concatenated term counts and band slices for documents sorted by size."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    term_bounds: np.ndarray
    slices: np.ndarray
    band_bounds: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, vectors: Sparse) -> "Block":
        """Build a block from non-empty documents, sizing each band for its largest document."""
        tiers, entries = np.nonzero(vectors.values >= _TERM_FREQUENCY_TIERS[:, None])
        rows = segment_ids(vectors.bounds)[entries]
        bands, bit_indices = np.divmod(rows, _DOCUMENTS_PER_BAND)
        max_keys = np.maximum.reduceat(
            np.bincount(rows), range(0, vectors.size, _DOCUMENTS_PER_BAND)
        )
        band_bounds = sizes_to_offsets(_BITS_PER_KEY * max_keys)
        slices = np.zeros(band_bounds[-1], np.uint32)
        masks = np.uint32(1) << bit_indices.astype(np.uint32)
        for slice_indices in _iter_probe_slices(
            vectors.terms[entries], tiers, bands, band_bounds
        ):
            np.bitwise_or.at(slices, slice_indices, masks)
        return cls(
            doc_ids,
            segment_sums(vectors.values, vectors.bounds),
            *vectors,
            slices,
            band_bounds,
        )

    def marks(self, terms: np.ndarray) -> np.ndarray:
        """Return a bitmap per term and tier of the documents that may reach that term frequency."""
        bands = np.arange(len(self.band_bounds) - 1)
        bitmaps = np.empty((len(terms), len(_TERM_FREQUENCY_TIERS), len(bands)), "<u4")
        matches = ~np.zeros((len(terms), len(bands)), np.uint32)
        for tier in np.arange(len(_TERM_FREQUENCY_TIERS)):
            for slice_indices in _iter_probe_slices(
                terms[:, None], tier[None], bands, self.band_bounds
            ):
                matches &= self.slices[slice_indices]
            bitmaps[:, tier] = matches
        return bitmaps.view(np.uint8)

    def frequencies(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the exact frequency of each term in each of the documents at ``rows``."""
        starts = self.term_bounds[rows, None]
        ends = self.term_bounds[rows + 1, None]
        positions = find_in_segments(self.terms, starts, ends, terms)
        return np.where(positions >= 0, self.counts[positions], 0)


def _iter_probe_slices(
    terms: np.ndarray, tiers: np.ndarray, bands: np.ndarray, band_bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the slice indices of each (term, tier) key in its band, one array per hash probe."""
    starts = band_bounds[bands]
    widths = np.diff(band_bounds)[bands]
    keys = terms + tiers.astype(np.uint64) * GOLDEN_RATIO_64
    for _ in range(_NUM_PROBES):
        keys = mix64(keys)
        yield starts + ((keys >> np.uint64(35)).view(np.int64) * widths >> 29)


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = term_counts(batch["text"], ALPHANUMERIC)
        sizes = np.diff(vectors.bounds)
        order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        for start in range(0, len(order), _BLOCK_DOCUMENTS):
            rows = order[start : start + _BLOCK_DOCUMENTS]
            block = Block.of(batch["doc_id"].to_numpy()[rows], vectors.take(rows))
            arrays = block._asdict().items()
            yield pa.record_batch(
                {n: [array.astype(_ARRAY_DTYPES[n]).tobytes()] for n, array in arrays}
            )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield {
                name: np.frombuffer(data, _ARRAY_DTYPES[name])
                for name, data in row.items()
            }


class QueryBatch(NamedTuple):
    """Sparse per-query weights that index into ``terms``, with the scorer and corpus statistics."""

    terms: np.ndarray
    weights: Sparse
    ranking: Bm25
    documents: int
    all_terms: int


class TopKAccumulator:
    """The running top-k documents per query. Their scores prune most of each subsequent block."""

    def __init__(self, queries: QueryBatch, k: int):
        self._queries = queries
        self.doc_ids, self.scores = np.zeros((2, queries.weights.size, k), np.int64)
        self.rescored = 0

    def challenge(self, block: Block) -> None:
        """Merge a block's documents into the top-k results of every query."""
        terms, weights, scorer, *corpus_stats = self._queries
        bitmaps = block.marks(terms)
        length_norms = scorer.damping(block.lengths, *corpus_stats)
        max_freqs = np.minimum(
            np.append(_TERM_FREQUENCY_TIERS[1:] - 1, block.lengths.max())[:, None],
            block.lengths,
        )
        tier_deltas = np.diff(scorer.gains(max_freqs, length_norms), axis=0, prepend=0)
        for query, span in enumerate(map(slice, weights.bounds, weights.bounds[1:])):
            totals = _sum_slice_weights(
                bitmaps[weights.terms[span]], weights.values[span], len(length_norms)
            )
            self._rescore(
                query, span, block, length_norms, (totals * tier_deltas).sum(axis=0)
            )

    def _rescore(
        self, query: int, span: slice, block: Block, length_norms, upper_bounds
    ) -> None:
        terms, weights, scorer, *_ = self._queries
        doc_ids = self.doc_ids[query]
        scores = self.scores[query]
        candidates = np.flatnonzero(upper_bounds >= max(scores[-1], 1))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        chunk_size = len(scores)
        while len(candidates):
            chunk_size = min(
                4 * chunk_size, _MAX_CELLS_PER_CHUNK // (span.stop - span.start) + 1
            )
            rows = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            counts = block.frequencies(rows, terms[weights.terms[span]])
            exact_scores = (
                scorer.gains(counts, length_norms[rows, None]) @ weights.values[span]
            )
            merged_ids = np.append(doc_ids, block.doc_ids[rows])
            merged_scores = np.append(scores, exact_scores)
            top_indices = np.lexsort((merged_ids, -merged_scores))[: len(scores)]
            doc_ids[:], scores[:] = merged_ids[top_indices], merged_scores[top_indices]
            candidates = candidates[upper_bounds[candidates] >= scores[-1]]
            self.rescored += len(rows)


def _sum_slice_weights(
    bitmaps: np.ndarray, weights: np.ndarray, documents: int
) -> np.ndarray:
    """Sum the weights of the matching terms for each tier and document."""
    totals = np.zeros(len(_TERM_FREQUENCY_TIERS) * documents)
    chunk_size = _MAX_CELLS_PER_CHUNK // documents + 1
    for start in range(0, len(weights), chunk_size):
        bits = np.unpackbits(
            bitmaps[start : start + chunk_size], -1, documents, "little"
        )
        totals += weights[start : start + chunk_size].astype(float) @ bits.reshape(
            len(bits), -1
        )
    return totals.reshape(len(_TERM_FREQUENCY_TIERS), documents).astype(np.int64)


def _search_query_batch(
    index: DataFrame, batch_df: DataFrame, k: int, scorer: Bm25
) -> DataFrame:
    query_table = batch_df.toArrow()
    vectors = term_counts(query_table["text"], ALPHANUMERIC)
    vocabulary = HashIndex.of(distinct(vectors.terms)[0])
    documents, total_terms, doc_freqs = _compute_corpus_stats(index, vocabulary)
    term_ids = vocabulary.find(vectors.terms)
    weights = Sparse(
        term_ids, scorer.weights(documents, doc_freqs)[term_ids], vectors.bounds
    )
    queries = QueryBatch(vocabulary.keys, weights, scorer, documents, total_terms)

    queries_bc = broadcast(
        index.sparkSession, (query_table.drop_columns("text"), queries)
    )
    schema = (
        StructType(list(batch_df.drop("text").schema))
        .add("doc_id", "long")
        .add("score", "long")
    )
    hits = map_partitions(
        index.select(*_ARRAY_DTYPES), partial(_rank, queries_bc, k), schema, "terms"
    )
    top_hits = top_n_per_group(
        hits, ["query", "item_id"], [F.desc("score"), "doc_id"], k
    )
    return top_hits.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _compute_corpus_stats(
    index: DataFrame, vocabulary: HashIndex
) -> tuple[int, int, np.ndarray]:
    """Return the document count, total term count and each vocabulary term's document frequency."""
    vocabulary_bc = broadcast(index.sparkSession, vocabulary)
    size = 2 + len(vocabulary.keys)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(size)
        for block in _deserialize_blocks(batches):
            stats[:2] += len(block["lengths"]), block["lengths"].sum()
            stats[2:] += np.bincount(
                vocabulary_bc.value.find(block["terms"]) + 2, minlength=size
            )[2:]
        yield pa.record_batch({"vector": [stats.tobytes()]})

    partial_stats = map_partitions(
        index.select("lengths", "terms"), count_partition, "vector binary", "terms"
    )
    totals = np.resize(sum_vectors(partial_stats), size).astype(np.int64)
    vocabulary_bc.destroy()
    return *totals[:2].tolist(), totals[2:]


def _rank(
    shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    query_ids, queries = shared.value
    top_k = TopKAccumulator(queries, k)
    for arrays in _deserialize_blocks(batches):
        top_k.challenge(Block(**arrays))
    is_hit = top_k.scores > 0
    hits = query_ids.take(np.nonzero(is_hit)[0]).append_column(
        "doc_id", [top_k.doc_ids[is_hit]]
    )
    return hits.append_column("score", [top_k.scores[is_hit]]).to_batches()
