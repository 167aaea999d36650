"""Exact nearest-neighbour search over sparse positive vectors using Block-Max MaxScore.

Vectors are grouped into blocks, and the posting list of a frequent term stores its maximum weight
per block (Ding and Suel, 2011). These long lists contain most postings. A query scans only its
short lists in full, and uses the block maxima of the long lists to compute an upper bound on each
block's scores. Blocks are then scored in descending order of upper bound, and those that cannot
reach the k-th best score are pruned.

Long lists store each block as a dense row of weights, so that it can be scored for a whole batch of
queries at once.
"""

import numpy as np

from listingflow.llm.arrays import (
    Sparse,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slices,
)

_BLOCK_SIZE = 32

# Minimum average number of postings per block for a posting list to count as long.
_LONG_LIST_THRESHOLD = 3

# Numbers of scored blocks after which a query's pruning threshold is raised.
_ROUND_SIZES = (4, 16)

_MAX_CELLS_PER_CHUNK = 1_000_000
_MAX_POSTINGS_PER_CHUNK = 30_000

# Round dot products to this many bits so identical vectors tie regardless of summation order.
_PRECISION_BITS = 40
_ROUNDING_MARGIN = 1 + 2.0 ** (4 - _PRECISION_BITS)


class BlockMaxIndex:
    """An inverted index over sparse vectors whose term ids are less than ``terms``."""

    def __init__(self, vectors: Sparse, terms: int):
        doc_freqs = np.bincount(vectors.terms, minlength=terms)
        num_blocks = vectors.size // _BLOCK_SIZE + 1
        self._rows = _order_by_most_common_term(vectors, doc_freqs)
        long_terms = np.flatnonzero(doc_freqs >= _LONG_LIST_THRESHOLD * num_blocks)
        self._list_of = np.full(terms, -1, np.int32)
        self._list_of[long_terms] = np.arange(len(long_terms))

        short, weights = self._split(vectors.take(self._rows), num_blocks * _BLOCK_SIZE)
        self._long = weights.reshape(num_blocks, _BLOCK_SIZE, len(long_terms))
        self._maxima = self._long.max(axis=1)
        order, doc_freqs[long_terms] = np.argsort(short.terms), 0
        self._short = Sparse(
            segment_ids(short.bounds)[order],
            short.values[order],
            sizes_to_offsets(doc_freqs),
        )

    def nearest(self, queries: Sparse, k: int) -> Sparse:
        """Return the top ``k`` vectors by positive dot product for each query, with their scores.

        Results are sorted by descending score, with ties broken by the lower vector index.
        """
        results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        num_blocks, num_long_lists = self._maxima.shape
        chunk_size = (
            _MAX_CELLS_PER_CHUNK // (num_blocks * _BLOCK_SIZE + num_long_lists) + 1
        )
        for start in range(0, queries.size, chunk_size):
            chunk = queries.take(
                np.arange(start, min(start + chunk_size, queries.size))
            )
            scores, thresholds = self._scores(chunk, k)
            query_ids, positions = np.nonzero(scores > thresholds)
            mantissas, exponents = np.frexp(scores[query_ids, positions])
            products = np.ldexp(
                np.rint(mantissas * 2**_PRECISION_BITS), exponents - _PRECISION_BITS
            )
            rows = self._rows[positions]
            candidate_counts = np.bincount(query_ids, minlength=chunk.size)
            top_k = concat_ranges(
                sizes_to_offsets(candidate_counts)[:-1], np.minimum(candidate_counts, k)
            )
            top_k = np.lexsort((rows, -products, query_ids))[top_k]
            results.append(
                (rows[top_k], products[top_k], np.minimum(candidate_counts, k))
            )
        rows, products, sizes = map(np.concatenate, zip(*results))
        return Sparse(rows, products, sizes_to_offsets(sizes))

    def _split(self, vectors: Sparse, num_rows: int) -> tuple[Sparse, np.ndarray]:
        """Split vectors into sparse short-list entries and ``num_rows`` dense long-list rows."""
        is_long = self._list_of[vectors.terms] >= 0
        long = vectors.where(is_long)
        dense = np.zeros((num_rows, self._list_of.max(initial=-1) + 1))
        dense[segment_ids(long.bounds), self._list_of[long.terms]] = long.values
        return vectors.where(~is_long), dense

    def _scores(self, queries: Sparse, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's score accumulators and pruning threshold.

        The threshold is below the k-th best score, and all scores above it are exact.
        """
        scores = np.zeros((queries.size, len(self._long) * _BLOCK_SIZE))
        short, weights = self._split(queries, queries.size)
        self._read_short_lists(scores, short)
        block_scores = scores.reshape(queries.size, -1, _BLOCK_SIZE)
        upper_bounds = block_scores.max(axis=2) + weights @ self._maxima.T
        thresholds = np.zeros((queries.size, 1))
        order = np.argsort(-upper_bounds, axis=1)
        for start, end in zip((0, *_ROUND_SIZES), (*_ROUND_SIZES, None)):
            should_score = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(should_score, order[:, start:end], True, axis=1)
            should_score &= upper_bounds > thresholds
            for block in np.flatnonzero(should_score.any(axis=0)):
                query_ids = np.flatnonzero(should_score[:, block])
                block_scores[query_ids, block] += self._read_block(
                    block, weights[query_ids]
                )
            if end and min(end * _BLOCK_SIZE, scores.shape[1]) >= k:
                visited = block_scores[np.arange(queries.size)[:, None], order[:, :end]]
                thresholds = (
                    np.partition(visited.reshape(queries.size, -1), -k)[:, -k, None]
                    / _ROUNDING_MARGIN
                )
        return scores, thresholds

    def _read_short_lists(self, scores: np.ndarray, queries: Sparse) -> None:
        vector_ids, weights, list_offsets = self._short
        starts = list_offsets[queries.terms]
        row_offsets = segment_ids(queries.bounds) * np.intp(scores.shape[1])
        sizes = list_offsets[queries.terms + 1] - starts
        for chunk in slices(sizes_to_offsets(sizes), _MAX_POSTINGS_PER_CHUNK):
            postings = concat_ranges(starts[chunk], sizes[chunk])
            flat_indices = (
                np.repeat(row_offsets[chunk], sizes[chunk]) + vector_ids[postings]
            )
            contributions = (
                np.repeat(queries.values[chunk], sizes[chunk]) * weights[postings]
            )
            np.add.at(scores.ravel(), flat_indices, contributions)

    def _read_block(self, block: int, weights: np.ndarray) -> np.ndarray:
        """Return the long lists' contribution to one block's scores for the given query weights."""
        return weights @ self._long[block].T


def _order_by_most_common_term(vectors: Sparse, doc_freqs: np.ndarray) -> np.ndarray:
    """Order non-empty vectors by most frequent term and its weight, to keep block maxima tight."""
    non_empty = np.flatnonzero(np.diff(vectors.bounds))
    rank = doc_freqs[vectors.terms] * len(doc_freqs) + vectors.terms
    max_rank = np.maximum.reduceat(rank, vectors.bounds[non_empty])
    weights = vectors.values[
        rank == np.repeat(max_rank, np.diff(vectors.bounds)[non_empty])
    ]
    return non_empty[np.lexsort((weights, max_rank))]
