"""A bitmap filter that prunes dissimilar set pairs using a few machine words (Sandes et al., 2020).

Tokens are hashed into buckets, and a set's *sketch* stores one parity bit per bucket: whether the
set has an odd number of tokens in it. Each bit that differs between two sketches implies a token
that is in only one of the sets. The Hamming distance is therefore a lower bound on the size of the
symmetric difference, and the filter has no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from listingflow.llm.arrays import sizes_to_offsets, mix64, segment_ids
from listingflow.llm.words import to_binary_array, get_text_buffer

# Minimum number of buckets per token by which two similar sets may differ.
_BUCKETS_PER_DIFFERENCE = 6

# With d differing tokens in m buckets, about d * d / m cancel out through collisions. Sketches are
# sized to keep that within this fraction of the set size.
_CANCELLED_FRACTION = 0.02

_MAX_PAIRS_PER_CHUNK = 200_000


def sketch(tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction) -> pa.Array:
    """Build a parity sketch for each set of token hashes.

    The number of 64-bit words in a sketch is a power of two, or zero for an empty set.
    """
    sizes = np.diff(offsets)
    max_diff_ratio = float(2 * (1 - threshold) / (1 + threshold))
    n_buckets = (
        sizes
        * max_diff_ratio
        * max(_BUCKETS_PER_DIFFERENCE, max_diff_ratio / _CANCELLED_FRACTION)
    )
    widths = 2 ** np.ceil(np.log2(np.maximum(n_buckets / 64, 1))).astype(np.int64) * (
        sizes > 0
    )
    word_offsets = sizes_to_offsets(widths)
    rows = segment_ids(offsets)
    hashes = mix64(tokens).view(np.int64)
    words = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, word_offsets[rows] + (hashes >> 6 & widths[rows] - 1), 1 << (hashes & 63)
    )
    return to_binary_array(words, 8 * word_offsets).cast(pa.binary())


def iter_candidate_masks(
    queries: pa.Table, indexed_sets: pa.Table, threshold: Fraction
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of queries with a boolean (query, indexed set) mask of candidate pairs.

    Both tables must have the columns ``size`` (the set size), ``shared`` (the number of its tokens
    that occur in any other set) and ``sketch`` (the sketch of those shared tokens).
    """
    index_groups = list(_group_by_sketch_width(indexed_sets, threshold))
    chunk_size = _MAX_PAIRS_PER_CHUNK // (len(indexed_sets) + 1) + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(queries), chunk_size)
    ):
        candidate_mask = np.zeros((len(queries[chunk]), len(indexed_sets)), bool)
        for rows, words, n_shared, slack in _group_by_sketch_width(
            queries[chunk], threshold
        ):
            for columns, other_words, other_n_shared, other_slack in index_groups:
                max_distance = slack[:, None] + other_slack
                is_candidate = (
                    np.abs(n_shared[:, None] - other_n_shared) <= max_distance
                )
                if is_candidate.any():
                    is_candidate &= (
                        _pairwise_hamming_distances(words, other_words) <= max_distance
                    )
                    candidate_mask[np.ix_(rows, columns)] = is_candidate
        yield chunk, candidate_mask


def _group_by_sketch_width(
    sets: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, word-major sketches, shared token counts and slack for each sketch width.

    Two sets are similar if and only if the size of the symmetric difference of their shared tokens
    is at most their combined slack.
    """
    data, offsets = get_text_buffer(sets["sketch"])
    words = np.frombuffer(data, np.uint64)
    starts = offsets // 8
    widths = np.diff(offsets) // 8
    n_shared = sets["shared"].to_numpy()
    slack = n_shared - sets["size"].to_numpy() * (
        float(2 * threshold / (1 + threshold)) - 1e-12
    )
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, words[starts[rows] + np.arange(width)[:, None]], n_shared[
            rows
        ], slack[rows]


def _pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all pairwise Hamming distances, XOR-folding the wider sketches to the same width."""
    width = min(len(left), len(right))
    reshaped = (side.reshape(-1, width, side.shape[1]) for side in (left, right))
    distances = np.zeros((left.shape[1], right.shape[1]), np.int32)
    for left_word, right_word in zip(*map(np.bitwise_xor.reduce, reshaped)):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances
