"""Numpy helpers for ragged arrays: variable-length segments stored in one flat array."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    offsets = runs(values)
    return values[offsets[:-1]], np.diff(offsets)


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with at most ``budget`` elements in total.

    A segment larger than ``budget`` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary search a sorted array and return the index of each target, or -1 if not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def find_in_segments(
    sorted_values: np.ndarray, starts: np.ndarray, ends: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Like :func:`find`, but search for each target in its own sorted, non-empty segment."""
    indices, last_indices = np.broadcast_arrays(starts, ends - 1, targets)[:2]
    for bit in reversed(range(int((ends - starts).max(initial=0)).bit_length())):
        probes = np.minimum(indices + (1 << bit), last_indices)
        indices = np.where(sorted_values[probes] <= targets, probes, indices)
    return np.where(sorted_values[indices] == targets, indices, -1)


class Sparse(NamedTuple):
    """Sparse vectors in CSR format: the terms and values of vector ``i`` start at ``bounds[i]``."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "Sparse":
        """Select vectors by row index, in the given order."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return Sparse(
            self.terms[indices], self.values[indices], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Sparse":
        """Filter entries by a boolean mask, preserving the number of vectors."""
        return Sparse(
            self.terms[mask],
            self.values[mask],
            sizes_to_offsets(segment_sums(mask, self.bounds)),
        )


class HashIndex(NamedTuple):
    """Sorted 64-bit hashes with a directory keyed on their leading bits for fast lookups."""

    keys: np.ndarray
    directory: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        """Build an index from sorted, distinct hashes."""
        bits = len(keys).bit_length() + 2
        shift = np.uint64(64 - bits)
        buckets = (keys >> shift).view(np.int64)
        bucket_starts = runs(buckets)[:-1]
        directory = np.full(1 << bits, -1, np.int32)
        directory[buckets[bucket_starts]] = bucket_starts
        return cls(keys, directory, shift)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if not found."""
        result = np.full(len(hashes), -1, np.int32)
        indices = self.directory[(hashes >> self.shift).view(np.int64)]
        pending = np.flatnonzero(indices >= 0)
        indices = indices[pending]
        hashes = hashes[pending]
        while len(pending):
            probed_keys = self.keys[indices]
            result[pending] = np.where(probed_keys == hashes, indices, -1)
            unresolved = np.flatnonzero(
                (probed_keys < hashes) & (indices < len(self.keys) - 1)
            )
            pending = pending[unresolved]
            indices = indices[unresolved] + 1
            hashes = hashes[unresolved]
        return result
