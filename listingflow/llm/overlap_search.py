"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from math import ceil, floor, log2

import numpy as np

from listingflow.llm.arrays import find, segment_ids, runs

# The paper's coefficient for the cost of probing a long posting list relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets that contain it.

    Set ids are assigned in ascending order of ``sizes``. Sizes include tokens unique to a single
    set, which may be omitted from ``tokens``.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: list[int]):
        order = np.argsort(tokens, kind="stable")
        set_ids = segment_ids(offsets)[order]
        self._sizes = sizes
        self._bounds = runs(tokens[order])
        self._tokens = tokens[order[self._bounds[:-1]]]
        self._members = memoryview(set_ids)
        self._postings = (
            segment_ids(self._bounds).astype(np.int64) * len(sizes) + set_ids
        )

    def matches(
        self,
        tokens: np.ndarray,
        size: int,
        threshold: Fraction,
        resume_at: Callable[[int], int],
        among: Sequence[int] | None = None,
    ) -> Iterator[int]:
        """Yield the ids of sets with Jaccard similarity >= ``threshold``, in ascending order.

        There are too few long posting lists to reach the required overlap on their own, so every
        match must appear in a minimum number of short lists. The short lists are merged with a
        heap, skipping sets that cannot reach that minimum, and the long lists are probed only for
        sets that do.

        ``resume_at(set_id)`` returns the same id if the set should be considered, or a later id to
        skip to. ``among`` optionally restricts the search to a sorted list of prefiltered ids.
        """
        among = range(len(self._sizes)) if among is None else among

        def next_candidate(set_id: int) -> int:
            while (pos := bisect_left(among, set_id)) < len(among):
                if (set_id := resume_at(among[pos])) == among[pos]:
                    return set_id
            return len(self._sizes)

        list_ids = find(self._tokens, tokens)
        list_ids = list_ids[list_ids >= 0]
        min_overlap = ceil(threshold * size)
        if len(list_ids) < min_overlap:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            min_overlap - 1, int(min_overlap / (_PROBE_COST * log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - n_long]
        )
        long_keys = np.sort(long_lists) * len(self._sizes)
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator

        target_id = bisect_left(self._sizes, min_overlap)
        stop_id = bisect_right(self._sizes, floor(size / threshold))
        spans = zip(
            self._bounds[short_lists].tolist(), self._bounds[short_lists + 1].tolist()
        )
        heap, popped = [], [(0, pos, end) for pos, end in spans]
        while (target_id := next_candidate(target_id)) < stop_id:
            for _, pos, end in popped:
                if (pos := bisect_left(self._members, target_id, pos, end)) < end:
                    heappush(heap, (self._members[pos], pos, end))
            if not heap or (set_id := heap[0][0]) >= stop_id:
                return
            required_overlap = -(
                -numerator * (size + self._sizes[set_id]) // denominator
            )
            min_short_hits = required_overlap - n_long
            if len(heap) < min_short_hits:
                return
            is_candidate = (target_id := next_candidate(set_id)) == set_id
            target_id, popped = max(target_id, set_id + 1), []
            while heap and heap[0][0] < target_id:
                popped.append(heappop(heap))
            if is_candidate and len(popped) < min_short_hits:
                popped += [
                    heappop(heap) for _ in range(min_short_hits - 1 - len(popped))
                ]
                target_id = heap[0][0]
            elif is_candidate:
                long_hits = np.count_nonzero(
                    find(self._postings, long_keys + set_id) >= 0
                )
                if len(popped) + long_hits >= required_overlap:
                    yield set_id
