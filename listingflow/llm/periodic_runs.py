"""Online detection of repeated words and phrases via square detection (based on Kosolobov, 2015).

A *square* is a phrase immediately followed by itself, and the phrase's length is its *period*. As
words are appended, every completed block of 1, 2, 4, ... words gets a *catcher* (the paper's term),
which checks whether the block recurs two to four block lengths later. The first half of any square
contains a full block of the appropriate length, so no square is missed, and only two catchers per
block length are active at a time.

A match starts a candidate run, which is extended while each new word equals the word one period
earlier. Once the candidate has matched for a full period, it contains a square. Subsequent squares
merge into the same run, which ends at the first mismatch. A text of n words takes O(n log n) time.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.llm.arrays import (
    GOLDEN_RATIO_64,
    span_coverage_mask,
    mix64,
    runs,
    segment_sums,
)
from listingflow.llm.tasks import to_list_array, map_batches
from listingflow.llm.words import VERBATIM, split_words, remove_words

MIN_LENGTH = 6
MIN_EXPONENT = 4

# Number of words appended at a time. Does not affect which runs are found.
_STRIDE = 2**17

# Modulus and base of the polynomial rolling hash used to compare word spans.
_PRIME = 2**55 - 55
_BASE = int(GOLDEN_RATIO_64) % _PRIME

_REPORT_SCHEMA = (
    "n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>"
)


def collapse_runs(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_exponent: float = MIN_EXPONENT,
    report: str = "repetition",
) -> DataFrame:
    """Collapse every run in ``text`` to its first period.

    A run is a maximal periodic span with smallest period q, at least ``min_length`` words and at
    least ``min_exponent * q`` words long. Words are split on ASCII whitespace and compared by hash,
    without normalization. Runs are detected on the input text and may overlap. A word and its
    trailing whitespace are removed if it falls after the first q words of any run containing it.

    All rows and columns are retained. A struct column named by ``report`` is added, replacing any
    existing column of that name, with the fields ``n_words``, ``n_dropped`` and ``runs``. Each run
    has a zero-based ``start``, a ``length`` and a ``period``; runs are sorted by start, then period.

    Each result depends only on the row's full, untruncated text, so duplicate rows get identical
    results and no shuffle is needed. Null and empty texts have no runs, and empty input returns no
    rows.
    """
    if min_exponent < 2:
        raise ValueError("A run holds its period at least twice")
    docs = docs.drop(report)
    schema = StructType(list(docs.schema)).add(
        report, StructType.fromDDL(_REPORT_SCHEMA)
    )
    exponent = Fraction(min_exponent).limit_denominator(10**6)
    return map_batches(
        docs, partial(_collapse_batch, min_length, exponent, report), schema
    )


def most_repeated_run(runs_col: Column) -> Column:
    """Return the first run with the highest exponent (length / period), or null if none exist."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_exponent, run).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), max_by_exponent)


class Runs(NamedTuple):
    """Half-open spans of a sequence in which each word equals the word one period earlier."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    @classmethod
    def joined(cls, *parts: "Runs") -> "Runs":
        return cls(*np.hstack([np.empty((3, 0), np.int64), *parts]))

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))

    def with_squares(self) -> "Runs":
        """Return the spans that contain a square, deduplicated by keeping the smallest period."""
        square_runs = self.take(self.ends - self.starts >= 2 * self.periods)
        sorted_runs = square_runs.take(np.lexsort(square_runs[::-1]))
        return sorted_runs.take(runs(sorted_runs.starts, sorted_runs.ends)[:-1])


class SquareDetector:
    """Incrementally detects runs in a sequence of up to ``capacity`` word hashes.

    Runs with a period greater than ``max_period`` may be missed.
    """

    def __init__(self, capacity: int, max_period: int):
        self._size = 0
        self._words = np.empty(capacity, np.int64)
        self._sums = np.zeros(capacity + 1, np.int64)
        self._powers = np.ones(1, np.int64)
        while (n_powers := len(self._powers)) < capacity:
            next_powers = _mul_mod(
                self._powers[: capacity - n_powers], pow(_BASE, n_powers, _PRIME)
            )
            self._powers = np.append(self._powers, next_powers)
        self._blocks = [2**level for level in range((max_period + 1).bit_length() - 1)]
        self._comparisons = Runs.joined()

    @property
    def growing(self) -> Runs:
        """The runs that extend to the latest word and already contain a square."""
        return self._comparisons.with_squares()

    def append(self, hashes: np.ndarray) -> Runs:
        """Append word hashes and return the runs that they terminate."""
        new_span = slice(self._size, self._size + len(hashes))
        self._size = new_span.stop
        self._words[new_span] = hashes % np.uint64(_PRIME)
        addends = np.append(
            self._sums[new_span.start],
            _mul_mod(self._words[new_span], self._powers[new_span]),
        )
        prefix_hashes = _mod_prime(addends.cumsum(), addends.cumsum(dtype=float))
        self._sums[new_span.start : new_span.stop + 1] = prefix_hashes

        new_candidates = (
            self._catch(new_span, block_size, lag)
            for block_size in self._blocks
            for lag in (2, 3)
        )
        starts, ends, periods = Runs.joined(self._comparisons, *new_candidates)
        ends = ends + self._agreement(ends, periods, self._size - ends)
        extended = Runs(starts, ends, periods)
        self._comparisons = extended.take(ends == self._size)
        return extended.take(ends < self._size).with_squares()

    def _catch(self, new_span: slice, block_size: int, lag: int) -> Runs:
        """Return new candidate runs for blocks that recur about ``lag`` block lengths later."""
        min_period = lag * block_size - 1
        scan_start = max(new_span.start, min_period + block_size - 1)
        ends = np.arange(scan_start + 1, new_span.stop + 1)
        block_ends = (ends - min_period) & -block_size
        hits = np.flatnonzero(
            self._words[block_ends - 1] == self._words[scan_start : new_span.stop]
        )
        candidates = Runs(
            block_ends[hits] - block_size, ends[hits], ends[hits] - block_ends[hits]
        )
        candidates = candidates.take(
            self._repeats(candidates.ends - block_size, block_size, candidates.periods)
        )

        # If the preceding block also recurs, its catcher has already started this candidate.
        lookback = np.minimum(candidates.starts, block_size)
        repeat_starts = candidates.ends - block_size
        is_new = (lookback < block_size) | ~self._repeats(
            repeat_starts - lookback, lookback, candidates.periods
        )
        starts, ends, periods = candidates.take(is_new)
        left_extension = self._agreement(
            repeat_starts[is_new], periods, lookback[is_new], backward=True
        )
        return Runs(starts - left_extension, ends, periods)

    def _repeats(
        self, starts: np.ndarray, sizes: np.ndarray | int, periods: np.ndarray
    ):
        """Check by rolling hash whether each span equals the span one period earlier."""
        earlier_hashes = (
            self._sums[starts - periods + sizes] - self._sums[starts - periods]
        )
        later_hashes = self._sums[starts + sizes] - self._sums[starts]
        return _mul_mod(earlier_hashes, self._powers[periods]) == later_hashes % _PRIME

    def _agreement(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        max_lengths: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Count consecutive words from (or before) each position that match one period earlier."""
        lengths = np.zeros_like(positions)
        steps = np.minimum(max_lengths, 1)
        while len(active := np.flatnonzero(steps)):
            step = steps[active]
            starts = positions[active] + (
                -lengths[active] - step if backward else lengths[active]
            )
            is_match = self._repeats(starts, step, periods[active])
            lengths[active] += step * is_match
            steps[active] = np.minimum(
                np.where(is_match, 2 * step, step // 2), (max_lengths - lengths)[active]
            )
        return lengths


def _mod_prime(low_bits: np.ndarray, approximation: np.ndarray) -> np.ndarray:
    """Reduce large integers modulo ``_PRIME``, given their low 64 bits and a float estimate."""
    return (low_bits - (approximation / _PRIME).astype(np.int64) * _PRIME) % _PRIME


def _mul_mod(values: np.ndarray, factors: np.ndarray | int) -> np.ndarray:
    return _mod_prime(values * factors, values.astype(float) * factors)


def _collapse_batch(
    min_length: int, exponent: Fraction, report: str, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_words(batch["text"], VERBATIM)
    # Append a unique sentinel to each text so that runs cannot cross document boundaries.
    sentinels = mix64(~np.arange(len(batch), dtype=np.uint64))
    stream = np.insert(words.hashes, words.bounds[1:], sentinels)
    detector = SquareDetector(len(stream), int(words.counts.max()) // exponent)
    chunks = np.split(stream, range(_STRIDE, len(stream), _STRIDE))
    detected = Runs.joined(*map(detector.append, chunks))

    required_lengths = np.maximum(
        -(-detected.periods * exponent.numerator // exponent.denominator), min_length
    )
    detected = detected.take(detected.ends - detected.starts >= required_lengths)
    starts, ends, periods = detected.take(
        np.lexsort((detected.periods, detected.starts))
    )
    rows = np.searchsorted(words.bounds[1:] + np.arange(len(batch)), starts)
    drop_mask = span_coverage_mask(
        starts - rows + periods, ends - rows, len(words.hashes)
    )
    run_structs = pa.StructArray.from_arrays(
        [starts - rows - words.bounds[rows], ends - starts, periods],
        ["start", "length", "period"],
    )
    report_fields = {
        "n_words": words.counts,
        "n_dropped": segment_sums(drop_mask, words.bounds),
        "runs": to_list_array(
            np.searchsorted(rows, np.arange(len(batch) + 1)), run_structs
        ),
    }
    texts = remove_words(batch["text"], words, drop_mask)
    batch = batch.set_column(
        batch.column_names.index("text"), batch.field("text"), texts
    )
    return batch.append_column(report, pa.record_batch(report_fields).to_struct_array())
