"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each dimension's postings are split into segments of equal quantised value. A query reads the
segments of all dimensions in descending impact order, and its accumulators give an upper bound on
every vector's score. It terminates early once those bounds leave only a few top-k candidates, which
are then rescored exactly (Anh and Moffat, 2006).
"""

from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
)
from listingflow.llm.tasks import flatten_list_array
from listingflow.operators.skew import top_n_per_group
from listingflow.session import MAX_SHUFFLE_PARTITIONS
from listingflow.workspace import checkpoint

# Approximate number of components that each task indexes, and also receives as queries.
COMPONENTS_PER_BLOCK = 500_000

_IMPACT_LEVELS = 64

# Cumulative fractions of the postings after which a query checks for early termination.
_PASS_FRACTIONS = (0.5, 0.65, 0.8, 1.0)

# Rescoring this fraction of a block exactly is cheaper than another pass over the postings.
_RESCORE_FRACTION = 1 / 16

# Products whose absolute values sum to less than this use int64; others use arbitrary precision.
_INT64_SAFE_LIMIT = 2**62


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if that is not finite.

    The results are doubles, which represent them exactly at any magnitude.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        rounded = F.when(
            F.abs(scaled) < _INT64_SAFE_LIMIT, F.floor(scaled).cast("double")
        )
        return rounded.when(F.abs(scaled) < inf, scaled)

    return F.transform(vector, quantise_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` other vectors with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``, stored as integers or doubles;
    other columns are ignored. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller id. Both sides are partitioned into blocks and each block pair
    is searched independently, so neither side has to fit in memory.

    Rows with a null id or vector, or a null or non-finite component, are skipped. All others are
    included regardless of length, and only a returned score that overflows 64 bits raises an error.
    Missing components count as 0. Rows with the query's id are excluded from its candidates.
    Duplicate candidates are ranked separately, duplicate queries are deduplicated, and different
    queries with the same id share one ranking. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    vectors, queries = checkpoint(_filter_valid_vectors(vectors)), checkpoint(
        _filter_valid_vectors(queries).distinct()
    )
    num_vector_blocks, num_query_blocks = (
        _compute_num_blocks(df, block_components) for df in (vectors, queries)
    )

    def replicate_blocks(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ):
        first_pair_id = (
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)) * stride
        )
        pair_ids = F.sequence(
            first_pair_id,
            first_pair_id + (num_other_blocks - 1) * other_stride,
            F.lit(other_stride),
        )
        replicated_df = df.withColumn("pair", F.explode(pair_ids))
        return replicated_df.repartition(
            min(2 * num_blocks * num_other_blocks, MAX_SHUFFLE_PARTITIONS), "pair"
        )

    grouped_vectors = replicate_blocks(
        vectors, num_vector_blocks, num_query_blocks, num_query_blocks, 1
    ).groupBy("pair")
    grouped_queries = replicate_blocks(
        queries, num_query_blocks, 1, num_vector_blocks, num_query_blocks
    ).groupBy("pair")
    candidates_df = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        lambda vector_block, query_block: _search_block(k, vector_block, query_block),
        "query_id bigint, vec_id bigint, score bigint, overflow bigint",
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("overflow"), F.desc("score"), "vec_id"], k
    )
    error_message = F.format_string(
        "The score of %d for %d does not fit 64 bits", "vec_id", "query_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return ranked_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_floating = dict(df.dtypes)["vector"] in ("array<float>", "array<double>")
    vector = F.col("vector").cast("array<double>" if is_floating else "array<bigint>")
    typed_df = df.select(F.col("vec_id").cast("bigint"), vector)
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < inf
    )
    return typed_df.where(F.col("vec_id").isNotNull() & is_finite)


def _compute_num_blocks(df: DataFrame, block_components: int) -> int:
    [num_components] = df.agg(F.sum(F.size("vector") + 1)).first()
    return ceil((num_components or 1) / block_components)


class ImpactIndex:
    """Inverted index of a vector block's non-zero components, segmented by dimension and level."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self._values = values
        self._bounds = bounds
        self._sizes = np.diff(bounds)
        self._dimensions = concat_ranges(np.zeros_like(self._sizes), self._sizes)
        nonzero_idx = np.flatnonzero(values)
        levels = values[nonzero_idx] // (
            np.abs(values, dtype=float).max(initial=0) // _IMPACT_LEVELS + 1
        )
        order = np.lexsort((levels, self._dimensions[nonzero_idx]))
        nonzero_idx = nonzero_idx[order]
        segment_bounds = runs(self._dimensions[nonzero_idx], levels[order])
        self._postings = segment_ids(bounds)[nonzero_idx].astype(np.intp)
        self._starts = segment_bounds[:-1]
        self._lengths = np.diff(segment_bounds)
        self._segment_dimensions = self._dimensions[nonzero_idx[self._starts]]
        self._lows = np.minimum.reduceat(values[nonzero_idx], self._starts).astype(
            float
        )
        self._highs = np.maximum.reduceat(values[nonzero_idx], self._starts).astype(
            float
        )
        self.postings_read = 0

    def best(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ``allowed`` rows and their scores; ties go to the earlier row."""
        query = np.pad(query, (0, max(self._sizes.max(initial=0) - len(query), 0)))
        with np.errstate(over="ignore", invalid="ignore"):
            rows = (
                self._possible_members(query, allowed, k)
                if len(allowed) > k
                else allowed
            )
            scores = self._scores(query, rows)
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def _scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        indices = concat_ranges(self._bounds[rows], self._sizes[rows])
        bounds = sizes_to_offsets(self._sizes[rows])
        row_values = self._values[indices]
        query_values = query[self._dimensions[indices]]
        may_overflow = (
            segment_sums(np.abs(row_values.astype(float) * query_values), bounds, float)
            >= _INT64_SAFE_LIMIT
        )
        # In rows below the limit, any component that overflows the int64 cast is multiplied by 0.
        scores = segment_sums(
            row_values.astype(np.int64) * query_values.astype(np.int64), bounds
        )
        for row in np.flatnonzero(may_overflow):
            scores, span = scores.astype(object, copy=False), slice(
                bounds[row], bounds[row + 1]
            )
            scores[row] = sum(
                int(a) * int(b) for a, b in zip(row_values[span], query_values[span])
            )
        return scores

    def _possible_members(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> np.ndarray:
        weights = query[self._segment_dimensions]
        max_contributions = np.maximum(weights * self._lows, weights * self._highs)
        order = np.flatnonzero(weights)
        order = order[np.argsort(-np.abs(max_contributions[order]))]
        impacts = np.append(np.abs(max_contributions[order]), 0)
        posting_offsets = sizes_to_offsets(self._lengths[order])
        num_terms = np.count_nonzero(query)
        if np.isinf(impacts[0] * 4 * num_terms**2):
            return allowed
        sum_by_row = partial(np.bincount, minlength=len(self._sizes))

        # Initialise the accumulators with a margin for floating-point rounding error.
        accumulators = np.full(len(self._sizes), impacts[0] * num_terms**2 * 2.0**-50)
        remaining_terms = np.full(len(self._sizes), num_terms)
        segments_read = 0
        for end in np.searchsorted(
            posting_offsets, np.multiply(_PASS_FRACTIONS, posting_offsets[-1])
        ):
            segments = order[segments_read:end]
            segments_read = end
            rows = self._postings[
                concat_ranges(self._starts[segments], self._lengths[segments])
            ]
            accumulators += sum_by_row(
                rows, np.repeat(max_contributions[segments], self._lengths[segments])
            )
            remaining_terms -= sum_by_row(rows)
            upper_bounds = (accumulators + remaining_terms * impacts[segments_read])[
                allowed
            ]
            threshold = self._scores(
                query, allowed[np.argpartition(-upper_bounds, k)[:k]]
            ).min()
            candidates = allowed[upper_bounds >= float(threshold)]
            if len(candidates) <= k + _RESCORE_FRACTION * len(allowed):
                break
        self.postings_read += posting_offsets[segments_read]
        return candidates


def _search_block(k: int, vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if vector_block.num_rows and query_block.num_rows:
        vector_block = vector_block.sort_by("vec_id")
        ids = vector_block["vec_id"].to_numpy()
        index = ImpactIndex(*flatten_list_array(vector_block["vector"]))
        values, bounds = flatten_list_array(query_block["vector"])
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(), np.split(values, bounds[1:-1])
        ):
            rows, scores = index.best(query, np.flatnonzero(ids != query_id), k)
            clipped_scores = np.clip(scores, -(2**63), 2**63 - 1)
            columns = (
                np.full(len(rows), query_id),
                ids[rows],
                clipped_scores,
                np.sign(scores - clipped_scores),
            )
            results.append([column.astype(np.int64) for column in columns])
    return pa.table(
        list(np.hstack(results)), ["query_id", "vec_id", "score", "overflow"]
    )
