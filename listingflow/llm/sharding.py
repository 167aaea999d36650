"""Size-balanced sharding that keeps groups intact and ordered (minimax contiguous partitioning).

A binary search finds the minimum shard capacity at which greedy packing fits all rows. The search
runs on aggregated *key ranges* of adjacent groups. It assumes a range can be split anywhere, which
gives a lower bound, and Spark then re-aggregates the ranges around the cuts at finer granularity.
Once every cut falls on a group boundary, the bound is tight and the capacity is optimal. Each pass
collects about a thousand rows per shard, regardless of the number of groups.

Row-level processing uses only DataFrame operations.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.tasks import unique_column_name
from listingflow.workspace import checkpoint

# A range is split on this many more bits of the group key, or into groups if it has few rows.
_SPLIT_BITS = 8
_SMALL_ROW_COUNT = 2**_SPLIT_BITS


class _KeyRange(NamedTuple):
    """Total size and row count of the groups with keys from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    size: int
    rows: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_col: str,
    group_col: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (gapless per shard), replacing any such columns.

    ``size_col`` and ``group_col`` name integer columns. Each shard holds a contiguous range of
    groups, chosen to minimise the largest shard size; hash the group key to randomise group order.
    Spare capacity is spread evenly, so no shard is empty if there are enough groups. Slots are
    ordered by group and then by the ``order`` columns. A very large group is numbered in parallel
    across tasks.

    Null or negative sizes count as 0, null group keys form the first group, and duplicate rows get
    separate slots. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    df = df.drop("shard", "slot")
    key = F.coalesce(F.col(group_col).cast("bigint"), F.lit(-(2**63)))
    task_col, row_id_col, offset_col = (
        unique_column_name(df, name) for name in ("task", "serial", "shift")
    )
    id_columns = {
        task_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(key, *order).withColumns(id_columns))

    sizes = sorted_df.select(
        key.alias("key"), F.greatest(size_col, F.lit(0)).alias("size")
    )
    sorted_df = _add_shard_column(
        sorted_df, key, _find_shard_boundaries(sizes, num_shards)
    )
    preceding = (
        Window.partitionBy("shard")
        .orderBy(task_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: the input is sorted, so there are fewer offsets than tasks plus shards.
    offsets = sorted_df.groupBy("shard", task_col).agg(
        (F.zeroifnull(F.sum(F.count("*")).over(preceding)) - F.min(row_id_col)).alias(
            offset_col
        )
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), ["shard", task_col])
    input_columns = (F.col("`" + name.replace("`", "``") + "`") for name in df.columns)
    return with_offsets.select(
        *input_columns, "shard", (F.col(row_id_col) + F.col(offset_col)).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the starting group key of each shard except the first."""
    ranges = _aggregate_key_ranges(sizes, F.shiftright("key", 64 - _SPLIT_BITS))
    while True:
        offsets = list(accumulate((key_range.size for key_range in ranges), initial=0))
        capacity = _find_min_capacity(ranges, offsets, num_shards)
        interior_cuts = set(
            _compute_greedy_cuts(ranges, offsets, capacity, num_shards)
        ).difference(offsets)
        to_split = _get_neighbouring_ranges(
            ranges, (bisect_right(offsets, cut) - 1 for cut in interior_cuts)
        )
        # Balancing needs ranges that are small relative to a shard, and at least one per shard.
        to_split |= {
            r
            for r in ranges
            if 16 * num_shards * r.size > offsets[-1] or len(ranges) < num_shards
        }
        to_split = {
            key_range for key_range in to_split if key_range.first < key_range.last
        }
        if not to_split:
            return [
                ranges[cut].first
                for cut in _compute_balanced_cuts(offsets, capacity, num_shards)
            ]
        ranges = sorted(
            [
                *set(ranges) - to_split,
                *_aggregate_key_ranges(sizes, _subrange_id(to_split)),
            ]
        )


def _aggregate_key_ranges(sizes: DataFrame, range_id: Column) -> list[_KeyRange]:
    bucketed = sizes.withColumn("cell", range_id).where(F.col("cell").isNotNull())
    totals = bucketed.groupBy("cell").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(_KeyRange(*row[1:]) for row in totals.collect())


def _subrange_id(ranges: Iterable[_KeyRange]) -> Column:
    """Return an expression mapping each key to its subrange id, or to null outside ``ranges``."""
    prefixes = defaultdict(list)
    for key_range in ranges:
        suffix_bits = (
            -(-(key_range.first ^ key_range.last).bit_length() // _SPLIT_BITS)
            * _SPLIT_BITS
        )
        masked_bits = (
            0 if key_range.rows <= _SMALL_ROW_COUNT else suffix_bits - _SPLIT_BITS
        )
        prefixes[suffix_bits, masked_bits].append(f"{key_range.first >> suffix_bits}L")
    cases = (
        f"WHEN key >> {suffix} IN ({', '.join(literals)}) THEN (key >> {masked}) << {masked}"
        for (suffix, masked), literals in prefixes.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _compute_greedy_cuts(
    ranges: list[_KeyRange], offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the cumulative size after each shard, with only single-group ranges indivisible."""
    cuts = [0]
    for _ in range(num_shards):
        limit = cuts[-1] + capacity
        idx = bisect_right(offsets, limit) - 1
        cuts.append(
            limit
            if idx < len(ranges) and ranges[idx].first < ranges[idx].last
            else offsets[idx]
        )
    return cuts


def _find_min_capacity(
    ranges: list[_KeyRange], offsets: list[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _compute_greedy_cuts(ranges, offsets, capacity, num_shards)[-1]
            == offsets[-1]
        )

    return bisect_left(range(offsets[-1]), True, key=is_feasible)


def _get_neighbouring_ranges(
    ranges: list[_KeyRange], indices: Iterable[int]
) -> set[_KeyRange]:
    """Return the ranges at ``indices`` plus nearby ranges that the cuts may move into later."""
    row_offsets = list(accumulate((key_range.rows for key_range in ranges), initial=0))
    neighbours = set()
    for idx in indices:
        start = max(
            bisect_right(row_offsets, row_offsets[idx] - _SMALL_ROW_COUNT) - 1, 0
        )
        neighbours.update(
            ranges[
                start : bisect_left(
                    row_offsets, row_offsets[idx + 1] + _SMALL_ROW_COUNT
                )
            ]
        )
    return neighbours


def _compute_balanced_cuts(
    offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the range indices at which to cut, balancing shard sizes within ``capacity``."""
    num_ranges = len(offsets) - 1
    min_cuts = [num_ranges]
    for _ in range(num_shards):
        min_cuts.append(bisect_left(offsets, offsets[min_cuts[-1]] - capacity))
    cuts = [0]
    for remaining in range(num_shards - 1, 0, -1):
        assigned_size = offsets[cuts[-1]]
        target = assigned_size + (offsets[-1] - assigned_size) // (remaining + 1)
        nearest = bisect_left(offsets, target)
        if nearest and target - offsets[nearest - 1] < offsets[nearest] - target:
            nearest -= 1
        candidate = max(
            min(nearest, num_ranges - remaining), cuts[-1] + 1, min_cuts[remaining]
        )
        cuts.append(min(candidate, bisect_right(offsets, assigned_size + capacity) - 1))
    return [cut for cut in cuts[1:] if cut < num_ranges]


def _add_shard_column(df: DataFrame, key: Column, boundaries: list[int]) -> DataFrame:
    """Add ``shard``, the number of boundaries <= ``key``, using an unrolled binary search."""
    boundary_array = F.expr(
        f"CAST(array({', '.join(f'{bound}L' for bound in boundaries)}) AS array<bigint>)"
    )
    df = df.withColumn("shard", F.lit(0))
    shard = F.col("shard")
    for bit in reversed(range(len(boundaries).bit_length())):
        should_advance = F.get(boundary_array, shard + 2**bit - 1) <= key
        df = df.withColumn(
            "shard", F.when(should_advance, shard + 2**bit).otherwise(shard)
        )
    return df
