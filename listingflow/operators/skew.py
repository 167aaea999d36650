"""Joins and per-group reductions for data with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import with_hash_prefix
from listingflow.operators.evaluation import filter_without_pushdown
from listingflow.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024**2

# Groups with at most this many rows are a negligible part of any task.
SMALL_GROUP_ROWS = 1000

# Rows are counted per hash bucket, so these limits bound the counts and the list of hot buckets.
# A group outside the hot buckets is either small or holds less than 1/100,000 of all rows.
GROUP_HASH_BUCKETS = 1_000_000
MAX_FULL_SLOTS = 100_000

_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows``, whose join keys may be skewed. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but not when the
    join shares its shuffle with an upstream or downstream aggregation, as is nearly always the case
    with a table of per-key aggregates. Joining on a struct copy of the key forces its own shuffle.

    Spark's own size check decides whether ``table`` is broadcast instead. ``rows`` is never
    broadcast, because even an inner join is executed as a left join.
    """
    join_keys = {"_key_hash": F.xxhash64(*on), "_key": F.struct(*on)}
    lookup = table.withColumns({**join_keys, "_found": F.lit(True)}).drop(*on)
    joined = rows.withColumns(join_keys).join(
        lookup, list(join_keys), "left" if how == "inner" else how
    )
    if how == "inner":
        value_cols = [name for name in table.columns if name not in on]
        joined = filter_without_pushdown(joined, F.col("_found"), value_cols)
    return joined.drop(*join_keys, "_found")


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a table for :func:`skew_safe_join` and add a broadcast hint if it is small.

    Spark estimates an aggregate to be about as large as its input. By the time AQE has the actual
    size, the other side of the join has already been shuffled.
    """
    materialised = checkpoint(table)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(table.columns)
    [total_bytes] = materialised.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return F.broadcast(materialised) if total_bytes <= max_bytes else materialised


def split_large_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the largest groups and the remaining groups, which each fit in one task.

    The input is scanned three times but not shuffled. Groups in the same hash bucket stay together.
    """
    bucketed = rows.withColumn(
        "_slot", F.pmod(F.xxhash64(*keys), F.lit(GROUP_HASH_BUCKETS))
    )
    bucket_sizes = (
        bucketed.groupBy("_slot").count().where(F.col("count") > SMALL_GROUP_ROWS)
    )
    largest_buckets = bucket_sizes.orderBy(F.desc("count"), "_slot").limit(
        MAX_FULL_SLOTS
    )
    hot_buckets = F.broadcast(checkpoint(largest_buckets.select("_slot")))
    large, others = (
        bucketed.join(hot_buckets, "_slot", how) for how in ("left_semi", "left_anti")
    )
    return large.drop("_slot"), others.drop("_slot")


def checkpoint_without_coalescing(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with AQE shuffle partition coalescing disabled.

    AQE coalesces partitions by compressed size. ID-only rows, and rows from a few large groups,
    compress so well that a single task would receive many times the usual number of rows.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(_COALESCE_PARTITIONS_KEY)
    conf.set(_COALESCE_PARTITIONS_KEY, "false")
    try:
        return checkpoint(rows)
    finally:
        conf.set(_COALESCE_PARTITIONS_KEY, original_value)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so each task shuffles at most
    ``count`` rows per group regardless of the group's size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*with_hash_prefix(*keys)).orderBy(*order)
    )
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see :func:`top_n_per_group`."""
    return top_n_per_group(rows, keys, order, 1).drop("place")
