"""Row numbers, running totals and exact medians without moving a table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.workspace import checkpoint, create_local_df

# Maximum number of distinct values per group that one task handles when computing a median.
MAX_VALUES_PER_GROUP = 20_000

# Seven refinements with this many buckets are enough to separate any two doubles.
_NUM_BUCKETS = 1024
_MAX_REFINEMENTS = 7

_RANGE_COLUMNS = ("_values", "_low", "_high")


def add_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend consecutive row numbers, starting at 1, to a DataFrame sorted by a unique key.

    Each partition numbers its own rows and is offset by the row count of the preceding partitions.
    The checkpoint fixes the partitioning, so the numbers are stable across task retries.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    ordered = checkpoint(df.withColumns(position_cols))
    partition_stats = sorted(
        ordered.groupBy("_partition").agg(F.min("_slot"), F.count("*")).collect()
    )
    start_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_local_df(
        df.sparkSession,
        "_partition int, _shift bigint",
        _partition=[partition for partition, _, _ in partition_stats],
        _shift=[
            start - min_id
            for (_, min_id, _), start in zip(partition_stats, start_numbers)
        ],
    )
    with_offsets = ordered.join(F.broadcast(offsets), "_partition")
    return with_offsets.select(
        (F.col("_slot") + F.col("_shift")).alias(output_col), *df.columns
    )


def add_running_totals(df: DataFrame, **amounts: Column) -> DataFrame:
    """Add an inclusive running total of each amount to a DataFrame sorted by a unique key.

    As in :func:`add_row_numbers`, each partition is summed locally and offset by the preceding ones.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    ordered = checkpoint(df.withColumns(position_cols))
    totals = (F.zeroifnull(F.sum(amount)) for amount in amounts.values())
    partition_totals = sorted(ordered.groupBy("_partition").agg(*totals).collect())
    offset_cols = {
        f"_{name}": list(
            accumulate((row[index] for row in partition_totals), initial=0)
        )[:-1]
        for index, name in enumerate(amounts, start=1)
    }
    schema = ", ".join(["_partition int", *(f"{name} bigint" for name in offset_cols)])
    offsets = create_local_df(
        df.sparkSession,
        schema,
        _partition=[row[0] for row in partition_totals],
        **offset_cols,
    )
    window = Window.partitionBy("_partition").orderBy("_slot")
    running_totals = {
        name: F.col(f"_{name}") + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return (
        ordered.join(F.broadcast(offsets), "_partition")
        .withColumns(running_totals)
        .drop(*position_cols, *offset_cols)
    )


def add_row_numbers_by_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Like :func:`add_row_numbers` ordered by ``group_cols`` and ``order_col``, without a row sort.

    ``order_col`` must be a non-null integer that is unique within its group, and may have gaps.
    Each block of 64 positions in a group is aggregated into a bitmap and only the bitmaps are
    sorted, so a huge group does not end up in a single task. The input is read twice, and shuffled
    only if the bitmaps are too large to broadcast.
    """
    block_key = [*group_cols, "_span"]
    bit_index = F.col(order_col).bitwiseAND(63).cast("int")
    with_block = df.withColumn("_span", F.shiftright(order_col, 6))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmaps = with_block.groupBy(*block_key).agg(F.bit_or(bit_mask).alias("_taken"))
    totals = add_running_totals(
        bitmaps.orderBy(*block_key), _last=F.bit_count("_taken")
    )
    following_count = (
        F.bit_count(F.call_function("shiftrightunsigned", "_taken", bit_index)) - 1
    )
    with_totals = skew_safe_join(
        with_block, broadcast_if_small(totals), block_key, "left"
    )
    return with_totals.select(
        (F.col("_last") - following_count).alias(output_col), *df.columns
    )


def summarise_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    occurrences: str | None = None,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute a column's ``count``, ``min``, exact ``median``, ``mean`` and ``max`` per group.

    If the input is pre-aggregated to one row per group and value, pass the name of its frequency
    column as ``occurrences``.

    Spark's built-in median holds all of a group's distinct values in one task's memory. For groups
    with more than ``max_values`` of them, a narrow range around the median is found first. Clamping
    values to that range leaves few distinct values and does not change the median.
    """
    if occurrences:
        counts = df.select(*keys, column, occurrences)
    else:
        counts = df.groupBy(*keys, column).agg(F.count(column))
    value, frequency = F.col("_value"), F.col("_rows")
    value_counts = checkpoint(counts.toDF(*keys, "_value", "_rows")).where(
        frequency > 0
    )
    ranges = (
        value_counts.groupBy(*keys)
        .agg(F.count("*"), F.min(value), F.max(value))
        .toDF(*keys, *_RANGE_COLUMNS)
    )
    oversized_ranges = ranges.where(F.col("_values") > max_values)
    median_input = value
    if not oversized_ranges.isEmpty():
        value_counts = skew_safe_join(
            value_counts,
            _narrow_median_ranges(value_counts, oversized_ranges, keys, max_values),
            keys,
            "left",
        )
        median_input = _clamp_to_range()
    return value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        F.min(value).alias("min"),
        F.percentile(median_input, 0.5, frequency).alias("median"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.max(value).alias("max"),
    )


def _clamp_to_range() -> Column:
    return F.least(F.greatest("_value", "_low"), "_high")


def _narrow_median_ranges(
    value_counts: DataFrame, ranges: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    """Narrow each range around its median until it has at most ``max_values`` distinct values."""
    ranges = broadcast_if_small(ranges)
    for _ in range(_MAX_REFINEMENTS):
        ranges = broadcast_if_small(
            _find_median_buckets(skew_safe_join(value_counts, ranges, keys), keys)
        )
        if ranges.where(F.col("_values") > max_values).isEmpty():
            break
    return ranges


def _find_median_buckets(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each group's range into log-scale buckets and keep the one containing the median."""
    frequency = F.col("_rows")
    cumulative_count = F.col("_through")
    clamped = _clamp_to_range()
    log_low, log_high, log_value = (
        F.signum(x) * F.log1p(F.abs(x)) for x in ("_low", "_high", clamped)
    )
    group_window = Window.partitionBy(*keys)
    count_windows = {"_through": group_window.orderBy("_band"), "_all": group_window}
    # If the median falls between two buckets, these are the bounds of the gap between them.
    bounds = F.min("_high"), F.max("_low")
    return (
        value_counts.groupBy(
            *keys,
            F.floor(
                F.try_divide(log_value - log_low, log_high - log_low) * _NUM_BUCKETS
            ),
        )
        .agg(
            F.sum(frequency),
            F.count_if(clamped == F.col("_value")),
            F.min(clamped),
            F.max(clamped),
        )
        .toDF(*keys, "_band", "_rows", *_RANGE_COLUMNS)
        .withColumns(
            {
                name: F.sum(frequency).over(window)
                for name, window in count_windows.items()
            }
        )
        .where(
            F.col("_all").between(
                2 * (cumulative_count - frequency), 2 * cumulative_count
            )
        )
        .groupBy(*keys)
        .agg(F.sum("_values"), F.least(*bounds), F.greatest(*bounds))
        .toDF(*keys, *_RANGE_COLUMNS)
    )
