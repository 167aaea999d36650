"""Tests for row numbering across groups, using a plain sort as the reference."""

import random

from pyspark.sql import functions as F

from listingflow.operators.ordering import add_row_numbers_by_group
from tests.support import create_df, collect_tuples

SCHEMA = "feed string, run bigint, item int"


def test_row_numbers_match_sort_order_for_items_with_gaps(spark):
    rng = random.Random(3)
    keys = [("files", 2**62, item) for item in rng.sample(range(5000), 3000)]
    keys += [
        ("cards", run, item)
        for run in (-1, 7)
        for item in (-65, -1, 0, 63, 64, 2**31 - 1)
    ]
    keys += [(None, 1, item) for item in range(130)]
    df = create_df(spark, SCHEMA, rng.sample(keys, len(keys))).repartition(5)
    sorted_keys = sorted(keys, key=lambda key: (key[0] or "", *key[1:]))
    numbered_df = add_row_numbers_by_group(df, ["feed", "run"], "item", "line")
    assert sorted(collect_tuples(numbered_df)) == [
        (line, *key) for line, key in enumerate(sorted_keys, start=1)
    ]


def test_input_rows_are_not_sorted_or_shuffled(spark, capsys):
    df = spark.range(1000).select(
        (F.col("id") % 3).alias("run"), F.col("id").alias("item")
    )
    add_row_numbers_by_group(df, ["run"], "item", "line").explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "partitioning(" not in plan
        and "Sort" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert add_row_numbers_by_group(
        create_df(spark, SCHEMA, []), ["feed", "run"], "item", "line"
    ).isEmpty()
