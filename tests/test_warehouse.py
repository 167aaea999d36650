"""Tests for warehouse tables: shuffle volume and skew handling for low- and high-volume listings."""

import pytest

from listingflow.operators import skew
from listingflow.operators.cleaning import clean_values, to_offers
from listingflow.operators.offers import sightings
from listingflow.operators.warehouse import listing_versions
from listingflow.queries.prices import price_warehouse
from listingflow.workspace import checkpoint
from tests.support import (
    at,
    create_df,
    make_listing,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)


def test_low_volume_listing_attributes_are_shuffled_once(spark):
    rows = [
        make_listing(n, url=f"shop/{n % 20}", scraped_at=at(hours=n))
        for n in range(200)
    ]
    offers_df = checkpoint(
        to_offers(clean_values(sightings(create_df(spark, "raw_listings", rows))))
    )
    assert count_shuffled_rows(listing_versions(offers_df), "name") == len(rows)


def test_skew_split_isolates_only_largest_groups_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_FULL_SLOTS", 2)
    df = create_df(spark, "key string", [(key,) for key in [*"abbccc", *[None] * 4]])
    split_dfs = skew.split_large_groups(df, ["key"])
    group_sizes = [
        dict(collect_tuples(split_df.groupBy("key").count())) for split_df in split_dfs
    ]
    assert group_sizes == [{"c": 3, None: 4}, {"a": 1, "b": 2}]


def test_checkpoint_without_coalescing_preserves_partitions_and_session_config(spark):
    counts_df = spark.range(100).selectExpr("id % 10 AS key").groupBy("key").count()
    assert (
        skew.checkpoint_without_coalescing(counts_df.select("*")).rdd.getNumPartitions()
        == 4
    )
    assert checkpoint(counts_df).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_edge_cases_give_same_result_for_low_and_high_volume_listings(
    spark, tmp_path, copies
):
    repeated_rows = [
        make_listing(1, url="a", name="Undated", scraped_at=None),
        make_listing(2, url="a", name="Overruled"),
        make_listing(3, url="a"),
        make_listing(4, url="a", brand=None, scraped_at=at(minutes=1)),
        make_listing(5, url="a", brand=None, scraped_at=at(minutes=2)),
        make_listing(6, url="a", scraped_at=at(minutes=3)),
        make_listing(7, url="a", scraped_at=at(days=2)),
    ]
    other_rows = [
        make_listing(8, url="b", name="", scraped_at=None),
        make_listing(9, url="b", name="", scraped_at=at(days=1)),
        make_listing(10, url=None),
        make_listing(11, source=None),
        make_listing(12, name=None),
    ]
    data_dir = write_tables(
        tmp_path / "in", raw_listings=repeated_rows * copies + other_rows
    )
    daily_df = price_warehouse(spark, data_dir, str(tmp_path)).orderBy(
        "listing_url", "offer_date"
    )
    assert collect_tuples(daily_df.select("row_id", "age_days", "valid_from")) == [
        (6, 0, at(minutes=3)),
        (6, 1, at(minutes=3)),
        (7, 0, at(minutes=3)),
        (9, 0, at(days=1)),
        (9, 1, at(days=1)),
    ]
    versions_df = spark.read.parquet(str(tmp_path / "listing_versions")).orderBy(
        "valid_from"
    )
    assert collect_tuples(
        versions_df.select("version_id", "valid_from", "valid_to")
    ) == [
        (None, None, None),
        (3, at(), at(minutes=1)),
        (4, at(minutes=1), at(minutes=3)),
        (6, at(minutes=3), None),
        (9, at(days=1), None),
    ]
