"""Tests for stored tables: incremental loads and recovery from interrupted runs."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from listingflow.plans import dashboard, incremental
from listingflow.queries import upkeep
from listingflow.sources.stored_table import StoredTable, upsert_by_key
from listingflow.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_listing,
    read_batch_metadata,
    records,
    run_sql,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)

SCHEMA = "item string, price int"


def create_price_table(spark, table_dir: Path, **options) -> StoredTable:
    return StoredTable(spark, str(table_dir), SCHEMA, upsert_by_key("item"), **options)


def write_raw_listings(data_dir: Path, rows: list[dict]) -> str:
    return table_path(write_tables(data_dir, raw_listings=rows), "raw_listings")


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = create_price_table(spark, tmp_path)
    table.add(0, create_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    update_df = create_df(spark, SCHEMA, [("a", 3)])
    with pytest.raises(PySparkException, match="stopped"):
        table.add(1, update_df, lambda df: df.select(F.raise_error("stopped")).first())
    assert sorted(collect_tuples(create_price_table(spark, tmp_path).read())) == [
        ("a", 1),
        ("b", 2),
    ]
    table.add(1, update_df)
    table.add(1, create_df(spark, SCHEMA, [("a", 4)]))
    assert sorted(collect_tuples(create_price_table(spark, tmp_path).read())) == [
        ("a", 3),
        ("b", 2),
    ]
    assert sorted(collect_tuples(table.read(before=1))) == [("a", 1), ("b", 2)]


def test_small_batches_are_compacted(spark, tmp_path):
    table = create_price_table(spark, tmp_path, max_changes=1)
    for batch_id, item in enumerate("abac"):
        table.add(batch_id, create_df(spark, SCHEMA, [(item, batch_id)]))
    assert sorted(collect_tuples(table.read())) == [("a", 2), ("b", 1), ("c", 3)]
    assert table.superseded() == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]


def test_small_batches_neither_read_nor_rewrite_other_buckets(spark, tmp_path):
    table = create_price_table(
        spark, tmp_path, key=["item"], max_changes=2, bucket_bytes=50_000
    )
    table.add(
        0, spark.range(50_000).selectExpr("string(id) AS item", "int(id) AS price")
    )
    lookup_df = create_df(spark, SCHEMA, [("7", 0)])
    [(target_file,)] = collect_tuples(
        table.versions(near=lookup_df).select(F.input_file_name()).distinct()
    )
    other_files = [
        f
        for f in tmp_path.glob("batch=0/*/*.parquet")
        if not target_file.endswith(str(f))
    ]
    assert len(other_files) >= 7

    # Temporarily corrupt the other buckets' files so that any read of them fails.
    original_contents = {file: file.read_bytes() for file in other_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    for batch_id in range(1, 7):
        table.add(batch_id, create_df(spark, SCHEMA, [("7", -batch_id)]))
        assert (
            table.versions(near=lookup_df).agg(F.min("price")).first()[0] == -batch_id
        )
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert table.superseded() and f"{tmp_path}/batch=0" not in table.superseded()
    reloaded_df = create_price_table(spark, tmp_path).read()
    assert (reloaded_df.count(), collect_tuples(reloaded_df.where("item = '7'"))) == (
        50_000,
        [("7", -6)],
    )


def test_upsert_writes_only_keys_of_incoming_cards(spark, tmp_path):
    def upsert_and_get_outcomes(*names: str) -> list[tuple]:
        existing_keys = [("Noon", name, at(), at()) for name in "abc"]
        cards = [
            {"source": "Noon", "name": name, "fetched_at": at(days=1)} for name in names
        ]
        data_dir = write_tables(
            tmp_path / names[0], seen_keys=existing_keys, cards=cards
        )
        seen_keys_df = upkeep.seen_keys_upsert(spark, data_dir, str(tmp_path))
        return [row["outcome"] for row in records(seen_keys_df.orderBy("card_key"))]

    assert upsert_and_get_outcomes("a", "d") == [
        "matched",
        "untouched",
        "untouched",
        "inserted",
    ]
    assert upsert_and_get_outcomes("d") == [
        "untouched",
        "untouched",
        "untouched",
        "matched",
    ]
    assert spark.read.parquet(str(tmp_path / "register" / "batch=2")).count() == 1


def test_rows_added_to_loaded_week_are_merged_on_next_run(spark, tmp_path):
    initial_rows = [make_listing(1, price="100"), make_listing(2, brand=None)]
    added_rows = [
        make_listing(3, price="50", stored_at=at(days=3)),
        make_listing(4, brand=None),
    ]
    upkeep.catalogue_upsert(
        spark, write_tables(tmp_path / "a", raw_listings=initial_rows), str(tmp_path)
    )
    rows = [
        *initial_rows,
        *added_rows,
        make_listing(5, price="40", stored_at=at(days=8)),
    ]
    updated_dir = write_tables(tmp_path / "b", raw_listings=rows)
    merged_df = upkeep.catalogue_upsert(spark, updated_dir, str(tmp_path))
    assert sorted(collect_tuples(merged_df.select("row_id", "revisions"))) == [
        (2, 1),
        (4, 1),
        (5, 2),
    ]
    counts = [
        (meta["inserted"], meta["replaced"])
        for meta in read_batch_metadata(tmp_path / "catalogue")
    ]
    assert counts == [(2, 0), (1, 1), (0, 1)]


def test_batches_cannot_be_added_out_of_order(spark, tmp_path):
    table = create_price_table(spark, tmp_path)
    table.add(5, create_df(spark, SCHEMA, []))
    with pytest.raises(ValueError, match="older than the newest"):
        table.add(4, create_df(spark, SCHEMA, []))


def test_seen_keys_upsert_is_idempotent(spark, data_dir, tmp_path):
    first_df = upkeep.seen_keys_upsert(spark, data_dir, str(tmp_path))
    rerun_df = upkeep.seen_keys_upsert(spark, data_dir, str(tmp_path))
    assert_same_rows(rerun_df.drop("outcome"), records(first_df.drop("outcome")))
    assert rerun_df.where("outcome = 'inserted'").isEmpty()


def test_weekly_merge_resumes_from_first_incomplete_load(spark, tmp_path):
    rows = [
        make_listing(5, price="100.004"),
        make_listing(6, brand=None),
        make_listing(4, price="100.003", stored_at=at(days=7)),
        make_listing(7, ram="8GB", stored_at=at(days=13)),
        make_listing(3, price="100.003", stored_at=at(days=14)),
        make_listing(8, ram="8GB", stored_at=at(days=15)),
    ]
    raw_path = write_raw_listings(tmp_path / "in", rows)
    output_dir = str(tmp_path / "out")
    partial_df = incremental.merge_weekly_loads(
        spark, raw_path, output_dir, today=date(2025, 1, 22)
    )
    assert sorted(collect_tuples(partial_df.select("row_id", "revisions"))) == [
        (4, 2),
        (6, 1),
        (7, 1),
    ]
    for _ in range(2):
        merged_df = incremental.merge_weekly_loads(spark, raw_path, output_dir)
        assert_same_rows(merged_df, run_sql("catalogue_upsert", tmp_path / "in"))
    counts = [
        (meta["inserted"], meta["replaced"])
        for meta in read_batch_metadata(tmp_path / "out" / "catalogue")
    ]
    assert counts == [(2, 0), (1, 1), (0, 1)]


def test_load_counts_are_correct_for_noop_and_compacting_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "StoredTable", partial(StoredTable, max_changes=1))
    prices = ["50", "60", "40", "70", "80"]
    rows = [
        make_listing(n, price=price, stored_at=at(weeks=n))
        for n, price in enumerate(prices)
    ]
    raw_path = write_raw_listings(tmp_path / "in", [*rows, make_listing(9, brand=None)])
    merged_df = incremental.merge_weekly_loads(spark, raw_path, str(tmp_path / "out"))
    assert_same_rows(merged_df, run_sql("catalogue_upsert", tmp_path / "in"))
    counts = [
        (meta["inserted"], meta["replaced"])
        for meta in read_batch_metadata(tmp_path / "out" / "catalogue")
    ]
    assert counts == [(2, 0), (0, 0), (0, 1), (0, 0), (0, 0)]


def test_offers_without_configuration_are_merged_and_read_without_shuffle(
    spark, tmp_path, monkeypatch
):
    staging_shuffle_counts = []

    def spy_parquet(writer, path, *options, original=DataFrameWriter.parquet):
        if "weekly-loads" in path:
            staging_shuffle_counts.append(count_shuffled_rows(writer._df, "name"))
        original(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    same_config_rows = [
        make_listing(n, price=str(9 - n), stored_at=at(weeks=n)) for n in range(2)
    ]
    no_config_rows = [
        make_listing(n, brand=None, stored_at=at(weeks=n % 2)) for n in range(2, 50)
    ]
    raw_path = write_raw_listings(tmp_path / "in", same_config_rows + no_config_rows)
    merged_df = incremental.merge_weekly_loads(spark, raw_path, str(tmp_path / "out"))
    assert (staging_shuffle_counts, count_shuffled_rows(merged_df, "name")) == (
        [len(same_config_rows)],
        len(same_config_rows),
    )
    assert_same_rows(merged_df, run_sql("catalogue_upsert", tmp_path / "in"))
    assert len(merged_df.inputFiles()) == 2


@pytest.mark.parametrize("row_id", [1, None])
@pytest.mark.parametrize("stops", [[], [date(2025, 1, 13), date(2025, 1, 20)]])
def test_offers_without_configuration_are_deduplicated_by_row_id(
    spark, tmp_path, row_id, stops
):
    prices = enumerate(["50", "40", "45"])
    rows = [
        make_listing(row_id, brand=None, price=p, stored_at=at(weeks=n))
        for n, p in prices
    ]
    other_rows = [make_listing(2, brand="", name="", price="9")] * 2 + [
        make_listing(3, name=None)
    ]
    raw_path = write_raw_listings(tmp_path / "in", rows + other_rows)
    output_dir = tmp_path / "out"
    for today in [*stops, None]:
        merged_df = incremental.merge_weekly_loads(
            spark, raw_path, str(output_dir), today
        )
    actual = sorted(collect_tuples(merged_df.select("price", "row_id", "revisions")))
    assert actual == [(9, 2, 1), (40, row_id, 2)]
    counts = [
        (meta["inserted"], meta["replaced"])
        for meta in read_batch_metadata(output_dir / "catalogue")
    ]
    assert counts == [(2, 0), (0, 1), (0, 0)]


def test_warehouse_tables_stay_consistent_when_load_fails(spark, tmp_path, monkeypatch):
    def read_warehouse_rows() -> list[tuple]:
        return collect_tuples(
            dashboard.read_warehouse(spark, str(tmp_path)).select("name", "price")
        )

    old_path = write_raw_listings(
        tmp_path / "old", [make_listing(1, name="Old", price="5")]
    )
    new_path = write_raw_listings(
        tmp_path / "new", [make_listing(1, name="New", price="6")]
    )
    dashboard.load_warehouse(spark, old_path, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "daily_prices", lambda *_: 1 / 0)
        dashboard.load_warehouse(spark, new_path, str(tmp_path))
    assert read_warehouse_rows() == [("Old", 5)]
    dashboard.load_warehouse(spark, new_path, str(tmp_path))
    assert read_warehouse_rows() == [("New", 6)]


def test_late_rows_refresh_only_affected_partitions(spark, tmp_path):
    def list_partition_files(day: str) -> list[Path]:
        return sorted((tmp_path / "out" / "daily" / f"scrape_date={day}").iterdir())

    on_time_rows = [
        make_listing(1),
        make_listing(2, scraped_at=at(days=1), stored_at=at(days=1)),
    ]
    late_rows = [
        make_listing(
            3, price="5", scraped_at=at(days=2, seconds=-1), stored_at=at(days=4)
        )
    ]
    output_dir = str(tmp_path / "out")
    incremental.build_daily_catalogues(
        spark, write_raw_listings(tmp_path / "early", on_time_rows), output_dir
    )
    files_before = list_partition_files("2025-01-06")
    all_rows_path = write_raw_listings(tmp_path / "all", on_time_rows + late_rows)
    refreshed_df = incremental.refresh_late_days(
        spark, all_rows_path, output_dir, since=at(days=2)
    )
    assert_same_rows(refreshed_df, run_sql("daily_catalogues", tmp_path / "all"))
    assert list_partition_files("2025-01-06") == files_before
    noop_df = incremental.refresh_late_days(
        spark, all_rows_path, output_dir, since=at(days=9)
    )
    assert_same_rows(noop_df, run_sql("daily_catalogues", tmp_path / "all"))


def test_rebuild_clears_partition_with_no_source_rows(spark, tmp_path):
    rows = [make_listing(1), make_listing(2, scraped_at=at(days=1))]
    output_dir = str(tmp_path / "out")
    incremental.build_daily_catalogues(
        spark, write_raw_listings(tmp_path / "before", rows), output_dir
    )
    corrected_path = write_raw_listings(tmp_path / "after", rows[:1])
    rebuilt_df = incremental.build_daily_catalogues(
        spark, corrected_path, output_dir, [date(2025, 1, 7)]
    )
    assert collect_tuples(rebuilt_df.select("row_id")) == [(1,)]


def test_bucket_pruning_lists_only_matching_files(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint", key=["id"], bucket_bytes=2000
    )
    table.add(0, spark.range(5000))
    table.add(1, spark.range(5000, 5001, numPartitions=1))
    pruned_df = table.versions(near=spark.range(7, 8))
    assert len(table.versions().inputFiles()) > 8 and len(pruned_df.inputFiles()) == 2
    assert {7, 5000} < {row.id for row in pruned_df.collect()}
    assert table.versions(before=1, near=spark.range(0)).isEmpty()


def test_new_seed_keys_are_merged_into_existing_table(spark, tmp_path):
    cards = [{"source": "Noon", "name": "Go", "fetched_at": at(days=3)}]
    for names in (["Go"], ["Go", "Kel"]):
        seed_keys = [("Noon", name, at(days=-len(names)), at()) for name in names]
        data_dir = write_tables(tmp_path / "in", seen_keys=seed_keys, cards=cards)
        seen_keys_df = upkeep.seen_keys_upsert(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(seen_keys_df, run_sql("seen_keys_upsert", data_dir))
