"""Tests that streaming results are independent of input order, batching and restarts."""

import os
import random
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listingflow.queries import get_queries_by_name, live
from listingflow.sources.stored_table import StoredTable
from listingflow.sources.tables import read_table_stream, table_path
from listingflow.streaming.prices import hourly_figures
from listingflow.streaming.uploads import ingest_exports
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    make_listing,
    read_batch_metadata,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_first_seen": "cards",
    "stream_unseen_keys": "cards",
    "stream_crawl_cutoff": "cards",
    "stream_cheapest_offer": "raw_listings",
    "stream_site_hours": "raw_listings",
    "stream_price_drops": "raw_listings",
}

BUCKETED_QUERIES = ["stream_unseen_keys", "stream_crawl_cutoff", "stream_price_drops"]


def append_input_file(data_dir: Path, table_name: str, rows: list) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def random_split_in_half(rows: list) -> tuple[list, list]:
    shuffled = random.Random(5).sample(rows, len(rows))
    return shuffled[::2], shuffled[1::2]


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "progress" / "commits" / filename).unlink()


def run_with_restart(
    spark, query_name: str, table_name: str, tables: dict, base_dir: Path
):
    input_dir = base_dir / "in"
    output_dir = base_dir / "out"
    write_tables(input_dir, crawls=tables["crawls"], seen_keys=tables["seen_keys"])
    first_half, second_half = random_split_in_half(tables[table_name])
    append_input_file(input_dir, table_name, first_half)
    get_queries_by_name()[query_name](spark, str(input_dir), str(output_dir))
    delete_checkpoint_commit(output_dir, 0)
    append_input_file(input_dir, table_name, second_half)
    return get_queries_by_name()[query_name](spark, str(input_dir), str(output_dir))


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tables, data_dir, tmp_path, name
):
    result_df = run_with_restart(
        spark, name, SOURCE_TABLE_BY_QUERY[name], tables, tmp_path
    )
    assert_same_rows(result_df, run_sql(name, data_dir))


@pytest.mark.parametrize("name", BUCKETED_QUERIES)
def test_result_is_independent_of_bucket_count(
    spark, tables, data_dir, tmp_path, monkeypatch, name
):
    small_bucket_table = partial(StoredTable, bucket_bytes=1000, max_changes=0)
    for module in ("crawls", "prices"):
        monkeypatch.setattr(
            f"listingflow.streaming.{module}.StoredTable", small_bucket_table
        )
    result_df = run_with_restart(
        spark, name, SOURCE_TABLE_BY_QUERY[name], tables, tmp_path
    )
    assert_same_rows(result_df, run_sql(name, data_dir))


def test_page_redelivered_after_restart_is_deduplicated(
    spark, tables, data_dir, tmp_path
):
    result_df = run_with_restart(
        spark, "stream_listings", "listing_pages", tables, tmp_path
    )
    assert_same_rows(result_df, records(live.stream_listings(spark, data_dir)))


def test_late_data_updates_and_retracts_alert(spark, tmp_path):
    def ingest_and_get_alerts(*observations: tuple[int, str]) -> list[tuple]:
        url = "https://shop.example/a"
        rows = [
            make_listing(n, price=price, url=url, scraped_at=at(days=n))
            for n, price in observations
        ]
        append_input_file(tmp_path, "raw_listings", rows)
        alerts_df = live.stream_price_drops(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_tuples(alerts_df.select("row_id", "previous_price", "price"))

    assert ingest_and_get_alerts((1, "100"), (9, "80")) == [(9, 100, 80)]
    assert ingest_and_get_alerts((3, "95")) == [(9, 95, 80)]
    assert ingest_and_get_alerts((5, "87")) == []


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    append_input_file(tmp_path, "raw_listings", [make_listing(1)])
    live.stream_site_hours(spark, str(tmp_path), str(tmp_path / "out"))
    append_input_file(tmp_path, "raw_listings", [make_listing(2)])
    os.utime(tmp_path / "raw_listings.parquet" / "1.parquet", (1, 1))
    hourly_df = live.stream_site_hours(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_tuples(hourly_df.select("listings")) == [(2,)]


def test_streaming_catalogue_records_dropped_row_counts(spark, tmp_path):
    rows = [
        make_listing(1),
        make_listing(2, price="9"),
        make_listing(3, name=None),
        make_listing(4, price="call us"),
    ]
    append_input_file(tmp_path, "raw_listings", rows)
    catalogue_df = live.stream_cheapest_offer(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_tuples(catalogue_df.select("row_id", "offers")) == [(2, 2)]
    assert read_batch_metadata(tmp_path / "out" / "catalogue") == [
        {"kept": 2, "missing": 1, "unparsed": 1}
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    append_input_file(tmp_path, "raw_listings", [make_listing(1)])
    stream_df = read_table_stream(
        spark, table_path(str(tmp_path), "raw_listings"), "raw_listings"
    )
    hourly_stream = hourly_figures(stream_df, str(tmp_path / "out"))
    query = hourly_stream.follow("1 second")
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path / "draft", "raw_listings", [make_listing(2, stored_at=at(hours=3))]
        )
        staged_file = tmp_path / "draft" / "raw_listings.parquet" / "0.parquet"
        staged_file.rename(tmp_path / "raw_listings.parquet" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(hourly_stream.read().select("listings", "late")) == [(2, 1)]


def test_uploads_are_deduplicated_by_content(spark, tables, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()
    for run_index, files in enumerate(random_split_in_half(tables["listing_files"])):
        for file in files:
            (inbox / f"{file['file_id']}__export.csv").write_bytes(
                file["content"].encode()
            )
        ledger_df = ingest_exports(
            spark, str(inbox), str(output_dir), batch_bytes=40_000
        ).catch_up()
        if not run_index:
            # Simulate a crash between writing the ledger and committing the raw table's batch.
            max(
                (output_dir / "raw" / "_batches").glob("*.json"), key=os.path.getmtime
            ).unlink()

    files_by_content = defaultdict(list)
    for file in tables["listing_files"]:
        files_by_content[file["content"]].append(file)
    expected = []
    for copies in files_by_content.values():
        overlong_flags = [
            row["overlong"] for row in brute_force.parse_export_records(copies[0])
        ]
        expected.append(
            {
                "first_file_id": min(file["file_id"] for file in copies),
                "uploads": len(copies),
                "loaded_rows": overlong_flags.count(False),
                "rejected_rows": overlong_flags.count(True),
            }
        )
    assert_same_rows(ledger_df, expected)
    for table_name, count_column in (
        ("raw", "loaded_rows"),
        ("quarantine", "rejected_rows"),
    ):
        stored_df = StoredTable(
            spark, str(output_dir / table_name), "file_id bigint"
        ).read()
        assert stored_df.count() == sum(entry[count_column] for entry in expected)


def test_export_with_reused_filename_is_loaded(spark, tmp_path, configure, monkeypatch):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()

    def ingest_and_get_ledger(**contents: str) -> list[tuple]:
        for name, content in contents.items():
            (inbox / f"{name}.csv").write_text(content)
        return collect_tuples(ingest_exports(spark, str(inbox), output_dir).catch_up())

    original_csv = 'name\n"A\nB"\n\nC\n'
    ingest_and_get_ledger(laptops=original_csv, other="name\nD\n")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr("listingflow.sources.csv_records.PIECE_BYTES", 1)
    ledger = ingest_and_get_ledger(laptops="name\nE\nF\nG\n", again=original_csv)
    assert sorted(entry[1:] for entry in ledger) == [(1, 1, 0), (1, 3, 0), (2, 2, 0)]
    assert len({entry[0] for entry in ledger} - {None}) == 3
    assert sorted(ingest_and_get_ledger()) == sorted(ledger)
    raw_df = StoredTable(spark, f"{output_dir}/raw", "name string").read()
    assert sorted(name for (name,) in collect_tuples(raw_df)) == ["A\nB", *"CDEFG"]


def test_single_empty_upload_is_recorded_in_ledger(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "7__blank.csv").touch()
    ledger_df = ingest_exports(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    ).catch_up()
    assert collect_tuples(ledger_df) == [(7, 1, 0, 0)]
