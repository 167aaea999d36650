"""Ingestion job that unions the three listing feeds into one timestamped raw table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators import audit, crawls
from listingflow.operators.brands import fill_missing_brands
from listingflow.operators.cards import assemble_listings, explode_cards
from listingflow.operators.ordering import add_row_numbers_by_group
from listingflow.operators.skew import broadcast_if_small
from listingflow.plans.collect import page_caps, read_parsed_pages
from listingflow.schema import INPUT_COLUMNS, RAW_COLUMNS
from listingflow.sources import csv_records, exports
from listingflow.sources.csv_tables import nullify_null_tokens
from listingflow.sources.storage import Location
from listingflow.sources.tables import read_table, save_report, save_table, table_path
from listingflow.workspace import checkpoint, create_local_df

LINEAGE_COLUMNS = ("feed", "run_id", "page_no", "item_no")

_OUTPUT_COLUMNS = (
    *LINEAGE_COLUMNS,
    *INPUT_COLUMNS,
    "has_brand",
    "has_model_name",
    "scraped_at",
    "stored_at",
)


def gather_feeds(
    spark: SparkSession,
    brand_names: str,
    output: str,
    pages: str | None = None,
    cards: str | None = None,
    files: str | None = None,
    crawl_settings: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Write the listings of pages, cards and exports to ``raw_listings.parquet``, with their times.

    The output folder then serves as a data folder for cleaning and the price analyses. A feed or
    table of crawls that is not given, or does not exist, is skipped. Of files with the same content
    the first counts, and their records with too many fields go to ``quarantine``.
    """

    def path_if_exists(path: str | None) -> str | None:
        return path if path and Location(spark, path).exists() else None

    feeds = {}
    page_limit_args = (path_if_exists(crawl_settings), max_pages)
    if path_if_exists(pages):
        feeds["pages"] = _listings_from_cards(
            explode_cards(read_parsed_pages(spark, pages)), *page_limit_args
        )
    if path_if_exists(cards):
        feeds["cards"] = _listings_from_cards(
            read_table(spark, cards, "cards", spread=True), *page_limit_args
        )
    if path_if_exists(files):
        feeds["files"] = _listings_from_files(
            read_table(spark, files, "listing_files", True), output
        )
    if not feeds:
        raise ValueError("There are no pages, cards or files to gather")

    tagged_feeds = (df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    unioned = checkpoint(
        reduce(DataFrame.union, (df.select(*_OUTPUT_COLUMNS) for df in tagged_feeds))
    )
    numbered = add_row_numbers_by_group(
        unioned, LINEAGE_COLUMNS[:-1], LINEAGE_COLUMNS[-1], "row_id"
    )
    with_brands = fill_missing_brands(
        numbered, read_table(spark, brand_names, "brand_names")
    )
    raw_listings = with_brands.select(
        *LINEAGE_COLUMNS, "row_id", *INPUT_COLUMNS, "scraped_at", "stored_at"
    )
    stored = save_table(raw_listings, table_path(output, "raw_listings"))
    skipped_feeds = [name for name in ("pages", "cards", "files") if name not in feeds]
    report = {
        "feed": stored.groupBy("feed", "source").agg(F.count("*").alias("listings")),
        "skipped_feed": create_local_df(spark, "feed string", feed=skipped_feeds),
        "total": audit.table_shape(stored),
        "preview": audit.listing_preview(stored),
    }
    save_report(report, output)
    return stored


def _listings_from_cards(
    cards: DataFrame, crawl_settings: str | None, max_pages: int | None
) -> DataFrame:
    crawled_cards = crawls.truncate_at_stop_page(
        crawls.with_card_key(cards), page_caps(cards, crawl_settings, max_pages)
    )
    column_exprs = {name: nullify_null_tokens(F.col(name)) for name in RAW_COLUMNS}
    for name in ("brand", "model_name"):
        column_exprs |= {name: F.lit(None).cast("string"), f"has_{name}": F.lit(False)}
    column_renames = {
        "crawl_id": "run_id",
        "card_pos": "item_no",
        "fetched_at": "scraped_at",
    }
    listings = assemble_listings(crawled_cards, "fetched_at", "stored_at")
    return listings.withColumns(column_exprs).withColumnsRenamed(column_renames)


def _listings_from_files(archive: DataFrame, output: str) -> DataFrame:
    first_file_ids = archive.groupBy(F.sha2("content", 256)).agg(
        F.min("file_id").alias("file_id")
    )
    unique_files = archive.join(
        broadcast_if_small(first_file_ids.select("file_id")), "file_id", "left_semi"
    )
    records = checkpoint(
        exports.parse_listing_records(
            csv_records.files_to_chunks(unique_files), "stored_at"
        )
    )
    save_table(exports.overlong(records).hint("rebalance"), f"{output}/quarantine")
    column_exprs = {"page_no": F.lit(0), "scraped_at": F.col("stored_at")}
    column_renames = {"file_id": "run_id", "record_no": "item_no"}
    return (
        exports.filter_valid_records(records)
        .withColumns(column_exprs)
        .withColumnsRenamed(column_renames)
    )
