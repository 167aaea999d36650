"""Jobs that merge a folder of CSV exports into one raw listing table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.keys import shop_rank
from listingflow.operators.audit import listing_preview, listings_per_shop, table_shape
from listingflow.operators.ordering import add_row_numbers
from listingflow.schema import INPUT_COLUMNS
from listingflow.sources import csv_folders, exports
from listingflow.sources.csv_tables import save_csv
from listingflow.sources.tables import save_report, save_table

log = logging.getLogger(__name__)


def read_exports(
    spark: SparkSession, folder: str, output: str, *metadata_columns: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read a folder of exports and return the valid records and report sections on skipped input.

    Records with too many fields go to ``quarantine``. ``metadata_columns`` selects file metadata
    to pass through: the file's ``length`` and its ``modified`` time.
    """
    chunks, summary = csv_folders.read_folder(spark, folder)
    records = exports.parse_listing_records(
        exports.with_file_name_and_id(chunks), *metadata_columns
    )
    skipped_sections = {
        "skipped_file": csv_folders.list_skipped_entries(spark, folder),
        "unread_column": exports.find_ignored_columns(summary),
    }
    if not summary.where("record_count > 0").isEmpty():
        quarantined = save_table(
            exports.overlong(records).hint("rebalance"), f"{output}/quarantine"
        )
        skipped_sections["quarantine"] = quarantined.agg(F.count("*").alias("records"))
    return exports.filter_valid_records(records), skipped_sections


def scan_exports(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return the valid records of a folder's exports; report skipped files, columns and records."""
    records, skipped_sections = read_exports(spark, folder, output)
    save_report(skipped_sections, output)
    return records


def merge_exports(
    spark: SparkSession, folder: str, output: str, one_file: bool = False
) -> DataFrame:
    """Union the exports by column name into ``listings_csv`` and return them with a ``row_id``.

    Rows are ordered by shop. If all exports are empty, nothing is written and any existing output
    is left unchanged.
    """
    records, skipped_sections = read_exports(spark, folder, output)
    records = records.select(*exports.RECORD_KEY, *INPUT_COLUMNS)
    merged = add_row_numbers(
        records.orderBy(shop_rank(), *exports.RECORD_KEY), "row_id"
    )
    if merged.isEmpty():
        log.warning("No export in %s has records; nothing is written", folder)
        return merged
    listings = merged.select(*INPUT_COLUMNS)
    save_csv(listings, f"{output}/listings", one_file)
    merged_files = merged.select("file_name").distinct()
    all_files = exports.list_files(spark, folder).select(*exports.FILE_KEY)
    report = {
        **skipped_sections,
        "empty_input": all_files.join(merged_files, "file_name", "anti"),
        "shop": listings_per_shop(listings),
        "total": table_shape(listings),
        "preview": listing_preview(merged),
    }
    save_report(report, output)
    return merged
