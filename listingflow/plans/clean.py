"""Cleaning jobs that turn raw listings from any source into the published catalogue.

A cleaning run reads its input once and overwrites these in its output folder: ``cleaned`` (every
row, with its ``status`` and the fixes applied), ``catalogue`` (Parquet, with row-level lineage),
``catalogue_csv`` (the sixteen published columns; ``catalogue.csv`` with ``one_file``) and
``report``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.keys import shop_rank
from listingflow.operators import audit, catalogue, cleaning
from listingflow.operators.brands import add_missing_brand_columns, fill_missing_brands
from listingflow.plans.merge import read_exports
from listingflow.schema import CATALOGUE_COLUMNS, CONFIGURATION_PARTS, INPUT_COLUMNS
from listingflow.sources.csv_folders import list_skipped_entries
from listingflow.sources.csv_tables import is_csv, read_numbered_csv, save_csv
from listingflow.sources.exports import RECORD_KEY
from listingflow.sources.tables import (
    read_table,
    save_report,
    save_table,
    repartition_if_small,
)
from listingflow.workspace import create_local_df


def read_listings(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read raw listings from CSV or Parquet, keeping the source columns.

    Parquet input must have a unique ``row_id``. CSV records are numbered in file order, and
    those with more fields than their header are written to ``quarantine_path`` instead.
    """
    if is_csv(path):
        listings, malformed_records = read_numbered_csv(spark, path)
        save_table(malformed_records.hint("rebalance"), quarantine_path)
        return listings
    listings = spark.read.parquet(path)
    if "row_id" not in listings.columns:
        raise ValueError("The listings lack required columns: row_id")
    return listings


def _select_required_columns(
    listings: DataFrame, input_order: Sequence[str] = ("row_id",)
) -> DataFrame:
    return cleaning.conform_input(listings).select(*input_order, *INPUT_COLUMNS)


def _prepare_cleaning_input(listings: DataFrame) -> DataFrame:
    return repartition_if_small(_select_required_columns(listings))


def clean_and_save(
    listings: DataFrame,
    output: str,
    input_order: Sequence[str] = ("row_id",),
    parts: Sequence[str] = CONFIGURATION_PARTS,
    one_file: bool = False,
    **extra_sections: DataFrame,
) -> DataFrame:
    """Clean listings, save the catalogue and report on the input, each stage and the result.

    Rows are counted and cleaned in the tasks that read them. Only deduplication needs a shuffle.
    """
    observed_input = audit.observe_input_counts(listings)
    parsed = cleaning.parse_price(
        _select_required_columns(observed_input.rows, input_order)
    )
    observed_stages = audit.observe_stage_counts(cleaning.clean_values(parsed))
    cleaned = save_table(observed_stages.rows, f"{output}/cleaned")
    offers = cleaning.to_offers(cleaned.where("status = 'kept'").drop("status"))
    cheapest_offers = catalogue.select_cheapest_offers(offers, input_order, parts=parts)
    published = catalogue.format_for_publishing(cheapest_offers).select(
        *input_order, *CATALOGUE_COLUMNS
    )
    stored = save_table(published, f"{output}/catalogue")
    save_csv(stored.select(*CATALOGUE_COLUMNS), f"{output}/catalogue", one_file)
    save_report(
        extra_sections
        | audit.build_report_sections(observed_input, observed_stages, cleaned, stored),
        output,
    )
    return stored


def clean_in_shop_order(
    listings: DataFrame,
    output: str,
    origin: Sequence[str],
    one_file: bool = False,
    **extra_sections: DataFrame,
) -> DataFrame:
    """Clean listings that have no ``row_id``, breaking ties by shop rank, then by ``origin``."""
    ranked = listings.select(shop_rank().alias("shop_rank"), *origin, *INPUT_COLUMNS)
    input_order = ["shop_rank", *origin]
    return clean_and_save(
        ranked, output, input_order, one_file=one_file, **extra_sections
    )


def clean_table(
    spark: SparkSession,
    listings: str,
    output: str,
    brand_names: str | None = None,
    parts: Sequence[str] = CONFIGURATION_PARTS,
    one_file: bool = False,
) -> DataFrame:
    """Clean a single raw Parquet or CSV table.

    If ``brand_names`` is given, a missing brand or model column is derived from the titles.
    ``parts`` defines the deduplication key for offers. For CSV input, the report also lists
    skipped files and unused columns.
    """
    raw, extra_sections = read_listings(spark, listings, f"{output}/quarantine"), {}
    if is_csv(listings):
        unused_columns = [
            name for name in raw.columns if name not in ("row_id", *INPUT_COLUMNS)
        ]
        extra_sections["skipped_file"] = list_skipped_entries(spark, listings)
        extra_sections["unread_column"] = create_local_df(
            spark, "column_name string", column_name=unused_columns
        )
    else:
        raw = repartition_if_small(raw)
    if brand_names:
        raw = add_missing_brand_columns(
            raw, read_table(spark, brand_names, "brand_names")
        )
    return clean_and_save(raw, output, parts=parts, one_file=one_file, **extra_sections)


def clean_exports(
    spark: SparkSession,
    folder: str,
    brand_names: str,
    output: str,
    one_file: bool = False,
) -> DataFrame:
    """Clean a folder of CSV exports, deriving brand and model from titles if a file lacks them."""
    records, skipped_sections = read_exports(spark, folder, output)
    with_brands = fill_missing_brands(
        records, read_table(spark, brand_names, "brand_names")
    )
    return clean_in_shop_order(
        with_brands, output, RECORD_KEY, one_file, **skipped_sections
    )


def export_in_order(
    spark: SparkSession, listings: str, output: str, one_file: bool = False
) -> DataFrame:
    """Write ``catalogue_csv`` so that reading its files in name order gives the published order."""
    raw = _prepare_cleaning_input(
        read_listings(spark, listings, f"{output}/quarantine")
    )
    cheapest_offers = catalogue.select_cheapest_offers(cleaning.prepare_listings(raw))
    ordered = catalogue.format_for_publishing(
        catalogue.with_line_numbers(cheapest_offers)
    )
    save_csv(ordered.select(*CATALOGUE_COLUMNS), f"{output}/catalogue", one_file)
    return ordered


def account_for_rows(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Write each raw row's outcome to ``fates``, and unmodified rejected rows to ``quarantine``."""
    raw = cleaning.conform_input(read_listings(spark, listings, f"{output}/overlong"))
    save_table(cleaning.filter_rejected_listings(raw), f"{output}/quarantine")
    return save_table(
        catalogue.listing_fates(_prepare_cleaning_input(raw)), f"{output}/fates"
    )
