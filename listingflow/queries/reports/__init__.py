"""Standalone queries for cleaning run metrics. Each cleans only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import audit
from listingflow.operators.catalogue import build_catalogue, build_weighted_catalogue
from listingflow.operators.repeats import clean_distinct_descriptions
from listingflow.sources.tables import load


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's shape and the missing value count for each column."""
    return audit.null_profile(_load_listings(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's rows before and after cleaning."""
    listings = _load_listings(spark, data_dir)
    return audit.source_counts(listings, build_weighted_catalogue(listings))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning stage and report the overall reduction."""
    listings = _load_listings(spark, data_dir)
    return audit.stage_row_counts(listings, build_weighted_catalogue(listings))


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid screen sizes, swapped and cleared values, and specs recovered from titles."""
    return audit.repair_counts(
        clean_distinct_descriptions(_load_listings(spark, data_dir))
    )


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable rows per processor and GPU family."""
    return audit.family_counts(
        clean_distinct_descriptions(_load_listings(spark, data_dir))
    )


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve processor families and top ten GPU families by frequency."""
    return audit.top_families(
        clean_distinct_descriptions(_load_listings(spark, data_dir))
    )


def fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates for the catalogue's price, spec and rating columns."""
    return audit.fill_rates(build_weighted_catalogue(_load_listings(spark, data_dir)))


def price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's row count, price range and exact median price."""
    return audit.price_snapshot(
        build_catalogue(load(spark, data_dir, "raw_listings", spread=True))
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six brands by catalogue row count."""
    return audit.top_brands(build_weighted_catalogue(_load_listings(spark, data_dir)))


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first raw listings, per shop and overall."""
    return audit.listing_preview(load(spark, data_dir, "raw_listings"))
