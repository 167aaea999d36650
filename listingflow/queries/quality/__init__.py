"""Data quality queries for collection and the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import brands, offers, quality, trends
from listingflow.operators.catalogue import build_catalogue
from listingflow.sources.tables import load, save_report, save_table
from listingflow.workspace import new_scratch_path


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings", spread=True)


def catalogue_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate catalogue values against their documented formats; save the violations and counts."""
    output = output or new_scratch_path(spark, "checks")
    violations = quality.find_catalogue_violations(
        build_catalogue(_load_listings(spark, data_dir))
    )
    saved_violations = save_table(violations, f"{output}/violations")
    save_report({"check": quality.count_failures_per_check(saved_violations)}, output)
    return saved_violations


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card field's fill rate per shop and day, flagging sudden drops."""
    return quality.selector_health(load(spark, data_dir, "cards"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per shop and calendar day, flagging days when collection stopped or slowed."""
    return trends.collection_gaps(load(spark, data_dir, "raw_listings"))


def unmapped_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the processor and GPU values that match no family rule."""
    return quality.unmapped_specs(load(spark, data_dir, "raw_listings"))


def spec_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings whose recorded specs conflict with their title."""
    return quality.spec_conflicts(_load_listings(spark, data_dir))


def consensus_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's brand and specs by majority vote of its sightings and report agreement."""
    return offers.consensus_specs(_load_listings(spark, data_dir))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each processor and GPU rule matches, and those where it takes precedence."""
    return quality.compute_rule_coverage(load(spark, data_dir, "raw_listings"))


def unlisted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the brands that appear in titles but are missing from the brand lookup table."""
    inputs = (load(spark, data_dir, table) for table in ("raw_listings", "brand_names"))
    return brands.find_unlisted_brands(*inputs)


def dedup_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the configuration keys shared by laptops with different models, GPUs or screen sizes."""
    return quality.dedup_collisions(load(spark, data_dir, "raw_listings"))


def frequent_unparsed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent word pairs in titles with no recognised processor."""
    return quality.frequent_unparsed_terms(load(spark, data_dir, "raw_listings"))
