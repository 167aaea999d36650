"""ML prediction queries. Predictions are saved with their model and holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.models import accessories, segments
from listingflow.operators.brands import fill_unknown_brands
from listingflow.operators.catalogue import build_catalogue
from listingflow.operators.offers import current_offers, offer_features
from listingflow.schema import CATALOGUE_COLUMNS
from listingflow.sources.tables import load, save_report, save_table
from listingflow.workspace import new_scratch_path


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings", spread=True)


def laptop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue, excluding predicted accessories and filling unknown brands from titles."""
    listings = _load_listings(spark, data_dir)
    labels = load(spark, data_dir, "laptop_labels")
    model = accessories.train(accessories.describe(listings, labels))
    laptops = accessories.filter_out_accessories(listings, model)
    branded_laptops = fill_unknown_brands(laptops, load(spark, data_dir, "brand_names"))
    return build_catalogue(branded_laptops).select("row_id", *CATALOGUE_COLUMNS)


def market_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each current offer with complete specs to a market segment and save a segment report."""
    output = output or new_scratch_path(spark, "segments")
    assignments = segments.assign_segments(
        offer_features(current_offers(_load_listings(spark, data_dir)))
    )
    saved_assignments = save_table(assignments, f"{output}/segments")
    save_report({"segment": segments.describe_segments(saved_assignments)}, output)
    return saved_assignments.select("row_id", "segment", "distance")
