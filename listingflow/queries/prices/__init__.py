"""Queries that compare prices across shops and over time."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import (
    clusters,
    history,
    market,
    offers,
    price_levels,
    similarity,
    trends,
)
from listingflow.operators.cleaning import prepare_listings
from listingflow.plans import dashboard
from listingflow.sources.tables import load, save_table, table_path
from listingflow.workspace import new_scratch_path


def _load_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return load(spark, data_dir, "raw_listings", spread)


def _load_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.sightings(_load_listings(spark, data_dir))


def _load_comparable_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.get_comparable_sightings(_load_listings(spark, data_dir, spread=True))


def _load_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.offer_features(current_offers(spark, data_dir))


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest cleaned offer, with its first-seen time and sighting count."""
    return offers.current_offers(_load_listings(spark, data_dir, spread=True))


def offer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add numeric RAM and storage sizes to the current offers and save them as a table."""
    output = output or new_scratch_path(spark, "features")
    return save_table(_load_offer_features(spark, data_dir), f"{output}/features")


def cross_site_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current prices per configuration, showing which shop is cheapest and by how much."""
    return market.cross_site_prices(current_offers(spark, data_dir))


def price_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save a cube of dashboard metrics over shop, brand, processor and GPU."""
    output = output or new_scratch_path(spark, "cube")
    return save_table(
        market.price_cube(_load_offer_features(spark, data_dir)), f"{output}/cube"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current offers whose price is an outlier among comparable laptops."""
    return market.price_outliers(current_offers(spark, data_dir))


def best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto-optimal current offers on price, RAM and storage per processor family."""
    return market.find_best_value_offers(_load_offer_features(spark, data_dir))


def top_rated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated current offers per processor family."""
    return market.top_rated_offers(current_offers(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current offer to the most similar title at another shop."""
    return similarity.match_similar_titles(current_offers(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into product families by shared titles and images."""
    return clusters.build_product_clusters(
        offers.sightings(_load_listings(spark, data_dir, spread=True))
    )


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each listing's constant-price periods and save them as a table."""
    output = output or new_scratch_path(spark, "history")
    periods = history.build_price_periods(
        history.price_points(_load_sightings(spark, data_dir))
    )
    return save_table(periods.drop("row_id"), f"{output}/history")


def price_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each listing's effective price and description for every day as two tables."""
    output = output or new_scratch_path(spark, "warehouse")
    return dashboard.load_warehouse(spark, table_path(data_dir, "raw_listings"), output)


def catalogue_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the listing with the lowest effective price per configuration, with validity intervals."""
    output = output or new_scratch_path(spark, "timeline")
    return dashboard.build_timeline(spark, table_path(data_dir, "raw_listings"), output)


def price_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the one-week-ahead forecast and the actual price for each listing and week."""
    output = output or new_scratch_path(spark, "forecast")
    return dashboard.forecast_prices(
        spark, table_path(data_dir, "raw_listings"), output
    )


def genuine_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price drops of 10% or more and flag those below the previous 30-day low."""
    return history.genuine_discounts(
        history.price_points(_load_sightings(spark, data_dir))
    )


def rival_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's lowest competitor price for the same configuration that week."""
    return history.rival_prices(_load_comparable_sightings(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configurations added, removed or repriced week over week."""
    return trends.catalogue_changes(
        prepare_listings(_load_listings(spark, data_dir, spread=True))
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's weekly price index (base 100) over matched listings."""
    return trends.price_index(_load_sightings(spark, data_dir))


def site_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's weekly price level, controlling for product mix."""
    return price_levels.estimate_site_price_levels(
        _load_comparable_sightings(spark, data_dir)
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's week-over-week listing churn."""
    return trends.listing_churn(_load_sightings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per shop and week."""
    return trends.weekly_price_quantiles(_load_listings(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's daily, rolling seven-day and cumulative distinct listing counts."""
    return trends.daily_distinct_listings(_load_listings(spark, data_dir))
