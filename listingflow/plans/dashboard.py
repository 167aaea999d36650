"""Jobs that build and read the serving tables for price dashboards and buyers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.models import next_price
from listingflow.operators.cleaning import clean_values, to_offers
from listingflow.operators.offers import sightings
from listingflow.operators.timeline import catalogue_timeline
from listingflow.operators.trends import weekly_prices
from listingflow.operators.warehouse import (
    DESCRIPTION_COLUMNS,
    daily_prices,
    listing_versions,
)
from listingflow.schema import LISTING_KEY
from listingflow.sources.stored_table import StoredTable
from listingflow.sources.tables import read_table, save_report, save_table
from listingflow.workspace import checkpoint

_VERSION_SCHEMA = (
    "version_id bigint, source string, listing_url string, valid_from timestamp, "
    "valid_to timestamp, name string, brand string, model_name string, screen_size double, "
    "processor string, ram string, storage string, gpu string"
)
_PRICE_SCHEMA = (
    "version_id bigint, offer_date date, row_id bigint, price double, rating double, "
    "reviews_count bigint, age_days int"
)


def _open_warehouse_tables(
    spark: SparkSession, output: str
) -> tuple[StoredTable, StoredTable]:
    versions = StoredTable(spark, f"{output}/listing_versions", _VERSION_SCHEMA)
    return versions, StoredTable(spark, f"{output}/daily_prices", _PRICE_SCHEMA)


def load_warehouse(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Overwrite the ``listing_versions`` and ``daily_prices`` tables and return their join."""
    offers = to_offers(
        clean_values(sightings(read_table(spark, listings, "raw_listings", True)))
    )
    fact_columns = ("scraped_at", "row_id", "price", "rating", "reviews_count")
    offers = checkpoint(
        offers.select(*LISTING_KEY, *fact_columns, *DESCRIPTION_COLUMNS)
    )
    versions, prices = _open_warehouse_tables(spark, output)
    batch_id = max(versions.batches(), default=0) + 1
    versions.replace(batch_id, listing_versions(offers))
    prices.replace(batch_id, daily_prices(offers, versions.read()))
    return read_warehouse(spark, output)


def read_warehouse(spark: SparkSession, output: str) -> DataFrame:
    """Join daily prices to their versions, using the latest load that committed both tables."""
    versions, prices = _open_warehouse_tables(spark, output)
    # Versions commit first, so listing them last ensures every committed price batch has a match.
    versions.refresh()
    matching_versions = versions.read(before=max(prices.batches(), default=0) + 1)
    joined = prices.read().join(matching_versions, "version_id")
    return joined.select(
        *LISTING_KEY,
        *prices.schema.names[1:],
        "valid_from",
        "valid_to",
        *DESCRIPTION_COLUMNS,
    )


def build_timeline(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Overwrite ``timeline`` with the history of the cheapest listing per configuration."""
    observations = sightings(read_table(spark, listings, "raw_listings", spread=True))
    return save_table(catalogue_timeline(observations), f"{output}/timeline")


def read_best_offers_as_of(
    spark: SparkSession, timeline: str, moment: datetime
) -> DataFrame:
    """Return a point-in-time catalogue: the stored timeline intervals that contain ``moment``."""
    intervals = spark.read.parquet(timeline)
    return intervals.where(
        (F.col("valid_from") <= moment) & (F.col("valid_to") > moment)
    )


def forecast_prices(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Write next week's ``forecasts``, report past accuracy and return all weeks' forecasts."""
    weekly = weekly_prices(sightings(read_table(spark, listings, "raw_listings")))
    forecasts = next_price.forecast(weekly)
    [latest_week] = forecasts.agg(F.max("week_start")).first()
    upcoming = forecasts.where(F.col("week_start") == latest_week).drop("next_price")
    save_table(upcoming, f"{output}/forecasts")
    save_report({"past_weeks": next_price.quality(forecasts)}, output)
    return forecasts
