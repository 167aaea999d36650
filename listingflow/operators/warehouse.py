"""Warehouse tables for the price dashboard: listing versions and daily prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.periods import utc_date
from listingflow.operators.history import build_value_periods
from listingflow.operators.skew import checkpoint_without_coalescing, split_large_groups
from listingflow.schema import LISTING_KEY, SPEC_COLUMNS
from listingflow.workspace import checkpoint

DESCRIPTION_COLUMNS = ("name", "brand", "model_name", *SPEC_COLUMNS)

# Maximum number of days a price is forward-filled after the day it was observed.
FORWARD_FILL_DAYS = 6


def listing_versions(offers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing's description.

    ``version_id`` is the ``row_id`` of the version's first observation. Observations with the same
    timestamp are deduplicated by keeping the last in input order.

    All steps share one shuffle on the listing key. Only skewed listings are split by timestamp and
    by hour, which takes three shuffles. ``offers`` is read more than once, so materialize it first.
    """
    skewed_offers, regular_offers = split_large_groups(offers, LISTING_KEY)
    regular_periods = build_value_periods(
        _deduplicate_descriptions(regular_offers.repartition(*LISTING_KEY)),
        by_hour=False,
    )
    skewed_periods = checkpoint_without_coalescing(
        build_value_periods(_deduplicate_descriptions(skewed_offers))
    )
    return regular_periods.unionByName(skewed_periods).select(
        F.col("row_id").alias("version_id"),
        *LISTING_KEY,
        "valid_from",
        "valid_to",
        "value.*"
    )


def _deduplicate_descriptions(offers: DataFrame) -> DataFrame:
    return offers.groupBy(*LISTING_KEY, "scraped_at").agg(
        F.max("row_id").alias("row_id"),
        F.max_by(F.struct(*DESCRIPTION_COLUMNS), "row_id").alias("value"),
    )


def daily_prices(offers: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest observation and ``version_id`` per listing and day, with forward fill.

    A day's last observation belongs to the latest version started by that day, so both sides are
    aggregated to one row per listing and day before the join. Prices are filled for at most
    ``FORWARD_FILL_DAYS``, and never past the last observation date in the dataset.
    """
    latest_observation = F.max(
        F.struct("scraped_at", "row_id", "price", "rating", "reviews_count")
    )
    closing_prices = offers.groupBy(*LISTING_KEY, utc_date("scraped_at").alias("day"))
    closing_prices = checkpoint(closing_prices.agg(latest_observation.alias("last")))
    version_starts = versions.groupBy(
        *LISTING_KEY, utc_date("valid_from").alias("day")
    ).agg(F.max_by("version_id", "valid_from").alias("version_id"))
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("day")
    [max_day] = closing_prices.agg(F.max("day")).first()
    day_before_next = F.date_sub(F.lead("day").over(listing_window), 1)
    fill_columns = {
        "version_id": F.last("version_id", ignorenulls=True).over(listing_window),
        "until": F.least(
            F.date_add("day", FORWARD_FILL_DAYS), day_before_next, F.lit(max_day)
        ),
    }
    age_days = F.datediff("offer_date", "day").alias("age_days")
    return (
        closing_prices.join(version_starts, [*LISTING_KEY, "day"], "left")
        .withColumns(fill_columns)
        .withColumn("offer_date", F.explode(F.sequence("day", "until")))
        .select("version_id", "offer_date", "last.*", age_days)
        .drop("scraped_at")
    )
