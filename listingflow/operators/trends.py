"""Daily and weekly metrics. Observations are aggregated per period before any window function."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.periods import MICROS_PER_HOUR, utc_date, utc_hour, utc_week
from listingflow.operators.catalogue import filter_comparable_offers
from listingflow.operators.cleaning import parse_price, filter_usable_listings
from listingflow.operators.offers import with_listing_url
from listingflow.schema import CONFIGURATION_KEY, LISTING_KEY
from listingflow.workspace import checkpoint

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Gives a 16 KB HyperLogLog sketch with a standard error below one percent.
_SKETCH_BITS = 14


def _with_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", utc_week("scraped_at"))


def _fill_missing_periods(counts: DataFrame, period_col: str, days: int) -> DataFrame:
    """Zero-fill each shop's counts for missing periods across the date range of all shops."""
    periods = counts.agg(
        F.sequence(
            F.min(period_col), F.max(period_col), F.make_dt_interval(F.lit(days))
        )
    )
    shops = counts.select("source").distinct().withColumn("starts", periods.scalar())
    date_spine = shops.select("source", F.explode("starts").alias(period_col))
    return date_spine.join(counts, ["source", period_col], "left").fillna(0)


def catalogue_changes(offers: DataFrame) -> DataFrame:
    """Return the configurations that were added, removed or repriced week over week."""
    week = F.col("week_start")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    by_week = _with_week_start(filter_comparable_offers(offers)).groupBy(
        week, *CONFIGURATION_KEY
    )
    weekly = checkpoint(by_week.agg(F.min("price").alias("new_price")))
    first_week, last_week = weekly.agg(F.min(week), F.max(week)).first()
    previous_prices = weekly.select(
        F.date_add(week, 7).alias("week_start"),
        *CONFIGURATION_KEY,
        new_price.alias("old_price")
    )
    change_type = (
        F.when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .when(new_price < old_price, "cheaper")
        .otherwise("dearer")
    )
    return (
        weekly.join(previous_prices, ["week_start", *CONFIGURATION_KEY], "full")
        .where(
            (week > F.lit(first_week))
            & (week <= F.lit(last_week))
            & ~old_price.eqNullSafe(new_price)
        )
        .select(
            week,
            *CONFIGURATION_KEY,
            change_type.alias("change_type"),
            old_price,
            new_price
        )
    )


def weekly_prices(observations: DataFrame) -> DataFrame:
    """Return the latest observed ``price`` for each listing and ``week_start``."""
    latest_price = F.max_by("price", F.struct("scraped_at", "row_id"))
    return (
        _with_week_start(observations)
        .groupBy(*LISTING_KEY, "week_start")
        .agg(latest_price.alias("price"))
    )


def price_index(observations: DataFrame, max_ratio: float = 2) -> DataFrame:
    """Compute each shop's chained weekly price index from listings seen in consecutive weeks.

    Matching listings prevents a change in product mix from looking like inflation. A price change
    beyond a factor of ``max_ratio`` in either direction is treated as a data error and excluded.
    """
    weekly = weekly_prices(observations)
    week = F.col("week_start")
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy(week)
    seen_last_week = F.lag(week).over(listing_window) == F.date_sub(week, 7)
    ratio = F.when(seen_last_week, F.col("price") / F.lag("price").over(listing_window))
    log_ratio = F.when(F.col("ratio").between(1 / max_ratio, max_ratio), F.log("ratio"))
    shop_changes = (
        weekly.withColumn("ratio", ratio)
        .groupBy("source", week)
        .agg(
            F.count(log_ratio).alias("matched_listings"),
            F.zeroifnull(F.avg(log_ratio)).alias("step"),
        )
    )
    cumulative_log_ratio = F.sum("step").over(
        Window.partitionBy("source").orderBy(week)
    )
    index_cols = {
        "weekly_factor": F.exp("step"),
        "index_value": F.exp(cumulative_log_ratio) * 100,
    }
    return shop_changes.withColumns(index_cols).drop("step")


def listing_churn(observations: DataFrame) -> DataFrame:
    """Count active, new, returning and churned listings per shop and calendar week."""
    week = F.col("week_start")
    last_active_week = F.col("previous")
    active = _with_week_start(observations).select(*LISTING_KEY, week).distinct()
    counts = checkpoint(
        active.withColumn(
            "previous", F.lag(week).over(Window.partitionBy(*LISTING_KEY).orderBy(week))
        )
        .groupBy("source", week)
        .agg(
            F.count("*").alias("active_listings"),
            F.count_if(last_active_week.isNull()).alias("new_listings"),
            F.count_if(last_active_week < F.date_sub(week, 7)).alias(
                "returned_listings"
            ),
        )
    )
    retained = (
        F.col("active_listings") - F.col("new_listings") - F.col("returned_listings")
    )
    previously_active = F.lag("active_listings", 1, 0).over(
        Window.partitionBy("source").orderBy(week)
    )
    filled = _fill_missing_periods(counts, "week_start", days=7)
    return filled.withColumn("gone_listings", previously_active - retained)


def weekly_price_quantiles(listings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each shop's weekly price quantiles from sketches, within ``1 / accuracy`` in rank."""
    priced = _with_week_start(
        filter_usable_listings(listings.where(F.isnotnull("source")))
    )
    weekly = priced.groupBy("source", "week_start").agg(
        F.count("*").alias("listings"),
        F.percentile_approx("price", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return weekly.withColumns(quantile_cols).drop("quantiles")


def daily_distinct_listings(listings: DataFrame) -> DataFrame:
    """Estimate each shop's daily, rolling seven-day and cumulative distinct listing counts.

    The input is scanned once to build daily HyperLogLog sketches, which the longer windows merge.
    """
    daily = (
        with_listing_url(listings)
        .groupBy("source", utc_date("scraped_at").alias("scrape_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("listing_url", _SKETCH_BITS).alias("sketch"),
        )
    )
    shop_window = Window.partitionBy("source").orderBy(F.unix_date("scrape_date"))
    sketches = {
        "day_listings": F.col("sketch"),
        "week_listings": F.hll_union_agg("sketch").over(
            shop_window.rangeBetween(-6, 0)
        ),
        "total_listings": F.hll_union_agg("sketch").over(shop_window),
    }
    estimates = {
        name: F.hll_sketch_estimate(sketch) for name, sketch in sketches.items()
    }
    return daily.withColumns(estimates).drop("sketch")


def collection_gaps(
    listings: DataFrame, days: int = 7, alert_below: float = 0.5
) -> DataFrame:
    """Compare each shop's daily row count with its mean over the preceding ``days``.

    A stopped scraper produces no rows to check, so missing days are filled with zeros.
    """
    day = F.col("scrape_date")
    dated = listings.where(F.isnotnull("source")).withColumn(
        "scrape_date", utc_date("scraped_at")
    )
    counts = checkpoint(
        dated.groupBy("source", day).agg(F.count("*").alias("listings"))
    )
    lookback = Window.partitionBy("source").orderBy(day).rowsBetween(-days, -1)
    is_below_threshold = F.col("listings") < F.col("usual_listings") * alert_below
    return (
        _fill_missing_periods(counts, "scrape_date", days=1)
        .withColumn("usual_listings", F.avg("listings").over(lookback))
        .withColumn("alert", is_below_threshold.eqNullSafe(True))
    )


def hourly_intake(listings: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Return total, rejected and late row counts and the price range per shop and scrape hour."""
    is_valid = F.col("status") == "kept"
    delay_micros = F.unix_micros("stored_at") - F.unix_micros("scraped_at")
    return (
        parse_price(listings.where(F.isnotnull("source")))
        .groupBy("source", utc_hour("scraped_at").alias("hour_start"))
        .agg(
            F.count("*").alias("listings"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(delay_micros > late_after_hours * MICROS_PER_HOUR).alias("late"),
            F.min(F.when(is_valid, F.col("price"))).alias("min_price"),
            F.max(F.when(is_valid, F.col("price"))).alias("max_price"),
        )
    )
