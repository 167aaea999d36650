"""Price history derived from consecutive sightings.

One promoted listing can account for a large share of all sightings. To avoid that skew, no window
here spans the full history of a listing or configuration unless it is known to be short. Rows are
partitioned into minute or hour buckets, and only results that cross bucket boundaries are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listingflow.functions.periods import MICROS_PER_HOUR, utc_date, utc_hour
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import CONFIGURATION_KEY, LISTING_KEY
from listingflow.workspace import checkpoint


def price_points(sightings: DataFrame, of: Sequence[str] = LISTING_KEY) -> DataFrame:
    """Deduplicate sightings to one price per key and timestamp, keeping the last in input order."""
    return sightings.groupBy(*of, "scraped_at").agg(
        F.max("row_id").alias("row_id"), F.max_by("price", "row_id").alias("price")
    )


def build_price_periods(points: DataFrame) -> DataFrame:
    """Collapse each listing's :func:`price_points` into periods of constant price.

    ``row_id`` identifies the first sighting of the period.
    """
    periods = build_value_periods(points.withColumn("value", F.col("price")))
    return periods.withColumnsRenamed({"value": "price", "previous": "previous_price"})


def build_value_periods(points: DataFrame, by_hour: bool = True) -> DataFrame:
    """Collapse each listing's rows, which need distinct timestamps, into periods of equal ``value``.

    If each listing fits in a single task, disable ``by_hour`` to save a shuffle.
    """
    initial_periods = points.select(
        *LISTING_KEY,
        utc_hour("scraped_at").alias("hour"),
        F.col("scraped_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "value",
        F.lit(None).cast(points.schema["value"].dataType).alias("previous"),
        F.lit(1).alias("sightings"),
        "row_id",
    )
    if not by_hour:
        return _merge_adjacent_periods(initial_periods)
    hourly_periods = _merge_adjacent_periods(initial_periods, "hour")
    # A period with both neighbours in the same hour is final, leaving at most two per hour to merge.
    is_final = F.isnotnull("previous") & F.isnotnull("valid_to")
    regrouped = hourly_periods.withColumn("hour", F.when(is_final, F.col("hour")))
    return _merge_adjacent_periods(regrouped, "hour").drop("hour")


def _merge_adjacent_periods(periods: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*LISTING_KEY, *partition_cols).orderBy("valid_from")
    with_neighbours = periods.withColumns(
        {
            "previous": F.coalesce("previous", F.lag("value").over(window)),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    period_id = F.count_if(~F.col("previous").eqNullSafe(F.col("value"))).over(window)
    return (
        with_neighbours.withColumn("period", period_id)
        .groupBy(*LISTING_KEY, *partition_cols, "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min("value").alias("value"),
            F.min_by("previous", "valid_from").alias("previous"),
            F.sum("sightings").alias("sightings"),
            F.min_by("row_id", "valid_from").alias("row_id"),
        )
        .drop("period")
    )


def find_price_drops(points: DataFrame) -> DataFrame:
    """Return the :func:`price_points` at which a listing's price dropped by at least 10%."""
    return _filter_price_drops(build_price_periods(points))


def _filter_price_drops(periods: DataFrame) -> DataFrame:
    price = F.col("price")
    previous_price = F.col("previous_price")
    return periods.where(price * 10 <= previous_price * 9).select(
        "row_id",
        *LISTING_KEY,
        F.col("valid_from").alias("scraped_at"),
        price,
        previous_price,
        (1 - price / previous_price).alias("drop_share"),
    )


def genuine_discounts(points: DataFrame, days: int = 30) -> DataFrame:
    """Return :func:`find_price_drops` with the lowest price in the ``days`` before each drop.

    A drop is ``genuine`` if it goes below that ``recent_low``. Otherwise it only reverses an
    increase or a scraping error. A price was in effect during the lookback window if and only if
    its period ended in that window. The minimum is computed in three parts: the remainder of the
    window's first hour, the full hours in between, and the hour of the drop.
    """
    periods = checkpoint(build_price_periods(points).dropna(subset="previous_price"))
    drops = _filter_price_drops(periods)
    hour = F.floor(F.col("time") / MICROS_PER_HOUR)
    period_ends = periods.select(
        *LISTING_KEY, F.unix_micros("valid_from").alias("time"), "previous_price"
    )

    def build_bounds(is_end: bool) -> DataFrame:
        time = F.unix_micros("scraped_at") - (
            0 if is_end else days * 24 * MICROS_PER_HOUR
        )
        return drops.select(
            *LISTING_KEY, "row_id", time.alias("time"), F.lit(is_end).alias("back")
        )

    min_price = F.min("previous_price")
    hour_window = Window.partitionBy(*LISTING_KEY, "hour")
    preceding_window = hour_window.orderBy("time")
    following_window = hour_window.orderBy(F.desc("time")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    events = period_ends.unionByName(
        build_bounds(True).union(build_bounds(False)), allowMissingColumns=True
    )
    boundary_low = F.when(F.col("back"), min_price.over(preceding_window)).otherwise(
        min_price.over(following_window)
    )
    boundaries = (
        events.withColumn("hour", hour)
        .withColumn("edge_low", boundary_low)
        .dropna(subset="row_id")
    )
    full_hours_window = (
        Window.partitionBy(*LISTING_KEY).orderBy("hour").rangeBetween(1 - days * 24, -1)
    )
    hourly_lows = period_ends.groupBy(*LISTING_KEY, hour.alias("hour")).agg(
        min_price.alias("previous_price")
    )
    hourly_lows = hourly_lows.select(
        *LISTING_KEY, "hour", min_price.over(full_hours_window).alias("inner_low")
    )
    recent_low = F.min(F.least("edge_low", F.when(F.col("back"), F.col("inner_low"))))
    lows_by_drop = skew_safe_join(
        boundaries, hourly_lows, [*LISTING_KEY, "hour"], "left"
    ).groupBy("row_id")
    with_recent_low = drops.join(
        lows_by_drop.agg(recent_low.alias("recent_low")), "row_id"
    )
    return with_recent_low.withColumn("genuine", F.col("price") < F.col("recent_low"))


def rival_prices(comparable_sightings: DataFrame, days: int = 7) -> DataFrame:
    """Return the lowest competitor price as of each comparable sighting.

    A shop's price for a configuration is valid until its next sighting, or for at most ``days``.
    Prices are forward-filled by day, then by minute, and only then by exact timestamp.
    """
    seller_key = [*CONFIGURATION_KEY, "source"]
    quote_key = [*seller_key, "scraped_at"]
    sightings = checkpoint(comparable_sightings.select(*quote_key, "row_id", "price"))
    quotes = price_points(sightings, seller_key).select(
        *quote_key,
        utc_date("scraped_at").alias("day"),
        F.floor(F.unix_seconds("scraped_at") / 60).alias("minute"),
        F.struct("scraped_at", "price", "row_id").alias("quote"),
    )

    minute_window = Window.partitionBy(
        *CONFIGURATION_KEY, "minute", "rival_source"
    ).orderBy("scraped_at")
    age_micros = F.unix_micros("scraped_at") - F.unix_micros("latest.scraped_at")
    competitor_prices = (
        skew_safe_join(
            quotes, _shop_prices_by_minute(quotes, days), [*CONFIGURATION_KEY, "minute"]
        )
        .withColumn("latest", _latest_competitor_quote(minute_window))
        .where(
            (F.col("source") != F.col("rival_source"))
            & (age_micros <= days * 24 * MICROS_PER_HOUR)
        )
        .groupBy(*quote_key)
        .agg(
            F.min(F.struct("latest.price", "latest.row_id", "rival_source")).alias(
                "rival"
            )
        )
    )
    return skew_safe_join(sightings, competitor_prices, quote_key, "left").select(
        "row_id",
        "source",
        "price",
        F.col("rival.row_id").alias("rival_row_id"),
        "rival.rival_source",
        F.col("rival.price").alias("rival_price"),
        (F.col("rival.price") < F.col("price")).alias("undercut"),
    )


def _latest_competitor_quote(window: WindowSpec) -> Column:
    """Return the competitor's latest quote in the window, falling back to its ``opening`` quote."""
    competitor_quote = F.when(F.col("source") == F.col("rival_source"), F.col("quote"))
    return F.coalesce(F.max(competitor_quote).over(window), "opening")


def _shop_prices_by_minute(quotes: DataFrame, days: int) -> DataFrame:
    """Like :func:`_shop_prices_by_day`, but for each minute in which a configuration was seen."""
    quotes_by_minute = quotes.groupBy(*CONFIGURATION_KEY, "source", "day", "minute")
    closing_quotes = checkpoint(quotes_by_minute.agg(F.max("quote").alias("quote")))
    day_window = Window.partitionBy(*CONFIGURATION_KEY, "day", "rival_source").orderBy(
        "minute"
    )
    opening_quote = _latest_competitor_quote(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_first = ~F.lag("minute").over(day_window).eqNullSafe(F.col("minute"))
    return (
        skew_safe_join(
            closing_quotes,
            _shop_prices_by_day(closing_quotes, days),
            [*CONFIGURATION_KEY, "day"],
        )
        .withColumns({"opening": opening_quote, "is_first": is_first})
        .where("is_first")
        .select(*CONFIGURATION_KEY, "minute", "rival_source", "opening")
    )


def _shop_prices_by_day(quotes: DataFrame, days: int) -> DataFrame:
    """Return the ``opening`` quote of each shop with a valid price, per configuration and day."""
    window = Window.partitionBy(*CONFIGURATION_KEY, "source").orderBy("day")
    expiry = F.least(F.date_add("day", days), F.date_sub(F.lead("day").over(window), 1))
    closing_quotes = (
        quotes.groupBy(*CONFIGURATION_KEY, "source", "day")
        .agg(F.max("quote").alias("closing"))
        .withColumns({"previous": F.lag("closing").over(window), "last_day": expiry})
    )
    forward_filled = closing_quotes.withColumn(
        "standing_on", F.explode(F.sequence("day", "last_day"))
    )
    is_quote_day = F.col("standing_on") == F.col("day")
    return forward_filled.select(
        *CONFIGURATION_KEY,
        F.col("standing_on").alias("day"),
        F.col("source").alias("rival_source"),
        F.when(is_quote_day, F.col("previous"))
        .otherwise(F.col("closing"))
        .alias("opening"),
    )
