"""Reconcile exported prices against each listing's previous and next observed price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import listing_url
from listingflow.functions.periods import utc_hour
from listingflow.functions.text import null_if_empty
from listingflow.operators.cleaning import parse_price
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import LISTING_KEY
from listingflow.workspace import checkpoint

STATUSES = ("unusable", "new", "confirmed", "conflict", "unconfirmed")

_AS_OF_KEY = (*LISTING_KEY, "stored_at")


def reconcile_prices(
    records: DataFrame, price_points: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Classify raw records against their listing's ``price_points`` as of ``stored_at``.

    ``price_before`` is the listing's latest price at or before that time, and ``price_after`` is
    its next price, with no limit on the time gap. ``status`` is the first of these that applies:

    - unusable: the record has no name, shop, URL or price, or the price is 0
    - new: the listing has no price points
    - confirmed: the price equals ``price_before`` or ``price_after``
    - conflict: those two prices equal each other but not the record's price
    - unconfirmed: they differ or one is missing, so the price may have been valid temporarily
    """
    parsed = parse_price(records).withColumn(
        "listing_url", null_if_empty(listing_url())
    )
    has_listing_key = F.isnotnull("source") & F.isnotnull("listing_url")
    is_usable = (
        (F.col("status") == "kept") & (F.col("price") != 0) & has_listing_key
    ).alias("usable")
    flagged = checkpoint(
        parsed.select(*passthrough_cols, *_AS_OF_KEY, "price", is_usable)
    )
    adjacent_prices = _lookup_adjacent_prices(
        flagged.where("usable").select(*_AS_OF_KEY).distinct(), price_points
    )
    joined = skew_safe_join(
        flagged.where("usable"), adjacent_prices, _AS_OF_KEY, "left"
    )

    price, before, after = map(F.col, ("price", "price_before", "price_after"))
    conditions = (
        ~F.col("usable"),
        F.isnull(F.coalesce(before, after)),
        price.isin(before, after),
    )
    status_cases = map(F.when, (*conditions, before == after, F.lit(True)), STATUSES)
    return joined.unionByName(
        flagged.where("NOT usable"), allowMissingColumns=True
    ).select(
        *passthrough_cols,
        *LISTING_KEY,
        price,
        before,
        after,
        F.coalesce(*status_cases).alias("status"),
    )


def count_by_status(reconciled: DataFrame) -> DataFrame:
    """Count ``records`` per status, including statuses with no records."""
    counts = (
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    )
    return reconciled.agg(*counts).unpivot([], STATUSES, "status", "records")


def _lookup_adjacent_prices(
    as_of_keys: DataFrame, price_points: DataFrame
) -> DataFrame:
    """Look up ``price_before`` and ``price_after`` for each key with a two-way as-of join.

    Promoted listings are hot keys, so rows are sorted within hourly buckets and the per-listing
    window receives only one row per hour.
    """
    point = F.struct("scraped_at", "price").alias("point")
    observations = price_points.select(
        *LISTING_KEY, F.col("scraped_at").alias("stored_at"), point
    )
    events = observations.unionByName(as_of_keys, allowMissingColumns=True)
    events = checkpoint(events.withColumn("hour", utc_hour("stored_at")))

    def preceding_window(keys: list[str], *order):
        return (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    hour_key = [*LISTING_KEY, "hour"]
    event_order = (F.col("stored_at"), F.isnull("point"))
    hour_boundaries = events.groupBy(*hour_key).agg(
        F.max(F.max("point"))
        .over(preceding_window([*LISTING_KEY], "hour"))
        .alias("opening"),
        F.min(F.min("point"))
        .over(preceding_window([*LISTING_KEY], F.desc("hour")))
        .alias("closing"),
    )
    within_hour = {
        "before": F.max("point").over(preceding_window(hour_key, *event_order)),
        "after": F.min("point").over(
            preceding_window(hour_key, *map(F.desc, event_order))
        ),
    }
    lookup_rows = events.withColumns(within_hour).where(F.isnull("point"))
    return skew_safe_join(lookup_rows, hour_boundaries, hour_key).select(
        *_AS_OF_KEY,
        F.coalesce("before.price", "opening.price").alias("price_before"),
        F.coalesce("after.price", "closing.price").alias("price_after"),
    )
