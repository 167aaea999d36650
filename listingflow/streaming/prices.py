"""Streaming tables built from raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.periods import in_date_range, utc_date
from listingflow.operators import history, trends
from listingflow.operators.catalogue import (
    pool_offers,
    format_for_publishing,
    with_configuration_keys,
)
from listingflow.operators.cleaning import parse_price, prepare_listings
from listingflow.operators.offers import sightings
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import CATALOGUE_COLUMNS, INPUT_COLUMNS, LISTING_KEY
from listingflow.sources.stored_table import CombineFn, StoredTable
from listingflow.streaming.live_table import (
    LiveTable,
    checkpointed_writer,
    upsert_aggregate,
)
from listingflow.workspace import checkpoint


def _pool_listing_offers(listings: DataFrame) -> DataFrame:
    offers = with_configuration_keys(prepare_listings(listings))
    return pool_offers(offers.withColumn("offers", F.lit(1)))


def live_catalogue(listings: DataFrame, output: str) -> LiveTable:
    """Maintain the cheapest offer and the offer count for each configuration in ``catalogue``.

    Each batch writes its own cheapest offers, which are merged with earlier ones on read. The batch
    metadata records how many rows were kept and how many were dropped as missing or unparsed.
    """
    raw_df = listings.select("row_id", *INPUT_COLUMNS)
    table = StoredTable(
        raw_df.sparkSession,
        f"{output}/catalogue",
        _pool_listing_offers(raw_df).schema,
        pool_offers,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_counts = parse_price(batch_df).groupBy("status").count()
        table.add(
            batch_id,
            _pool_listing_offers(batch_df),
            lambda _: dict(status_counts.collect()),
        )

    def read_catalogue() -> DataFrame:
        return format_for_publishing(table.read()).select(
            "row_id", *CATALOGUE_COLUMNS, "offers"
        )

    return LiveTable(
        checkpointed_writer(raw_df, output).foreachBatch(upsert_batch), read_catalogue
    )


def hourly_figures(listings: DataFrame, output: str) -> LiveTable:
    """Upsert each shop's hourly row, reject and late-row counts and price range into ``hours``."""
    return upsert_aggregate(
        trends.hourly_intake(listings), ["source", "hour_start"], output, "hours"
    )


def _drop_retracted_alerts(entries: DataFrame) -> DataFrame:
    """Net alerts (``sign`` 1) against retractions (``sign`` -1) and drop those that cancel out."""
    alert_columns = [name for name in entries.columns if name not in ("sign", "batch")]
    return (
        entries.groupBy(*alert_columns)
        .agg(F.sum("sign").alias("sign"))
        .where(F.col("sign") != 0)
    )


def _daily_closing_prices(points: DataFrame) -> DataFrame:
    """Return the latest price point for each listing and UTC day."""
    latest_point = F.max(F.struct("scraped_at", "row_id", "price")).alias("last")
    return (
        points.groupBy(*LISTING_KEY, utc_date("scraped_at"))
        .agg(latest_point)
        .select(*LISTING_KEY, "last.*")
    )


def price_alerts(listings: DataFrame, output: str) -> LiveTable:
    """Maintain an alert in ``alerts`` for every listing price drop of 10% or more.

    Late data can add, change or retract an alert, so the price history is kept in ``price_points``.
    Each batch recomputes its listings' alerts from their earliest new observation onwards and
    writes the delta against the stored alerts. It reads only its listings' buckets and, for days
    before its earliest observation, only ``closing_points``.
    """
    observations = sightings(listings).select(
        *LISTING_KEY, "scraped_at", "row_id", "price"
    )

    def open_table(
        name: str, template_df: DataFrame, combine: CombineFn
    ) -> StoredTable:
        path = f"{output}/{name}"
        return StoredTable(
            observations.sparkSession,
            path,
            template_df.schema,
            combine,
            LISTING_KEY,
            ["scraped_at"],
        )

    def compute_alerts(prices: DataFrame) -> DataFrame:
        return history.find_price_drops(prices).withColumn(
            "sign", F.lit(1).cast("bigint")
        )

    points_table = open_table("price_points", observations, history.price_points)
    closing_points_table = open_table(
        "closing_points", observations, _daily_closing_prices
    )
    alerts_table = open_table(
        "alerts", compute_alerts(points_table.read()), _drop_retracted_alerts
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(history.price_points(batch_df))
        affected_listings = batch_df.groupBy(*LISTING_KEY).agg(
            F.min("scraped_at").alias("since")
        )
        [start_date] = batch_df.agg(F.min(utc_date("scraped_at"))).first()
        is_recent = in_date_range("scraped_at", start_date, None)
        recent_points = points_table.versions(batch_id, batch_df).where(is_recent)
        is_affected = F.col("scraped_at") >= F.col("since")
        # Only a listing's latest unaffected point is needed, so all of them share one group.
        previous_points = (
            skew_safe_join(
                recent_points.union(closing_points_table.versions(batch_id, batch_df)),
                affected_listings,
                LISTING_KEY,
            )
            .groupBy(*LISTING_KEY, F.when(is_affected, F.col("scraped_at")))
            .agg(F.max(F.struct("scraped_at", "row_id", "price")).alias("last"))
            .select(*LISTING_KEY, "last.*")
        )
        recomputed_alerts = compute_alerts(
            history.price_points(previous_points.unionByName(batch_df))
        )
        stored_alerts = skew_safe_join(
            alerts_table.versions(batch_id, batch_df).where(is_recent),
            affected_listings,
            LISTING_KEY,
        )
        retractions = stored_alerts.where(is_affected).withColumn(
            "sign", -F.col("sign")
        )
        alerts_table.add(
            batch_id,
            _drop_retracted_alerts(
                recomputed_alerts.union(retractions.select(*recomputed_alerts.columns))
            ),
        )
        closing_points_table.add(batch_id, _daily_closing_prices(batch_df))
        points_table.add(batch_id, batch_df)

    writer = checkpointed_writer(observations, output).foreachBatch(update_alerts)
    return LiveTable(writer, lambda: alerts_table.read().drop("sign"))
