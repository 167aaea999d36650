"""Listings over time. A listing is a shop's product page; a sighting is one price observation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import with_hash_prefix, listing_url, match_key
from listingflow.functions.numbers import gigabytes
from listingflow.functions.specs import disk_type, is_dedicated_gpu
from listingflow.operators.catalogue import filter_comparable_offers
from listingflow.operators.cleaning import (
    clean_values,
    to_offers,
    filter_usable_listings,
)
from listingflow.schema import (
    CATALOGUE_COLUMNS,
    CONFIGURATION_PARTS,
    INPUT_COLUMNS,
    LISTING_KEY,
)


def with_listing_url(listings: DataFrame) -> DataFrame:
    """Add the identifying ``listing_url`` to raw rows, dropping those without a shop or URL."""
    with_url = listings.withColumn("listing_url", listing_url())
    return with_url.where(F.isnotnull("source") & (F.col("listing_url") != ""))


def sightings(listings: DataFrame) -> DataFrame:
    """Return usable rows with a listing key and a positive price. Only the price is cleaned."""
    return filter_usable_listings(with_listing_url(listings)).where(F.col("price") > 0)


def get_comparable_sightings(listings: DataFrame) -> DataFrame:
    """Return cleaned sightings with a known configuration, including its key columns."""
    return filter_comparable_offers(clean_values(sightings(listings)))


def current_offers(listings: DataFrame) -> DataFrame:
    """Return each listing's latest sighting as an offer, with its first-seen time and sighting count.

    The latest row is selected before its specs are cleaned, so titles are parsed once per listing
    rather than once per sighting.
    """
    non_key_cols = (name for name in INPUT_COLUMNS if name not in LISTING_KEY)
    latest = (
        sightings(listings)
        .groupBy(*with_hash_prefix(*LISTING_KEY))
        .agg(
            F.max(F.struct("scraped_at", "row_id", *non_key_cols)).alias("latest"),
            F.min("scraped_at").alias("first_seen_at"),
            F.count("*").alias("sightings"),
        )
        .select(*LISTING_KEY, "latest.*", "first_seen_at", "sightings")
    )
    return to_offers(clean_values(latest)).select(
        "listing_url",
        "row_id",
        *CATALOGUE_COLUMNS,
        "scraped_at",
        "first_seen_at",
        "sightings",
    )


def consensus_specs(listings: DataFrame) -> DataFrame:
    """Return the most frequent ``value`` of each spec across a listing's sightings.

    This corrects for typos or missing values in individual sightings. Ties are broken by the most
    recently seen value. ``agreement`` is the chosen value's share of the non-null values.
    """
    specs = [*CONFIGURATION_PARTS, "gpu"]
    vote_aggs = F.sum("votes").alias("votes"), F.max("scraped_at").alias("scraped_at")
    vote_cols = {spec: match_key(spec) for spec in specs} | {"votes": F.lit(1)}
    variants = (
        clean_values(sightings(listings))
        .withColumns(vote_cols)
        .groupBy(*LISTING_KEY, *specs)
    )
    spec_values = variants.agg(*vote_aggs).unpivot(
        [*LISTING_KEY, "votes", "scraped_at"], specs, "spec", "value"
    )
    return (
        spec_values.dropna(subset="value")
        .groupBy(*LISTING_KEY, "spec", "value")
        .agg(*vote_aggs)
        .groupBy(*LISTING_KEY, "spec")
        .agg(
            F.max_by("value", F.struct("votes", "scraped_at", "value")).alias("value"),
            F.max("votes").alias("votes"),
            (F.max("votes") / F.sum("votes")).alias("agreement"),
        )
    )


def offer_features(offers: DataFrame, *extra_cols: str) -> DataFrame:
    """Build features with numeric sizes for dashboards and models, passing ``extra_cols`` through."""
    return offers.select(
        "row_id",
        "source",
        match_key("brand").alias("brand_key"),
        "processor",
        "gpu",
        is_dedicated_gpu(F.col("gpu")).alias("dedicated_gpu"),
        gigabytes("ram").alias("ram_gb"),
        gigabytes("storage").alias("storage_gb"),
        disk_type(F.col("storage")).alias("disk_type"),
        "screen_size",
        "price",
        *extra_cols,
    )
