"""Deduplicate repeated observations of a listing before cleaning.

A listing is scraped many times with the same title and specs, and title parsing dominates the cost
of cleaning. Reports that do not need row-level detail therefore aggregate the duplicates first, so
the rules run once per description, and weight each row by its ``copies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import with_hash_prefix
from listingflow.operators.cleaning import clean_values, filter_usable_listings
from listingflow.schema import SPEC_COLUMNS

DESCRIPTION_COLUMNS = ("name", *SPEC_COLUMNS)


def clean_distinct_descriptions(listings: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate usable listings by title, specs and ``extra_keys``, then clean the result.

    Each row has the price, ratings and ``row_id`` of the cheapest listing in its group, plus the
    group's row count (``copies``), ``first_row_id`` and ``max_price``.
    """
    keys = [*DESCRIPTION_COLUMNS, *extra_keys]
    groups = filter_usable_listings(listings).groupBy(*with_hash_prefix(*keys))
    deduplicated = groups.agg(
        F.min(F.struct("price", "row_id", "rating", "reviews_count")).alias("cheapest"),
        F.count("*").alias("copies"),
        F.min("row_id").alias("first_row_id"),
        F.max("price").alias("max_price"),
    )
    aggregate_cols = ("cheapest.*", "copies", "first_row_id", "max_price")
    return clean_values(deduplicated.select(*keys, *aggregate_cols))


def row_weight(df: DataFrame) -> Column:
    """Return the number of listings each row represents: ``copies`` if present, otherwise 1."""
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("bigint")
