"""Incremental updates to stored tables. Reuse the same ``output`` to resume from a previous run."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.plans import incremental
from listingflow.sources.tables import table_path
from listingflow.workspace import new_scratch_path


def seen_keys_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the crawled cards into the seen-keys table and return the result."""
    input_paths = table_path(data_dir, "seen_keys"), table_path(data_dir, "cards")
    return incremental.update_register(
        spark, *input_paths, output or new_scratch_path(spark, "register")
    )


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw listings into the stored catalogue in weekly batches and return the result."""
    output = output or new_scratch_path(spark, "weekly")
    return incremental.merge_weekly_loads(
        spark, table_path(data_dir, "raw_listings"), output
    )


def daily_catalogues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a catalogue for each collection day and save the result partitioned by day."""
    output = output or new_scratch_path(spark, "daily")
    return incremental.build_daily_catalogues(
        spark, table_path(data_dir, "raw_listings"), output
    )
