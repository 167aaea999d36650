"""Streaming jobs that process all available input, then stop. Reuse the same ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.streaming.jobs import STREAM_JOBS
from listingflow.workspace import new_scratch_path


def _run_stream_job(
    spark: SparkSession, job_name: str, data_dir: str, output: str | None
) -> DataFrame:
    return (
        STREAM_JOBS[job_name]
        .open(spark, data_dir, output or new_scratch_path(spark, job_name))
        .catch_up()
    )


def stream_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append raw listings as stored pages arrive."""
    return _run_stream_job(spark, "listings", data_dir, output)


def stream_first_seen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each product's first card per crawl, handling out-of-order arrivals."""
    return _run_stream_job(spark, "first-cards", data_dir, output)


def stream_unseen_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the products not previously seen at their shop."""
    return _run_stream_job(spark, "new-products", data_dir, output)


def stream_crawl_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each crawl's progress and listing count."""
    return _run_stream_job(spark, "crawl-status", data_dir, output)


def stream_cheapest_offer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the live catalogue, with an offer count for each row."""
    return _run_stream_job(spark, "catalogue", data_dir, output)


def stream_site_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate row counts, rejects, late arrivals and price range per shop and hour."""
    return _run_stream_job(spark, "hours", data_dir, output)


def stream_price_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for price drops of 10% or more, corrected for late-arriving rows."""
    return _run_stream_job(spark, "alerts", data_dir, output)
