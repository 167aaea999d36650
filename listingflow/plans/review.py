"""Reconciliation of third-party exports against the collected prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.history import price_points
from listingflow.operators.offers import sightings
from listingflow.operators.reconcile import reconcile_prices, count_by_status
from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.plans.merge import read_exports
from listingflow.sources.csv_tables import save_csv
from listingflow.sources.exports import RECORD_KEY
from listingflow.sources.tables import read_table, save_report, save_table


def reconcile_exports(
    spark: SparkSession,
    folder: str,
    listings: str,
    output: str,
    files: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Reconcile a folder of exports against the price history and write ``conflicts_csv``.

    Every record's status is written to ``reconciled``. An export's timestamp is its modification
    time, unless the ``files`` archive table has a ``stored_at`` for the file ID in its name.
    """
    records, skipped_sections = read_exports(spark, folder, output, "modified")
    timestamped = records.withColumn("stored_at", F.col("modified"))
    if files:
        arrival_times = read_table(spark, files, "listing_files").select(
            "file_id", "stored_at"
        )
        timestamped = skew_safe_join(
            records, broadcast_if_small(arrival_times), ["file_id"], "left"
        )
        timestamped = timestamped.withColumn(
            "stored_at", F.coalesce("stored_at", "modified")
        )
    price_history = price_points(sightings(read_table(spark, listings, "raw_listings")))
    reconciled = save_table(
        reconcile_prices(timestamped, price_history, *RECORD_KEY),
        f"{output}/reconciled",
    )
    conflicts = reconciled.where("status = 'conflict'").orderBy(*RECORD_KEY)
    save_csv(conflicts, f"{output}/conflicts", one_file)
    save_report({**skipped_sections, "status": count_by_status(reconciled)}, output)
    return reconciled
