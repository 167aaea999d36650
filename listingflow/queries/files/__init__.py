"""CSV import and export queries. Uploads archived in ``listing_files`` are first restored to a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.plans import clean, merge, review
from listingflow.schema import CATALOGUE_COLUMNS, INPUT_COLUMNS
from listingflow.sources.csv_tables import read_csv, write_csv
from listingflow.sources.exports import summarise_header_columns, unpack_archive
from listingflow.sources.tables import load, table_path
from listingflow.streaming.uploads import ingest_exports
from listingflow.workspace import new_scratch_path


def _restore_uploads(spark: SparkSession, data_dir: str, output: str) -> str:
    folder = f"{output}/uploads"
    unpack_archive(load(spark, data_dir, "listing_files"), folder)
    return folder


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the uploaded exports by column name, quarantining overlong records."""
    output = output or new_scratch_path(spark, "scan")
    records = merge.scan_exports(
        spark, _restore_uploads(spark, data_dir, output), output
    )
    return records.select("file_id", "record_no", *INPUT_COLUMNS)


def union_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the uploaded exports in shop order, number the rows and save the result as CSV."""
    output = output or new_scratch_path(spark, "merge")
    merged = merge.merge_exports(
        spark, _restore_uploads(spark, data_dir, output), output
    )
    return merged.drop("file_name")


def clean_listing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the catalogue from the uploaded exports and save it as CSV, along with its report."""
    output = output or new_scratch_path(spark, "clean-exports")
    folder = _restore_uploads(spark, data_dir, output)
    catalogue = clean.clean_exports(
        spark, folder, table_path(data_dir, "brand_names"), output
    )
    return catalogue.select("file_id", "record_no", *CATALOGUE_COLUMNS)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploads as a stream and return the ledger, with one row per distinct file content."""
    output = output or new_scratch_path(spark, "ingest")
    return ingest_exports(
        spark, _restore_uploads(spark, data_dir, output), output
    ).catch_up()


def reconcile_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each uploaded price with the previous and next sightings; write conflicts to one CSV."""
    output = output or new_scratch_path(spark, "reconcile")
    folder = f"{output}/uploads"
    archive_path = table_path(data_dir, "listing_files")
    unpack_archive(
        load(spark, data_dir, "listing_files"), folder, F.col("file_id") % 2 != 0
    )
    listings_path = table_path(data_dir, "raw_listings")
    reconciled = review.reconcile_exports(
        spark, folder, listings_path, output, archive_path, one_file=True
    )
    return reconciled.drop("file_name")


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the header columns of the uploaded exports, including those the merge drops."""
    return summarise_header_columns(load(spark, data_dir, "listing_files"))


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw listings as spreadsheet-friendly CSV and read them back."""
    path = f"{output or new_scratch_path(spark, 'export')}/listings_csv"
    listings = load(spark, data_dir, "raw_listings", spread=True)
    write_csv(listings.select("row_id", *INPUT_COLUMNS), path)
    return read_csv(spark, path).withColumn("row_id", F.col("row_id").cast("bigint"))
