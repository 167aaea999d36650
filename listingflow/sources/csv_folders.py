"""Discover the CSV files in a folder and report why other entries are skipped.

Files directly inside the folder are read if they end in ``.csv``, ``.csv.gz`` or ``.csv.bz2``.
Spark neither lists nor opens files whose names start with an underscore or a dot, so the folder
is also listed through the file system to account for every skipped entry.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.sources.csv_records import (
    COMPRESSIONS,
    CsvFiles,
    read_files,
    read_lines,
)
from listingflow.sources.storage import Location, paths_to_dataframe

log = logging.getLogger(__name__)

_CSV_NAME_PATTERN = rf"(?i:\.csv)(\.({'|'.join(COMPRESSIONS)}))?\z"
_HIDDEN_NAME_PATTERN = r"\A(\.|_[^=]*\z)"

_MAX_LOGGED_NAMES = 10


def read_folder(spark: SparkSession, path: str) -> CsvFiles:
    """Read the CSV files at ``path``, which may be a folder, a single file or a glob pattern."""
    warn_of_hidden_files(spark, path)
    return read_files(read_csv_lines(spark, path))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw lines of the files that :func:`read_folder` reads."""
    folder = Location(spark, path)
    if not folder.is_folder():
        return read_lines(spark, path)
    # Disable partition discovery, which would read a subfolder like ``day=1`` instead of top-level files.
    lines = read_lines(spark, path, recursiveFileLookup=True)
    return lines.where(
        _is_direct_child(folder) & F.col("path").rlike(_CSV_NAME_PATTERN)
    )


def file_name() -> Column:
    """Extract the file name from the URL-encoded ``path`` returned by Spark's readers."""
    return F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )


def list_entries(spark: SparkSession, path: str) -> DataFrame:
    """List every ``file_name`` in a folder, with a ``reason`` if it is skipped. No file is opened.

    Files visible to Spark also have a ``length`` and, if non-empty, a ``modified`` timestamp.
    """
    folder = Location(spark, path)
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    metadata = files.select("_metadata.file_path", "length", "modificationTime")
    metadata = metadata.toDF("path", "length", "modified").coalesce(
        spark.sparkContext.defaultParallelism
    )
    # Scans skip zero-byte files, but Spark's file listing includes them.
    listed_files = paths_to_dataframe(spark, files._jdf.inputFiles()).withColumn(
        "length", F.lit(0)
    )
    visible_files = metadata.unionByName(listed_files, allowMissingColumns=True).where(
        _is_direct_child(folder)
    )
    name = F.col("file_name")
    reason = (
        F.when(name.rlike(_HIDDEN_NAME_PATTERN), "hidden name")
        .when(F.isnull("length"), "not a finished file")
        .when(~name.rlike(_CSV_NAME_PATTERN), "not CSV")
    )
    return (
        visible_files.withColumn("file_name", file_name())
        .unionByName(_list_file_names(folder), allowMissingColumns=True)
        .groupBy(name)
        .agg(F.max("length").alias("length"), F.max("modified").alias("modified"))
        .withColumn("reason", reason)
    )


def list_skipped_entries(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` of each entry that :func:`read_folder` skips."""
    if not Location(spark, path).is_folder():
        return spark.range(0).selectExpr("'' AS file_name", "'' AS reason")
    return list_entries(spark, path).select("file_name", "reason").dropna()


def warn_of_hidden_files(spark: SparkSession, path: str) -> None:
    """Log a warning about CSV files skipped for having hidden names, for jobs without a report."""
    folder = Location(spark, path)
    name = F.col("file_name")
    if folder.is_folder():
        hidden_files = _list_file_names(folder).where(
            name.rlike(_HIDDEN_NAME_PATTERN) & name.rlike(_CSV_NAME_PATTERN)
        )
        if names := ", ".join(
            row.file_name for row in hidden_files.take(_MAX_LOGGED_NAMES)
        ):
            log.warning(
                "Files in %s with hidden names are not read, such as %s", path, names
            )


def _list_file_names(folder: Location) -> DataFrame:
    return folder.entries().select(
        F.substring_index("path", "/", -1).alias("file_name")
    )


def _is_direct_child(folder: Location) -> Column:
    return F.col("path").rlike(
        rf"\A[^/]*+(//[^/]*+)?+(/[^/]++){{{folder.depth() + 1}}}\z"
    )
