"""Read input tables with their declared schemas, and write job output tables and reports."""

import logging
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from listingflow.schema import TABLE_SCHEMAS
from listingflow.sources.csv_tables import is_csv, read_csv
from listingflow.sources.storage import MIN_SPLIT_BYTES, Location

log = logging.getLogger(__name__)

# Maximum input per micro-batch, so that a large backlog is committed incrementally.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet or CSV file or folder with the schema declared for ``table``.

    Set ``spread`` before expensive per-row work. A table too small to be read by many tasks is then
    repartitioned across all cores. Larger tables are never shuffled for this.
    """
    if is_csv(path):
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        df = read_csv(spark, path).select(
            *(F.col(f.name).cast(f.dataType) for f in schema)
        )
    else:
        df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return repartition_if_small(df) if spread else df


def load(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data folder."""
    return read_table(spark, table_path(data_dir, table), table, spread)


def file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a streaming file reader. Each file must be complete when it appears.

    ``maxFileAge`` is raised because by default Spark ignores files more than a week older than the
    newest one it has seen.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_table_stream(
    spark: SparkSession,
    path: str,
    table: str,
    spread: bool = False,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a table's files as they arrive."""
    folder, _, name = path.rpartition("/")
    # The file source requires a folder or a glob, so a single file is passed as a glob.
    source_path = (
        f"{folder or '.'}/{{{name}}}" if Location(spark, path).is_file() else path
    )
    df = (
        file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[table])
        .parquet(source_path)
    )
    if spread and _has_low_read_parallelism(read_table(spark, path, table)):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the file scan would leave at least a quarter of them idle."""
    if not _has_low_read_parallelism(df):
        return df
    # Hash partitioning on a unique id avoids the sort that round-robin needs to be deterministic.
    partition_cols = {"row_id"}.intersection(df.columns)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def _has_low_read_parallelism(df: DataFrame) -> bool:
    spark = df.sparkSession
    threshold = spark.sparkContext.defaultParallelism * 3 // 4

    def estimate_tasks(file_uri: str) -> int:
        location = Location(spark, unquote(file_uri))
        max_splits = location.row_groups() if file_uri.endswith(".parquet") else 1
        return min(max_splits, location.size() // MIN_SPLIT_BYTES + 1)

    # PySpark's DataFrame.inputFiles() would copy a large table's whole file list out of the JVM.
    files = df._jdf.inputFiles()
    return 0 < len(files) <= threshold and sum(map(estimate_tasks, files)) <= threshold


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_report(sections: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write a job's metrics as JSON Lines to ``report`` in its output folder."""
    json_dfs = (
        df.select(F.to_json(F.struct(F.lit(section).alias("section"), "*")))
        for section, df in sections.items()
    )
    reduce(DataFrame.union, json_dfs).write.mode("overwrite").text(
        report_path(output_dir)
    )


def report_path(output_dir: str) -> str:
    """Return the path of the report in a job's output folder."""
    return f"{output_dir}/report"
