"""Read folders of CSV exports, with one file per collector run and headers that vary by file.

An export is identified by its ``file_name``. If that starts with a number and two underscores, as
in ``17__noon.csv``, the number is its ``file_id``, which is used to order the files.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.schema import INPUT_COLUMNS
from listingflow.sources import csv_folders, csv_records
from listingflow.sources.csv_tables import nullify_null_tokens
from listingflow.sources.storage import Location

FILE_KEY = ("file_id", "file_name")
RECORD_KEY = (*FILE_KEY, "record_no")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in a folder and parse them with :func:`parse_listing_records`."""
    return parse_listing_records(
        with_file_name_and_id(csv_folders.read_folder(spark, folder).pieces)
    )


def parse_listing_records(chunks_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse chunks from :func:`with_file_name_and_id` into one listing row per record.

    Columns missing from a file are null; ``has_brand`` and ``has_model_name`` flag whether those
    two were present. A record with more fields than its header has its raw text in
    ``overlong_record``. ``extra_cols`` are passed through unchanged.
    """
    flags = {
        f"has_{name}": F.array_contains("header", name)
        for name in ("brand", "model_name")
    }
    passthrough_cols = (*FILE_KEY, *flags, *extra_cols)
    records_df = csv_records.split_records(
        chunks_df.withColumns(flags), INPUT_COLUMNS, *passthrough_cols
    )
    values = (F.col("values")[pos] for pos in range(len(INPUT_COLUMNS)))
    return records_df.select(
        *FILE_KEY,
        F.col("record_no").cast("int"),
        *(
            nullify_null_tokens(value).alias(name)
            for name, value in zip(INPUT_COLUMNS, values)
        ),
        *flags,
        *extra_cols,
        "overlong_record",
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the exports in a folder, with their ``length`` and ``modified`` time."""
    entries_df = csv_folders.list_entries(spark, folder)
    return _with_file_id(entries_df.where(F.isnull("reason")).drop("reason"))


def with_file_name_and_id(files_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``file_id`` columns derived from ``path``."""
    return _with_file_id(files_df.withColumn("file_name", csv_folders.file_name()))


def _with_file_id(files_df: DataFrame) -> DataFrame:
    file_id = F.regexp_substr("file_name", F.lit(r"^-?[0-9]+(?=__)")).try_cast("bigint")
    return files_df.withColumn("file_id", file_id)


def find_ignored_columns(summary_df: DataFrame) -> DataFrame:
    """Return header names outside the listing schema, with ``files`` count and ``first_file``."""
    names_df = summary_df.select("path", F.explode("header").alias("column_name"))
    ignored_by_name = names_df.where(
        ~F.col("column_name").isin(*INPUT_COLUMNS)
    ).groupBy("column_name")
    first_file = F.min(csv_folders.file_name()).alias("first_file")
    return ignored_by_name.agg(F.count("*").alias("files"), first_file)


def summarise_header_columns(exports_df: DataFrame) -> DataFrame:
    """Count the ``files`` containing each header name and flag whether the column ``is_read``.

    This surfaces renamed or misspelt columns, which are silently dropped when files are unioned.
    """
    return (
        csv_records.files_to_chunks(exports_df)
        .select(F.explode(F.array_distinct("header")).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("files"))
        .withColumn("is_read", F.col("column_name").isin(*INPUT_COLUMNS))
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that have no more fields than their header."""
    return records_df.where(F.col("overlong_record").isNull()).drop("overlong_record")


def overlong(records_df: DataFrame) -> DataFrame:
    """Return the record key and raw text of records that have more fields than their header."""
    return records_df.where(F.col("overlong_record").isNotNull()).select(
        *RECORD_KEY, "overlong_record"
    )


def unpack_archive(
    archive_df: DataFrame, folder: str, gzipped: Column | bool = False
) -> None:
    """Extract an archive of uploads (``file_id``, ``file_name``, ``content``) to a folder of files.

    Files are compressed where ``gzipped`` is true. Each file is moved to its final name only once
    fully written, so task retries are safe.
    """
    uri = Location(archive_df.sparkSession, folder).uri()
    fs, root = _resolve_filesystem(uri)
    fs.create_dir(root)
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv$", ""), r"[^\w.-]", "_"
    )
    extension = F.when(F.lit(gzipped), "csv.gz").otherwise("csv")
    name = F.format_string("%d__%.100s.%s", "file_id", stem, extension)
    files_df = archive_df.select(name.alias("name"), F.col("content").cast("binary"))
    written_df = files_df.mapInArrow(partial(_write_files, uri), "name string")
    written_df.write.format("noop").mode("append").save()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            tmp_path = f"{root}/.{uuid.uuid4().hex}"
            compression = "gzip" if name.endswith(".gz") else None
            with fs.open_output_stream(tmp_path, compression) as stream:
                stream.write(content.as_buffer())
            fs.move(tmp_path, f"{root}/{name}")
        yield batch.select(["name"])
