"""Read and write tables as spreadsheet-friendly CSV: UTF-8 with a byte order mark and a header."""

import logging
import re
from collections import Counter
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.keys import quoted_col
from listingflow.functions.numbers import format_plain_decimal
from listingflow.operators.evaluation import with_pushdown_barrier
from listingflow.operators.ordering import add_running_totals
from listingflow.operators.skew import broadcast_if_small
from listingflow.sources.csv_folders import read_folder
from listingflow.sources.csv_records import BYTE_ORDER_MARK, COMPRESSIONS, split_records
from listingflow.sources.storage import Location, scratch_folder

log = logging.getLogger(__name__)

# Guards against headerless files, each of which would add its first record as new column names.
MAX_COLUMNS = 2000

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Titles often contain inch marks, so quotes are escaped by doubling and backslashes are literal.
_CSV_OPTIONS = {
    "emptyValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_csv(path: str) -> bool:
    """Return whether a path is CSV rather than Parquet, e.g. ``a.csv``, ``a.csv.gz``, ``a_csv``."""
    return bool(
        re.search(rf"csv(\.({'|'.join(COMPRESSIONS)}))?/*$", path, re.IGNORECASE)
    )


def nullify_null_tokens(text: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*_null_token_literals()), text)


@cache
def _null_token_literals() -> tuple[Column, ...]:
    return tuple(map(F.lit, NULL_TOKENS))


def save_csv(df: DataFrame, stem: str, single_file: bool = False) -> None:
    """Write to the folder ``<stem>_csv``, or to the file ``<stem>.csv`` if ``single_file``."""
    if single_file:
        write_csv_file(df, f"{stem}.csv")
    else:
        write_csv(df, f"{stem}_csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with CSV files, each with a byte order mark and a header.

    Nulls are written as empty fields. Each partition becomes a file, so sort order is preserved
    when the files are read in name order.
    """
    _format_csv_fields(df).write.mode("overwrite").csv(
        path, header=True, **_CSV_OPTIONS
    )
    log.info("Wrote %s", path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Like :func:`write_csv`, but write a single file, for tables that fit in a spreadsheet.

    Rows are still computed and formatted in parallel. The part files are concatenated only
    afterwards, so an existing file is left intact if the computation fails.
    """
    spark = df.sparkSession
    formatted_df = _format_csv_fields(df)

    def write_parts(output_df: DataFrame, folder: str, header: bool) -> list[Location]:
        output_df.write.csv(folder, header=header, compression="none", **_CSV_OPTIONS)
        parts = (
            name for name in Location(spark, folder).names() if name.startswith("part-")
        )
        sorted_parts = sorted(
            parts, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
        return [Location(spark, f"{folder}/{name}") for name in sorted_parts]

    with scratch_folder(spark) as tmp_dir:
        header_parts = write_parts(
            formatted_df.limit(0), f"{tmp_dir}/header", header=True
        )
        Location(spark, path).write_joined(
            header_parts + write_parts(formatted_df, f"{tmp_dir}/rows", False)
        )
    log.info("Wrote %s", path)


def _format_csv_fields(df: DataFrame) -> DataFrame:
    formatted_cols = [
        (
            format_plain_decimal(quoted_col(name))
            if dtype == "double"
            else quoted_col(name)
        )
        for name, dtype in df.dtypes
    ]
    first_col, *other_cols = df.columns
    return df.select(*formatted_cols).toDF(BYTE_ORDER_MARK + first_col, *other_cols)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder of any size into a DataFrame of string columns.

    The schema is the union of all headers in order of first appearance. Columns missing from a file
    are null in its rows. A record with more fields than its header raises an error.
    """
    csv_files = read_folder(spark, path)
    col_names = list(_merge_headers(csv_files.summary, path))
    records_df = split_records(csv_files.pieces, col_names, "path")
    error_msg = F.format_string(
        "Record %d of %s has too many fields", "record_no", "path"
    )
    values = F.when(F.isnull("overlong_record"), F.col("values"))
    records_df = records_df.withColumn(
        "values", with_pushdown_barrier(values.otherwise(F.raise_error(error_msg)))
    )
    return records_df.select(*_value_columns(col_names))


def read_numbered_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_csv`, but return valid rows and records with too many fields separately.

    Each valid row has a numeric ``row_id``, taken from the input if every file has that column.
    Otherwise it is the record number plus the record count of all preceding files, which avoids
    sorting the rows, and any existing ids are kept as ``file_row_id``.
    """
    chunks_df, summary_df = read_folder(spark, path)
    in_all_files = _merge_headers(summary_df, path)
    col_names = list(in_all_files)
    is_valid = F.isnull("overlong_record")
    records_df = split_records(chunks_df, col_names, "path")
    if in_all_files.get("row_id"):
        valid_df = records_df.where(is_valid).select(*_value_columns(col_names))
        valid_df = valid_df.withColumn("row_id", F.col("row_id").cast("bigint"))
    else:
        counts_df = summary_df.select("path", "record_count").orderBy("path")
        offset = (F.col("through") - F.col("record_count")).alias("offset")
        offsets_df = add_running_totals(
            counts_df, through=F.col("record_count")
        ).select("path", offset)
        joined_df = split_records(
            chunks_df.join(broadcast_if_small(offsets_df), "path"), col_names, "offset"
        )
        row_id = (F.col("offset") + F.col("record_no")).alias("row_id")
        output_names = [
            f"file_{name}" if name.lower() == "row_id" else name for name in col_names
        ]
        valid_df = joined_df.where(is_valid).select(
            row_id, *_value_columns(output_names)
        )
    return valid_df, records_df.where(~is_valid).drop("values")


def _merge_headers(summary_df: DataFrame, path: str) -> dict[str, bool]:
    """Map each header name, in order of first appearance, to whether every file has it."""
    names_df = summary_df.select("path", F.posexplode("header").alias("place", "name"))
    aggs = (
        F.min(F.struct("path", "place")),
        F.count("*"),
        F.count_if(F.col("place") == 0),
    )
    stats = names_df.groupBy("name").agg(*aggs).limit(MAX_COLUMNS + 1).collect()
    if not stats:
        raise ValueError(f"There is no CSV header in {path}")
    if len(stats) > MAX_COLUMNS:
        raise ValueError(
            f"The headers in {path} have more than {MAX_COLUMNS} different names"
        )
    num_files = sum(first_col_count for *_, first_col_count in stats)
    return {
        name: count == num_files
        for name, _, count, _ in sorted(stats, key=lambda row: row[1])
    }


def _value_columns(col_names: list[str]) -> list[Column]:
    """Expand the ``values`` array into named columns.

    Spark is case-insensitive, so ``Price`` is suffixed with its position if ``price`` also exists.
    """
    name_counts = Counter(name.lower() for name in col_names)
    return [
        nullify_null_tokens(F.col("values")[pos]).alias(
            name
            if name_counts[name.lower()] == 1 or name.islower()
            else f"{name}_c{pos}"
        )
        for pos, name in enumerate(col_names)
    ]
