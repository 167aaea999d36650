"""Incremental ingestion of CSV exports from a landing directory into the raw table.

Collectors often reuse the same file name for each export, and Spark's file source never reprocesses
a path. The stream here is therefore only a trigger: each micro-batch lists the directory and loads
the files whose name, size and modification time are not yet in the ledger.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.skew import (
    broadcast_if_small,
    first_per_group,
    skew_safe_join,
)
from listingflow.schema import INPUT_COLUMNS, string_columns_ddl
from listingflow.sources import csv_folders, csv_records, exports
from listingflow.sources.stored_table import StoredTable
from listingflow.sources.tables import MAX_BYTES_PER_TRIGGER
from listingflow.streaming.live_table import LiveTable, checkpointed_writer
from listingflow.workspace import checkpoint, new_scratch_path

_FILE_VERSION_COLUMNS = ("file_name", "length", "modified")

_RECORD_SCHEMA = "file_id bigint, file_name string, record_no int"
_RAW_SCHEMA = f"{_RECORD_SCHEMA}, {string_columns_ddl(INPUT_COLUMNS)}, has_brand boolean, has_model_name boolean"
_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, length bigint, modified timestamp, digest string, "
    "loaded_rows bigint, rejected_rows bigint"
)


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> LiveTable:
    """Append new exports' records to ``raw``, or to ``quarantine`` if they have too many fields.

    The ``ledger`` has one row per upload. Uploads are deduplicated by content, regardless of file
    name. Reading the live table returns the ledger aggregated by content digest.
    """
    raw_table = StoredTable(spark, f"{output}/raw", _RAW_SCHEMA)
    quarantine_schema = f"{_RECORD_SCHEMA}, overlong_record string"
    quarantine_table = StoredTable(spark, f"{output}/quarantine", quarantine_schema)
    ledger_table = StoredTable(
        spark, f"{output}/ledger", _LEDGER_SCHEMA, combine=lambda df: df
    )

    def finalize_last_batch() -> None:
        """Publish the last batch's staged rows. The ledger write is the commit point."""
        for batch_id in ledger_table.batches()[-1:]:
            raw_table.finish(batch_id)
            quarantine_table.finish(batch_id)

    def load_batch(uploads: DataFrame, lines: DataFrame) -> None:
        batch_id = max(ledger_table.batches(), default=-1) + 1
        chunks = exports.with_file_name_and_id(
            csv_records.read_files(lines, checkpoint).pieces
        ).drop("file_id")
        # Empty (0 bytes) and BOM-only (3 bytes) files have no lines. Compressed, they are larger.
        may_be_empty = F.col("length").isin(0, 3) | csv_records.is_compressed(
            "file_name"
        )
        empty_file_digest = F.when(may_be_empty, F.col("length").cast("string"))
        uploads = skew_safe_join(
            uploads, _compute_file_digests(chunks), _FILE_VERSION_COLUMNS, "left"
        )
        uploads = uploads.withColumn("digest", F.coalesce("digest", empty_file_digest))
        # A file modified since it was listed has no digest and is deferred to the next batch.
        uploads = checkpoint(uploads.dropna(subset="digest"))
        deduplicated_uploads = first_per_group(
            uploads, ["digest"], exports.FILE_KEY
        ).join(ledger_table.read().select("digest").distinct(), "digest", "left_anti")
        chunks_to_load = skew_safe_join(
            chunks, broadcast_if_small(deduplicated_uploads), _FILE_VERSION_COLUMNS
        )
        records = checkpoint(exports.parse_listing_records(chunks_to_load))
        raw_table.stage(batch_id, exports.filter_valid_records(records))
        quarantine_table.stage(batch_id, exports.overlong(records).hint("rebalance"))
        row_counts = records.groupBy("file_id").agg(
            F.count_if(F.isnull("overlong_record")).alias("loaded_rows"),
            F.count("overlong_record").alias("rejected_rows"),
        )
        ledger_table.add(
            batch_id,
            uploads.join(row_counts, "file_id", "left").fillna(0).hint("rebalance"),
        )
        finalize_last_batch()

    def load_pending_uploads(*_args) -> None:
        finalize_last_batch()
        csv_folders.warn_of_hidden_files(spark, input_dir)
        remaining_batches = None
        while remaining_batches != 1:
            pending_uploads = checkpoint(
                _find_new_uploads(
                    exports.list_files(spark, input_dir), ledger_table.read()
                )
            )
            pending_bytes, start_micros = pending_uploads.agg(
                F.sum("length"), F.unix_micros(F.min("modified"))
            ).first()
            if pending_bytes is None:
                return
            # Split a large backlog into batches and load the oldest files first.
            remaining_batches = pending_bytes // batch_bytes + 1
            modified_micros = F.unix_micros("modified")
            [end_micros] = pending_uploads.agg(
                F.percentile_approx(modified_micros, 1 / remaining_batches)
            ).first()
            in_batch = modified_micros.between(start_micros, end_micros)
            lines = csv_folders.read_csv_lines(spark, input_dir).where(in_batch)
            load_batch(
                pending_uploads.where(in_batch | modified_micros.isNull()), lines
            )

    def read_summary() -> DataFrame:
        by_digest = ledger_table.read().groupBy("digest")
        return by_digest.agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("uploads"),
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
        ).drop("digest")

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    # The ledger tracks all progress, so each run uses a fresh checkpoint location.
    writer = checkpointed_writer(trigger_stream, new_scratch_path(spark, "ingest"))
    return LiveTable(writer.foreachBatch(load_pending_uploads), read_summary)


def _find_new_uploads(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the CSV files that are not in the ledger, each with a unique ``file_id``.

    The ID is the number in the file name if that is unused, and otherwise a large surrogate key
    hashed from the file's name, size and modification time.
    """
    new_files = skew_safe_join(
        files, ledger.select(*_FILE_VERSION_COLUMNS), _FILE_VERSION_COLUMNS, "left_anti"
    )
    candidate_ids = (
        new_files.dropna(subset="file_id").groupBy("file_id").agg(F.min("file_name"))
    )
    available_ids = candidate_ids.toDF(*exports.FILE_KEY).join(
        ledger.select("file_id"), "file_id", "left_anti"
    )
    surrogate_id = F.shiftrightunsigned(F.xxhash64(*_FILE_VERSION_COLUMNS), 2) + 2**62
    files_with_ids = new_files.select(*_FILE_VERSION_COLUMNS).join(
        available_ids, "file_name", "left"
    )
    return files_with_ids.withColumn("file_id", F.coalesce("file_id", surrogate_id))


def _compute_file_digests(chunks: DataFrame) -> DataFrame:
    """Digest each file as its size plus a 128-bit hash of its numbered lines, however it is split."""

    def hash_lines(seed: int) -> Column:
        return F.bit_xor(
            F.xxhash64(F.lit(seed), F.col("first_line") + F.col("index"), "line")
        )

    exploded_lines = F.posexplode(
        F.split(F.left("text", F.length("text") - 1), "\n")
    ).alias("index", "line")
    lines = chunks.select(
        *_FILE_VERSION_COLUMNS, F.col("first_line").cast("bigint"), exploded_lines
    )
    digest = F.concat_ws(":", "length", hash_lines(0), hash_lines(1))
    return lines.groupBy(*_FILE_VERSION_COLUMNS).agg(digest.alias("digest"))
