"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 8 * 1024**2


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="listingflow-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it can be reused."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def keep_as_parquet(rows: DataFrame, *partitioned_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Use this instead of :func:`checkpoint` for large data of which most readers need only a small
    part. Row groups are small, so one task's output can be read back by many tasks in parallel.
    """
    path = new_scratch_path(rows.sparkSession, "kept")
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    rows.write.options(**write_options).partitionBy(*partitioned_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(spark: SparkSession, schema: str, **columns: list) -> DataFrame:
    """Create a small DataFrame from local values via Arrow, without starting Python workers."""
    return spark.createDataFrame(pa.table(columns), schema)
