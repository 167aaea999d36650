"""Spark session setup for the CLI and the tests."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Static settings that can only be set at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, compiling a stage makes a remote call for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs compile more classes than the default cache size of 100, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that the cluster configuration or ``spark-submit --conf`` can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A rendered page can be several megabytes, and the default batch size is 4096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Plans that embed the rule lists are large, and Spark regenerates the plan text after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state holds one entry per page or card, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Listings and pages are about ten times larger in memory than in Parquet.
INPUT_BYTES_PER_PARTITION = 32 * 1024**2
MAX_SHUFFLE_PARTITIONS = 100_000


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Query results do not depend on them."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName("listingflow").config(map=settings).getOrCreate()
    )
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to match the input size, unless it is set explicitly.

    Adaptive query execution coalesces small partitions but never adds partitions to an
    aggregate or a window, so it is better to start with too many.
    """
    if SHUFFLE_PARTITIONS_KEY not in spark.conf.getAll:
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        if num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same cluster with ``overrides`` applied, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Spark rejects application-wide settings here, but both sessions already share them.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session
