"""Helpers for running NumPy code over size-bounded document batches and persisting the results."""

import ctypes
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.arrays import sizes_to_offsets, slices
from listingflow.workspace import checkpoint

# Intermediate arrays use about 30 times as much memory as the input text.
MAX_BATCH_BYTES = 4 * 1024**2

_NUM_SUM_TASKS = 8

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operator tasks expect."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def identity(text_hash: Column | None = None) -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids."""
    text_hash = F.xxhash64("text") if text_hash is None else text_hash
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a higher-order function uses it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def with_positional_names(rows: DataFrame) -> DataFrame:
    """Rename columns by position, since PySpark cannot pass dotted column names to a task."""
    return rows.toDF(*(f"column{i}" for i in range(len(rows.columns))))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema,
    heavy: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` on batches limited by the byte size of the ``heavy`` column.

    An oversized row forms its own batch. Spark's Arrow batch size limit is set to match, unless the
    session already configures one.
    """
    if _ARROW_BATCH_BYTES_CONF not in rows.sparkSession.conf.getAll:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    column_names = rows.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            _limit_batch_sizes(
                (batch.rename_columns(column_names) for batch in batches), heavy
            )
        )
        release_memory()

    return with_positional_names(rows).mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    heavy: str = "text",
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to one batch at a time."""
    return map_partitions(rows, lambda batches: map(func, batches), schema, heavy)


def release_memory() -> None:
    """Release freed memory to the OS, since Spark's reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _limit_batch_sizes(
    batches: Iterator[pa.RecordBatch], heavy: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if pa.types.is_list(batch[heavy].type):
            sizes = 4 * pc.list_value_length(batch[heavy]).fill_null(
                0
            ).to_numpy().astype(np.int64)
        else:
            sizes = pc.binary_length(batch[heavy]).fill_null(0).to_numpy()
        # Allow headroom: Spark closes a batch only after adding the row that exceeds the limit.
        for row_slice in slices(sizes_to_offsets(sizes), MAX_BATCH_BYTES * 5 // 4):
            yield batch[row_slice]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


class _PickleByValue:
    """Pickles a value together with its classes, which executors may be unable to import."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model or index of bounded size, sending it to each executor once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint rows to the shared directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads the setting when it is created, so a new one is needed.
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def sum_vectors(rows: DataFrame) -> np.ndarray:
    """Sum a binary ``vector`` column of equal-length double arrays; empty input gives a single 0.

    Each of a few tasks sums one slice of every vector, so only one vector's worth of data is
    collected to the driver.
    """

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["slice"]] += np.frombuffer(row["vector"])
        for slice_id, total in totals.items():
            yield pa.record_batch({"slice": [slice_id], "vector": [total.tobytes()]})

    slice_bytes = 8 * F.ceil(F.length("vector") / (8 * _NUM_SUM_TASKS)).cast("int")
    vector_slices = F.array(
        *(
            F.substring("vector", n * slice_bytes + 1, slice_bytes)
            for n in range(_NUM_SUM_TASKS)
        )
    )
    slices_df = rows.select(F.posexplode(vector_slices).alias("slice", "vector"))
    slices_df = slices_df.repartitionById(_NUM_SUM_TASKS, F.col("slice"))
    sums = map_partitions(
        slices_df, sum_slices, "slice bigint, vector binary", heavy="vector"
    ).toArrow()
    return np.frombuffer(
        b"".join(sums.sort_by("slice")["vector"].to_pylist()) or bytes(8)
    )
