"""Arrow batch helpers whose memory usage is independent of table and partition size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARROW_BATCH_BYTES = 4 * 1024**2

# Kept small because Python objects and intermediate arrays are many times larger than the input.
MAX_SLICE_BYTES = 1024**2

# Approximate fixed memory overhead of a nested Arrow array, regardless of its data size.
_ARRAY_OVERHEAD_BYTES = 4096


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to size-limited slices, preserving row order.

    Each slice is at most ``MAX_SLICE_BYTES`` or a single row. Also sets a small Arrow batch size
    limit on the session, unless one is already configured.
    """
    if ARROW_BATCH_BYTES_CONF not in df.sparkSession.conf.getAll:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        )

    return df.mapInArrow(process_partition, schema)


def append_column_in_slices(
    batch: pa.RecordBatch, field: pa.Field, values: Iterable
) -> Iterator[pa.RecordBatch]:
    """Append ``values`` as a column, yielding a slice whenever they reach ``MAX_SLICE_BYTES``.

    Values can be much larger than their input rows, so only one at a time is held as Python objects.
    """
    buffer, buffer_bytes = [], 0
    for end, value in enumerate(values, start=1):
        buffer.append(pa.array([value], field.type))
        buffer_bytes += buffer[-1].get_total_buffer_size() + _ARRAY_OVERHEAD_BYTES
        if buffer_bytes >= MAX_SLICE_BYTES or end == len(batch):
            yield batch[end - len(buffer) : end].append_column(
                field, pa.concat_arrays(buffer)
            )
            buffer, buffer_bytes = [], 0


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) <= 1 or batch.nbytes <= MAX_SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
