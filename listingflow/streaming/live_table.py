"""Helpers for running a streaming job and reading its output table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listingflow.sources.stored_table import StoredTable, upsert_by_key


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` function that returns its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints to, and resumes from, ``<output>/progress``."""
    return stream_df.writeStream.option("checkpointLocation", f"{output}/progress")


def upsert_aggregate(
    aggregate_df: DataFrame, key_columns: Sequence[str], output: str, table_name: str
) -> LiveTable:
    """Upsert a streaming aggregate into a stored table, writing only the changed rows."""
    path = f"{output}/{table_name}"
    table = StoredTable(
        aggregate_df.sparkSession,
        path,
        aggregate_df.schema,
        upsert_by_key(*key_columns),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            # Already written before a restart, but the batch must still run to update Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_id, batch_df)

    writer = (
        checkpointed_writer(aggregate_df, output)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return LiveTable(writer, table.read)
