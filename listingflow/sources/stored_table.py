"""An incrementally written Parquet table whose batches are committed atomically."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.operators.skew import first_per_group
from listingflow.sources.storage import Location
from listingflow.workspace import checkpoint

log = logging.getLogger(__name__)

BUCKET_BYTES = 32 * 1024**2

CombineFn = Callable[[DataFrame], DataFrame]
MetadataFn = Callable[[DataFrame], dict]


def upsert_by_key(*key: Column | str) -> CombineFn:
    """Return a combine function that keeps the row from the latest batch for each key."""
    return lambda rows: first_per_group(rows, key, [F.desc("batch")])


def without_copies(rows: DataFrame) -> DataFrame:
    """Combine batches by deduplicating identical rows."""
    return rows.drop("batch").distinct()


class _BatchLayout(NamedTuple):
    """The earliest batch that a batch folder covers (``since``) and its number of ``buckets``."""

    since: int
    buckets: int = 1


class StoredTable:
    """A table of ``batch=N`` folders, each visible only once its commit file is in ``_batches``.

    Without ``combine``, the table is the union of its batches. With it, each batch is a delta, and
    ``combine`` merges the rows of consecutive batches (identified by a ``batch`` column); a single
    batch must not need merging. Once there are more than ``max_changes`` folders, the newest are
    compacted. An older folder is included only when the newer ones are comparable in size, so small
    batches never trigger a rewrite of a large table.

    With a ``key``, each folder is hash-partitioned on the key into buckets of about
    ``bucket_bytes``, sorted by ``order``, so :meth:`versions` can prune buckets it does not need.

    Only one writer at a time is supported. Committed batches are never deleted; see
    :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
        key: Sequence[Column | str] = (),
        order: Sequence[str] = (),
        max_changes: int = 24,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.spark = spark
        self.path = path
        self.schema = parsed_schema.toNullable()
        self._combine = combine
        self._key = key
        self._order = order
        self._max_changes = max_changes
        self._bucket_bytes = bucket_bytes
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit log to pick up batches committed by another process."""
        commits = (
            name.split(".")
            for name in Location(self.spark, f"{self.path}/_batches").names()
        )
        self._layouts = {
            int(c[0]): _BatchLayout(*map(int, c[1:-1])) for c in commits if c[0]
        }

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._layouts)

    def __contains__(self, batch: int) -> bool:
        return batch in self._layouts

    def note(self, batch: int) -> dict:
        """Return the metadata recorded for a committed batch."""
        return json.loads(self._note_file(batch, self._layouts[batch]).read_text())

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, for a cleanup job to expire."""
        active = set(self._needed())
        return [self._folder(batch) for batch in self.batches() if batch not in active]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was ``before`` a given batch."""
        df = self.versions(before)
        if self._combine and len(self._needed(before)) > 1:
            df = self._combine(df)
        return df.select(*self.schema.names)

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows without merging batches, which avoids a shuffle but includes old versions.

        If ``near`` is given, only the buckets that its keys hash to are listed and read.
        """
        active = self._needed(before)
        bucket_counts = {
            b: self._layouts[b].buckets for b in active if self._layouts[b].buckets > 1
        }
        if near is None or not bucket_counts:
            return self._scan(active).drop("bucket")
        folders = [
            self._folder(batch) for batch in active if batch not in bucket_counts
        ]
        # Bucket counts are powers of two, so IDs for the largest count determine all the others.
        bucket_ids = (
            near.select(self._bucket(max(bucket_counts.values()))).distinct().collect()
        )
        for batch, num_buckets in bucket_counts.items():
            entries = Location(self.spark, self._folder(batch)).entries().collect()
            existing = {path.rpartition("/")[2] for (path,) in entries}
            matched = existing.intersection(
                f"bucket={bucket % num_buckets}" for (bucket,) in bucket_ids
            )
            folders += [f"{self._folder(batch)}/{name}" for name in sorted(matched)]
        return self._scan_folders(folders).drop("bucket")

    def add(
        self, batch: int, rows: DataFrame, metadata_fn: MetadataFn | None = None
    ) -> None:
        """Write a batch of new or changed rows. This is a no-op if the batch is already committed.

        ``metadata_fn`` is called on the written rows, and its result is recorded with the batch.
        """
        active = self._needed(batch)
        to_compact = []
        total_bytes = 0
        if not self._combine or len(active) <= self._max_changes:
            return self._write(batch, batch, rows, metadata_fn)
        for older_batch in reversed(active):
            older_bytes = Location(self.spark, self._folder(older_batch)).size()
            if to_compact and older_bytes > 2 * total_bytes:
                break
            to_compact = [older_batch, *to_compact]
            total_bytes = total_bytes + older_bytes
        changes_df = rows.select(*self.schema.names, F.lit(batch).alias("batch"))
        merged_df = self._combine(
            self._scan(to_compact).drop("bucket").unionByName(changes_df)
        )
        self._write(
            batch,
            self._layouts[to_compact[0]].since,
            merged_df,
            metadata_fn,
            total_bytes,
        )

    def replace(
        self, batch: int, rows: DataFrame, metadata_fn: MetadataFn | None = None
    ) -> None:
        """Write a full snapshot of the table as of this batch."""
        self._write(batch, min([batch, *self._layouts]), rows, metadata_fn)

    def stage(self, batch: int, rows: DataFrame, num_buckets: int = 1) -> None:
        """Write a batch without committing it, so that several tables can be updated together."""
        rows = rows.select(*self.schema.names)
        if self._key:
            rows = rows.withColumn(
                "bucket", self._bucket(num_buckets) if num_buckets > 1 else F.lit(0)
            )
        if num_buckets > 1:
            rows = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *self._order
            )
        rows.write.parquet(
            self._folder(batch), "overwrite", "bucket" if self._key else None
        )

    def finish(
        self,
        batch: int,
        metadata: dict | None = None,
        layout: _BatchLayout | None = None,
    ) -> None:
        """Commit a staged batch, unless it is already committed."""
        if batch not in self:
            layout = layout or _BatchLayout(batch)
            self._note_file(batch, layout).publish_text(json.dumps(metadata or {}))
            self._layouts = {**self._layouts, batch: layout}
            log.info("Finished batch %d of %s %s", batch, self.path, metadata or "")

    def _write(
        self,
        batch: int,
        since: int,
        rows: DataFrame,
        metadata_fn: MetadataFn | None,
        size_hint: int = 0,
    ):
        if batch in self:
            return
        if self._layouts and batch < max(self._layouts):
            raise ValueError(
                f"Batch {batch} is older than the newest batch of {self.path}"
            )
        num_buckets = self._buckets_for(size_hint)
        self.stage(batch, rows, num_buckets)
        # A batch's size is only known after writing, so rebucket it if it turns out too large.
        target_buckets = self._buckets_for(
            Location(self.spark, self._folder(batch)).size()
        )
        if target_buckets > 2 * num_buckets:
            num_buckets = target_buckets
            self.stage(batch, checkpoint(self._scan([batch])), num_buckets)
        self.finish(
            batch,
            metadata_fn and metadata_fn(self._scan([batch])),
            _BatchLayout(since, num_buckets),
        )

    def _buckets_for(self, size_bytes: int) -> int:
        return 2 ** (size_bytes // self._bucket_bytes).bit_length() if self._key else 1

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(num_buckets))

    def _needed(self, before: int | None = None) -> list[int]:
        active = []
        for batch in reversed(self.batches()):
            if before is None or batch < before:
                active = [batch, *active]
                before = self._layouts[batch].since
        return active

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        return self._scan_folders([self._folder(batch) for batch in batches])

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("batch", "long").add("bucket", "long")
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _note_file(self, batch: int, layout: _BatchLayout) -> Location:
        name = f"{batch}.{layout.since}.{layout.buckets}.json"
        return Location(self.spark, f"{self.path}/_batches/{name}")
