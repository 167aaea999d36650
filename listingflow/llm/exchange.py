"""Corpus-wide lookups for every word or window of every document, without exploding them to rows.

Documents are hashed into *partitions* of bounded size. Each partition deduplicates its hashes before
requesting them, so a passage shared by a third of the corpus costs one entry per partition. Requests
are shuffled to *buckets*, which split the hash range evenly, and responses are shuffled back. One
message row batches all entries between a partition and a bucket. If that would need more than
``MAX_FAN_OUT`` rows per partition, the shuffle uses multiple hops, so rows stay few and large at any
scale.

All passes form one lazy plan over a single shuffle of the texts, so Spark can recompute any data
lost with an executor.
"""

from collections.abc import Callable, Sequence
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from listingflow.llm.arrays import sizes_to_offsets, runs
from listingflow.llm.tasks import with_positional_names
from listingflow.session import MAX_SHUFFLE_PARTITIONS

PARTITION_BYTES = 8 * 1024**2
MAX_FAN_OUT = 8192

_MIN_PARTITION_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 64
_MESSAGE_SCHEMA = "sender int, receiver int, entries int, first_key bigint, used binary, planes binary"

# Equal-length columns of 64-bit integers. The first holds unsigned hashes in ascending order.
Entries = Sequence[np.ndarray]


class _ShuffleRoute(NamedTuple):
    """Routes entries to or from the buckets. Each hop resolves one digit of the destination id.

    In transit, the last column of the entries holds the id of the requesting partition.
    """

    parts: int
    hops: int
    outward: bool

    def send(self, hop: int, sender: int, entries: Entries) -> pa.Table:
        if self.outward:
            scaled = (entries[0] >> np.uint64(32)) * np.uint64(self.parts)
            receivers = (scaled >> np.uint64(32)).view(np.int64)
        else:
            receivers = entries[-1]
        if self.hops > 1:
            stride = ceil(self.parts ** (1 / self.hops)) ** (self.hops - 1 - hop)
            receivers = receivers - receivers % stride + sender % stride
            order = np.lexsort((entries[0], receivers))
            receivers, entries = receivers[order], [column[order] for column in entries]
        return _encode_messages(sender, receivers, entries)


class PartitionedCorpus:
    """Documents hash-partitioned by id and text, with about ``part_bytes`` of text per partition."""

    def __init__(self, docs: DataFrame, part_bytes: int = PARTITION_BYTES):
        row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES
        [self.bytes] = docs.agg(F.zeroifnull(F.sum(row_bytes))).first()
        cores = docs.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(cores, self.bytes // _MIN_PARTITION_BYTES + 1)
        self.parts = max(ceil(self.bytes / part_bytes), min_partitions)
        self._hops = max(ceil(log(self.parts, MAX_FAN_OUT)), 1)
        partition_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.parts)).cast(
            "int"
        )
        keyed_df = with_positional_names(docs.select("*", partition_id))
        self._names, self._docs = docs.columns, self._grouped(
            keyed_df, keyed_df.columns[-1]
        )

    def fingerprint_mask(self, extra_bits: int) -> np.uint64:
        """Return a mask of enough leading hash bits to index the corpus's bytes, plus ``extra_bits``.

        Shorter keys are cheaper to shuffle, and suit lookups where a false positive only costs time.
        """
        dropped_bits = max(64 - self.bytes.bit_length() - extra_bits, 1)
        return np.uint64(2**64 - 2**dropped_bits)

    def apply(
        self, func: Callable[..., pa.Table], schema, responses: DataFrame | None = None
    ):
        """Run ``func(docs)`` on each partition, or ``func(docs, entries)`` if given ``responses``.

        ``entries`` is ``None`` for a partition that received no responses.
        """
        return self._on_parts(lambda _, *inputs: func(*inputs), schema, responses)

    def ask(
        self, func: Callable[..., Entries], responses: DataFrame | None = None
    ) -> DataFrame:
        """Run ``func`` as in :meth:`apply` and send the entries it returns to their buckets."""
        route = _ShuffleRoute(self.parts, self._hops, outward=True)

        def send_requests(partition_id: int, *inputs) -> pa.Table:
            entries = func(*inputs)
            return route.send(
                0, partition_id, [*entries, np.full(len(entries[0]), partition_id)]
            )

        return self._relayed(
            self._on_parts(send_requests, _MESSAGE_SCHEMA, responses), route
        )

    def answer(
        self,
        requests: DataFrame,
        func: Callable[..., tuple[np.ndarray, Entries]],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``func(entries)`` on each bucket's requests and send the responses back.

        ``func`` returns a selection of the entries to respond to, and value columns for all entries.
        If ``lookup_df`` is given, ``func`` also receives the rows whose ``key`` falls in the bucket.
        """
        route = _ShuffleRoute(self.parts, self._hops, outward=False)

        def respond(key, mail, *rows):
            if not mail.num_rows:
                return mail
            *entries, requesters = _decode_messages(mail)
            selected, values = func(entries, *rows)
            columns = [column[selected] for column in (entries[0], *values, requesters)]
            return route.send(0, key[0].as_py(), columns)

        buckets = self._grouped(requests, "receiver")
        if lookup_df is None:
            responses = buckets.applyInArrow(
                lambda key, mail: respond(key, mail), _MESSAGE_SCHEMA
            )
        else:
            bucket = F.shiftright(
                F.shiftrightunsigned("key", 32) * self.parts, 32
            ).cast("int")
            cogrouped = buckets.cogroup(
                self._grouped(lookup_df.withColumn("bucket", bucket), "bucket")
            )
            responses = cogrouped.applyInArrow(
                lambda key, mail, rows: respond(key, mail, rows), _MESSAGE_SCHEMA
            )
        return self._relayed(responses, route)

    def _relayed(self, mail: DataFrame, route: _ShuffleRoute) -> DataFrame:
        def make_relay(hop: int) -> Callable[..., pa.Table]:
            return lambda key, rows: route.send(
                hop, key[0].as_py(), _decode_messages(rows)
            )

        for hop in range(1, route.hops):
            mail = self._grouped(mail, "receiver").applyInArrow(
                make_relay(hop), _MESSAGE_SCHEMA
            )
        return mail

    def _on_parts(
        self, func: Callable[..., pa.Table], schema, responses: DataFrame | None
    ):
        column_names = self._names

        def process_partition(key, docs, *mail):
            docs = pa.table(docs.columns[:-1], column_names)
            return func(key[0].as_py(), docs, *map(_receive_entries, mail))

        if responses is None:
            return self._docs.applyInArrow(
                lambda key, docs: process_partition(key, docs), schema
            )
        cogrouped = self._docs.cogroup(self._grouped(responses, "receiver"))
        return cogrouped.applyInArrow(
            lambda key, docs, mail: process_partition(key, docs, mail), schema
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        num_partitions = min(self.parts, MAX_SHUFFLE_PARTITIONS)
        return df.repartitionById(num_partitions, F.col(partition_col)).groupBy(
            F.col(partition_col)
        )


def _encode_messages(sender: int, receivers: np.ndarray, entries: Entries) -> pa.Table:
    """Encode entries as one message row per run of equal receivers.

    Keys are delta-encoded, and all values are split into byte planes with the all-zero planes
    omitted. This shrinks a truncated key from eight bytes to about three.
    """
    offsets = runs(receivers)
    starts = offsets[:-1]
    deltas = np.diff(entries[0], prepend=np.uint64(0))
    deltas[starts] = 0
    columns = [
        column.astype("<i8", copy=False)
        for column in (deltas.view(np.int64), *entries[1:])
    ]
    plane_mask = (
        np.array([np.bitwise_or.reduce(column) for column in columns], "<i8").view(
            np.uint8
        )
        > 0
    )
    planes = np.empty((plane_mask.sum(), len(deltas)), np.uint8)
    for plane, byte_index in zip(planes, np.flatnonzero(plane_mask)):
        plane[:] = columns[byte_index // 8].view(np.uint8)[byte_index % 8 :: 8]
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts].astype(np.int32),
            "entries": np.diff(offsets).astype(np.int32),
            "first_key": entries[0][starts].view(np.int64),
            "used": pa.array([plane_mask.tobytes()] * len(starts), pa.binary()),
            "planes": pa.array(
                [
                    planes[:, start:end].tobytes()
                    for start, end in zip(starts, offsets[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _decode_messages(mail: pa.Table) -> Entries:
    """Decode message rows into entries, ordered by sender."""
    mail = mail.sort_by("sender")
    sizes = mail["entries"].to_numpy()
    offsets = sizes_to_offsets(sizes)
    columns = np.zeros((len(mail["used"][0].as_py()) // 8, offsets[-1]), "<i8")
    planes = columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    for row, start, end in zip(mail.to_pylist(), offsets, offsets[1:]):
        plane_mask = np.frombuffer(row["used"], bool).reshape(-1, 8)
        planes[plane_mask, start:end] = np.frombuffer(row["planes"], np.uint8).reshape(
            -1, end - start
        )
        columns[0, start] = row["first_key"]
        columns[0, start:end] = np.cumsum(columns[0, start:end])
    return [columns[0].view(np.uint64), *columns[1:]]


def _receive_entries(mail: pa.Table) -> Entries | None:
    if not mail.num_rows:
        return None
    *entries, _ = _decode_messages(mail)
    order = np.argsort(entries[0], kind="stable")
    return [column[order] for column in entries]
