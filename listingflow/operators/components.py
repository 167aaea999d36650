"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.skew import skew_safe_join
from listingflow.workspace import checkpoint

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame, edges_at_once: int = 2_000_000) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, ignoring self-loops.

    Uses randomised contraction (Bögeholz et al., 2020). Each iteration ranks the nodes by a new
    hash, merges every node into the lowest-ranked node reachable within any one partition of the
    edges, and relabels the edges. The graph shrinks by a constant factor per iteration regardless
    of its shape, so even long chains converge in a logarithmic number of iterations. A task holds
    about ``edges_at_once`` edges in memory whatever its partition size, and the iteration that
    starts with at most that many edges is the last.
    """
    mappings = []
    for iteration in count():
        undirected = edges.select(
            F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
        ).toDF(*_EDGE_COLUMNS)
        edges = checkpoint(undirected.where("node != neighbour").distinct())
        num_partitions = ceil(edges.count() / edges_at_once)
        if not num_partitions:
            break
        ranks = F.array(
            *(F.xxhash64(F.lit(iteration), endpoint) for endpoint in _EDGE_COLUMNS)
        )
        ranked_edges = edges.select(
            F.array(*_EDGE_COLUMNS).alias("nodes"), ranks.alias("ranks")
        ).coalesce(num_partitions)
        local_labels = ranked_edges.mapInArrow(
            partial(_label_local_components, edges_at_once),
            "node bigint, lowest bigint, rank bigint",
        )
        mapping = local_labels.groupBy("node").agg(
            F.min_by("lowest", "rank").alias("component")
        )
        mappings.append(checkpoint(mapping))
        if num_partitions == 1:
            break
        for endpoint in _EDGE_COLUMNS:
            relabelled = skew_safe_join(
                edges, mappings[-1].toDF(endpoint, "moved"), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("moved", endpoint)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_safe_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            if sum(map(len, buffer)) >= size:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _label_local_components(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, size):
        nodes, ranks = (column.flatten().to_numpy() for column in chunk.columns)
        ranks, first_indices, edges = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = nodes[first_indices]
        edges = edges.reshape(-1, 2)
        parent = np.arange(len(ranks))
        while len(edges):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            edges = parent[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        yield pa.record_batch(
            {"node": nodes, "lowest": nodes[parent], "rank": ranks[parent]}
        )
