"""Exact near-duplicate clustering on spot signatures, using only DataFrame operations.

Identical signature sets are deduplicated into one node. Each length partition has an inverted index
built with prefix filtering: a node is indexed only under its rarest signatures, enough that any
similar set must share one. Two nodes in a posting list are compared only if both have enough
signatures remaining from that position (positional filtering) and their parity *sketches* allow a
match. A sketch has one bit per hash bucket, set if the bucket holds an odd number of the node's
signatures. Each differing bit implies a signature that is in only one of the sets, so pairs of pages
that merely share a template are pruned right after the join and never shuffled.

Each node is first compared with the centre of each of its posting lists, which merges large groups
of near-duplicates in linear time. Only nodes that remain outside a list's largest cluster are then
compared with the rest of that list.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.spot_signatures import (
    MIN_SIMILARITY,
    ChainConfig,
    length_partition,
    jaccard_similarity,
    extract_signatures,
)
from listingflow.llm.tasks import select_id_and_text, settle
from listingflow.operators.skew import skew_safe_join

# Long posting lists are split across tasks into tiles with about this many nodes per side.
NODES_PER_TILE = 500

# One column per 64-bit sketch word. Four words distinguish sets of up to about 500 signatures.
_SKETCH_COLUMNS = tuple(f"parities_{word}" for word in range(4))

_POSTING_LIST_KEYS = ("spot", "partition")
_MEMBER_COLUMNS = ("node", "label", "size", "shared", "left", "guest", *_SKETCH_COLUMNS)
_EDGE_COLUMNS = ("node", "neighbour")


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    chains: ChainConfig = ChainConfig(),
    tile_nodes: int = NODES_PER_TILE,
) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with ``doc_id``, ``n_signatures``, ``component_id`` (the smallest
    id in the connected component) and ``component_size``. Texts are never truncated, and other
    columns are ignored. Texts without words match nothing. Duplicate rows count as separate
    documents, ``component_id`` is null only if every id in the component is null, and empty input
    gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    signatures = select_id_and_text(docs).select(
        "doc_id", extract_signatures("text", chains).alias("spots")
    )
    signatures = settle(signatures.withColumn("row", F.monotonically_increasing_id()))
    empty_set_salt = F.when(F.size("spots") == 0, F.col("row"))
    digest = F.struct(F.xxhash64("spots"), F.hash("spots"), empty_set_salt)
    rows = signatures.select(
        "doc_id", "row", F.size("spots").alias("size"), digest.alias("digest")
    )
    representatives = rows.groupBy("digest").agg(F.min("row").alias("node"))
    rows = skew_safe_join(rows, representatives, ["digest"]).drop("digest")
    rows = settle(rows.withColumn("label", F.col("node")))
    sets = signatures.join(rows.where("row = node"), "row", "left_semi").select(
        "row", "spots"
    )
    sets = settle(sets.toDF("node", "spots"))

    ratio = Fraction(threshold).limit_denominator(10**6)
    entries = settle(_build_inverted_index(sets, ratio))
    for make_pairs in (
        _pair_with_centres,
        lambda postings: _pair_across_clusters(postings, tile_nodes),
    ):
        components = _find_connected_components(
            _links(_filter_candidate_pairs(make_pairs(entries), ratio), sets, ratio)
        )
        entries, rows = (
            _relabel_column(df, "label", components) for df in (entries, rows)
        )

    component_aggs = F.min("doc_id").alias("component_id"), F.count("*").alias(
        "component_size"
    )
    clustered = skew_safe_join(
        rows, rows.groupBy("label").agg(*component_aggs), ["label"]
    )
    n_signatures = F.col("size").alias("n_signatures")
    return clustered.select("doc_id", n_signatures, "component_id", "component_size")


def _build_inverted_index(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build each node's postings, with its set ``size`` and remaining signature count (``left``).

    A node is indexed in its own length partition and replicated to the next with ``guest`` = 1. Its
    sketch covers only the signatures that also occur in another node, counted in ``shared``.
    """
    exploded = sets.select("node", F.size("spots").cast("bigint"), F.explode("spots"))
    exploded = exploded.toDF("node", "size", "spot")
    shared_counts = exploded.groupBy("spot").count().where("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "spot")))[
        "spot"
    ].alias("spots")
    by_node = skew_safe_join(exploded, shared_counts, ["spot"]).groupBy("node", "size")
    sorted_sets = by_node.agg(
        rarest_first, F.count("*").alias("shared"), *_sketch_aggregates(F.col("spot"))
    )
    partition = length_partition(F.col("size"), float(ratio))
    return (
        sorted_sets.select("*", F.posexplode("spots").alias("place", "spot"))
        .withColumns({"left": F.col("shared") - F.col("place"), "label": F.col("node")})
        .where(F.col("left") * ratio.denominator >= F.col("size") * ratio.numerator)
        .select(
            "*",
            F.posexplode(F.array(partition, partition + 1)).alias("guest", "partition"),
        )
        .select(*_POSTING_LIST_KEYS, *_MEMBER_COLUMNS)
    )


def _sketch_aggregates(signature: Column) -> list[Column]:
    """Return the aggregate expressions that build a parity sketch of a group's signatures."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (signature % 64).cast("int")
    )
    word_index = F.shiftright(signature, 6) % len(_SKETCH_COLUMNS)
    return [
        F.bit_xor(F.when(word_index == word, mask).otherwise(0)).alias(name)
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]


def _member_struct() -> Column:
    return F.struct(*_MEMBER_COLUMNS)


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each entry with its posting list's centre.

    The centre is the entry with the fewest rarer signatures, which is likely the original document.
    """
    sort_key = F.struct(F.col("size") - F.col("left"), "node")
    centres = entries.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min_by(_member_struct(), sort_key).alias("other")
    )
    return skew_safe_join(entries, centres, _POSTING_LIST_KEYS).select(
        _member_struct().alias("one"), "other"
    )


def _pair_across_clusters(entries: DataFrame, tile_nodes: int) -> DataFrame:
    """Pair each entry outside its posting list's largest cluster with the list's other entries."""
    list_stats = (
        entries.groupBy(*_POSTING_LIST_KEYS, "label")
        .count()
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("one_tiles"),
            F.ceil(F.sum("count") / tile_nodes).alias("other_tiles"),
        )
    )
    unresolved = settle(
        skew_safe_join(entries, list_stats.where("one_tiles > 0"), _POSTING_LIST_KEYS)
    )
    join_keys = [*_POSTING_LIST_KEYS, "largest", "one_tile", "other_tile"]
    # Fix the partition count: AQE would coalesce by input size, not by the number of output pairs.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def replicate_to_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile = F.pmod(F.xxhash64("node"), F.col(f"{side}_tiles")).alias(
            f"{side}_tile"
        )
        other_tiles = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1))
        tiled = rows.select("*", own_tile, other_tiles.alias(f"{other_side}_tile"))
        return tiled.select(*join_keys, _member_struct().alias(side)).repartition(
            num_partitions, *join_keys
        )

    outside_largest = replicate_to_tiles(
        unresolved.where("label != largest"), "one", "other"
    )
    pairs = outside_largest.join(
        replicate_to_tiles(unresolved, "other", "one"), join_keys
    )
    return pairs.where("other.label = largest OR one.node < other.node").select(
        "one", "other"
    )


def _filter_candidate_pairs(entry_pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the cross-cluster node pairs that may reach the threshold, with their cluster labels."""
    overlap_num = ratio.numerator
    overlap_denom = ratio.numerator + ratio.denominator
    one, other = F.col("one"), F.col("other")
    hamming_distance = sum(
        F.bit_count(one[word].bitwiseXOR(other[word])) for word in _SKETCH_COLUMNS
    )
    sketch_bound = F.shiftright(one["shared"] + other["shared"] - hamming_distance, 1)
    max_overlap = F.least(one["left"], other["left"], sketch_bound)
    return (
        entry_pairs.where("one.label != other.label AND one.guest + other.guest < 2")
        .where(
            max_overlap * overlap_denom >= (one["size"] + other["size"]) * overlap_num
        )
        .select("one.node", "other.node", "one.label", "other.label")
        .toDF("one", "other", *_EDGE_COLUMNS)
        .distinct()
    )


def _links(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify :func:`_filter_candidate_pairs` output on the full sets and return cluster edges."""
    for side in ("one", "other"):
        pairs = skew_safe_join(pairs, sets.toDF(side, f"{side}_spots"), [side])
    return pairs.where(
        jaccard_similarity("one_spots", "other_spots") >= float(ratio)
    ).select(*_EDGE_COLUMNS)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to its ``component``, in a logarithmic number of iterations.

    Each iteration ranks the nodes by a reseeded hash and merges each into its lowest neighbour.
    """
    labels = None
    for iteration in count():
        edges = settle(edges.where("node != neighbour").distinct())
        endpoints = F.array(*_EDGE_COLUMNS)
        adjacency = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        min_neighbour = F.min_by("near", F.xxhash64(F.lit(iteration), "near")).alias(
            "component"
        )
        mapping = settle(
            adjacency.withColumn("near", F.explode("ends"))
            .groupBy("node")
            .agg(min_neighbour)
        )
        labels = (
            mapping
            if labels is None
            else settle(_relabel_column(labels, "component", mapping))
        )
        if mapping.isEmpty():
            return labels
        for endpoint_col in _EDGE_COLUMNS:
            edges = _relabel_column(edges, endpoint_col, mapping)


def _relabel_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_safe_join(rows, mapping.toDF(column, "moved"), [column], "left")
    return joined.withColumn(column, F.coalesce("moved", column)).drop("moved")
