"""Exact near-duplicate clustering by the Jaccard similarity of word n-grams (shingles).

1. Compute each shingle's document frequency and sort each set rarest first. Similar sets share a
   *prefix* token, so prefix filtering prunes any document whose prefix tokens are all unique to it.
2. Deduplicate identical sets into one node. Partition the nodes into blocks of bounded size,
   co-locating likely near-duplicates and salting large groups across as many blocks as needed.
3. Send each node as a query to the blocks that contain one of its prefix tokens. Only a compact
   sketch is shuffled at first, which rules out nearly all members that merely share its template.
4. Join the full sets to the remaining candidates, and run a T-occurrence search to find the members
   with the required overlap.

The first pass looks for a single link in one block per token, which merges most of a large group of
near-duplicates at linear cost. The second pass is exhaustive for all nodes still outside a token's
largest cluster. No link that could merge two clusters is missed, and links within a cluster are not
enumerated.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
)
from listingflow.llm.exchange import PARTITION_BYTES, PartitionedCorpus, Entries
from listingflow.llm.overlap_search import InvertedIndex
from listingflow.llm.parity_filter import sketch, iter_candidate_masks
from listingflow.llm.tasks import (
    flatten_list_array,
    select_id_and_text,
    identity,
    to_list_array,
    settle,
    unique_column_name,
)
from listingflow.llm.words import LOWER_CASE, split_words
from listingflow.operators.components import connected_components
from listingflow.operators.skew import skew_safe_join

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Maximum number of shingles indexed by one search. The same limit applies to its queries.
SHINGLES_PER_BLOCK = 500_000
_MIN_BLOCK_SHINGLES = 10_000

# Smaller sets count as this size, to account for the per-set overhead of a search.
_MIN_NODE_LOAD = 64

# With these extra bits, collisions overcount about 1 in 200 shingles, which does not affect results.
_EXTRA_HASH_BITS = 5

_MAX_EDGES_PER_CHUNK = 500_000

_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, digest binary, "
    "prefix_size int, shingles array<bigint>, sketch binary"
)


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = MIN_SIMILARITY,
    count_links: bool = False,
    part_bytes: int = PARTITION_BYTES,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit
    hash. A text shorter than ``width`` words has its whole word sequence as a single shingle.
    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component), ``component_size``, ``text_hash`` and ``is_first`` (whether the row
    is its cluster's representative).

    ``count_links`` adds ``n_links``, the number of other rows each row is similar to. This requires
    enumerating every similar pair of distinct sets, which is quadratic in the size of a group of
    near-duplicates.

    Null and blank texts have no shingles and no links. Duplicate rows and rows that share an id are
    treated as separate documents. Rows with null ids are linked as usual, but ``component_id`` is
    null only if the cluster has no other id. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    corpus = PartitionedCorpus(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")), part_bytes
    )
    mask = corpus.fingerprint_mask(_EXTRA_HASH_BITS)
    counts = corpus.answer(
        corpus.ask(partial(_count_shingles, width, mask)), _count_shared_shingles
    )
    profiles = corpus.apply(
        partial(_build_profiles, width, mask, ratio), _PROFILE_SCHEMA, counts
    )
    profiles = settle(profiles.withColumn("node", F.monotonically_increasing_id()))

    unique_sets = settle(_deduplicate_sets(profiles))
    entries, block_shingles = _assign_blocks(
        settle(_build_prefix_entries(unique_sets, ratio)), block_shingles
    )
    carriers = profiles.where(F.col("shingles").isNotNull())
    search = partial(_search_blocks, carriers, block_shingles, ratio)

    clusters = unique_sets.drop("prefix").withColumn("label", F.col("node"))
    if count_links:
        block_counts = search(
            entries, entries, partial(_count_matches, ratio), "node bigint, n bigint"
        )
        node_counts = block_counts.groupBy("node").agg(F.sum("n").alias("n"))
        n_links = F.zeroifnull("n") + F.col("copies") - 1
        clusters = clusters.join(node_counts, "node", "left").withColumn(
            "n_links", n_links
        )
    for limit in (1, None):
        cross_cluster = settle(_find_cross_cluster_entries(entries))
        if cross_cluster.isEmpty():
            break
        queries = cross_cluster.where("label != leading_label")
        members = (
            cross_cluster.where("block = leading_block") if limit else cross_cluster
        )
        links = search(
            queries,
            members,
            partial(_link_clusters, ratio, limit),
            "node bigint, neighbour bigint",
        )
        components = settle(connected_components(settle(links), _MAX_EDGES_PER_CHUNK))
        entries = _relabel_clusters(cross_cluster.select(entries.columns), components)
        clusters = _relabel_clusters(clusters, components)
    return settle(_assign_document_clusters(profiles, clusters))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by :func:`cluster_by_jaccard`.

    All columns are preserved. Rows without words are retained, except that rows with the same id
    and text are deduplicated. Empty input returns no rows.
    """
    join_key = unique_column_name(docs, "identity")
    clusters = cluster_by_jaccard(docs, width, threshold)
    representatives = clusters.where("is_first").select(
        identity(F.col("text_hash")).alias(join_key)
    )
    retained_df = docs.withColumn(join_key, identity()).join(
        representatives, join_key, "left_semi"
    )
    return retained_df.dropDuplicates([join_key]).drop(join_key)


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = split_words(texts, LOWER_CASE)
    shingles = words.rolling_hashes(width)
    is_short = (words.counts > 0) & (words.counts < width)
    starts = words.bounds[:-1][is_short]
    counts = words.counts[is_short]
    positions = concat_ranges(np.zeros_like(counts), counts).astype(np.uint64)
    positional_hashes = mix64(
        mix64(words.hashes[concat_ranges(starts, counts)]) + positions
    )
    shingles[starts] = segment_sums(
        positional_hashes, sizes_to_offsets(counts), np.uint64
    )

    sizes = np.maximum(words.counts - width + 1, is_short)
    shingles = shingles[concat_ranges(words.bounds[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    unique_indices = runs(segment_ids(offsets), shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _count_shingles(width: int, mask: np.uint64, docs: pa.Table) -> Entries:
    return distinct(_build_shingle_sets(docs["text"], width)[0] & mask)


def _count_shared_shingles(entries: Entries) -> tuple[np.ndarray, Entries]:
    """Compute each fingerprint's document frequency and select those that occur more than once."""
    fingerprints, counts = entries
    indices = HashIndex.of(distinct(fingerprints)[0]).find(fingerprints)
    doc_freqs = np.bincount(indices, counts).astype(np.int64)[indices]
    return doc_freqs > 1, [doc_freqs]


def _build_profiles(
    width: int, mask: np.uint64, ratio: Fraction, docs: pa.Table, counts: Entries | None
) -> pa.Table:
    """Build one profile row per document, with a ``digest`` of its set if it may have links.

    One representative row per digest in the partition also stores the ``shingles`` it shares with
    other documents, rarest first, and their ``sketch``. The first ``prefix_size`` of these shingles
    belong to its prefix.
    """
    shingles, offsets = _build_shingle_sets(docs["text"], width)
    fingerprints, doc_freqs = counts or np.empty((2, 0), np.int64)
    freq_indices = HashIndex.of(fingerprints.view(np.uint64)).find(shingles & mask)
    sizes = np.diff(offsets)
    shared_counts = segment_sums(freq_indices >= 0, offsets)
    row_ids = segment_ids(offsets)
    min_overlaps = -(-sizes * ratio.numerator // ratio.denominator)
    is_linkable = (sizes > 0) & (shared_counts >= min_overlaps)
    digest_halves = [
        segment_sums(values, offsets, np.uint64)
        for values in (shingles, mix64(shingles))
    ]
    digests = np.stack(digest_halves, axis=1).view("V16").ravel()

    is_representative = np.zeros(len(sizes), bool)
    is_representative[np.unique(digests, return_index=True)[1]] = True
    is_representative &= is_linkable
    selected = np.flatnonzero(is_representative[row_ids] & (freq_indices >= 0))
    selected = selected[
        np.lexsort((doc_freqs[freq_indices[selected]], row_ids[selected]))
    ]
    shingles, offsets = shingles[selected], sizes_to_offsets(
        shared_counts * is_representative
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": sizes,
            "digest": pa.array(digests.tolist(), pa.binary(), mask=~is_linkable),
            "prefix_size": (shared_counts - min_overlaps + 1).astype(np.int32),
            "shingles": pc.if_else(
                is_representative, to_list_array(offsets, shingles.view(np.int64)), None
            ),
            "sketch": sketch(shingles, offsets, ratio),
        }
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one node per digest, with a ``locality`` MinHash its near-duplicates likely share."""
    node_attrs = F.struct(
        "node",
        "size",
        F.size("shingles").alias("shared"),
        F.array_min("shingles").alias("locality"),
        F.slice("shingles", 1, F.col("prefix_size")).alias("prefix"),
    )
    nulls_last = F.struct(
        F.col("doc_id").isNull(), identity(F.col("text_hash")).alias("row")
    )
    return (
        profiles.where(F.col("digest").isNotNull())
        .select("digest", F.when(F.col("shingles").isNotNull(), node_attrs), nulls_last)
        .toDF("digest", "facts", "first")
        .groupBy("digest")
        .agg(F.min("facts"), F.min("first"), F.count("*"))
        .toDF("digest", "facts", "first", "copies")
        .select("digest", "first", "copies", "facts.*")
    )


def _build_prefix_entries(unique_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the (node, prefix token) pairs where the token can be a link's rarest common token.

    Among tokens with identical posting lists, only the rarest qualifies. A positional filter also
    requires the node to have enough shingles, from that token on, to reach the overlap needed with
    the smallest set in the token's posting list.
    """
    node_cols = ("node", "size", "copies", "locality")
    postings = unique_sets.select(
        *node_cols, "shared", F.posexplode("prefix").alias("place", "token")
    )
    postings_signature = F.struct(
        F.count("*"), F.min("node"), F.bit_xor(F.xxhash64("node"))
    )
    tokens = (
        postings.groupBy("token")
        .agg(postings_signature, F.count("*"), F.sum("place"), F.min("size"))
        .toDF("token", "holders", "count", "places", "smallest")
        .where("count > 1")
        .groupBy("holders", "smallest")
        .agg(F.min_by("token", "places").alias("token"))
        .drop("holders")
    )
    remaining = F.col("shared").cast("bigint") - F.col("place")
    overlap_num = ratio.numerator
    overlap_denom = ratio.numerator + ratio.denominator
    return (
        skew_safe_join(postings, tokens, ["token"])
        .where(
            remaining * overlap_denom
            >= (F.col("size") + F.col("smallest")) * overlap_num
        )
        .select("token", *node_cols, (F.col("size") - remaining).alias("rarer"))
    )


def _node_load() -> Column:
    return F.greatest("size", F.lit(_MIN_NODE_LOAD))


def _assign_blocks(
    entries: DataFrame, max_block_shingles: int
) -> tuple[DataFrame, int]:
    """Assign each node a ``block`` and its own id as cluster ``label``; also return the block size.

    The size drops below ``max_block_shingles`` if there would be too few blocks to use all cores.
    """
    nodes = entries.select("node", "size", "locality").distinct()
    loads = settle(nodes.groupBy("locality").agg(F.sum(_node_load()).alias("load")))
    total_load = loads.agg(F.sum("load")).first()[0] or 1
    cores = entries.sparkSession.sparkContext.defaultParallelism
    block_shingles = min(
        max_block_shingles, max(total_load // (4 * cores), _MIN_BLOCK_SHINGLES)
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil(2 * F.col("load") / block_shingles))
    block = F.pmod(
        F.xxhash64("locality", salt), F.lit(ceil(total_load / block_shingles))
    )
    assigned = skew_safe_join(entries, loads, ["locality"])
    assigned = assigned.withColumns({"block": block, "label": F.col("node")})
    return settle(assigned.drop("locality", "load")), block_shingles


def _find_cross_cluster_entries(entries: DataFrame) -> DataFrame:
    """Return entries whose token spans several clusters, with its largest cluster and leading block.

    The leading block contains that cluster's node with the fewest rarer shingles, which tends to be
    the original in a group of edited copies.
    """
    cluster_stats = entries.groupBy("token", "label").agg(
        (-F.count("*")).alias("rank"), F.min(F.struct("rarer", "block")).alias("centre")
    )
    largest_clusters = (
        cluster_stats.groupBy("token")
        .agg(
            F.count("*").alias("camps"),
            F.min(F.struct("rank", "centre", "label")).alias("top"),
        )
        .where("camps > 1")
        .select("token", "top.label", "top.centre.block")
    )
    return skew_safe_join(
        entries,
        largest_clusters.toDF("token", "leading_label", "leading_block"),
        ["token"],
    )


def _search_blocks(
    carriers: DataFrame,
    block_shingles: int,
    ratio: Fraction,
    queries: DataFrame,
    members: DataFrame,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Route each query to the blocks where a member shares one of its tokens, and search them.

    To limit skew, a block with many queries is replicated and each replica handles a bounded batch.
    """
    node_cols = ("node", "label", "size", "copies", "block")
    token_blocks = members.select("token", "block").distinct()
    routed_queries = settle(
        skew_safe_join(queries.drop("block"), token_blocks, ["token"])
        .select(*node_cols)
        .distinct()
    )
    batch_counts = routed_queries.groupBy("block").agg(
        F.ceil(F.sum(_node_load()) / block_shingles).alias("turns")
    )
    candidates = routed_queries.withColumn("asks", F.lit(True)).union(
        members.select(*node_cols, F.lit(False)).distinct()
    )
    query_batch = F.array(F.pmod(F.xxhash64("node", "block"), "turns"))
    batch_ids = F.when(F.col("asks"), query_batch).otherwise(
        F.sequence(F.lit(0), F.col("turns") - 1)
    )
    candidates = skew_safe_join(candidates, batch_counts, ["block"]).withColumn(
        "turn", F.explode(batch_ids)
    )
    sketches = carriers.select("node", F.size("shingles").alias("shared"), "sketch")
    candidates = candidates.drop("turns").join(sketches, "node")
    sketch_batches = candidates.groupBy("block", "turn")
    candidates = sketch_batches.applyInArrow(
        lambda rows: _prefilter_candidates(ratio, rows), candidates.schema.toNullable()
    )
    search_batches = candidates.join(
        carriers.select("node", "shingles"), "node"
    ).groupBy("block", "turn")
    return search_batches.applyInArrow(lambda rows: function(rows), schema)


def _prefilter_candidates(ratio: Fraction, rows: pa.Table) -> pa.Table:
    """Keep the queries and members whose sketches allow a link to another cluster."""
    queries = rows.filter(rows["asks"])
    members = rows.filter(pc.invert(rows["asks"]))
    query_mask = np.zeros(len(queries), bool)
    member_mask = np.zeros(len(members), bool)
    query_labels = queries["label"].to_numpy()
    member_labels = members["label"].to_numpy()
    for batch, candidate_mask in iter_candidate_masks(queries, members, ratio):
        candidate_mask &= query_labels[batch, None] != member_labels
        query_mask[batch] = candidate_mask.any(axis=1)
        member_mask |= candidate_mask.any(axis=0)
    return pa.concat_tables([queries.filter(query_mask), members.filter(member_mask)])


def _index_block(
    ratio: Fraction, rows: pa.Table
) -> tuple[pa.Table, Iterator[tuple[int, Callable]]]:
    """Index a block and return its sorted members and a (label, search function) pair per query."""
    members = rows.filter(pc.invert(rows["asks"]))
    members = members.sort_by(
        [(name, "ascending") for name in ("size", "label", "node")]
    )
    index = InvertedIndex(
        *flatten_list_array(members["shingles"]), members["size"].to_pylist()
    )
    query_rows = rows.filter(rows["asks"]).sort_by("node")
    tokens, offsets = flatten_list_array(query_rows["shingles"])
    candidate_masks = (
        row
        for _, batch_masks in iter_candidate_masks(query_rows, members, ratio)
        for row in batch_masks
    )
    queries = zip(
        np.split(tokens, offsets[1:-1]), query_rows["size"].to_pylist(), candidate_masks
    )
    searches = (
        partial(
            index.matches,
            query_tokens,
            size,
            ratio,
            among=memoryview(np.flatnonzero(candidate_mask)),
        )
        for query_tokens, size, candidate_mask in queries
    )
    return members, zip(query_rows["label"].to_pylist(), searches)


def _link_clusters(ratio: Fraction, limit: int | None, rows: pa.Table) -> pa.Table:
    """Find up to ``limit`` cross-cluster links per query, using union-find to skip merged clusters."""
    members, searches = _index_block(ratio, rows)
    labels = members["label"].to_pylist()
    run_offsets = runs(members["label"].to_numpy())
    run_ends = run_offsets[1:][segment_ids(run_offsets)].tolist()
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = label = parents.get(parents[label], parents[label])
        return label

    def skip_same_cluster(label: int, member: int) -> int:
        return (
            run_ends[member]
            if find_root(labels[member]) == find_root(label)
            else member
        )

    for label, search in searches:
        for member in islice(search(partial(skip_same_cluster, label)), limit):
            parents[find_root(label)] = find_root(labels[member])
    columns = {"node": parents.keys(), "neighbour": parents.values()}
    return pa.table(
        {name: pa.array(list(values), pa.int64()) for name, values in columns.items()}
    )


def _count_matches(ratio: Fraction, rows: pa.Table) -> pa.Table:
    """For each query, count the documents in the block with a similar but not identical set."""
    members, searches = _index_block(ratio, rows)
    nodes = members["node"].to_pylist()
    copies = members["copies"].to_pylist()

    def skip_self(node: int, member: int) -> int:
        return member + (nodes[member] == node)

    counts = {
        node: sum(copies[member] for member in search(partial(skip_self, node)))
        for node, search in searches
    }
    columns = {"node": counts.keys(), "n": counts.values()}
    return pa.table(
        {name: pa.array(list(values), pa.int64()) for name, values in columns.items()}
    )


def _relabel_clusters(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        rows, components.toDF("label", "component"), ["label"], "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _assign_document_clusters(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    optional_cols = [name for name in clusters.columns if name == "n_links"]
    cluster_stats = clusters.groupBy("label").agg(F.min("first"), F.sum("copies"))
    cluster_stats = cluster_stats.toDF("label", "first", "members")
    digest_clusters = skew_safe_join(
        clusters.select("digest", "label", *optional_cols), cluster_stats, ["label"]
    )
    rows = profiles.select("doc_id", "text_hash", "size", "digest")
    linkable = skew_safe_join(
        rows.where(F.col("digest").isNotNull()), digest_clusters, ["digest"], "left"
    )
    row_key = identity(F.col("text_hash"))
    representative_key = F.coalesce("first.row", row_key)
    return linkable.unionByName(rows.where(F.col("digest").isNull()), True).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        *(F.zeroifnull(name).alias(name) for name in optional_cols),
        "text_hash",
        representative_key.eqNullSafe(row_key).alias("is_first"),
    )
