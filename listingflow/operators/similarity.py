"""Find each offer's most similar title at another shop without materialising title pairs.

Titles are compared by the Jaccard similarity of their token sets. Each step retains the best match:

1. With tokens sorted by ascending frequency, the first token two similar titles share lies in a
   short prefix of each (prefix filtering; Chaudhuri et al., 2006). A title is added to one group
   per prefix token, the group's ``signature``, and carries only the tokens after it (``rest``).
2. Entries with the same shop, length and suffix are deduplicated into one ``member`` of their
   group, so titles that differ only in a part number are compared once.
3. A large group is split recursively on the next shared token (adaptive prefixes; Wang et al.,
   2012), so groups stay small as the table grows. If that is not possible, it is split into blocks.
4. Each task receives a group or block of bounded size and finds every member's nearest neighbour
   with one matrix product.

A group ignores tokens that two titles share before its signature. Its similarity is therefore a
lower bound, which is exact in the group for their first shared tokens.

Block comparison is quadratic in group size, and a long title may be in many oversized groups. When
it is cheaper, those groups are merged and compared in blocks only once, which is also exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.batches import map_slices
from listingflow.functions.text import words
from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.workspace import checkpoint

# The matrices for this many members take about 60 MB.
BLOCK_SIZE = 3000

# Splitting a group of very long titles replicates each so often that block comparison is cheaper.
_MAX_REPLICATION = 6

# Groups larger than this many blocks may be merged.
_OVERSIZED_GROUP_BLOCKS = 10

_WORDS_PER_PRODUCT = 1024
_MEMBERS_PER_CHUNK = 256
_MEMBER_KEY = ("signature", "member")
_MATCH_SCHEMA = "signature string, member bigint, similarity double, match_row_id bigint, match_source string"


def match_similar_titles(
    offers: DataFrame,
    threshold: float = 0.7,
    signature_words: int = 8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each offer's most similar offer from another shop, if any meets the ``threshold``.

    ``signature_words`` is the maximum signature length. The result is exact for any size settings.
    """
    memberships, blocks = build_candidate_blocks(
        offers, threshold, signature_words, block_size
    )
    matches = map_slices(blocks, partial(_match_blocks, threshold), _MATCH_SCHEMA)
    best_matches = _select_best_matches(
        skew_safe_join(
            memberships, _select_best_matches(matches, *_MEMBER_KEY), _MEMBER_KEY
        ),
        "row_id",
        "source",
    )
    return best_matches.select(
        "row_id", "source", "match_row_id", "match_source", "similarity"
    )


def build_candidate_blocks(
    offers: DataFrame, threshold: float, signature_words: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the offer-to-member mapping and the blocks of members to compare."""
    titles = pending = _sort_tokens_by_frequency(offers)
    memberships = []
    final_entries = []
    oversized_entries = []
    for signature_length in range(1, signature_words + 1):
        entries = checkpoint(_extend_signatures(pending, threshold))
        groups = broadcast_if_small(_find_cross_shop_groups(entries, threshold))
        should_split = (F.col("members") > block_size) & (
            F.col("copies") <= _MAX_REPLICATION
        )
        should_split &= F.lit(signature_length < signature_words)
        is_oversized = ~should_split & (
            F.col("members") > _OVERSIZED_GROUP_BLOCKS * block_size
        )
        any_to_split, any_oversized = groups.agg(
            F.bool_or(should_split), F.bool_or(is_oversized)
        ).first()
        if any_oversized and not _is_cheaper_to_merge_groups(
            entries, groups.where(is_oversized)
        ):
            is_oversized, any_oversized = F.lit(False), False
        memberships.append(entries.select("row_id", "source", *_MEMBER_KEY))
        final_groups = groups.where(~should_split & ~is_oversized).drop("copies")
        final_entries.append(skew_safe_join(entries, final_groups, ["signature"]))
        groups_to_split = groups.where(should_split)
        if any_oversized:
            oversized_entries.append(
                skew_safe_join(
                    entries, groups.where(is_oversized), ["signature"], "left_semi"
                )
            )
            # A group does not need splitting if all its titles are already in the merged group.
            unmerged = entries.join(
                oversized_entries[-1], "row_id", "left_anti"
            ).select("signature")
            groups_to_split = groups_to_split.join(
                unmerged.distinct(), "signature", "left_semi"
            )
        if not any_to_split:
            break
        pending = skew_safe_join(entries, groups_to_split, ["signature"], "left_semi")

    blocks = _blocks(reduce(DataFrame.unionByName, final_entries), block_size)
    if oversized_entries:
        merged_group = titles.join(
            reduce(DataFrame.union, oversized_entries), "row_id", "left_semi"
        )
        merged_group = checkpoint(_with_member_id(merged_group))
        memberships.append(merged_group.select("row_id", "source", *_MEMBER_KEY))
        member_count = F.lit(merged_group.select("member").distinct().count()).cast(
            "bigint"
        )
        blocks = blocks.union(
            _blocks(merged_group.withColumn("members", member_count), block_size)
        )
    return reduce(DataFrame.union, memberships), blocks


def _is_cheaper_to_merge_groups(entries: DataFrame, groups: DataFrame) -> bool:
    """Return whether the groups overlap enough that merging them yields fewer candidate pairs."""
    title_count = (
        skew_safe_join(entries, groups, ["signature"], "left_semi")
        .select("row_id")
        .distinct()
        .count()
    )
    [pair_count] = groups.agg(F.sum(F.pow("members", 2))).first()
    return title_count**2 < pair_count


def _select_best_matches(matches: DataFrame, *keys: str) -> DataFrame:
    best_match = F.max(F.struct("similarity", "match_row_id", "match_source"))
    return matches.groupBy(*keys).agg(best_match.alias("best")).select(*keys, "best.*")


def _has_multiple_shops() -> Column:
    return F.min(F.xxhash64("source")) != F.max(F.xxhash64("source"))


def _sort_tokens_by_frequency(offers: DataFrame) -> DataFrame:
    """Return each title's token count (``size``) and cross-shop tokens, rarest first (``rest``).

    Tokens used by only one shop cannot match and effectively sort first. ``rest`` is a string with
    a space after each token, which is a third of the size of an array; ``left`` is its token count.
    """
    token_set = F.array_distinct(words(F.col("name")))
    titles = checkpoint(offers.select("row_id", "source", token_set.alias("words")))
    tokens = titles.withColumns(
        {"size": F.size("words"), "word": F.explode("words")}
    ).drop("words")
    frequencies = tokens.groupBy("word").agg(
        F.when(_has_multiple_shops(), F.count("*")).alias("uses")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("uses", "word")))["word"]
    suffix = F.concat_ws(" ", sorted_tokens, F.lit(""))
    return (
        skew_safe_join(tokens, broadcast_if_small(frequencies.dropna()), ["word"])
        .groupBy("row_id", "source", "size")
        .agg(suffix.alias("rest"), F.count("*").cast("int").alias("left"))
        .withColumns({"signature": F.lit(""), "shared": F.lit(0)})
    )


def _extend_signatures(entries: DataFrame, threshold: float) -> DataFrame:
    """Emit one entry per token that could be the next one ``shared`` with a similar title.

    Each suffix ends in an empty sentinel token meaning "no further shared tokens", since a short
    title may already meet the threshold.
    """
    token = F.col("word")
    remaining = F.col("left") - F.col("skipped")
    candidates = entries.select(
        "*", F.posexplode(F.split("rest", " ")).alias("skipped", "word")
    )
    extended = candidates.where(
        (F.col("shared") + remaining) / F.col("size") >= threshold
    ).select(
        "row_id",
        "source",
        "size",
        F.concat(token, F.lit(" "), "signature").alias("signature"),
        (F.col("shared") + (token != "").cast("int")).alias("shared"),
        F.call_function("substring_index", "rest", F.lit(" "), -remaining).alias(
            "rest"
        ),
        F.greatest(remaining - 1, F.lit(0)).alias("left"),
    )
    return _with_member_id(extended)


def _with_member_id(entries: DataFrame) -> DataFrame:
    return entries.withColumn("member", F.xxhash64("source", "size", "rest"))


def _find_cross_shop_groups(entries: DataFrame, threshold: float) -> DataFrame:
    """Return cross-shop groups with their size (``members``) and fan-out if split (``copies``)."""
    prefix_length = (
        F.col("shared") + F.col("left") - F.ceil(F.col("size") * threshold) + 1
    )
    groups = entries.groupBy("signature").agg(
        F.when(_has_multiple_shops(), F.count_distinct("member")).alias("members"),
        F.avg(prefix_length).alias("copies"),
    )
    return groups.dropna()


def _blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Collect members into one row per group, or one per pair of hash buckets for large groups."""
    member_count = F.col("members")
    num_buckets = F.greatest(F.ceil(member_count * 2 / block_size), F.lit(2))
    bucket = F.pmod("member", num_buckets)
    other_bucket = F.col("other")
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    by_member = entries.groupBy(
        *_MEMBER_KEY, "source", "size", "shared", "rest", member_count
    )
    replicated = by_member.agg(F.min("row_id").alias("row_id")).withColumn(
        "other", all_buckets
    )
    blocks = replicated.where(other_bucket != bucket).groupBy(
        "signature", F.sort_array(F.array(bucket, other_bucket))
    )
    member = F.struct(*_MEMBER_KEY, "row_id", "source", "size", "shared", "rest")
    return blocks.agg(F.collect_list(member).alias("block")).select("block")


def _match_blocks(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["block"].flatten())
        shop_ids = members["source"].dictionary_encode().indices.to_numpy()
        sizes = members["size"].to_numpy()
        signature_lengths = members["shared"].to_numpy()
        member_indices, token_ids = _encode_tokens(members["rest"])
        match_indices = np.zeros(len(members), int)
        similarity = np.zeros(len(members))
        for start, end in pairwise(
            [0, *batch["block"].value_lengths().to_numpy().cumsum()]
        ):
            block = slice(start, end)
            token_slice = slice(*member_indices.searchsorted([start, end]))
            overlap = _count_shared_tokens(
                member_indices[token_slice] - start, token_ids[token_slice], end - start
            )
            overlap += signature_lengths[start]
            offsets, similarity[block] = _find_nearest_neighbours(
                overlap, sizes[block], shop_ids[block]
            )
            match_indices[block] = start + offsets
        matches = {
            "signature": members["signature"],
            "member": members["member"],
            "similarity": similarity,
            "match_row_id": members["row_id"].take(match_indices),
            "match_source": members["source"].take(match_indices),
        }
        yield pa.record_batch(matches).filter(similarity >= threshold)


def _encode_tokens(suffixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the suffixes and return each token's row index and dictionary-encoded ID."""
    tokens = pc.split_pattern(suffixes, " ")
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    token_ids = tokens.flatten().filter(is_non_empty).dictionary_encode().indices
    return (
        tokens.value_parent_indices().filter(is_non_empty).to_numpy(),
        token_ids.to_numpy(),
    )


def _count_shared_tokens(
    member_indices: np.ndarray, token_ids: np.ndarray, num_members: int
) -> np.ndarray:
    """Return a matrix of shared token counts for every pair of members."""
    vocabulary, columns = np.unique(token_ids, return_inverse=True)
    overlap = np.zeros((num_members, num_members), np.float32)
    for start in range(0, len(vocabulary), _WORDS_PER_PRODUCT):
        width = min(len(vocabulary) - start, _WORDS_PER_PRODUCT)
        mask = (columns >= start) & (columns < start + width)
        token_matrix = np.zeros((num_members, width), np.float32)
        token_matrix[member_indices[mask], columns[mask] - start] = 1
        for chunk in _chunk_slices(num_members):
            overlap[chunk] += token_matrix[chunk].copy() @ token_matrix.T
    return overlap


def _chunk_slices(num_members: int) -> Iterator[slice]:
    """Slice a block's rows into chunks so that only one full pairwise matrix is held in memory."""
    return (
        slice(start, start + _MEMBERS_PER_CHUNK)
        for start in range(0, num_members, _MEMBERS_PER_CHUNK)
    )


def _find_nearest_neighbours(
    overlap: np.ndarray, sizes: np.ndarray, shop_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and Jaccard similarity of each member's best match from another shop."""
    indices = np.zeros(len(sizes), int)
    scores = np.zeros(len(sizes))
    for chunk in _chunk_slices(len(sizes)):
        intersection = overlap[chunk] * (shop_ids[chunk, None] != shop_ids)
        union = np.add.outer(sizes[chunk], sizes, dtype=float)
        union -= intersection
        similarity = np.divide(intersection, union, out=union)
        indices[chunk], scores[chunk] = similarity.argmax(axis=1), similarity.max(
            axis=1
        )
    return indices, scores
