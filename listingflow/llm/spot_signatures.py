"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words such as "the" and "is" are frequent in prose and rare in menus, tables and adverts. A
*spot signature* is a stop word (the anchor) plus the chain of content words that follows it, so a
text's signature set captures its prose and ignores boilerplate. Sets are compared by Jaccard
similarity, and the comparison is skipped when their sizes already rule out a match.

Implemented entirely with Spark expressions. See :mod:`listingflow.llm.spot_matching` for
corpus-wide matching.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tasks import bind_once, unique_column_name

MIN_SIMILARITY = 0.8

# Articles, auxiliary verbs, conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be been but by can do for from had has have in is it not of on or that the "
    "there this to was were will with "
    "als auch auf das dem den der des die ein eine einer für hat im ist mit nicht sich sind und "
    "von war wird zu "
    "au avec ce dans de du en est et il la le les ne par pas pour que qui sont sur un une "
    "al como con del el es las lo los no para por se su una y"
).split()

_WORD = r"[\p{L}\p{M}\p{N}]++"

# Texts with more words per anchor than this are not treated as prose in a supported language.
_MAX_WORDS_PER_ANCHOR = 50

_HEX_DIGITS = 12


class ChainConfig(NamedTuple):
    """Chain settings: after each stop word, take ``length`` content words, ``distance`` apart.

    ``common`` lists the stop words. A chain may be truncated by the end of the text, but must
    contain at least one word.
    """

    length: int = 4
    distance: int = 1
    common: Sequence[str] = STOP_WORDS


def extract_signatures(
    text: Column | str, chains: ChainConfig = ChainConfig()
) -> Column:
    """Return the distinct spot signatures of the full text as a sorted array of 48-bit hashes.

    Words are lowercased runs of letters and digits. If a text has too few anchors, such as a list
    or a text in an unsupported language, every word starts a chain instead. Only texts without
    words, including null and empty texts, therefore have no signatures.
    """
    if chains.length < 1 or chains.distance < 1:
        raise ValueError("A chain needs a length and a distance of at least 1")
    offsets = range(
        chains.distance - 1, chains.distance * chains.length, chains.distance
    )

    def is_stop_word(word: Column) -> Column:
        return word.isin(*chains.common)

    def hash_chain(anchor: Column, tokens: Column, start: Column) -> Column:
        chain_words = (F.get(tokens, start + offset) for offset in offsets)
        return F.shiftrightunsigned(
            F.xxhash64(anchor, *chain_words), 64 - 4 * _HEX_DIGITS
        )

    def build_signatures(words: Column, content_words: Column) -> Column:
        stop_positions = F.filter(
            F.transform(words, lambda _, pos: pos), lambda pos: is_stop_word(words[pos])
        )
        # The anchor with index n is preceded by n stop words and pos - n content words.
        valid_anchors = F.filter(
            stop_positions, lambda pos, n: pos - n + offsets[0] < F.size(content_words)
        )
        fallback_signatures = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )

        def select_signatures(anchors: Column) -> Column:
            is_prose = F.size(anchors) >= F.size(words) / _MAX_WORDS_PER_ANCHOR
            anchor_signatures = F.transform(
                anchors, lambda pos, n: hash_chain(words[pos], content_words, pos - n)
            )
            return F.when(is_prose, anchor_signatures).otherwise(fallback_signatures)

        return bind_once(valid_anchors, select_signatures)

    def signatures_from_words(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~is_stop_word(word))
        return bind_once(
            content_words, lambda bound_content: build_signatures(words, bound_content)
        )

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    return F.sort_array(F.array_distinct(bind_once(words, signatures_from_words)))


def fingerprint(signatures: Column | str) -> Column:
    """Encode :func:`extract_signatures` output as a string with 12 hex digits per signature."""
    hex_strings = F.transform(
        signatures, lambda signature: F.lpad(F.hex(signature), _HEX_DIGITS, "0")
    )
    return F.array_join(hex_strings, "")


def parse_fingerprint(encoded: Column | str) -> Column:
    """Decode a stored :func:`fingerprint` back into its array of signatures."""
    hex_strings = F.regexp_extract_all(encoded, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        hex_strings, lambda hex_string: F.conv(hex_string, 16, 10).cast("bigint")
    )


def length_partition(size: Column, threshold: float = MIN_SIMILARITY) -> Column:
    """Bucket a set size so that sets meeting ``threshold`` are at most one partition apart."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / log(1.001 / threshold)).cast(
        "int"
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns 0 without comparing the sets if their sizes alone rule out ``min_similarity``.
    """
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    jaccard = bind_once(
        intersection_size, lambda overlap: overlap / (sizes[0] + sizes[1] - overlap)
    )
    passes_length_filter = F.least(*sizes) / F.greatest(*sizes) >= min_similarity
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(passes_length_filter, jaccard)
        .otherwise(0.0)
    )


def fingerprint_texts(
    docs: DataFrame,
    version_cols: Sequence[str] = (),
    min_similarity: float = 0.0,
    chains: ChainConfig = ChainConfig(),
) -> DataFrame:
    """Add ``fingerprint``, ``n_signatures`` and ``length_partition`` columns derived from ``text``.

    ``version_cols`` names additional text columns, such as an earlier crawl of the same page. Each
    gets ``<name>_fingerprint`` and ``near_<name>``, its :func:`jaccard_similarity` to ``text``.

    Existing columns with these names are replaced, and all others are preserved. Texts are never
    truncated, and null is treated as empty. Rows are processed independently with no shuffle, so
    identical texts and duplicate rows get identical results. Empty input gives empty output.
    """
    temp_cols = {
        name: unique_column_name(docs, f"{name}_spots")
        for name in ("text", *version_cols)
    }
    with_signatures = docs.withColumns(
        {col: extract_signatures(name, chains) for name, col in temp_cols.items()}
    )
    signatures_col = temp_cols["text"]
    new_columns = {
        "fingerprint": fingerprint(signatures_col),
        "n_signatures": F.size(signatures_col),
        "length_partition": length_partition(F.size(signatures_col)),
    }
    for name in version_cols:
        new_columns[f"{name}_fingerprint"] = fingerprint(temp_cols[name])
        new_columns[f"near_{name}"] = jaccard_similarity(
            signatures_col, temp_cols[name], min_similarity
        )
    return with_signatures.withColumns(new_columns).drop(*temp_cols.values())
