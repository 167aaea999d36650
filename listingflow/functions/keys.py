"""Key expressions for matching and deduplicating products, listings and laptop configurations."""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import null_if_empty, collapse_whitespace, strip
from listingflow.schema import CONFIGURATION_KEY
from listingflow.shops import SHOP_NAMES, SHOPS

# Placeholders treated as missing values, compared after trimming and lowercasing.
UNKNOWN_VALUES = ("", "nan", "not specified", "__unknown__")


@cache
def match_key(column: str) -> Column:
    """Normalize case and whitespace for matching. Values in ``UNKNOWN_VALUES`` become null."""
    text = F.lower(strip(F.col(column)))
    return F.when(~text.isin(*UNKNOWN_VALUES), collapse_whitespace(text))


@cache
def all_known(keys: tuple[str, ...] = CONFIGURATION_KEY) -> Column:
    """Check whether all key columns are non-null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


@cache
def card_key() -> Column:
    """Return a card's shop-specific product key, or null if it has none."""
    candidate_keys = (
        F.when(F.col("source") == shop.name, null_if_empty(F.col(field)))
        for shop in SHOPS
        for field in shop.key
    )
    return F.coalesce(*candidate_keys)


@cache
def shop_rank() -> Column:
    """Return the rank of a row's shop in merge order. Unknown and null sources tie for last."""
    ranks = (
        F.when(F.col("source") == name, rank) for rank, name in enumerate(SHOP_NAMES)
    )
    return F.coalesce(*ranks, F.lit(len(SHOP_NAMES)))


def listing_url(column: str = "url") -> Column:
    """Strip a URL's query string and fragment, which vary between crawls of the same listing."""
    return F.substring_index(F.substring_index(column, "?", 1), "#", 1)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_hash_prefix(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash to the grouping keys to speed up sorting without changing the groups.

    Spark sorts on an eight-byte prefix of the first key and reads full rows to break ties. Most
    URLs, titles and shop names collide on that prefix.
    """
    return [F.xxhash64(*keys), *keys]
