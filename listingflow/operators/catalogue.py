"""Build the catalogue by deduplicating prepared offers to the cheapest per laptop configuration.

Offers with an incomplete configuration key are never deduplicated, since they may be unrelated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import all_known, with_hash_prefix, match_key
from listingflow.functions.numbers import round_price
from listingflow.functions.text import strip, title_case
from listingflow.operators.cleaning import (
    clean_values,
    parse_price,
    prepare_listings,
    with_placeholders,
)
from listingflow.operators.evaluation import filter_without_pushdown
from listingflow.operators.ordering import summarise_distribution, add_row_numbers
from listingflow.operators.repeats import clean_distinct_descriptions
from listingflow.operators.skew import (
    broadcast_if_small,
    first_per_group,
    skew_safe_join,
)
from listingflow.schema import CONFIGURATION_KEY, CONFIGURATION_PARTS
from listingflow.workspace import checkpoint


def with_configuration_keys(
    offers: DataFrame, parts: Sequence[str] = CONFIGURATION_PARTS
) -> DataFrame:
    """Add a ``<part>_key`` column for each configuration part, null where the part is unknown."""
    return offers.withColumns({f"{part}_key": match_key(part) for part in parts})


def filter_comparable_offers(offers: DataFrame) -> DataFrame:
    """Return the offers with a complete configuration key, including the key columns."""
    return filter_without_pushdown(
        with_configuration_keys(offers), all_known(), CONFIGURATION_KEY
    )


def null_key_surrogate_id(
    id_cols: Sequence[str] = ("row_id",), key_cols: Sequence[str] = CONFIGURATION_KEY
) -> Column:
    """Return a unique grouping key for offers with a null key column, and null for all others."""
    return F.when(~all_known(tuple(key_cols)), F.struct(*id_cols))


def select_cheapest_offers(
    offers: DataFrame,
    order_cols: Sequence[str] = ("row_id",),
    per: Sequence[str] = (),
    parts: Sequence[str] = CONFIGURATION_PARTS,
) -> DataFrame:
    """Keep the cheapest offer per configuration and every offer with an incomplete key.

    ``order_cols`` uniquely identifies a row and breaks price ties. ``per`` lists additional
    grouping columns, such as a day. ``parts`` lists the columns that define a configuration. The
    result includes the key columns.
    """
    key_cols = [f"{part}_key" for part in parts]
    group_cols = [*per, *key_cols, null_key_surrogate_id(order_cols, key_cols)]
    return first_per_group(
        with_configuration_keys(offers, parts), group_cols, ["price", *order_cols]
    )


def pool_offers(keyed: DataFrame) -> DataFrame:
    """Deduplicate already keyed rows like :func:`select_cheapest_offers`, summing ``offers``.

    The aggregation is associative: merging partial results equals aggregating all offers at once.
    """
    payload = F.struct(
        *(name for name in keyed.columns if name not in ("offers", *CONFIGURATION_KEY))
    )
    aggregated = keyed.groupBy(
        *with_hash_prefix(*CONFIGURATION_KEY, null_key_surrogate_id())
    ).agg(
        F.min_by(payload, F.struct("price", "row_id")).alias("cheapest"),
        F.sum("offers").alias("offers"),
    )
    return aggregated.select("cheapest.*", *CONFIGURATION_KEY, "offers")


def count_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate offers, returning ``columns``, the key columns and an ``offers`` count."""
    keyed = with_configuration_keys(offers)
    return pool_offers(
        keyed.select(*columns, *CONFIGURATION_KEY, F.lit(1).alias("offers"))
    )


def format_for_publishing(offers: DataFrame) -> DataFrame:
    """Round prices and normalise brands. Apply last, so that deduplication uses exact prices."""
    return offers.withColumns(
        {
            "price": round_price(F.col("price")),
            "brand": title_case(strip(F.col("brand"))),
        }
    )


def build_catalogue(
    listings: DataFrame,
    order_cols: Sequence[str] = ("row_id",),
    per: Sequence[str] = (),
) -> DataFrame:
    """Clean and deduplicate raw listings into catalogue rows, with one scan and one shuffle."""
    deduplicated = select_cheapest_offers(prepare_listings(listings), order_cols, per)
    return format_for_publishing(deduplicated).drop(*CONFIGURATION_KEY)


def build_weighted_catalogue(listings: DataFrame) -> DataFrame:
    """Build a catalogue for counting: one row per shop and description, weighted by ``copies``."""
    deduplicated = select_cheapest_offers(
        clean_distinct_descriptions(listings, "brand", "source")
    )
    copies = F.when(all_known(), 1).otherwise(F.col("copies"))
    return format_for_publishing(with_placeholders(deduplicated)).withColumn(
        "copies", copies
    )


def with_line_numbers(cheapest_offers: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of :func:`select_cheapest_offers`.

    Comparable offers come first, sorted by price, followed by the rest in input order.
    """
    is_comparable = F.col("comparable")
    sort_keys = [is_comparable.desc(), F.when(is_comparable, F.col("price")), "row_id"]
    return add_row_numbers(
        cheapest_offers.withColumn("comparable", all_known()).orderBy(*sort_keys),
        "line_no",
    )


def select_cheapest_plausible_offers(
    offers: DataFrame, max_discount: float = 0.5
) -> DataFrame:
    """Return each configuration's cheapest offer within ``max_discount`` of its median price.

    The minimum price is often a zero or a parsing error, which would hide the real best offer.
    ``passed_over`` counts the cheaper offers rejected as outliers. The lower median is used, so
    that a price range misparsed as a single number cannot outweigh one valid price.
    """
    output_cols = ("price", "row_id", "source", "url")
    price = F.col("price")
    comparable = checkpoint(
        filter_comparable_offers(offers).select(*CONFIGURATION_KEY, *output_cols)
    )
    # Doubling each price's weight and adding a single zero yields the lower median.
    doubled_counts = (
        comparable.where(price > 0)
        .groupBy(*CONFIGURATION_KEY, price)
        .agg(2 * F.count("*"))
    )
    zero_rows = (
        comparable.where(price > 0)
        .select(*CONFIGURATION_KEY, F.lit(0.0), F.lit(1))
        .distinct()
    )
    weighted_prices = doubled_counts.union(zero_rows).toDF(
        *CONFIGURATION_KEY, "price", "votes"
    )
    price_stats = summarise_distribution(
        weighted_prices, CONFIGURATION_KEY, "price", occurrences="votes"
    )
    medians = broadcast_if_small(price_stats.select(*CONFIGURATION_KEY, "median"))
    is_plausible = price >= F.col("median") * (1 - max_discount)
    return (
        skew_safe_join(comparable, medians, CONFIGURATION_KEY)
        .groupBy(*CONFIGURATION_KEY, F.col("median").alias("median_price"))
        .agg(
            F.min(F.when(is_plausible, F.struct(*output_cols))).alias("cheapest"),
            F.count_if(~is_plausible).alias("passed_over"),
        )
        .select(*CONFIGURATION_KEY, "cheapest.*", "median_price", "passed_over")
    )


def listing_fates(listings: DataFrame) -> DataFrame:
    """Return row-level lineage: each raw row's outcome and the catalogue row it maps to."""
    keyed = with_configuration_keys(clean_values(parse_price(listings)))
    rows = checkpoint(keyed.select("row_id", "status", "price", *CONFIGURATION_KEY))
    is_usable = F.col("status") == "kept"
    offer = F.struct("price", "row_id")
    is_comparable = is_usable & all_known()
    cheapest = (
        rows.where(is_comparable)
        .groupBy(*CONFIGURATION_KEY)
        .agg(F.min(offer).alias("kept"))
    )
    comparable = skew_safe_join(
        rows.where(is_comparable), broadcast_if_small(cheapest), CONFIGURATION_KEY
    )
    non_comparable = rows.where(~is_comparable).withColumn(
        "kept", F.when(is_usable, offer)
    )
    outcome = (
        F.when(~is_usable, F.col("status"))
        .when(~is_comparable, "unknown_key")
        .when(F.col("kept.row_id") == F.col("row_id"), "cheapest")
        .otherwise("duplicate")
    )
    return comparable.unionByName(non_comparable).select(
        "row_id",
        outcome.alias("fate"),
        F.col("kept.row_id").alias("kept_row_id"),
        F.col("kept.price").alias("kept_price"),
    )
