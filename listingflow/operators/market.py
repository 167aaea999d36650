"""Price comparisons and rankings across current offers."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import shop_rank
from listingflow.operators.catalogue import filter_comparable_offers
from listingflow.operators.ordering import summarise_distribution, add_row_numbers
from listingflow.operators.skew import (
    broadcast_if_small,
    skew_safe_join,
    top_n_per_group,
)
from listingflow.schema import CONFIGURATION_KEY, NOT_SPECIFIED
from listingflow.shops import SHOP_NAMES
from listingflow.workspace import checkpoint

CUBE_DIMENSIONS = ("source", "brand_key", "processor", "gpu")

# Makes a median absolute deviation comparable to a standard deviation (Iglewicz and Hoaglin, 1993).
_MODIFIED_Z_SCALE = 0.6745


def _materialize_known_processor_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint the selected columns for reuse and return the offers with a known processor."""
    checkpointed = checkpoint(offers.select("row_id", "processor", *columns))
    return checkpointed.where(F.col("processor") != NOT_SPECIFIED)


def cross_site_prices(offers: DataFrame) -> DataFrame:
    """Return each shop's lowest price, and the saving, for configurations sold by multiple shops."""
    source, price = F.col("source"), F.col("price")
    shop_prices = {
        f"{shop.lower()}_price": F.when(source == shop, price) for shop in SHOP_NAMES
    }
    pivoted = (
        filter_comparable_offers(offers.where(source.isin(*SHOP_NAMES)))
        .groupBy(*CONFIGURATION_KEY)
        .agg(
            *(
                F.min(shop_price).alias(name)
                for name, shop_price in shop_prices.items()
            ),
            F.min_by(source, F.struct(price, shop_rank())).alias("cheapest_source"),
        )
        .dropna(thresh=2, subset=list(shop_prices))
    )
    max_price = F.greatest(*shop_prices)
    saving = max_price - F.least(*shop_prices)
    return pivoted.withColumns({"saving": saving, "saving_share": saving / max_price})


def price_cube(features: DataFrame) -> DataFrame:
    """Compute price statistics for every combination of shop, brand, processor and GPU family.

    A rolled-up dimension has the value ``ALL`` and sets its bit in ``rolled_up``.
    """
    offers = features.fillna({"brand_key": NOT_SPECIFIED})
    base_counts = offers.groupBy(*CUBE_DIMENSIONS, "price").count()
    sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        ("price", *dims)
        for size in sizes
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    counts = (
        base_counts.groupingSets(grouping_sets, "price", *CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("offers"),
        )
        .fillna("ALL", CUBE_DIMENSIONS)
    )
    cube = summarise_distribution(
        counts, ["rolled_up", *CUBE_DIMENSIONS], "price", occurrences="offers"
    )
    price_aliases = {stat: f"{stat}_price" for stat in ("min", "median", "mean", "max")}
    return cube.withColumnsRenamed({"count": "offers", **price_aliases})


def price_outliers(
    offers: DataFrame, min_peers: int = 5, max_score: float = 3.5
) -> DataFrame:
    """Return offers whose price is an outlier within their processor and GPU family.

    The modified z-score uses the median absolute deviation (MAD), which is robust to outliers.
    """
    peer_key = ["processor", "gpu"]
    prices = _materialize_known_processor_offers(offers, "gpu", "price")
    medians = summarise_distribution(prices, peer_key, "price").where(
        F.col("count") >= min_peers
    )
    medians = broadcast_if_small(
        medians.select(*peer_key, F.col("median").alias("median_price"))
    )
    deviation = F.col("price") - F.col("median_price")
    with_deviation = skew_safe_join(prices, medians, peer_key).withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = summarise_distribution(with_deviation, peer_key, "distance").select(
        *peer_key, "count", "median"
    )
    scored = skew_safe_join(
        with_deviation, broadcast_if_small(mad_stats), peer_key
    ).select(
        "row_id",
        *peer_key,
        "price",
        "median_price",
        F.col("count").alias("peers"),
        F.try_divide(deviation * _MODIFIED_Z_SCALE, "median").alias("score"),
    )
    return scored.where(F.abs("score") > max_score)


def find_best_value_offers(features: DataFrame) -> DataFrame:
    """Return the Pareto-optimal offers by price, RAM and storage for each processor family."""
    spec_cols = ["processor", "ram_gb", "storage_gb"]
    offers = _materialize_known_processor_offers(
        features, "source", "ram_gb", "storage_gb", "price"
    )
    offers = offers.dropna(subset=spec_cols)
    min_prices = offers.groupBy(*spec_cols).agg(F.min("price").alias("price"))
    best_offers = skew_safe_join(
        offers,
        broadcast_if_small(_pareto_frontier(min_prices)),
        [*spec_cols, "price"],
        "left_semi",
    )
    return best_offers.select("row_id", "source", *spec_cols, "price")


def _pareto_frontier(min_prices: DataFrame) -> DataFrame:
    """Filter the minimum prices per RAM and storage size to those not dominated by a larger size.

    Sizes are ranked in descending order, and the ranks grouped into the nested ranges of a 2D
    Fenwick tree. Each node (a RAM range and a storage range) stores its best offer, and a few nodes
    cover all sizes at least as large as a given offer. Plain aggregations are therefore enough:
    offers are never compared pairwise, and no task sorts a whole processor family.
    """
    ranked = checkpoint(min_prices)
    size_cols = ("ram_gb", "storage_gb")
    distinct_sizes = ranked.select(
        F.explode(F.array(*size_cols)).alias("size")
    ).distinct()
    ranks = broadcast_if_small(
        add_row_numbers(distinct_sizes.orderBy(F.desc("size")), "rank")
    )
    widths = [2**bit for bit in range(max(ranks.count().bit_length(), 1))]
    for size_col in size_cols:
        ranked = skew_safe_join(
            ranked, ranks.toDF(f"{size_col}_rank", size_col), [size_col]
        )
    node_key = ["processor", *(f"{size_col}_rank" for size_col in size_cols)]
    update_nodes = query_nodes = ranked.withColumn(
        "merit", F.struct("price", *node_key[1:])
    )
    # Each range is identified by its last rank.
    for rank_col in node_key[1:]:
        rank = F.col(rank_col)
        rounded_up = F.array(*(rank + F.pmod(-rank, F.lit(width)) for width in widths))
        rounded_down = F.array(*(rank - rank % width for width in widths))
        update_nodes = update_nodes.withColumn(
            rank_col, F.explode(F.array_distinct(rounded_up))
        )
        query_nodes = query_nodes.withColumn(
            rank_col, F.explode(F.array_distinct(rounded_down))
        )
    return (
        skew_safe_join(
            query_nodes,
            update_nodes.groupBy(*node_key).agg(F.min("merit").alias("best")),
            node_key,
        )
        .groupBy(*min_prices.columns)
        .agg(F.bool_or(F.col("best") < F.col("merit")).alias("beaten"))
        .where(~F.col("beaten"))
        .drop("beaten")
    )


def top_rated_offers(
    offers: DataFrame, count: int = 10, prior_reviews: int = 20
) -> DataFrame:
    """Return the top-rated offers of each processor family, ranked by Bayesian average.

    Each rating is smoothed with ``prior_reviews`` pseudo-reviews at the global mean, so that an
    offer with a single five-star review does not rank first.
    """
    output_cols = ["source", "rating", "reviews_count", "price"]
    rating = F.col("rating")
    review_count = F.col("reviews_count").cast("double")
    rated = _materialize_known_processor_offers(offers, *output_cols).where(
        (rating > 0) & (rating <= 5) & (review_count > 0)
    )
    global_mean = F.lit(rated.agg(F.avg(rating)).first()[0])
    score = (rating * review_count + global_mean * prior_reviews) / (
        review_count + prior_reviews
    )
    order_by = [F.desc("score"), "price", "row_id"]
    top_offers = top_n_per_group(
        rated.withColumn("score", score), ["processor"], order_by, count
    )
    return top_offers.select("processor", "place", "row_id", *output_cols, "score")
