"""Cluster listings into product families, linked transitively by shared titles and images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import match_key
from listingflow.operators.components import connected_components
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import LISTING_KEY
from listingflow.workspace import checkpoint


def build_product_clusters(observations: DataFrame) -> DataFrame:
    """Return each listing with its cluster's ID, size, shop count and lowest current price."""
    image_url = F.when(F.col("image").startswith("http"), F.col("image"))
    listing_variants = checkpoint(
        observations.groupBy(*LISTING_KEY, "name", image_url.alias("photo"))
        .agg(
            F.min("row_id").alias("row_id"),
            F.max(F.struct("scraped_at", "row_id", "price")).alias("latest"),
        )
        .withColumn("name", match_key("name"))
    )
    listings = checkpoint(
        listing_variants.groupBy(*LISTING_KEY).agg(
            F.min("row_id").alias("node"), F.max("latest")["price"].alias("price")
        )
    )

    # Link listings that share a title or image to the lowest node ID, to avoid all-pairs edges.
    join_keys = ["kind", "clue"]
    attributes = (
        skew_safe_join(listing_variants, listings, LISTING_KEY)
        .unpivot("node", ["name", "photo"], *join_keys)
        .dropna()
    )
    min_nodes = attributes.groupBy(*join_keys).agg(F.min("node").alias("neighbour"))
    components = connected_components(
        skew_safe_join(attributes, min_nodes, join_keys).select("node", "neighbour")
    )

    members = checkpoint(
        listings.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_listings"),
        F.count_distinct("source").alias("cluster_sources"),
        F.min("price").alias("lowest_price"),
    )
    return skew_safe_join(
        members.select(*LISTING_KEY, "component"), clusters, ["component"]
    ).drop("component")
