"""End-to-end collection and cleaning job that resumes from its raw table if interrupted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.brands import with_brand
from listingflow.operators.cards import assemble_listings
from listingflow.operators.crawls import select_crawled_cards
from listingflow.plans.clean import clean_in_shop_order
from listingflow.plans.collect import page_caps, read_parsed_pages
from listingflow.schema import (
    PAGE_KEY,
    CARD_POSITION_KEY,
    RAW_COLUMNS,
    string_columns_ddl,
)
from listingflow.sources.csv_tables import nullify_null_tokens
from listingflow.sources.storage import Location
from listingflow.sources.stored_table import StoredTable
from listingflow.sources.tables import read_table, repartition_if_small

log = logging.getLogger(__name__)

_RAW_SCHEMA = (
    f"crawl_id bigint, page_no int, card_pos int, {string_columns_ddl(RAW_COLUMNS)}"
)


def pages_to_catalogue(
    spark: SparkSession,
    pages: str,
    brand_names: str,
    output: str,
    crawl_settings: str | None = None,
    max_pages: int | None = None,
    selectors: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Extract listings from stored pages into ``raw``, then clean them into the catalogue.

    Collection is skipped if an earlier run completed it and the inputs have not changed since.
    """
    raw_table = StoredTable(spark, f"{output}/raw", _RAW_SCHEMA)
    input_paths = filter(None, (pages, crawl_settings, selectors))
    input_fingerprint = [
        *(Location(spark, path).fingerprint() for path in input_paths),
        max_pages,
    ]
    batch_id = max(raw_table.batches(), default=0)
    if (
        batch_id in raw_table
        and raw_table.note(batch_id)["inputs"] == input_fingerprint
    ):
        log.info("Resuming from the complete raw table in %s", raw_table.path)
    else:
        batch_id += 1
        parsed_pages = read_parsed_pages(spark, pages, selectors=selectors)
        cards = select_crawled_cards(
            parsed_pages, page_caps(parsed_pages, crawl_settings, max_pages)
        )
        metadata = {"inputs": input_fingerprint, "counts": _page_counts(parsed_pages)}
        raw_table.replace(batch_id, assemble_listings(cards), lambda _: metadata)

    # Convert null tokens to nulls, as if the raw table had been read from CSV.
    normalized_columns = {
        name: nullify_null_tokens(F.col(name)) for name in RAW_COLUMNS
    }
    listings = repartition_if_small(raw_table.read()).withColumns(normalized_columns)
    with_brands = with_brand(listings, read_table(spark, brand_names, "brand_names"))
    count_columns = (
        F.lit(count).alias(name)
        for name, count in raw_table.note(batch_id)["counts"].items()
    )
    collection_counts = spark.range(1, numPartitions=1).select(*count_columns)
    return clean_in_shop_order(
        with_brands, output, CARD_POSITION_KEY, one_file, collection=collection_counts
    )


def _page_counts(parsed_pages: DataFrame) -> dict[str, int]:
    pages = parsed_pages.select(*PAGE_KEY, F.size("cards").alias("cards")).distinct()
    totals = pages.agg(
        F.count("*").alias("pages"), F.zeroifnull(F.sum("cards")).alias("cards")
    )
    return totals.first().asDict()
