"""Streaming tables built from stored pages and cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators import crawls
from listingflow.operators.cards import assemble_listings, explode_cards, parse_pages
from listingflow.operators.crawls import PRODUCT_KEY, drop_adverts, with_card_key
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import CRAWL_KEY, PAGE_KEY, CARD_POSITION_KEY
from listingflow.sources.stored_table import StoredTable, upsert_by_key, without_copies
from listingflow.streaming.live_table import (
    LiveTable,
    checkpointed_writer,
    upsert_aggregate,
)
from listingflow.workspace import checkpoint

_STATUS_SCHEMA = (
    "crawl_id bigint, source string, stop_page int, kept_cards bigint, pages_seen bigint, "
    "pages_beyond bigint, last_fetched_at timestamp"
)


def listings_feed(pages: DataFrame, output: str) -> LiveTable:
    """Append each page's raw listings to ``listings``, deduplicating redelivered pages."""
    cards = explode_cards(parse_pages(pages).dropDuplicates(list(PAGE_KEY)))
    listings = assemble_listings(drop_adverts(with_card_key(cards)), "fetched_at")
    path = f"{output}/listings"
    writer = (
        checkpointed_writer(listings, output).format("parquet").option("path", path)
    )
    return LiveTable(
        writer, lambda: pages.sparkSession.read.schema(listings.schema).parquet(path)
    )


def first_cards(cards: DataFrame, output: str) -> LiveTable:
    """Upsert each product's first card per crawl into ``first_cards``, even if it arrives late."""
    key_columns = [*CRAWL_KEY, "card_key", "keyless_position"]
    first_cards_df = (
        drop_adverts(with_card_key(cards))
        .withColumn("keyless_position", crawls.keyless_position())
        .groupBy(*key_columns)
        .agg(F.min(F.struct("page_no", "card_pos", "name", "url")).alias("first"))
        .select(*key_columns, "first.*")
    )
    live_table = upsert_aggregate(first_cards_df, key_columns, output, "first_cards")
    return LiveTable(
        live_table.writer,
        lambda: live_table.read().select(
            *CARD_POSITION_KEY, *PRODUCT_KEY, "name", "url"
        ),
    )


def new_products(cards: DataFrame, seen_keys: DataFrame, output: str) -> LiveTable:
    """Append each product that is not in ``seen_keys`` to ``new_products`` exactly once.

    The output table doubles as the deduplication state. Unlike streaming ``dropDuplicates``, this
    reduces a product that appears on every page to one row before the shuffle. ``seen_keys`` is
    copied once into a bucketed table, so each batch reads only the buckets of its own products.
    """
    spark = cards.sparkSession
    products = with_card_key(cards).select(*PRODUCT_KEY).dropna()
    known_products_table, new_products_table = (
        StoredTable(
            spark, f"{output}/{name}", products.schema, without_copies, PRODUCT_KEY
        )
        for name in ("known_products", "new_products")
    )

    def append_new_products(batch_df: DataFrame, batch_id: int) -> None:
        known_products_table.replace(0, seen_keys)
        batch_df = checkpoint(batch_df.distinct())
        known_df = known_products_table.versions(near=batch_df).union(
            new_products_table.versions(batch_id, near=batch_df)
        )
        matched_df = skew_safe_join(
            known_df.select(*PRODUCT_KEY), batch_df, PRODUCT_KEY, "left_semi"
        )
        new_products_table.add(
            batch_id, crawls.filter_unseen_cards(batch_df, matched_df)
        )

    return LiveTable(
        checkpointed_writer(products, output).foreachBatch(append_new_products),
        new_products_table.read,
    )


def crawl_status(cards: DataFrame, crawl_settings: DataFrame, output: str) -> LiveTable:
    """Upsert each crawl's stop page and its card and page counts into ``status``.

    A late page can fill a gap and make any number of later pages count, so card keys are stored
    in ``card_keys`` and each batch recomputes the status of the crawls it affects.
    """
    spark = cards.sparkSession
    card_keys_df = with_card_key(cards).select(
        *CARD_POSITION_KEY, *PRODUCT_KEY, "fetched_at"
    )
    card_keys_table = StoredTable(
        spark, f"{output}/card_keys", card_keys_df.schema, without_copies, CRAWL_KEY
    )
    status_table = StoredTable(
        spark, f"{output}/status", _STATUS_SCHEMA, upsert_by_key(*CRAWL_KEY)
    )

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        affected_crawls = batch_df.select(*CRAWL_KEY).distinct()
        candidates_df = card_keys_table.versions(batch_id, near=affected_crawls).drop(
            "batch"
        )
        previous_df = skew_safe_join(
            candidates_df, affected_crawls, CRAWL_KEY, "left_semi"
        )
        status_table.add(
            batch_id,
            crawls.compute_crawl_progress(
                previous_df.unionByName(batch_df), crawl_settings
            ),
        )
        card_keys_table.add(batch_id, batch_df)

    return LiveTable(
        checkpointed_writer(card_keys_df, output).foreachBatch(update_status),
        status_table.read,
    )
