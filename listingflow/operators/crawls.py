"""Crawl deduplication and stop rules, applied in batch to stored crawl data.

A crawl visits a shop's result pages in order, collects each product once, and stops at the first
page with no new products. Whether a card is new depends only on earlier cards, so these rules can
be computed with aggregations instead of replaying each crawl page by page.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import card_key
from listingflow.operators.cards import explode_cards
from listingflow.operators.skew import first_per_group, skew_safe_join
from listingflow.schema import CRAWL_KEY, PAGE_KEY
from listingflow.shops import SHOP_NAMES, SHOPS

# Page cap used when a crawl's max_pages is null or 0.
DEFAULT_PAGE_CAP = 9999

PRODUCT_KEY = ("source", "card_key")

_PAGES_PER_BLOCK = 1000


def _page_cap() -> Column:
    return F.coalesce(F.nullif("max_pages", F.lit(0)), F.lit(DEFAULT_PAGE_CAP)).cast(
        "bigint"
    )


def _with_url_parts(crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Return crawls with a positive page cap, with ``cap``, ``base_url`` and ``page_suffix``."""
    joined = skew_safe_join(
        crawls, sites.withColumnRenamed("base_url", "default_url"), ["source"]
    )
    settings = {"base_url": F.coalesce("base_url", "default_url"), "cap": _page_cap()}
    return joined.withColumns(settings).where(F.col("cap") > 0)


def _page_url(page_no: Column) -> Column:
    suffix = F.replace("page_suffix", F.lit("{n}"), page_no.cast("string"))
    return F.when(page_no == 1, F.col("base_url")).otherwise(
        F.concat("base_url", suffix)
    )


def build_start_urls(crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the ``start_url`` of each crawl with a known site and a positive page cap."""
    return _with_url_parts(crawls, sites).select(
        *CRAWL_KEY, F.col("base_url").alias("start_url")
    )


def build_page_frontier(crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Generate every page URL for each crawl, up to its page cap.

    Long crawls are repartitioned in blocks of pages so that no single task explodes a whole crawl.
    """
    first_page = F.col("first_page")
    page_no = F.col("page_no")
    block_starts = F.sequence(F.lit(1), F.col("cap"), F.lit(_PAGES_PER_BLOCK))
    blocks = _with_url_parts(crawls, sites).withColumn(
        "first_page", F.explode(block_starts)
    )
    block_pages = F.sequence(
        first_page, F.least("cap", first_page + (_PAGES_PER_BLOCK - 1))
    )
    pages = blocks.repartition("crawl_id", first_page).withColumn(
        "page_no", F.explode(block_pages)
    )
    return pages.select(
        *CRAWL_KEY, page_no.cast("int"), _page_url(page_no).alias("url")
    )


def with_card_key(cards: DataFrame) -> DataFrame:
    """Filter cards to known shops and add the ``card_key`` that identifies each product."""
    return cards.where(F.col("source").isin(*SHOP_NAMES)).withColumn(
        "card_key", card_key()
    )


def drop_adverts(keyed_cards: DataFrame) -> DataFrame:
    """Drop keyless cards from shops where every real product has a key."""
    shops_requiring_key = [shop.name for shop in SHOPS if shop.needs_key]
    return keyed_cards.where(
        F.col("card_key").isNotNull() | ~F.col("source").isin(shops_requiring_key)
    )


def keyless_position() -> Column:
    """Return a keyless card's position as a fallback deduplication key, or null if it has a key."""
    return F.when(F.col("card_key").isNull(), F.struct("page_no", "card_pos"))


def deduplicate_cards(keyed_cards: DataFrame) -> DataFrame:
    """Drop adverts and keep each crawl's first card per product, or per position if keyless."""
    dedup_key = [*CRAWL_KEY, "card_key", keyless_position()]
    return first_per_group(
        drop_adverts(keyed_cards), dedup_key, ["page_no", "card_pos"]
    )


def filter_unseen_cards(keyed_cards: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Return cards whose product is not in ``seen_keys``. Keyless cards are always kept."""
    seen_products = (
        seen_keys.where(F.col("card_key") != "").select(*PRODUCT_KEY).distinct()
    )
    return skew_safe_join(keyed_cards, seen_products, PRODUCT_KEY, "left_anti")


def merge_seen_keys(seen_keys: DataFrame, keyed_cards: DataFrame) -> DataFrame:
    """Upsert card keys into ``seen_keys``, returning one row per product with its ``outcome``."""
    timestamp_cols = ("first_seen_at", "last_seen_at")
    existing = seen_keys.select(
        *PRODUCT_KEY, *timestamp_cols, F.lit(False).alias("crawled")
    )
    incoming = keyed_cards.select(*PRODUCT_KEY, "fetched_at", "fetched_at", F.lit(True))
    outcome = (
        F.when(F.bool_and("crawled"), "inserted")
        .when(F.bool_or("crawled"), "matched")
        .otherwise("untouched")
    )
    return (
        existing.union(incoming)
        .where(F.col("card_key") != "")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            outcome.alias("outcome"),
        )
    )


def _first_seen_pages(keyed_cards: DataFrame) -> DataFrame:
    """Return the first page of each product per crawl, with ``new_keys`` of 1 (0 if keyless)."""
    products = keyed_cards.groupBy(*CRAWL_KEY, "card_key").agg(
        F.min("page_no").alias("page_no")
    )
    has_key = F.col("card_key").isNotNull().cast("bigint")
    return products.select(*CRAWL_KEY, "page_no", has_key.alias("new_keys"))


def compute_page_yield(parsed_pages: DataFrame) -> DataFrame:
    """Count the cards, keyless cards and first-seen products on each parsed page."""
    keyed_cards = with_card_key(explode_cards(parsed_pages))
    keyless_cards = keyed_cards.where(F.col("card_key").isNull()).select(
        *CRAWL_KEY, "page_no", "card_pos"
    )
    metrics = (
        parsed_pages.select(
            *CRAWL_KEY, "page_no", F.size("cards").cast("bigint").alias("cards_found")
        )
        .unionByName(keyless_cards.distinct(), allowMissingColumns=True)
        .unionByName(_first_seen_pages(keyed_cards), allowMissingColumns=True)
    )
    return metrics.groupBy(*PAGE_KEY, "source").agg(
        F.max("cards_found").alias("cards_found"),
        F.count("card_pos").alias("keyless_cards"),
        F.count_if(F.col("new_keys") > 0).alias("new_keys"),
    )


def compute_yield_by_depth(keyed_cards: DataFrame) -> DataFrame:
    """Count new products, and the crawls that found them, per shop and page number.

    ``share_so_far`` is the cumulative share of the shop's new products retained by a cap at that page.
    """
    first_seen = _first_seen_pages(
        keyed_cards.where(F.isnotnull("card_key") & (F.col("page_no") >= 1))
    )
    depth_counts = first_seen.groupBy("source", "page_no").agg(
        F.count_distinct("crawl_id").alias("crawls"), F.count("*").alias("new_keys")
    )
    shop_window = Window.partitionBy("source")
    key_sum = F.sum("new_keys")
    return depth_counts.withColumn(
        "share_so_far",
        key_sum.over(shop_window.orderBy("page_no")) / key_sum.over(shop_window),
    )


def _first_pages_without_new_keys(pages: DataFrame) -> DataFrame:
    """Find each crawl's lowest page number, starting at 1, that is missing or has no ``new_keys``.

    The only candidates are page 1 and pages that follow a page with new keys. Unlike a window over
    the crawl, both aggregations reduce a long crawl map-side before the shuffle.
    """
    page_no = F.col("page_no").cast("bigint")
    candidates = F.when(F.col("new_keys") > 0, F.array(F.lit(1), page_no, page_no + 1))
    candidate_pages = pages.withColumn(
        "candidate", F.explode(candidates.otherwise(F.array(F.lit(1))))
    )
    has_new_keys = F.bool_or((F.col("candidate") == page_no) & (F.col("new_keys") > 0))
    return (
        candidate_pages.groupBy(*CRAWL_KEY, "candidate")
        .agg(has_new_keys.alias("fruitful"))
        .where(~F.col("fruitful") & (F.col("candidate") >= 1))
        .groupBy(*CRAWL_KEY)
        .agg(F.min("candidate").alias("barren_page"))
    )


def find_stop_pages(keyed_cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the ``stop_page`` and the ``last_page`` to include for each crawl with cards."""
    zero_yield_pages = _first_pages_without_new_keys(
        _first_seen_pages(keyed_cards.where(F.col("page_no") >= 1))
    )
    cap = F.greatest(_page_cap(), F.lit(0))
    return zero_yield_pages.join(
        crawls.select("crawl_id", "max_pages"), "crawl_id", "left"
    ).select(
        *CRAWL_KEY,
        F.least("barren_page", cap + 1).cast("int").alias("stop_page"),
        F.least("barren_page", cap).alias("last_page"),
    )


def truncate_at_stop_page(keyed_cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return deduplicated cards up to where their crawl should have stopped, with ``stop_page``."""
    deduplicated = deduplicate_cards(keyed_cards.where(F.col("page_no") >= 1))
    with_stop_page = skew_safe_join(
        deduplicated, find_stop_pages(keyed_cards, crawls), CRAWL_KEY
    )
    return with_stop_page.where(F.col("page_no") <= F.col("last_page")).drop(
        "last_page"
    )


def select_crawled_cards(parsed_pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Extract cards from parsed pages and apply the deduplication and stop rules."""
    return truncate_at_stop_page(with_card_key(explode_cards(parsed_pages)), crawls)


def compute_crawl_progress(keyed_cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the current stop page, retained card count and page counts of each crawl with cards."""
    page_no = F.col("page_no")
    deduplicated = deduplicate_cards(keyed_cards.where(page_no >= 1)).select(
        *CRAWL_KEY, "page_no", "card_pos"
    )
    pages = (
        keyed_cards.select(*CRAWL_KEY, "page_no", "fetched_at")
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(*CRAWL_KEY, "page_no")
        .agg(
            F.count("card_pos").alias("firsts"), F.max("fetched_at").alias("fetched_at")
        )
    )
    with_stop_page = skew_safe_join(
        pages, find_stop_pages(keyed_cards, crawls), CRAWL_KEY, "left"
    ).fillna({"stop_page": 1})
    retained_count = F.when(page_no <= F.col("last_page"), F.col("firsts")).otherwise(0)
    return with_stop_page.groupBy(*CRAWL_KEY, "stop_page").agg(
        F.sum(retained_count).alias("kept_cards"),
        F.count("*").alias("pages_seen"),
        F.count_if(page_no > F.col("stop_page")).alias("pages_beyond"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def find_resume_points(
    page_yields: DataFrame, crawls: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the stop page, stop reason and resume URL of each crawl that captures pages.

    ``page_yields`` is the result of :func:`compute_page_yield`, and is read twice.
    """
    page_no = F.col("page_no")
    zero_yield_page = F.col("barren_page")
    cap = F.col("cap")
    page_stats = (
        skew_safe_join(
            page_yields, _first_pages_without_new_keys(page_yields), CRAWL_KEY
        )
        .groupBy(*CRAWL_KEY, "barren_page")
        .agg(
            F.count_if(page_no >= 1).alias("stored_pages"),
            F.max(F.when(page_no == zero_yield_page, F.col("cards_found"))).alias(
                "barren_cards"
            ),
        )
    )
    page_crawls = crawls.where(
        (F.col("capture") == "pages") & F.col("source").isin(*SHOP_NAMES)
    )
    reason_expr = (
        F.when(zero_yield_page > cap, "cap")
        .when(F.col("barren_cards").isNull(), "missing")
        .when(F.col("barren_cards") == 0, "no_cards")
        .otherwise("no_new")
    )
    crawl_status = (
        _with_url_parts(page_crawls, sites)
        .join(page_stats, list(CRAWL_KEY), "left")
        .fillna({"barren_page": 1, "stored_pages": 0})
        .withColumns(
            {
                "reason": reason_expr,
                "good_pages": F.least(zero_yield_page - 1, cap).cast("int"),
            }
        )
    )
    reason = F.col("reason")
    visited_count = F.col("good_pages") + reason.isin("no_cards", "no_new").cast("int")
    return crawl_status.select(
        *CRAWL_KEY,
        reason,
        F.when(reason != "cap", zero_yield_page).cast("int").alias("stop_page"),
        F.when(reason.isin("missing", "no_cards"), _page_url(zero_yield_page)).alias(
            "resume_url"
        ),
        "good_pages",
        (F.col("stored_pages") - visited_count).cast("int").alias("unused_pages"),
    )
