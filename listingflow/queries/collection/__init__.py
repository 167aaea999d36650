"""Queries that turn stored pages and product cards into raw listings."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions import specs
from listingflow.operators import brands, cards, crawls
from listingflow.plans import gather
from listingflow.schema import CARD_POSITION_KEY
from listingflow.shops import AMAZON, JUMIA, NOON, Shop
from listingflow.sources.tables import load, table_path
from listingflow.workspace import new_scratch_path

_DETAIL_COLUMNS = ("rating", "reviews_count", "url", "image")
_KEYED_CARD_COLUMNS = (*CARD_POSITION_KEY, "source", "card_key", "name", "url")


def _page_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "listing_pages"), table_path(data_dir, "crawls")


def _load_page_cards(
    spark: SparkSession, data_dir: str, shop: Shop, *fields: str
) -> DataFrame:
    parsed_pages = cards.parse_pages(
        load(spark, data_dir, "listing_pages", spread=True), [shop]
    )
    return (
        cards.explode_cards(parsed_pages)
        .select(*CARD_POSITION_KEY, *fields, *_DETAIL_COLUMNS)
        .distinct()
    )


def _load_keyed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.with_card_key(load(spark, data_dir, "cards")).select(
        *_KEYED_CARD_COLUMNS
    )


def _load_branded_cards(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    titles = load(spark, data_dir, "cards", spread=True).select(
        *CARD_POSITION_KEY, "name"
    )
    branded_cards = brands.with_brand(titles, load(spark, data_dir, "brand_names"))
    return branded_cards.select(*CARD_POSITION_KEY, *columns).distinct()


def feeds_to_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine stored pages, cards and exports into one timestamped raw listings table and save it."""
    tables = ("brand_names", "listing_pages", "cards", "listing_files", "crawls")
    brands_path, *feed_paths = (table_path(data_dir, table) for table in tables)
    return gather.gather_feeds(
        spark, brands_path, output or new_scratch_path(spark, "gather"), *feed_paths
    )


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page URL that each crawl may fetch."""
    return crawls.build_page_frontier(
        load(spark, data_dir, "crawls"), load(spark, data_dir, "sites")
    )


def cards_noon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from stored Noon pages."""
    return _load_page_cards(spark, data_dir, NOON, "name", "price")


def cards_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from stored Amazon pages."""
    fields = ("listing_id", "name", "price_whole", "price_fraction")
    return _load_page_cards(spark, data_dir, AMAZON, *fields)


def cards_jumia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from stored Jumia pages, which have no ratings."""
    return _load_page_cards(spark, data_dir, JUMIA, "name", "price")


def first_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each crawl's cards by the shop's product key, keeping the first occurrence."""
    return crawls.deduplicate_cards(_load_keyed_cards(spark, data_dir))


def crawl_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen cards up to the page where each crawl should have stopped."""
    truncated_cards = crawls.truncate_at_stop_page(
        _load_keyed_cards(spark, data_dir), load(spark, data_dir, "crawls")
    )
    return truncated_cards.drop("url")


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crawl yield by shop and page depth, to help choose page limits."""
    return crawls.compute_yield_by_depth(_load_keyed_cards(spark, data_dir))


def unseen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards for products not seen in earlier crawls of the same shop."""
    seen_keys = load(spark, data_dir, "seen_keys")
    return crawls.filter_unseen_cards(
        _load_keyed_cards(spark, data_dir), seen_keys
    ).distinct()


def title_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract RAM, storage, screen size, processor and GPU from each card's title."""
    with_specs = load(spark, data_dir, "cards", spread=True).withColumns(
        specs.title_specs("name")
    )
    return with_specs.select(
        *CARD_POSITION_KEY, "ram", "storage", "screen_size", "processor", "gpu"
    ).distinct()


def listing_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cards to the twelve-column raw listing schema shared by all shops."""
    return cards.assemble_listings(
        load(spark, data_dir, "cards", spread=True)
    ).distinct()


def derive_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first known brand in each card's title, along with the matched spelling."""
    return _load_branded_cards(spark, data_dir, "spelling", "brand")


def derive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model name that follows the brand in each card's title."""
    return _load_branded_cards(spark, data_dir, "brand", "model_name")
