"""Parse stored pages into product cards, and convert the cards to raw listings."""

from collections import OrderedDict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from listingflow.batches import map_slices, append_column_in_slices
from listingflow.functions.markup import CardParser
from listingflow.functions.specs import title_specs
from listingflow.schema import CARD_FIELDS, PAGE_KEY, CARD_POSITION_KEY, RAW_COLUMNS
from listingflow.shops import SHOP_NAMES, SHOPS, Shop

CARD_TYPE = pa.struct(dict.fromkeys(CARD_FIELDS, pa.string()))

_PAGE_COLUMNS = ["crawl_id", "page_no", "source", "fetched_at", "stored_at"]

# Size of the per-task LRU cache of page keys used to skip duplicate pages.
PAGE_CACHE_SIZE = 10_000


def parse_pages(
    pages: DataFrame,
    shops: Sequence[Shop] = SHOPS,
    reader: type[CardParser] = CardParser,
    card_type: pa.StructType = CARD_TYPE,
) -> DataFrame:
    """Parse the given shops' pages, replacing each page's HTML with a ``cards`` array.

    Pages are parsed in small batches within their input partition, so HTML is neither shuffled nor
    accumulated in memory. Deduplication is best effort: each task skips duplicates of the last
    ``PAGE_CACHE_SIZE`` pages it saw, so duplicates that are further apart or in other tasks remain.
    Malformed input never fails the job: an unparseable field becomes null, and a malformed page
    yields whichever cards can be parsed.
    """
    cards_field = pa.field("cards", pa.list_(card_type))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = {shop.name: reader(shop) for shop in shops}
        recent_keys = OrderedDict()
        for batch in batches:
            is_new = []
            for key in zip(
                *(batch[name].to_pylist() for name in PAGE_KEY), strict=True
            ):
                is_new.append(key not in recent_keys)
                recent_keys[key] = None
                recent_keys.move_to_end(key)
                if len(recent_keys) > PAGE_CACHE_SIZE:
                    recent_keys.popitem(last=False)
            new_pages = batch.filter(pa.array(is_new, pa.bool_()))
            cards = (
                parsers[page["source"]].cards(page["html"], page["url"])
                for page in new_pages.select(["source", "html", "url"]).to_pylist()
            )
            yield from append_column_in_slices(
                new_pages.select(_PAGE_COLUMNS), cards_field, cards
            )

    shop_pages = pages.where(_is_from_shops(shops))
    page_fields = [pages.schema[name] for name in _PAGE_COLUMNS]
    schema = StructType(page_fields).add("cards", from_arrow_type(cards_field.type))
    # A page may have been truncated in the middle of a multi-byte character.
    utf8_cols = (F.make_valid_utf8(name).alias(name) for name in ("url", "html"))
    return map_slices(
        shop_pages.select(*_PAGE_COLUMNS, *utf8_cols), parse_batches, schema
    )


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per card, with a 1-based ``card_pos``."""
    cards = parsed_pages.select(
        *_PAGE_COLUMNS, F.posexplode("cards").alias("index", "card")
    )
    return cards.select(
        *_PAGE_COLUMNS, (F.col("index") + 1).alias("card_pos"), "card.*"
    )


def _is_from_shops(shops: Iterable[Shop]) -> Column:
    return F.col("source").isin([shop.name for shop in shops])


def _field_if_supported(field: str) -> Column:
    return F.when(
        _is_from_shops(shop for shop in SHOPS if field in shop.fields), F.col(field)
    )


def assemble_listings(cards: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each shop's card fields to the raw listing schema, preceded by the card position key.

    Concatenates prices split into whole and fractional parts, extracts the number from rating
    labels, and parses the five specs from the title. ``extra_cols`` are passed through.
    """
    price_whole = F.regexp_replace(_field_if_supported("price_whole"), r"\.\z", "")
    rating_is_label = _is_from_shops(shop for shop in SHOPS if shop.rating_is_label)
    rating = _field_if_supported("rating")
    listing_cols = {
        "price": F.coalesce(
            _field_if_supported("price"),
            F.concat(price_whole, F.lit("."), "price_fraction"),
        ),
        "rating": F.when(rating_is_label, F.substring_index(rating, " ", 1)).otherwise(
            rating
        ),
        "reviews_count": _field_if_supported("reviews_count"),
        **title_specs("name"),
    }
    listings = cards.where(F.col("source").isin(*SHOP_NAMES)).withColumns(listing_cols)
    return listings.select(*CARD_POSITION_KEY, *RAW_COLUMNS, *extra_cols)
