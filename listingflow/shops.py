"""Scraping profiles for each shop's result pages. Adding a shop only requires a new profile."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

# Sentinel field name that refers to the card's container element.
CARD_CONTAINER = "card"


@dataclass(frozen=True)
class Field:
    """Extraction rule for one field of a product card.

    The value comes from the card's first descendant that matches the CSS ``selector``, or from the
    card itself if the selector is empty. ``read`` selects the element's visible text, its inner
    HTML, a raw attribute value or an attribute resolved as a URL. If the selector matches nothing
    in a card, the ``fallbacks`` are tried in order.
    """

    selector: str
    read: Literal["text", "markup", "attribute", "link"] = "text"
    attribute: str | None = None
    fallbacks: tuple[str, ...] = ()


@dataclass(frozen=True)
class Shop:
    """Scraping profile that describes a shop's page layout.

    The first non-empty ``key`` field identifies the product. If ``needs_key`` is set, a card
    without a key is treated as an advert. If ``rating_is_label`` is set, the rating is the first
    word of a label such as "4.3 of 5 stars". If the ``card`` selector matches nothing on a page,
    the ``card_fallbacks`` are tried in order.
    """

    name: str
    card: str
    fields: Mapping[str, Field]
    key: tuple[str, ...]
    needs_key: bool = False
    rating_is_label: bool = False
    card_fallbacks: tuple[str, ...] = ()

    def keys_only(self) -> "Shop":
        """Return a copy with only the product key fields, for faster parsing."""
        return replace(self, fields={name: self.fields[name] for name in self.key})

    def with_fallback(self, field_name: str, *selectors: str) -> "Shop":
        """Return a copy with extra fallback selectors for a field or for :data:`CARD_CONTAINER`."""
        if field_name == CARD_CONTAINER:
            return replace(self, card_fallbacks=(*self.card_fallbacks, *selectors))
        field = self.fields[field_name]
        updated_field = replace(field, fallbacks=(*field.fallbacks, *selectors))
        return replace(self, fields={**self.fields, field_name: updated_field})


# CSS selectors for the three shops' result pages.
NOON = Shop(
    name="Noon",
    card='[data-qa="plp-product-box"]',
    fields={
        "name": Field('[data-qa="plp-product-box-name"]'),
        "price": Field('[data-qa="plp-product-box-price"] strong'),
        "rating": Field(".RatingPreviewStar-module-scss-module__zCpaOG__textCtr"),
        "reviews_count": Field(
            ".RatingPreviewStar-module-scss-module__zCpaOG__countCtr span"
        ),
        "url": Field("a", "link", "href"),
        "image": Field('img[class*="productImage"]', "link", "src"),
    },
    key=("name",),
)

AMAZON = Shop(
    name="Amazon",
    card='div[data-component-type="s-search-result"]',
    fields={
        "listing_id": Field("", "attribute", "data-asin"),
        "name": Field("h2 span"),
        "price_whole": Field(".a-price-whole"),
        "price_fraction": Field(".a-price-fraction"),
        "rating": Field(".a-icon-alt", "markup"),
        "reviews_count": Field(".a-size-base.s-underline-text"),
        "url": Field("a.a-link-normal.s-line-clamp-4", "link", "href"),
        "image": Field("img.s-image", "link", "src"),
    },
    key=("listing_id",),
    needs_key=True,
    rating_is_label=True,
)

JUMIA = Shop(
    name="Jumia",
    card="article.prd",
    fields={
        "name": Field("h3.name"),
        "price": Field("div.prc"),
        "url": Field("a.core", "link", "href"),
        "image": Field("img.img", "link", "src"),
    },
    key=("url", "name"),
)

# Shop order in merged tables, also used as the tie-breaker for equal prices.
SHOPS = (NOON, AMAZON, JUMIA)
SHOP_NAMES = tuple(shop.name for shop in SHOPS)


def get_shops_by_name(names: Iterable[str]) -> tuple[Shop, ...]:
    """Return the shop profiles with the given names, in merge order."""
    requested = set(names)
    if unknown := requested.difference(SHOP_NAMES):
        raise ValueError(
            f"Unknown shops {sorted(unknown)}; choose from {list(SHOP_NAMES)}"
        )
    return tuple(shop for shop in SHOPS if shop.name in requested)
