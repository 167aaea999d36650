"""Brute-force reference implementations of jobs that SQL cannot express, using stdlib parsers."""

import csv
import io
import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import count
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from listingflow.schema import CARD_FIELDS, INPUT_COLUMNS, CARD_POSITION_KEY
from listingflow.sources.csv_tables import NULL_TOKENS

SHOPS = ["Noon", "Amazon", "Jumia"]
RATING_CLASS_PREFIX = "RatingPreviewStar-module-scss-module__zCpaOG__"


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def _select(parent: Element, path: str, *classes: str) -> list[Element]:
    matches = parent.findall(f".//{path}")
    return [
        element
        for element in matches
        if set(classes) <= set(element.get("class", "").split())
    ]


def parse_page_cards(page: dict) -> list[dict]:
    """Parse a page's product cards into rows of the cards table."""

    def extract_text(elements):
        return " ".join("".join(elements[0].itertext()).split()) if elements else None

    def extract_url(elements, attribute):
        raw_url = elements[0].get(attribute, "").strip() if elements else ""
        return urljoin(page["url"], raw_url) if raw_url else None

    def parse_noon_card(card):
        images = [
            img
            for img in _select(card, "img")
            if "productImage" in img.get("class", "")
        ]
        count_containers = _select(card, "*", RATING_CLASS_PREFIX + "countCtr")
        return {
            "name": extract_text(_select(card, "*[@data-qa='plp-product-box-name']")),
            "price": extract_text(
                _select(card, "*[@data-qa='plp-product-box-price']//strong")
            ),
            "rating": extract_text(_select(card, "*", RATING_CLASS_PREFIX + "textCtr")),
            "reviews_count": extract_text(
                [
                    span
                    for container in count_containers
                    for span in _select(container, "span")
                ]
            ),
            "url": extract_url(_select(card, "a"), "href"),
            "image": extract_url(images, "src"),
        }

    def parse_amazon_card(card):
        rating_labels = _select(card, "*", "a-icon-alt")
        return {
            "listing_id": card.get("data-asin"),
            "name": extract_text(_select(card, "h2//span")),
            "price_whole": extract_text(_select(card, "*", "a-price-whole")),
            "price_fraction": extract_text(_select(card, "*", "a-price-fraction")),
            "rating": "".join(rating_labels[0].itertext()) if rating_labels else None,
            "reviews_count": extract_text(
                _select(card, "*", "a-size-base", "s-underline-text")
            ),
            "url": extract_url(
                _select(card, "a", "a-link-normal", "s-line-clamp-4"), "href"
            ),
            "image": extract_url(_select(card, "img", "s-image"), "src"),
        }

    def parse_jumia_card(card):
        return {
            "name": extract_text(_select(card, "h3", "name")),
            "price": extract_text(_select(card, "div", "prc")),
            "url": extract_url(_select(card, "a", "core"), "href"),
            "image": extract_url(_select(card, "img", "img"), "src"),
        }

    root = _HtmlTreeBuilder(page["html"] or "").open[0]
    cards = {
        "Noon": map(parse_noon_card, _select(root, "*[@data-qa='plp-product-box']")),
        "Amazon": map(
            parse_amazon_card,
            _select(root, "div[@data-component-type='s-search-result']"),
        ),
        "Jumia": map(parse_jumia_card, _select(root, "article", "prd")),
    }[page["source"]]
    defaults = {**page, **dict.fromkeys(CARD_FIELDS)}
    return [
        {**defaults, "card_pos": card_pos, **card}
        for card_pos, card in enumerate(cards, start=1)
    ]


def group_cards_by_crawl(
    pages: list[dict],
) -> dict[tuple[int, str], dict[int, list[dict]]]:
    """Parse the stored pages and group their cards by crawl and page number."""
    crawls = defaultdict(dict)
    for page in pages:
        if page["source"] in SHOPS:
            crawls[page["crawl_id"], page["source"]][page["page_no"]] = (
                parse_page_cards(page)
            )
    return dict(crawls)


def product_key(card: dict) -> str | None:
    url_or_name = card["url"] or card["name"]
    key_by_source = {
        "Noon": card["name"],
        "Amazon": card["listing_id"],
        "Jumia": url_or_name,
    }
    return key_by_source[card["source"]] or None


def position(card: dict) -> tuple:
    return tuple(card[name] for name in CARD_POSITION_KEY)


def replay_crawl(pages: dict[int, list[dict]], max_pages: int) -> list[dict]:
    """Simulate a collector visiting the pages in order and return the cards it collects."""
    cards_by_key = {}
    for page_no in count(1):
        seen_keys = {key for key in cards_by_key if isinstance(key, str)}
        page_cards = pages.get(page_no, []) if page_no <= max_pages else []
        for card in page_cards:
            if product_key(card) or card["source"] != "Amazon":
                cards_by_key.setdefault(product_key(card) or position(card), card)
        if set(map(product_key, page_cards)) <= seen_keys | {None}:
            return list(cards_by_key.values())


def parse_export_lines(export: dict) -> list[list[str]]:
    lines = io.StringIO(export["content"].removeprefix("\ufeff"), newline="")
    return [fields for fields in csv.reader(lines) if fields]


def parse_export_records(export: dict) -> list[dict]:
    """Parse an export into records, each with its ``header`` and an ``overlong`` flag."""
    header, *rows = parse_export_lines(export) or [[]]
    return [
        {
            "file_id": export["file_id"],
            "record_no": record_no,
            **dict.fromkeys(INPUT_COLUMNS),
            **{
                k: v
                for k, v in zip(header, fields)
                if k in INPUT_COLUMNS and v not in NULL_TOKENS
            },
            "header": header,
            "overlong": len(fields) > len(header),
        }
        for record_no, fields in enumerate(rows, start=1)
    ]


def shop_rank(row: dict) -> int:
    return SHOPS.index(row["source"]) if row["source"] in SHOPS else len(SHOPS)


def tokenize_title(title: str) -> frozenset[str]:
    normalized = "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in title.lower()
    )
    return frozenset(re.findall(r"\S+", normalized))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node: dict = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }
