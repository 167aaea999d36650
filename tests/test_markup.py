"""Tests for parsing product cards from HTML, using synthetic valid and malformed pages."""

import tracemalloc
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.functions.markup import CardParser
from listingflow.shops import AMAZON, JUMIA, NOON, SHOPS, Field, Shop

URL = "https://shop.example/list/all"

AMAZON_PAGE = """
<div data-component-type="s-search-result" data-asin="X1">
  <img class="s-image" src="/a1.jpg" alt="a > b"/>
  <a class="a-link-normal" href="#zoom"></a>
  <a class="s-line-clamp-4 a-link-normal" href="../a/1?x=1&amp;y=2&copy=3">
    <h2><span>HQV 250</span></h2></a>
  <span class="a-icon-alt"> 4.3&nbsp;of <b>5</b></span>
  <span class="a-size-base s-underline-text">17</span>
  <span class="a-price-whole">32,999<span>.</span></span>
  <span class="a-price-fraction">00</span></div>
<section data-component-type="s-search-result" data-asin="BANNER"></section>
<div data-component-type="s-search-result" data-asin></div>
<div data-component-type="s-search-result"></div>
"""


def parse_jumia_cards(html):
    return CardParser(JUMIA).cards(html, URL)


def test_parses_noon_card():
    html = """<div data-qa="plp-product-box"><a href="/n/1"><img src="/badge.svg">
        <img class="x_productImage_y" src="//img.example/1.jpg"><strong>Ships today</strong>
        <h2 data-qa="plp-product-box-name"> Kel&nbsp;<b>G</b>o\n 14&quot; </h2></a>
        <div data-qa="plp-product-box-price">EGP <strong>21,500</strong><strong>9</strong></div>
        </div>"""
    assert CardParser(NOON).cards(html, URL) == [
        {
            "name": 'Kel Go 14"',
            "price": "21,500",
            "url": "https://shop.example/n/1",
            "image": "https://img.example/1.jpg",
        }
    ]


def test_parses_amazon_cards():
    assert CardParser(AMAZON).cards(AMAZON_PAGE, URL) == [
        {
            "listing_id": "X1",
            "name": "HQV 250",
            "price_whole": "32,999.",
            "price_fraction": "00",
            "rating": " 4.3&nbsp;of <b>5</b>",
            "reviews_count": "17",
            "url": "https://shop.example/a/1?x=1&y=2&copy=3",
            "image": "https://shop.example/a1.jpg",
        },
        {"listing_id": ""},
        {"listing_id": None},
    ]


def test_ignores_scripts_styles_and_comments():
    card_html = '<article class="prd"></article>'
    ignored_html = f"<!-- {card_html} --><SCRIPT type=x>'{card_html}'</script ><style>{card_html}</style>"
    html = f'{ignored_html}<article class="prd"><h3 class="name">a{ignored_html}b < c</h3></article>'
    assert parse_jumia_cards(html) == [{"name": "ab < c"}]


def test_tag_and_attribute_names_ignore_case_but_classes_match_exactly():
    html = """<ARTICLE CLASS=prd><A Class='core' HREF=/j/1/></A></ARTICLE>
        <article class="PRD"></article><article class="prd-banner"></article>"""
    assert parse_jumia_cards(html) == [{"url": "https://shop.example/j/1/"}]


@pytest.mark.parametrize(
    "attribute, link",
    [
        ("", None),
        ('src=" "', None),
        ('src="http://[broken"', None),
        ('src="data:image/svg+xml,%3Csvg%2F%3E"', "data:image/svg+xml,%3Csvg%2F%3E"),
        (
            'data-src="/wait" src=" x.jpg " src="/again"',
            "https://shop.example/list/x.jpg",
        ),
    ],
)
def test_invalid_link_nulls_only_its_field(attribute, link):
    html = f'<article class="prd"><img class="img" {attribute}><div class="prc">5</div></article>'
    assert parse_jumia_cards(html) == [{"image": link, "price": "5"}]


@pytest.mark.parametrize(
    "ending", ["", "</b>", '<div class="prc', "<!-- x", "<script>x"]
)
def test_closes_open_elements_at_end_of_page(ending):
    assert parse_jumia_cards(f'<article class="prd"><h3 class="name">Cut{ending}') == [
        {"name": "Cut"}
    ]


def test_parses_nested_cards():
    html = '<article class="prd"><article class="prd"><h3 class="name">In</h3></article></article>'
    assert parse_jumia_cards(html + '<h3 class="name">Out</h3>') == [
        {"name": "In"},
        {"name": "In"},
    ]


def test_parses_custom_layout_from_shop_profile():
    menu_shop = Shop(
        "Menu",
        "nav li",
        {"name": Field("a"), "url": Field("a", "link", "href")},
        ("url",),
    )
    html = '<li><a href="/x">No</a></li><nav><ul><li><a href="/desks">Desks</a></li></ul></nav>'
    [card] = CardParser(menu_shop).cards(html, URL)
    assert card == {"name": "Desks", "url": "https://shop.example/desks"}


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="Unsupported selector"):
        CardParser(Shop("Odd", "ul > li", {}, ()))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.sampled_from(["", "/", "//", "https://a.example"]),
    st.text("/.?#=;:a-é", min_size=1),
)
def test_link_resolution_matches_urljoin(prefix, suffix):
    try:
        expected = urljoin(URL, prefix + suffix)
    except ValueError:
        expected = None
    [card] = parse_jumia_cards(
        f'<article class=prd><a class=core href="{prefix}{suffix}">'
    )
    assert card == {"url": expected}


@settings(database=None, deadline=None)
@given(st.integers(0, len(AMAZON_PAGE)), st.text("<>/=\"'&#;! -adiv", max_size=20))
def test_malformed_html_does_not_raise(offset, noise):
    for shop in SHOPS:
        CardParser(shop).cards(
            AMAZON_PAGE[:offset] + noise + AMAZON_PAGE[offset // 2 : offset], URL
        )


def test_uses_fallback_only_when_selector_has_no_match():
    shop = JUMIA.with_fallback("price", "p b").with_fallback("price", "i")
    cards = [
        "<i>3</i><p><b>2</b></p><div class=prc>1</div>",
        "<i>3</i><p><b>2</b></p>",
        "<i>3</i>",
    ]
    html = "".join(
        f"<article class=prd>{card}</article>" for card in [*cards, "<b>4</b>"]
    )
    assert [card.get("price") for card in CardParser(shop).cards(html, URL)] == [
        *"123",
        None,
    ]


@pytest.mark.parametrize(
    "bulky", ["<script>{}</script>", "<style>{}</style>", "<!--{}-->", ""]
)
def test_parser_does_not_leak_memory_on_large_markup(bulky):
    parser = CardParser(JUMIA)
    padding_size = 20_000
    memory_usage = []
    tracemalloc.start()
    try:
        for n in range(400):
            padding = f"data:,{n}{'x' * padding_size}"
            image = "data:," if bulky else padding
            html = f'{bulky.format(padding)}<article class="prd"><img class="img" src="{image}">'
            assert parser.cards(html, URL) == [{"image": image}]
            memory_usage.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    # Use page 200 as the baseline: by then, ``urljoin`` has filled its cache of the last 128 URLs.
    assert memory_usage[-1] - memory_usage[200] < 2 * padding_size


def test_unclosed_cards_use_memory_linear_in_page_size():
    # Synthetic page in which no card has a closing tag.
    names = [f"Go {n}" for n in range(800)]
    html = "".join(
        f'<article class="prd"><h3 class="name">{name}</h3>' for name in names
    )
    tracemalloc.start()
    try:
        cards = CardParser(JUMIA).cards(html, "https://shop.example/")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [card["name"] for card in cards] == names
    assert peak_bytes < 30 * len(html)
