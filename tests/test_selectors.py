"""Tests that selectors relearned after a simulated layout change recover the missing data exactly."""

import re

import pyarrow.parquet as pq
import pytest

from listingflow.cli import main
from listingflow.shops import SHOP_NAMES
from listingflow.sources.tables import table_path
from tests.odd_rows import JUMIA_CARD
from tests.support import at, read_csv_folder, read_report, write_tables


def make_jumia_page(crawl_id: int, product_ids: range, **class_renames: str) -> tuple:
    html = "".join(
        JUMIA_CARD.format(f"/{n}", f"Kel {n}").replace("1,000", f"{n},000")
        for n in product_ids
    )
    for old_class, new_class in class_renames.items():
        html = html.replace(f'class="{old_class}"', f'class="bold {new_class}"')
    return (
        crawl_id,
        "Jumia",
        1,
        "https://shop.example/",
        html,
        at(days=crawl_id),
        at(days=crawl_id),
    )


def test_collect_parses_new_layout_with_learned_selectors(spark, tmp_path):
    old_page = make_jumia_page(1, range(1, 4))
    new_page = make_jumia_page(2, range(2, 5), prc="cost")
    data_dir = write_tables(tmp_path / "in", listing_pages=[old_page, new_page])
    pages_path = table_path(data_dir, "listing_pages")
    main(["relearn", pages_path, str(tmp_path / "learned")])
    [learned] = read_report(tmp_path / "learned")["selector"]
    assert (learned["field"], learned["hits"], learned["values"]) == ("price", 2, 3)
    selectors_path = str(tmp_path / "learned" / "selectors")
    main(["collect", pages_path, str(tmp_path / "out"), "--selectors", selectors_path])
    prices = [
        row["price"] for row in read_csv_folder(tmp_path / "out" / "listings_csv")
    ]
    assert prices == [f"EGP {n},000" for n in (1, 2, 3, 2, 3, 4)]


def test_relearns_renamed_card_selector_for_each_shop(spark, samples, tmp_path):
    earlier_pages = pq.read_table(
        samples / "sf0.01" / "listing_pages.parquet"
    ).to_pylist()
    later_pages = [
        {**p, "crawl_id": -1 - p["crawl_id"], "fetched_at": at(weeks=20)}
        for p in earlier_pages
    ]
    card_class_re = re.compile(
        r"(?<![\w-])(prd|plp-product-box|s-search-result)(?![\w-])"
    )
    renamed_pages = [
        {**p, "html": p["html"] and card_class_re.sub(r"\1-v2", p["html"])}
        for p in later_pages
    ]
    before_path, after_path = (
        table_path(
            write_tables(tmp_path / name, listing_pages=earlier_pages + pages),
            "listing_pages",
        )
        for name, pages in {"before": later_pages, "after": renamed_pages}.items()
    )
    main(["relearn", after_path, str(tmp_path / "learned")])
    learned = read_report(tmp_path / "learned")["selector"]
    assert {row["source"] for row in learned if row["field"] == "card"} == set(
        SHOP_NAMES
    )
    selectors_path = str(tmp_path / "learned" / "selectors")
    # Both runs use the learned selectors, which also fix the sample's week of renamed ratings.
    main(
        [
            "collect",
            before_path,
            str(tmp_path / "original"),
            "--selectors",
            selectors_path,
        ]
    )
    main(
        ["collect", after_path, str(tmp_path / "mended"), "--selectors", selectors_path]
    )
    expected = read_csv_folder(tmp_path / "original" / "listings_csv")
    assert read_csv_folder(tmp_path / "mended" / "listings_csv") == expected
