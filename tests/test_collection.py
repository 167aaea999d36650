"""Tests for the stored-page jobs, against a reference parser and a page-by-page crawl replay."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from listingflow.cli import main
from listingflow.operators.cards import explode_cards, parse_pages
from listingflow.plans.gather import LINEAGE_COLUMNS
from listingflow.queries import get_queries_by_name, cleaning, collection
from listingflow.schema import (
    CATALOGUE_COLUMNS,
    INPUT_COLUMNS,
    CARD_POSITION_KEY,
    RAW_COLUMNS,
)
from listingflow.sources.csv_tables import NULL_TOKENS
from listingflow.sources.tables import table_path
from tests import brute_force
from tests.brute_force import SHOPS, position, product_key
from tests.odd_rows import NOON_CARD, NOON_PRICE
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_listing,
    read_report,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)


def select_columns(rows: list[dict], columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


@pytest.fixture(scope="module")
def crawled(tables):
    return brute_force.group_cards_by_crawl(tables["listing_pages"])


@pytest.fixture(scope="module")
def all_cards(crawled):
    return [
        card for pages in crawled.values() for cards in pages.values() for card in cards
    ]


@pytest.fixture(scope="module")
def cards_dir(tables, all_cards, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cards")
    return write_tables(folder, cards=all_cards, brand_names=tables["brand_names"])


@pytest.fixture(scope="module")
def assembled(cards_dir):
    return {position(row): row for row in run_sql("listing_assemble", cards_dir)}


@pytest.fixture(scope="module")
def collected(tables, crawled, assembled):
    """Return the raw listings of all crawls, in merge order."""
    page_limits = {crawl["crawl_id"]: crawl["max_pages"] for crawl in tables["crawls"]}
    listings = [
        assembled[position(card)]
        for (crawl_id, _), pages in crawled.items()
        for card in brute_force.replay_crawl(pages, page_limits.get(crawl_id) or 9999)
    ]
    return sorted(listings, key=lambda row: (brute_force.shop_rank(row), position(row)))


@pytest.mark.parametrize("shop", SHOPS)
def test_cards_match_reference_parser(spark, data_dir, all_cards, shop):
    result_df = get_queries_by_name()[f"cards_{shop.lower()}"](spark, data_dir)
    assert_same_rows(
        result_df,
        select_columns(
            [c for c in all_cards if c["source"] == shop], result_df.columns
        ),
    )


def expected_page_stats(pages: dict[int, list[dict]], page_no: int) -> dict:
    keys = [product_key(card) for card in pages[page_no]]
    seen_keys = {
        product_key(card) for n, cards in pages.items() if n < page_no for card in cards
    }
    new_keys = set(keys) - seen_keys - {None}
    return {
        "cards_found": len(keys),
        "keyless_cards": keys.count(None),
        "new_keys": len(new_keys),
    }


def test_stream_listings_matches_reference(spark, data_dir, all_cards, assembled):
    expected = [
        {**assembled[position(card)], "fetched_at": card["fetched_at"]}
        for card in all_cards
        if card["source"] != "Amazon" or card["listing_id"]
    ]
    assert_same_rows(
        get_queries_by_name()["stream_listings"](spark, data_dir), expected
    )


def test_pages_to_catalogue_matches_reference(
    spark, data_dir, cards_dir, all_cards, collected, tmp_path
):
    derived = {position(row): row for row in run_sql("derive_model", cards_dir)}
    raw_listings = [
        make_listing(
            row_id, **{k: None if v in NULL_TOKENS else v for k, v in row.items()}
        )
        | derived[position(row)]
        for row_id, row in enumerate(collected)
    ]
    cleaned = run_sql(
        "clean_listings", write_tables(tmp_path / "raw", raw_listings=raw_listings)
    )
    expected = select_columns(
        [collected[row["row_id"]] | row for row in cleaned],
        CARD_POSITION_KEY + CATALOGUE_COLUMNS,
    )
    assert_same_rows(
        cleaning.pages_to_catalogue(spark, data_dir, str(tmp_path / "out")), expected
    )
    report = read_report(tmp_path / "out")
    assert report["collection"][0]["cards"] == len(all_cards)
    assert report["input"][0]["total_rows"] == len(collected)


def test_feeds_to_history_ingests_all_feeds(
    spark, tables, data_dir, all_cards, collected, tmp_path
):
    def build_feed_rows(
        feed: str, listings: list[dict], cards: list[dict]
    ) -> list[dict]:
        timestamps = {
            position(card): (card["fetched_at"], card["stored_at"]) for card in cards
        }
        return [
            {
                name: None if row[name] in NULL_TOKENS else row[name]
                for name in RAW_COLUMNS
            }
            | {
                "origin": (feed, *position(row)),
                "times": timestamps[position(row)],
                "header": [],
            }
            for row in listings
        ]

    pages_by_key = {
        (page["crawl_id"], page["page_no"]): page for page in tables["listing_pages"]
    }
    rows = build_feed_rows(
        "pages", collected, [pages_by_key[position(c)[:2]] | c for c in all_cards]
    )
    retained_positions = set(map(position, run_sql("crawl_cutoff", data_dir)))
    card_listings = [
        row
        for row in run_sql("listing_assemble", data_dir)
        if position(row) in retained_positions
    ]
    rows += build_feed_rows("cards", card_listings, tables["cards"])
    files_by_id_desc = sorted(
        tables["listing_files"], key=lambda file: -file["file_id"]
    )
    for file in {file["content"]: file for file in files_by_id_desc}.values():
        for record in brute_force.parse_export_records(file):
            origin = "files", file["file_id"], 0, record["record_no"]
            if not record["overlong"]:
                rows.append(
                    {**record, "origin": origin, "times": [file["stored_at"]] * 2}
                )
    rows = dict(enumerate(sorted(rows, key=lambda row: row["origin"]), start=1))

    titles = [{"crawl_id": row_id, "name": row["name"]} for row_id, row in rows.items()]
    titles_dir = write_tables(
        tmp_path / "titles", cards=titles, brand_names=tables["brand_names"]
    )
    expected = []
    for derived in run_sql("derive_model", titles_dir):
        row = rows[derived["crawl_id"]]
        row |= {
            n: derived[n] for n in ("brand", "model_name") if n not in row["header"]
        }
        values = (
            *row["origin"],
            derived["crawl_id"],
            *map(row.get, INPUT_COLUMNS),
            *row["times"],
        )
        columns = *LINEAGE_COLUMNS, "row_id", *INPUT_COLUMNS, "scraped_at", "stored_at"
        expected.append(dict(zip(columns, values, strict=True)))
    assert_same_rows(
        collection.feeds_to_history(spark, data_dir, str(tmp_path)), expected
    )
    assert records(cleaning.parse_price(spark, str(tmp_path)))


@pytest.mark.parametrize("cap, titles", [([], "ABC"), (["--max-pages", "2"], "AB")])
def test_collect_and_gather_run_without_crawls_table_and_respect_max_pages(
    spark, tmp_path, cap, titles
):
    page_rows = [
        (
            1,
            "Noon",
            n,
            "https://shop.example/",
            NOON_CARD.format(title, NOON_PRICE),
            at(),
            at(),
        )
        for n, title in enumerate("ABC", start=1)
    ]
    data_dir = write_tables(tmp_path, listing_pages=page_rows, brand_names=[])
    pages_path = table_path(data_dir, "listing_pages")
    brand_names_path = table_path(data_dir, "brand_names")
    main(["collect", pages_path, str(tmp_path / "collected"), *cap])
    main(
        [
            "gather",
            brand_names_path,
            str(tmp_path / "gathered"),
            "--pages",
            pages_path,
            *cap,
        ]
    )
    collect_report = read_report(tmp_path / "collected")
    gather_report = read_report(tmp_path / "gathered")
    for report in (collect_report, gather_report):
        merged = (row for row in report["preview"] if row["preview"] == "merged")
        assert "".join(row["short_title"] for row in merged) == titles
    assert gather_report["skipped_feed"] == [{"feed": "cards"}, {"feed": "files"}]


def test_parses_page_truncated_inside_multibyte_character(spark):
    # Synthetic HTML that ends with the first byte of a two-byte UTF-8 character.
    truncated_html = F.lit(NOON_CARD.partition("{}")[0].encode() + b"Kel \xd9").cast(
        "string"
    )
    page_df = create_df(
        spark,
        "listing_pages",
        [(1, "Noon", 1, "https://shop.example/", "", at(), at())],
    )
    cards_df = explode_cards(parse_pages(page_df.withColumn("html", truncated_html)))
    assert collect_tuples(cards_df.select("name")) == [
        ("Kel \N{REPLACEMENT CHARACTER}",)
    ]


def write_single_page_inputs(folder, *titles: str) -> list[str]:
    html = "".join(NOON_CARD.format(title, NOON_PRICE) for title in titles)
    pages = [(1, "Noon", 1, "https://shop.example/", html, at(), at())]
    data_dir = write_tables(folder, listing_pages=pages, brand_names=[])
    return [table_path(data_dir, name) for name in ("listing_pages", "brand_names")]
