"""Hand-calculated test cases covering ties, nulls and boundary values in report and analysis queries."""

from collections import Counter
from datetime import date

import pytest

from listingflow.queries import get_queries_by_name
from tests.support import at, make_listing, collect_tuples, write_tables

LISTING_URL = "https://shop.example/a"
LAPTOP_CONFIG = ("verlano", "intel core i7", "16gb", "512gb ssd")
WEEKS = [at(weeks=n).date() for n in range(4)]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and compares the selected columns with the expected rows.

    Row order is ignored, and floats in the result are rounded to 6 decimal places.
    """

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], rows=(), **tables: list
    ) -> None:
        result_df = get_queries_by_name()[query_name](
            spark, write_tables(tmp_path, raw_listings=rows, **tables)
        )
        actual = Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_tuples(result_df.select(*columns.split()))
        )
        assert actual == Counter(expected)

    return assert_query_result


def card(
    crawl_id: int, page_no: int, card_pos: int, name: str | None, **overrides
) -> dict:
    key_fields = {"crawl_id": crawl_id, "page_no": page_no, "card_pos": card_pos}
    return {
        **key_fields,
        "source": "Noon",
        "name": name,
        "fetched_at": at(),
        **overrides,
    }


def make_observation(
    row_id: int, price: float, url: str = LISTING_URL, source: str = "Noon", **offset
) -> dict:
    return make_listing(
        row_id, price=str(price), url=url, source=source, scraped_at=at(**offset)
    )


def test_unseen_listings(check):
    names = ["Go", "go", "Go ", "Air", None, ""]
    cards = [card(1, 1, position, name) for position, name in enumerate(names, 1)]
    keys = [
        ("Noon", "Go"),
        ("Noon", "Go"),
        ("Jumia", "Air"),
        ("Noon", None),
        ("Noon", ""),
    ]
    seen_keys = [(*key, at(), at()) for key in keys]
    expected = [(2, "go"), (3, "Go "), (4, "Air"), (5, None), (6, None)]
    check(
        "unseen_listings",
        "card_pos card_key",
        expected,
        cards=cards * 2,
        seen_keys=seen_keys,
    )


def test_crawl_depth(check):
    cards = [
        card(1, 1, 1, "A"),
        card(1, 1, 2, "B"),
        card(1, 2, 1, "A"),
        card(1, 3, 1, "C"),
    ]
    cards += [card(2, 0, 1, "A"), card(2, 1, 1, "A"), card(2, 2, 1, None)]
    check(
        "crawl_depth", "*", [("Noon", 1, 2, 3, 0.75), ("Noon", 3, 1, 1, 1)], cards=cards
    )


def test_concatenated_price_range_does_not_skew_median(check):
    rows = [
        make_listing(1, price="20,000"),
        make_listing(2, price="EGP 20,000 - EGP 22,000"),
    ]
    check(
        "cheapest_credible_offer",
        "row_id median_price passed_over",
        [(1, 20000, 0)],
        rows,
    )


def test_cheapest_credible_offer_accepts_exactly_half_the_median(check):
    prices = ["0", "49.99", "50", "50", "100", "120", "130", "140", "150"]
    rows = [make_listing(n, price=price) for n, price in enumerate(prices)]
    rows += [make_listing(20, price="0", ram="8GB"), make_listing(21, brand=None)]
    check(
        "cheapest_credible_offer",
        "row_id median_price passed_over",
        [(2, 100, 2)],
        rows,
    )


def test_consensus_specs(check):
    observed_specs = [("16GB", "Kel"), ("16gb ", "Zed"), ("8GB", None)]
    rows = [
        make_observation(n, 9, days=-n)
        | {"ram": ram, "brand": brand, "processor": None, "storage": ""}
        for n, (ram, brand) in enumerate(observed_specs)
    ]
    expected = [("ram", "16gb", 2, 0.666667), ("brand", "kel", 1, 0.5)]
    check("consensus_specs", "spec value votes agreement", expected, rows)


def test_family_counts(check):
    rows = [make_listing(1), make_listing(2, processor="CORE I7-1355U", gpu="rtx4060")]
    rows += [
        make_listing(3, processor=" Zed 9 "),
        make_listing(4, processor=None),
        make_listing(5, price=None),
    ]
    expected = [("processor", "Intel Core i7", 2), ("processor", "Zed 9", 1)]
    check("family_counts", "*", [*expected, ("gpu", "NVIDIA RTX 40-series", 1)], rows)


def test_price_snapshot(check):
    rows = [
        make_listing(1, price="0"),
        make_listing(2, price="999"),
        make_listing(3, price="call us"),
    ]
    rows += [make_listing(n, price=f"{n}.004", brand=None) for n in (10, 15, 40)]
    check("price_snapshot", "*", [(4, 0, 12.5, 40)], rows)


def test_top_brands(check):
    brands = [" ZED", "zed", *"gfedcba", None, "nan", "NaN", "nan"]
    rows = [make_listing(n, brand=brand, ram=None) for n, brand in enumerate(brands)]
    expected = [
        (1, "Zed", 2),
        (2, "A", 1),
        (3, "B", 1),
        (4, "C", 1),
        (5, "D", 1),
        (6, "E", 1),
    ]
    check("top_brands", "*", expected, rows)


def test_listing_preview(check):
    names = [None, "", " ", "🔥" * 65, "x" * 66, "sixth"]
    rows = [make_listing(n, name=name) for n, name in enumerate(names, 1)]
    rows += [make_listing(n, name="Go", source=None) for n in range(7, 13)]
    titles = [
        "Unknown",
        "Unknown",
        " ",
        "🔥" * 65,
        "x" * 65 + "...",
        "sixth",
        *["Go"] * 4,
    ]
    expected = [("merged", position, title) for position, title in enumerate(titles, 1)]
    expected += [
        ("site", position, title) for position, title in enumerate(titles[:5], 1)
    ]
    check("listing_preview", "preview place short_title", expected, rows)


def test_selector_health(spark, tmp_path):
    ratings_by_day = {0: ["4", "5"], 7: ["4", ""], 8: [None, None], 16: [None, None]}
    cards = [
        card(day, 1, position, "Go", rating=rating, fetched_at=at(days=day))
        for day, ratings in ratings_by_day.items()
        for position, rating in enumerate(ratings)
    ]
    health_df = get_queries_by_name()["selector_health"](
        spark, write_tables(tmp_path, cards=cards + cards[:1])
    )
    rating_health_df = health_df.where("field = 'rating'").orderBy("fetch_date")
    assert collect_tuples(
        rating_health_df.select("card_count", "fill_rate", "usual_rate", "alert")
    ) == [
        (2, 1, None, False),
        (2, 0.5, 1, False),
        (2, 0, 0.5, True),
        (2, 0, None, False),
    ]


def test_unmapped_specs(check):
    rows = [
        make_listing(4, processor="Zed  9"),
        make_listing(3, processor=" zed 9", source="Jumia"),
    ]
    rows += [
        make_listing(5, processor="ZED 9", source=None),
        make_listing(6, processor="nan", gpu="Pix"),
    ]
    rows += [make_listing(1, processor="Zed 9", price=None), make_listing(2)]
    check(
        "unmapped_specs",
        "*",
        [("processor", "zed 9", 3, 2, 3), ("gpu", "pix", 1, 1, 6)],
        rows,
    )


def test_spec_conflicts(check):
    rows = [
        make_listing(1, name="Go, 8GB RAM, 512GB SSD, Intel Core i7-1355U"),
        make_listing(2, name='Go 14", 16GB RAM, AMD Ryzen 5 7520U', screen_size="15.6"),
        make_listing(3, name="Go, 16GB RAM"),
        make_listing(4, name="Go, 8GB RAM", ram=None),
    ]
    expected = [(1, "Noon", True, False, None, False, None)]
    expected += [(2, "Noon", False, None, True, True, None)]
    check("spec_conflicts", "*", expected, rows)


def test_dedup_collisions(check):
    rows = [
        make_listing(2, model_name="Go", price="5"),
        make_listing(1, model_name=" GO", price="5"),
    ]
    rows += [
        make_listing(3, model_name="Air", price="9", source="Jumia"),
        make_listing(4, price="7"),
    ]
    rows += [
        make_listing(5, ram="8GB", model_name="Go"),
        make_listing(6, ram="8GB", source="Jumia"),
    ]
    check("dedup_collisions", "*", [(*LAPTOP_CONFIG, 4, 2, 0, 0, 2, 1, 5, 9)], rows)


def test_frequent_unparsed_terms(check):
    names = [
        "Zed-9 zed 9",
        "ZED 9",
        "Pix 2",
        "zed 9 Ryzen 5 7520U",
        None,
        *["Go"] * 197,
    ]
    rows = [make_listing(n, name=name) for n, name in enumerate(names)]
    check("frequent_unparsed_terms", "*", [("zed 9", 2, 200)], rows)


def test_cross_site_prices(check):
    rows = [
        make_observation(1, 10, source="Jumia"),
        make_observation(2, 80, source="Jumia", days=1),
        make_observation(3, 100),
    ]
    rows += [
        make_observation(4, 80, source="Amazon"),
        make_observation(5, 1, source="Other"),
        make_listing(6, ram="8GB"),
    ]
    check(
        "cross_site_prices",
        "*",
        [(*LAPTOP_CONFIG, 100, 80, 80, "Amazon", 20, 0.2)],
        rows,
    )


def test_price_cube(spark, tmp_path):
    rows = [
        make_listing(1, price="10"),
        make_listing(2, price="20"),
        make_listing(3, price="90", brand=None),
    ]
    cube_df = get_queries_by_name()["price_cube"](
        spark, write_tables(tmp_path, raw_listings=rows)
    )
    assert cube_df.count() == 8 * 2 + 8
    by_brand_df = cube_df.where("source = 'ALL' AND processor = 'ALL' AND gpu = 'ALL'")
    assert sorted(collect_tuples(by_brand_df.drop("source", "processor", "gpu"))) == [
        (0b1011, "Not Specified", 1, 90, 90, 90, 90),
        (0b1011, "verlano", 2, 10, 15, 15, 20),
        (0b1111, "ALL", 3, 10, 20, 40, 90),
    ]


def test_price_outliers(check):
    prices_by_cpu = {
        "Wide": [90, 100, 100, 110, 200],
        "Few": [1, 100, 101, 900],
        "Flat": [5] * 4 + [9],
    }
    cpu_price_pairs = [
        (cpu, price) for cpu, prices in prices_by_cpu.items() for price in prices
    ]
    rows = [
        make_listing(n, processor=cpu, price=str(price))
        for n, (cpu, price) in enumerate(cpu_price_pairs)
    ]
    check(
        "price_outliers", "row_id median_price peers score", [(4, 100, 5, 6.745)], rows
    )


def test_top_rated_offers(check):
    offers = [("5", "5", 9), ("4.5", "80", 9), ("4.5", "80", 8), ("2", "20", 9)]
    offers += [("43", "9", 9), ("5", "0", 9), (None, "9", 9)]
    rows = [
        make_listing(n, rating=rating, reviews_count=reviews_count, price=str(price))
        for n, (rating, reviews_count, price) in enumerate(offers)
    ]
    expected = [(1, 2, 4.4), (2, 1, 4.4), (3, 0, 4.2), (4, 3, 3)]
    check("top_rated_offers", "place row_id score", expected, rows)


def test_price_history(check):
    rows = [
        make_observation(1, 7),
        make_observation(2, 100),
        make_observation(3, 100, f"{LISTING_URL}?ref=1", days=40),
        make_observation(4, 0, days=41),
    ]
    rows += [
        make_observation(5, 90, days=42),
        make_observation(6, 100, days=42, microseconds=1),
    ]
    drop_ts = at(days=42)
    rise_ts = at(days=42, microseconds=1)
    expected = [
        (at(), drop_ts, 100, None, 2),
        (drop_ts, rise_ts, 90, 100, 1),
        (rise_ts, None, 100, 90, 1),
    ]
    check(
        "price_history",
        "valid_from valid_to price previous_price sightings",
        expected,
        rows,
    )


def test_rival_prices_lookback_is_168_hours_inclusive(check):
    rows = [
        make_observation(1, 50, source="Jumia"),
        make_observation(2, 90, source="Jumia"),
        make_observation(3, 90, source="Amazon"),
    ]
    rows += [
        make_observation(4, 100, microseconds=-1),
        make_observation(5, 100, hours=168),
    ]
    rows += [make_observation(6, 100, hours=168, microseconds=1)]
    expected = [(1, 3, False), (2, 3, False), (3, 2, False), (5, 2, True)]
    expected += [(4, None, None), (6, None, None)]
    check("rival_prices", "row_id rival_row_id undercut", expected, rows)


def test_rival_prices_with_subsecond_observations_of_one_configuration(check):
    sources = ["Noon", "Jumia"]
    rows = [
        make_observation(n, 9000 - n, source=sources[n % 2], milliseconds=70 * n)
        for n in range(-1500, 1500)
    ]
    expected = [(n, n - 1 if n > -1500 else None) for n in range(-1500, 1500)]
    check("rival_prices", "row_id rival_row_id", expected, rows)


def test_catalogue_changes_across_an_empty_week(check):
    rows = [
        make_observation(1, 100),
        make_observation(2, 90, weeks=1),
        make_observation(3, 120, weeks=2, seconds=-1),
    ]
    rows += [make_observation(4, 95, weeks=3)]
    rows += [
        {**make_observation(5, 10), "ram": "8GB"},
        {**make_observation(6, 11, weeks=1), "ram": "8GB"},
    ]
    expected = [(WEEKS[1], "cheaper", 100, 90), (WEEKS[1], "dearer", 10, 11)]
    expected += [(WEEKS[2], "removed", 90, None), (WEEKS[2], "removed", 11, None)]
    expected += [(WEEKS[3], "added", None, 95)]
    check(
        "catalogue_changes",
        "week_start change_type old_price new_price",
        expected,
        rows,
    )


def test_price_index_ratio_bounds_are_inclusive(check):
    new_prices_by_url = {"a": 50, "b": 200, "c": 200, "d": 49.99, "e": 200.01}
    rows = [make_observation(n, 100, url) for n, url in enumerate(new_prices_by_url)]
    rows += [
        make_observation(n, price, url, weeks=1)
        for n, (url, price) in enumerate(new_prices_by_url.items(), 10)
    ]
    rows += [make_observation(20, 60, "a", weeks=3)]
    expected = [(WEEKS[0], 0, 1, 100), (WEEKS[1], 3, 1.259921, 125.992105)]
    expected += [(WEEKS[3], 0, 1, 125.992105)]
    check(
        "price_index",
        "week_start matched_listings weekly_factor index_value",
        expected,
        rows,
    )


def test_listing_churn_across_an_empty_week(check):
    rows = [
        make_observation(1, 9, "a"),
        make_observation(2, 9, "a"),
        make_observation(3, 9, "b"),
        make_observation(4, 9, "a", weeks=1),
    ]
    rows += [make_observation(5, 9, "b", weeks=3), make_observation(6, 9, "c", weeks=3)]
    weekly_counts = [(2, 2, 0, 0), (1, 0, 0, 1), (0, 0, 0, 1), (2, 1, 1, 0)]
    check(
        "listing_churn",
        "*",
        [("Noon", week, *counts) for week, counts in zip(WEEKS, weekly_counts)],
        rows,
    )


def test_price_warehouse_forward_fills_up_to_six_days(check):
    rows = [
        make_observation(1, 100),
        {**make_observation(2, 90, hours=1), "name": "Go 2"},
        make_observation(3, 80, days=9),
    ]
    expected = [
        (date(2025, 1, 6 + age_days), 90, age_days, "Go 2", at(hours=1))
        for age_days in range(7)
    ]
    expected += [(date(2025, 1, 15), 80, 0, "Verlano Go", at(days=9))]
    check(
        "price_warehouse", "offer_date price age_days name valid_from", expected, rows
    )
