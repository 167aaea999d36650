"""Tests for medians, approximate aggregates and fitted price levels against exact references."""

import math
import random
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from listingflow.operators.market import find_best_value_offers
from listingflow.operators.offers import get_comparable_sightings
from listingflow.operators.ordering import summarise_distribution, add_row_numbers
from listingflow.operators.price_levels import estimate_site_price_levels
from listingflow.operators.trends import QUANTILES
from listingflow.queries import prices, quality
from listingflow.sources.tables import load
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_listing,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("max_values", [3, 1000])
def test_medians_are_exact(spark, max_values):
    rng = random.Random(1)
    groups = {
        "single": [5.0],
        "far apart": [0.0, 1e300],
        "signs": [-3.0, -1.0, 0.0, 2.0],
        "one band": [30000 + rng.random() for _ in range(500)],
        "one band and outliers": [
            1e300,
            0.0,
            7.0,
            *(30000 + n / 1e6 for n in range(400)),
        ],
        None: [float(rng.choice([1, 1, 1, 2, 50000])) for _ in range(301)],
    }
    df = create_df(
        spark, "kind string, x double", [(k, x) for k in groups for x in groups[k]]
    )
    expected = [
        {
            "kind": kind,
            "count": len(values),
            "min": min(values),
            "median": statistics.median(values),
            "mean": statistics.fmean(values),
            "max": max(values),
        }
        for kind, values in groups.items()
    ]
    result_df = summarise_distribution(
        df.repartition(3), ["kind"], "x", max_values=max_values
    )
    assert_same_rows(result_df, expected)
    expected_medians = {row["kind"]: row["median"] for row in expected}
    assert dict(collect_tuples(result_df.select("kind", "median"))) == expected_medians


def test_rows_are_numbered_across_partitions(spark):
    sorted_df = spark.range(1000).repartitionByRange(7, "id").sortWithinPartitions("id")
    numbered_df = add_row_numbers(sorted_df.where("id % 3 = 0"), "line")
    assert sorted(collect_tuples(numbered_df)) == list(
        enumerate(range(0, 1000, 3), start=1)
    )


def test_best_value_offers_match_brute_force_pareto_front(spark):
    rng = random.Random(4)
    offers = []
    for row_id in range(600):
        ram_gb = rng.randint(1, 23)
        storage_gb = rng.randint(1, 9)
        price = ram_gb + storage_gb + rng.randint(0, 3)
        offers.append((row_id, "Noon", rng.choice("ab"), ram_gb, storage_gb, price))

    def dominates(a: tuple, b: tuple) -> bool:
        return (
            a[2] == b[2]
            and a[3] >= b[3]
            and a[4] >= b[4]
            and a[5] <= b[5]
            and a[3:] != b[3:]
        )

    numeric_fields = "ram_gb double, storage_gb double, price double"
    offers_df = create_df(
        spark,
        f"row_id bigint, source string, processor string, {numeric_fields}",
        offers,
    )
    pareto_front = [
        offer
        for offer in offers
        if not any(dominates(other, offer) for other in offers)
    ]
    assert sorted(collect_tuples(find_best_value_offers(offers_df))) == pareto_front


def test_best_value_keeps_ties_and_drops_lower_spec_at_same_price(spark):
    expected = [(1, "a", 16, 512, 900), (2, "a", 16, 512, 900), (3, "a", 8, 1024, 900)]
    expected += [(4, "a", 8, 8, 899), (5, "b", 4, 128, 5000)]
    dominated = [(6, "a", 8, 512, 900), (7, "a", 16, 256, 900), (8, "a", 16, 512, 901)]
    schema = "row_id bigint, processor string, ram_gb double, storage_gb double, price double"
    offers_df = create_df(spark, schema, expected + dominated).selectExpr(
        "*", "'Noon' AS source"
    )
    assert (
        sorted(collect_tuples(find_best_value_offers(offers_df).drop("source")))
        == expected
    )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, tables, data_dir):
    parsed_rows = run_sql("parse_price", data_dir)
    valid_prices = {
        row["row_id"]: row["price"] for row in parsed_rows if row["status"] == "kept"
    }
    weekly_prices = defaultdict(list)
    for row in tables["raw_listings"]:
        if row["row_id"] in valid_prices and row["source"] is not None:
            day = row["scraped_at"].date()
            weekly_prices[row["source"], day - timedelta(day.weekday())].append(
                valid_prices[row["row_id"]]
            )
    actual = records(prices.approx_price_quantiles(spark, data_dir))
    assert sorted((row["source"], row["week_start"]) for row in actual) == sorted(
        weekly_prices
    )
    for row in actual:
        values = sorted(weekly_prices[row["source"], row["week_start"]])
        assert row["listings"] == len(values)
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_distinct_listings_are_within_tolerance(spark, tables, data_dir):
    daily_urls = defaultdict(list)
    for row in tables["raw_listings"]:
        url = re.split("[?#]", row["url"] or "")[0]
        if url and row["source"] is not None:
            daily_urls[row["source"], row["scraped_at"].date()].append(url)
    actual = records(prices.approx_distinct_listings(spark, data_dir))
    row_counts = {
        (row["source"], row["scrape_date"]): row["row_count"] for row in actual
    }
    assert row_counts == {key: len(urls) for key, urls in daily_urls.items()}
    for row in actual:
        for column, window_days in (
            ("day_listings", 1),
            ("week_listings", 7),
            ("total_listings", math.inf),
        ):
            distinct_urls = {
                url
                for (source, day), urls in daily_urls.items()
                if source == row["source"]
                and 0 <= (row["scrape_date"] - day).days < window_days
                for url in urls
            }
            assert row[column] == pytest.approx(len(distinct_urls), rel=0.03, abs=2)


def test_reverted_price_increase_is_not_a_genuine_discount(spark, tmp_path):
    price_by_day = {
        0: "100",
        5: "150",
        6: "100",
        8: "80",
        9: "100",
        38: "90",
        39: "81",
        99: "9",
    }
    url = "https://shop.example/a"
    rows = [
        make_listing(n, price=price, url=url, scraped_at=at(days=n))
        for n, price in price_by_day.items()
    ]
    result_df = prices.genuine_discounts(
        spark, write_tables(tmp_path, raw_listings=rows)
    )
    assert sorted(
        collect_tuples(result_df.select("row_id", "recent_low", "genuine"))
    ) == [
        (6, 100, False),
        (8, 100, True),
        (38, 80, False),
        (39, 90, True),
        (99, 81, True),
    ]


def test_discount_lookback_includes_earlier_prices_from_same_day_and_hour(
    spark, tmp_path
):
    price_by_minute = {
        0: "100",
        1440: "50",
        1441: "100",
        1442: "80",
        44640: "70",
        44641: "60",
    }
    url = "https://shop.example/a"
    rows = [
        make_listing(n, price=p, url=url, scraped_at=at(minutes=n))
        for n, p in price_by_minute.items()
    ]
    result_df = prices.genuine_discounts(
        spark, write_tables(tmp_path, raw_listings=rows)
    )
    assert sorted(
        collect_tuples(result_df.select("row_id", "recent_low", "genuine"))
    ) == [
        (1440, 100, True),
        (1442, 50, False),
        (44640, 50, False),
        (44641, 70, True),
    ]


def test_day_without_rows_raises_alert(spark, tmp_path):
    shop_days = [("Noon", 0), ("Noon", 2), ("Jumia", 1), (None, 7)]
    rows = [
        make_listing(n, source=shop, scraped_at=at(days=day))
        for n, (shop, day) in enumerate(shop_days)
    ]
    daily_df = quality.collection_gaps(spark, write_tables(tmp_path, raw_listings=rows))
    assert daily_df.count() == 6
    alerts_df = daily_df.where("alert").select("source", "scrape_date")
    assert sorted(collect_tuples(alerts_df)) == [
        ("Jumia", at(days=2).date()),
        ("Noon", at(days=1).date()),
    ]


def least_squares_levels(data_dir: str) -> list[dict]:
    """Fit reference price levels by dense regression, one column per configuration and shop-week."""
    prices_by_cell = defaultdict(list)
    for row in run_sql("sightings", data_dir):
        if row["comparable"]:
            shop_week = row["source"], row["week_start"]
            prices_by_cell[tuple(row["contest"]), shop_week].append(row["price"])
    shop_weeks = sorted({shop_week for _, shop_week in prices_by_cell})
    features = [*shop_weeks, *{configuration for configuration, _ in prices_by_cell}]
    design_matrix = [
        [feature in cell for feature in features] for cell in prices_by_cell
    ]
    targets = [
        math.log(statistics.median(values)) for values in prices_by_cell.values()
    ]
    ridge_penalty = np.eye(len(shop_weeks), len(features))
    effects = np.linalg.lstsq(
        np.vstack([design_matrix, ridge_penalty]), targets + [0] * len(shop_weeks)
    )[0]
    return [
        {
            "source": source,
            "week_start": week,
            "configurations": sum(
                shop_week == (source, week) for _, shop_week in prices_by_cell
            ),
            "price_level": math.exp(effect),
        }
        for (source, week), effect in zip(shop_weeks, effects)
    ]


def test_price_levels_match_least_squares_solution(spark, data_dir, empty_dir):
    assert_same_rows(
        prices.site_price_levels(spark, data_dir), least_squares_levels(data_dir)
    )
    assert prices.site_price_levels(spark, empty_dir).isEmpty()


def test_iterative_price_level_solver_matches_least_squares_solution(spark, tmp_path):
    shop_weeks = [("Noon", 0), ("Noon", 1), ("Jumia", 1)]
    rows = [
        make_listing(
            n,
            price=f"{900 + n * n}",
            ram=f"{n % 7}GB",
            source=shop,
            scraped_at=at(weeks=week),
        )
        for n, (shop, week) in enumerate(shop_weeks * 5)
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    sightings_df = get_comparable_sightings(load(spark, data_dir, "raw_listings"))
    assert_same_rows(
        estimate_site_price_levels(sightings_df, max_direct=0),
        least_squares_levels(data_dir),
    )
