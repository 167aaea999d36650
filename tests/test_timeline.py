"""Tests for the catalogue timeline: a worked example, and a skewed configuration against SQL."""

import random

import pytest

from listingflow.cli import main
from listingflow.operators.offers import sightings
from listingflow.operators.timeline import catalogue_timeline
from listingflow.plans.dashboard import read_best_offers_as_of
from listingflow.sources.tables import load, table_path
from tests.support import (
    assert_same_rows,
    at,
    make_listing,
    run_sql,
    collect_tuples,
    write_tables,
)


def make_observation(
    row_id: int, url: str, hours: float, price: int, **overrides
) -> dict:
    return make_listing(
        row_id, url=url, scraped_at=at(hours=hours), price=str(price), **overrides
    )


def test_best_offer_changes_on_price_increase_undercut_and_expiry(
    spark, tmp_path, capsys
):
    rows = [
        make_observation(1, "a", 0, 100),
        make_observation(2, "a?again", 10, 100),
        make_observation(3, "b", 5, 120),
        make_observation(4, "a", 20, 1),
        make_observation(5, "a", 20, 130),
        make_observation(6, "c", 30, 120, source="Amazon"),
        make_observation(7, "c", 40, 90, source="Amazon", brand=None),
        make_observation(8, "a", 400, 130),
    ]
    raw_path = table_path(write_tables(tmp_path, raw_listings=rows), "raw_listings")
    main(["timeline", raw_path, str(tmp_path)])
    timeline_path = str(tmp_path / "timeline")
    intervals_df = spark.read.parquet(timeline_path).select(
        "valid_from", "valid_to", "listing_url", "price"
    )
    expected = [
        (0, 20, "a", 100),
        (20, 30, "b", 120),
        (30, 40, "c", 120),
        (40, 173, "b", 120),
    ]
    expected += [(173, 188, "a", 130), (400, 568, "a", 130)]
    assert sorted(collect_tuples(intervals_df)) == [
        (at(hours=start), at(hours=end), *rest) for start, end, *rest in expected
    ]
    for hours, expected_urls in {30: [("c",)], 40: [("b",)], 188: []}.items():
        assert (
            collect_tuples(
                read_best_offers_as_of(spark, timeline_path, at(hours=hours)).select(
                    "listing_url"
                )
            )
            == expected_urls
        )
    main(["leaders", timeline_path, at(hours=35).isoformat()])
    assert "Amazon" in capsys.readouterr().out


@pytest.mark.parametrize("cell_offers", [0, 5])
def test_timeline_matches_sql_when_oversized_cells_are_split(
    spark, tmp_path, cell_offers
):
    rng = random.Random(31)
    hours = [rng.choice([600, 2, 1e-7]) * rng.uniform(-1, 1) for _ in range(300)]
    rows = [
        make_observation(n, f"l{n % 25}", offset, rng.randint(1, 9))
        for n, offset in enumerate(hours)
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    result_df = catalogue_timeline(
        sightings(load(spark, data_dir, "raw_listings")), 168, cell_offers
    )
    assert_same_rows(result_df, run_sql("catalogue_timeline", data_dir))
