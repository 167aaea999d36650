"""Tests that each query with equivalent SQL returns the same rows on sample and edge-case data."""

import pytest

from listingflow.queries import get_queries_by_name, equivalent_sql
from tests.support import assert_same_rows, run_sql

QUERIES = get_queries_by_name()

# Queries for which empty input is a meaningful edge case.
SENSITIVE_TO_EMPTY_INPUT = [
    "clean_listings",
    "catalogue_order",
    "stage_row_counts",
    "repair_counts",
    "fill_rates",
    "price_snapshot",
    "csv_sink",
    "derive_brand",
    "catalogue_upsert",
    "daily_catalogues",
    "catalogue_changes",
    "catalogue_timeline",
    "listing_churn",
    "collection_gaps",
    "genuine_discounts",
    "listing_fates",
    "price_cube",
    "price_outliers",
    "price_warehouse",
    "source_counts",
    "top_rated_offers",
    "stream_site_hours",
]


@pytest.mark.parametrize("name", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(name, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_query_matches_equivalent_sql_on_empty_input(spark, empty_dir, name):
    assert_same_rows(QUERIES[name](spark, empty_dir), run_sql(name, empty_dir))
