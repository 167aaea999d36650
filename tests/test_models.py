"""Tests for model quality on held-out rows and behaviour with little or no training data."""

import math
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from listingflow.cli import main
from listingflow.models import brand_guess, fair_price, next_price
from listingflow.operators.offers import sightings
from listingflow.operators.trends import weekly_prices
from listingflow.queries import cleaning, learning, prices
from listingflow.sources.tables import load
from tests.support import (
    assert_same_rows,
    create_df,
    make_listing,
    read_report,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)


def split(rows: list[dict], target: str) -> tuple[list[dict], list[dict]]:
    labelled = [row for row in rows if row[target] is not None]
    return [row for row in labelled if not row["held_out"]], [
        row for row in labelled if row["held_out"]
    ]


def sorted_row_ids(rows: list[dict]) -> list[int]:
    return sorted(row["row_id"] for row in rows)


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module", autouse=True)
def after_cleaning(spark, empty_dir):
    """Run cleaning first, since models must work in a session that has used observed metrics."""
    cleaning.clean_listings(spark, empty_dir)


def test_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    rows = records(prices.price_forecast(spark, sample_dir, str(tmp_path)))
    assert all(0 < row["predicted_price"] < math.inf for row in rows)
    eval_rows = [
        row for row in rows if 0.5 <= (row["next_price"] or 0) / row["price"] <= 2
    ]
    model_error, baseline_error = (
        fmean(
            math.log(row[prediction_col] / row["next_price"]) ** 2 for row in eval_rows
        )
        for prediction_col in ("predicted_price", "price")
    )
    assert model_error <= 0.93 * baseline_error
    assert read_report(tmp_path)["past_weeks"][0]["mean_error"] == pytest.approx(
        model_error
    )
    saved_forecasts = records(spark.read.parquet(str(tmp_path / "forecasts")))
    assert {row["week_start"] for row in saved_forecasts} == {
        max(row["week_start"] for row in rows)
    }


def test_future_weeks_do_not_leak_into_forecast(spark, sample_dir):
    weekly_df = weekly_prices(sightings(load(spark, sample_dir, "raw_listings")))
    cutoff_filter = "week_start <= '2025-02-10'"
    point_in_time_df = next_price.forecast(weekly_df.where(cutoff_filter)).drop(
        "next_price"
    )
    full_history_df = (
        next_price.forecast(weekly_df).where(cutoff_filter).drop("next_price")
    )
    assert_same_rows(point_in_time_df, records(full_history_df))


@pytest.mark.parametrize("query", [prices.price_forecast])
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_laptop_catalogue_excludes_accessories_and_deduplicates_on_derived_brands(
    spark, tmp_path
):
    sleeves = [
        make_listing(n, name=f"Sleeve {n} for Verlano Go", price="300")
        for n in range(20)
    ]
    laptops = [make_listing(n, name=f"Verlano Go {n}") for n in range(20, 40)]
    unbranded = [
        make_listing(40, brand=" nan", price="29,000"),
        make_listing(41, name="Go", brand=None),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_listings=[*sleeves, *laptops, *unbranded, make_listing(42, name=None)],
        laptop_labels=[(n, n >= 20) for n in range(10, 30)],
        brand_names=[("verlano", "Verlano")],
    )
    catalogue_df = learning.laptop_catalogue(spark, data_dir).select(
        "row_id", "brand", "model_name"
    )
    assert sorted(collect_tuples(catalogue_df)) == [
        (40, "Verlano", "Go"),
        (41, None, "Not Specified"),
    ]


def test_segments_are_compact_with_correct_centroid_distances(
    spark, sample_dir, tmp_path
):
    segments_df = learning.market_segments(spark, sample_dir, str(tmp_path))
    assignments = {row["row_id"]: row for row in records(segments_df)}
    log_cols = ("price", "ram_gb", "storage_gb")
    features = run_sql("offer_features", sample_dir)
    offers = [
        o for o in features if all(o[name] for name in (*log_cols, "screen_size"))
    ]
    assert sorted(assignments) == sorted_row_ids(offers)
    points = np.array(
        [[o["screen_size"], *(math.log(o[name]) for name in log_cols)] for o in offers]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([assignments[offer["row_id"]]["segment"] for offer in offers])
    distances = np.array([assignments[offer["row_id"]]["distance"] for offer in offers])
    centroids = {s: points[segments == s].mean(axis=0) for s in set(segments)}
    assert set(centroids) <= set(range(1, 9))
    assert distances == pytest.approx(
        np.linalg.norm(points - [centroids[s] for s in segments], axis=1)
    )
    min_distances = np.min(
        [np.linalg.norm(points - c, axis=1) for c in centroids.values()], axis=0
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.97
    assert np.mean(distances**2) <= 1.6
    assert sum(row["offers"] for row in read_report(tmp_path)["segment"]) == len(offers)


@pytest.mark.parametrize(
    "kind, column, output",
    [
        (fair_price, "price", "predicted_price"),
        (brand_guess, "brand", "predicted_brand"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, kind, column, output):
    def train_and_predict(held_out_value: str) -> dict:
        labels = {
            n: str(100 * (1 + n % 3)) if n % 5 else held_out_value for n in range(40)
        }
        rows = [
            make_listing(n, name=f"Kel {n % 3}", **{column: label})
            for n, label in labels.items()
        ]
        examples_df = kind.describe(create_df(spark, "raw_listings", rows))
        predictions_df = kind.predict(examples_df, kind.train(examples_df))
        return dict(collect_tuples(predictions_df.select("row_id", output)))

    assert train_and_predict("7") == pytest.approx(train_and_predict("90000"))


def test_saved_model_predicts_on_new_data(spark, tmp_path):
    prices = {"Kel لابتوب": "20,000", "Kel Pro": "80,000"}
    train_rows = [
        make_listing(n, name=name, price=prices[name])
        for n, name in enumerate([*prices] * 50)
    ]
    main(
        [
            "train",
            "price",
            write_tables(tmp_path, raw_listings=train_rows),
            str(tmp_path / "trained"),
        ]
    )
    new_rows = [
        make_listing(n, name=name, price="1")
        for n, name in enumerate(prices, start=201)
    ]
    input_paths = str(tmp_path / "trained" / "model"), write_tables(
        tmp_path / "new", raw_listings=new_rows
    )
    main(["predict", "price", *input_paths, str(tmp_path / "out")])
    predictions_df = spark.read.parquet(str(tmp_path / "out" / "predictions"))
    actual = dict(collect_tuples(predictions_df.select("row_id", "predicted_price")))
    assert actual == pytest.approx({201: 20000, 202: 80000}, rel=0.05)


@pytest.mark.parametrize(
    "query, expected",
    [
        (learning.market_segments, (5, 1, 0)),
    ],
)
def test_single_held_out_row_gets_prediction(spark, tmp_path, query, expected):
    labels = {"match_labels": [(1, 5, 5, True)], "laptop_labels": []}
    data_dir = write_tables(
        tmp_path, raw_listings=[make_listing(5, screen_size="14")], **labels
    )
    assert collect_tuples(query(spark, data_dir)) == [expected]
