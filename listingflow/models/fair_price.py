"""Estimate a fair price for every offer, to show whether it is underpriced or overpriced."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import words
from listingflow.models.training import facts, is_held_out, train_amount, with_amount
from listingflow.operators.offers import current_offers, offer_features
from listingflow.workspace import checkpoint

_FEATURE_COLUMNS = (
    "source",
    "brand_key",
    "processor",
    "gpu",
    "ram_gb",
    "storage_gb",
    "disk_type",
    "screen_size",
)


def describe(listings: DataFrame) -> DataFrame:
    """Return each current offer's price, with its specs and title words as ``tokens``."""
    tokens = F.concat(facts(*_FEATURE_COLUMNS), words(F.col("name")))
    examples = offer_features(current_offers(listings), "name").select(
        "row_id",
        is_held_out("row_id").alias("held_out"),
        "price",
        tokens.alias("tokens"),
    )
    return checkpoint(examples)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model, then refit without outliers, as misparsed prices can be off by over 1000x."""
    return train_amount(examples, "price", shrinkage=2.0, max_miss=10)


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each offer's ``predicted_price``."""
    return with_amount(examples, model, "predicted_price").drop("tokens")


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the held-out median relative error of the model and of a median-price baseline."""
    price = F.col("price")
    median_price = (
        predictions.where(~F.col("held_out"))
        .agg(F.percentile_approx(price, 0.5))
        .scalar()
    )
    prediction_cols = {
        "median_error": "predicted_price",
        "baseline_error": "usual_price",
    }
    return (
        predictions.where("held_out")
        .withColumn("usual_price", median_price)
        .agg(
            F.count("*").alias("held_out_rows"),
            *(
                F.percentile_approx(
                    F.abs(F.col(prediction_col) - price) / price, 0.5
                ).alias(metric)
                for metric, prediction_col in prediction_cols.items()
            ),
        )
    )
