"""Estimate memory size for offers where it is missing from both the record and the title."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.models.training import facts, is_held_out, train_amount, with_amount
from listingflow.operators.offers import current_offers, offer_features
from listingflow.workspace import checkpoint

_FEATURE_COLUMNS = (
    "source",
    "brand_key",
    "processor",
    "gpu",
    "dedicated_gpu",
    "storage_gb",
    "disk_type",
    "screen_size",
)


def describe(listings: DataFrame) -> DataFrame:
    """Return each current offer's memory size, with its other specs and price band as ``tokens``."""
    log2_price = F.log2("price")
    tokens = facts(
        *_FEATURE_COLUMNS,
        price_band=F.floor(log2_price),
        narrow_price_band=F.floor(log2_price * 3)
    )
    examples = offer_features(current_offers(listings)).select(
        "row_id",
        is_held_out("row_id").alias("held_out"),
        "ram_gb",
        tokens.alias("tokens"),
    )
    return checkpoint(examples)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model on the offers with a known memory size."""
    return train_amount(examples, "ram_gb", shrinkage=10.0)


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each offer's ``predicted_gb``."""
    return with_amount(examples, model, "predicted_gb").drop("tokens")


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the held-out mean squared log error of the model and of a predict-the-mean baseline."""
    log_ram = F.log("ram_gb")
    mean_log_ram = predictions.where(~F.col("held_out")).agg(F.avg(log_ram)).scalar()
    return (
        predictions.where("held_out")
        .withColumn("usual", mean_log_ram)
        .agg(
            F.count(log_ram).alias("held_out_rows"),
            F.avg((F.log("predicted_gb") - log_ram) ** 2).alias("mean_error"),
            F.avg((F.col("usual") - log_ram) ** 2).alias("baseline_error"),
        )
    )
