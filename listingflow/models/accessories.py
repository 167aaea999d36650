"""Classify listings as laptops or as accessories (sleeves, chargers, parts) that searches return."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.numbers import embedded_number
from listingflow.functions.text import words
from listingflow.models import training
from listingflow.schema import SPEC_COLUMNS


def get_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority label for each manually labelled row. Ties are dropped."""
    margin = F.count_if("is_laptop") - F.count_if(~F.col("is_laptop"))
    vote_margins = (
        labels.groupBy("row_id").agg(margin.alias("margin")).where(F.col("margin") != 0)
    )
    return vote_margins.select("row_id", (F.col("margin") > 0).alias("is_laptop"))


def _add_feature_tokens(listings: DataFrame) -> DataFrame:
    """Add ``tokens`` for title words, price band and spec presence, dropping rows with no name."""
    has_spec = {spec: F.isnotnull(spec) for spec in SPEC_COLUMNS}
    price_band = F.floor(F.log2(embedded_number("price")))
    tokens = F.concat(
        training.facts(**has_spec, price_band=price_band), words(F.col("name"))
    )
    return listings.where(F.isnotnull("name")).withColumn("tokens", tokens)


def describe(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Build an example from each named raw listing, with its ``tokens`` and its label, if any."""
    examples = _add_feature_tokens(
        listings.join(get_majority_labels(labels), "row_id", "left")
    )
    held_out = training.is_held_out("row_id").alias("held_out")
    return examples.select("row_id", held_out, "is_laptop", "tokens")


def train(examples: DataFrame) -> PipelineModel:
    """Train the classifier with balanced class weights, since accessories are rare."""
    return training.train_verdict(examples, "is_laptop", balanced=True)


def predict(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each listing's ``score``, the probability that it is a laptop."""
    return training.with_verdict(examples, model).drop("tokens")


def filter_out_accessories(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Keep the named raw listings classified as laptops. Also works on streaming DataFrames."""
    return (
        predict(_add_feature_tokens(listings), model)
        .where("predicted")
        .select(*listings.columns)
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute classification metrics on the held-out rows."""
    return training.verdict_quality(predictions, "is_laptop")
