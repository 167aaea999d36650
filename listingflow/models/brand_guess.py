"""Predict brands from titles, for offers that a missing brand excludes from deduplication.

New small brands keep appearing, so the model is a joinable lookup table rather than a matrix with
a row for every brand. Each token maps to the brand it most often co-occurs with, and a title gets
the brand of its most reliable token (a decision list; Yarowsky, 1994).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.keys import match_key
from listingflow.functions.text import words
from listingflow.models.training import is_held_out
from listingflow.operators.offers import current_offers
from listingflow.operators.skew import skew_safe_join
from listingflow.workspace import checkpoint

# Added to every title in training. It provides the fallback brand for titles with no known token.
_WILDCARD_TOKEN = "*"

_OFFER_COLUMNS = ("row_id", "held_out", "brand_key")


def describe(listings: DataFrame) -> DataFrame:
    """Build an example from each current offer, with its ``brand_key`` and title ``words``."""
    columns = "row_id", is_held_out("row_id"), match_key("brand"), words(F.col("name"))
    return checkpoint(
        current_offers(listings).select(*columns).toDF(*_OFFER_COLUMNS, "words")
    )


def _explode_title_tokens(examples: DataFrame, *extra_tokens: str) -> DataFrame:
    first_word = F.concat_ws("", F.lit("^"), F.get("words", 0))
    token = F.explode(
        F.array_union("words", F.array(first_word, *map(F.lit, extra_tokens)))
    )
    return examples.select(*_OFFER_COLUMNS, token.alias("clue"))


def train(examples: DataFrame) -> DataFrame:
    """Map each token (``clue``) to its most frequent ``brand`` and a ``reliability`` score."""
    return (
        _explode_title_tokens(
            examples.where(~F.col("held_out") & F.isnotnull("brand_key")),
            _WILDCARD_TOKEN,
        )
        .groupBy("clue", "brand_key")
        .agg(F.count("*").alias("offers"))
        .groupBy("clue")
        .agg(
            F.max_by("brand_key", F.struct("offers", "brand_key")).alias("brand"),
            (F.max("offers") / (F.sum("offers") + 1)).alias("reliability"),
        )
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each offer's ``predicted_brand``, based only on its title."""
    fallback_brand = (
        model.where(F.col("clue") == _WILDCARD_TOKEN).agg(F.max("brand")).scalar()
    )
    best_brand = F.coalesce(
        F.max_by("brand", F.struct("reliability", "brand")), fallback_brand
    )
    candidates = skew_safe_join(
        _explode_title_tokens(examples), model, ["clue"], "left"
    )
    return candidates.groupBy(*_OFFER_COLUMNS).agg(best_brand.alias("predicted_brand"))


def quality(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the held-out offers with a known brand."""
    is_correct = F.col("predicted_brand").eqNullSafe(F.col("brand_key")).cast("int")
    held_out = predictions.where(F.col("held_out") & F.isnotnull("brand_key"))
    return held_out.agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )
