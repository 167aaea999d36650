"""Forecast each listing's price for the next week.

Prices drift upward, and cuts are usually reversed. The next change is therefore regressed on the
*gap* between a price and its listing's baseline, with a separate linear fit for each regime: cuts,
rises and everything in between. Each week is fitted on an expanding window, using running sums over
only the changes observed by the end of that week.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.schema import LISTING_KEY
from listingflow.workspace import checkpoint

# The baseline price is the median of this many preceding weekly prices.
_BASELINE_WEEKS = 5

# A log-price gap beyond this threshold counts as a cut or a rise rather than noise.
_PRICE_NOISE_THRESHOLD = 0.06

# Ridge penalties, which shrink a fit towards "no change" when it has few observations.
_LEVEL_PENALTY, _SLOPE_PENALTY = 100, 0.03


def _plausible_log_price_change() -> Column:
    """Return log(next_price / price), or null if the ratio suggests a misparsed price."""
    ratio = F.col("next_price") / F.col("price")
    return F.when(ratio.between(0.5, 2), F.log(ratio))


def forecast(weekly_prices: DataFrame) -> DataFrame:
    """Add ``predicted_price`` and, where available, the actual ``next_price`` to weekly prices."""
    week = F.col("week_start")
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("week_start")
    has_next_week = F.lead(week).over(listing_window) == F.date_add(week, 7)
    log_baseline = F.percentile(F.log("price"), 0.5).over(
        listing_window.rowsBetween(-_BASELINE_WEEKS, -1)
    )
    next_price = F.when(has_next_week, F.lead("price").over(listing_window))
    gap = F.col("gap")
    features = checkpoint(
        weekly_prices.withColumns(
            {"next_price": next_price, "gap": F.log("price") - log_baseline}
        )
        .withColumn("gap", F.when(F.abs(gap) <= math.log(2), gap).otherwise(0))
        .withColumn(
            "regime",
            F.when(gap < -_PRICE_NOISE_THRESHOLD, "cut").when(
                gap > _PRICE_NOISE_THRESHOLD, "rise"
            ),
        )
    )
    factor = F.exp(F.col("level") + F.col("slope") * gap)
    predicted_price = F.least(F.col("price") * factor, F.lit(sys.float_info.max))
    fitted = skew_safe_join(
        features,
        broadcast_if_small(_fit_linear_trends(features)),
        ["regime", "week_start"],
    )
    return fitted.select(
        *weekly_prices.columns, "next_price", predicted_price.alias("predicted_price")
    )


def _fit_linear_trends(features: DataFrame) -> DataFrame:
    """Fit an intercept (``level``) and ``slope`` per regime and week, using only earlier weeks."""
    regime_window = Window.partitionBy("regime").orderBy("week_start")

    def running_sum(value: Column) -> Column:
        weekly_sum = F.sum(F.when(F.isnotnull("change"), value))
        return F.zeroifnull(
            F.sum(weekly_sum).over(
                regime_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    gap, change = F.col("gap"), F.col("change")
    n = running_sum(F.lit(1)) + _LEVEL_PENALTY
    gap_sum = running_sum(gap)
    change_sum = running_sum(change)
    gap_sum_of_squares = running_sum(gap * gap) + _SLOPE_PENALTY - gap_sum * gap_sum / n
    slope = (running_sum(gap * change) - gap_sum * change_sum / n) / gap_sum_of_squares
    grouped = features.withColumn("change", _plausible_log_price_change()).groupBy(
        "regime", "week_start"
    )
    return grouped.agg(
        ((change_sum - slope * gap_sum) / n).alias("level"), slope.alias("slope")
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the forecasts and of a no-change baseline."""
    change = _plausible_log_price_change()
    return forecasts.agg(
        F.count(change).alias("scored_rows"),
        F.avg((change - F.log(F.col("predicted_price") / F.col("price"))) ** 2).alias(
            "mean_error"
        ),
        F.avg(change**2).alias("baseline_error"),
    )
