"""Build the history of each configuration's cheapest active listing.

One configuration can account for a large share of all observations, so no task scans its full
history. Time is bucketed into *cells*. The best offer that spans a whole cell prunes all worse
offers in it. A cell with few offers is then resolved directly, and a dense one is subdivided.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import all_known, with_hash_prefix
from listingflow.functions.periods import MICROS_PER_HOUR
from listingflow.operators.catalogue import with_configuration_keys
from listingflow.operators.cleaning import clean_values
from listingflow.operators.skew import first_per_group, skew_safe_join
from listingflow.schema import CONFIGURATION_KEY, LISTING_KEY
from listingflow.workspace import checkpoint

OFFER_TTL_HOURS = 168

# A cell is resolved once at most this many offers start or end within it.
MAX_OFFERS_PER_CELL = 64

# Each cell spans 2**bits microseconds, from about thirteen days down to one microsecond.
_CELL_BITS = range(40, -1, -4)

_CELL_KEY = (*CONFIGURATION_KEY, "cell")


def catalogue_timeline(
    observations: DataFrame,
    ttl_hours: int = OFFER_TTL_HOURS,
    max_cell_offers: int = MAX_OFFERS_PER_CELL,
) -> DataFrame:
    """Return the validity intervals of each configuration's best listing and price.

    An observation is valid until the listing's next one, for at most ``ttl_hours``. On timestamp
    ties, the last in input order is kept. One with an unknown configuration is not a candidate but
    still closes the previous interval. Offers are ranked by lowest price, then shop and URL.
    Intervals are half-open, ``[valid_from, valid_to)``, and periods with no offer have no row.
    """
    intervals = checkpoint(_build_offer_intervals(observations, ttl_hours))
    resolved = []
    for bits in _CELL_BITS:
        candidates = checkpoint(_candidates_by_cell(intervals, bits))
        resolved.append(
            _best_offer_per_interval(
                candidates.where(F.col("partial") <= max_cell_offers)
            )
        )
        intervals = candidates.where(F.col("partial") > max_cell_offers).select(
            intervals.columns
        )
        if intervals.isEmpty():
            break
    return _merge_adjacent_intervals(reduce(DataFrame.union, resolved))


def _build_offer_intervals(observations: DataFrame, ttl_hours: int) -> DataFrame:
    """Return each candidate ``offer`` with its ``start`` and ``end`` in epoch microseconds."""
    start = F.unix_micros("scraped_at").alias("start")
    keyed = with_configuration_keys(clean_values(observations))
    events = keyed.select(*LISTING_KEY, *CONFIGURATION_KEY, "price", "row_id", start)
    deduplicated = _with_next_start(
        first_per_group(events, [*LISTING_KEY, "start"], [F.desc("row_id")]),
        LISTING_KEY,
    )
    end = F.least("next_start", F.col("start") + ttl_hours * MICROS_PER_HOUR).alias(
        "end"
    )
    offer = F.struct("price", *LISTING_KEY).alias("offer")
    return deduplicated.where(all_known()).select(
        *CONFIGURATION_KEY, offer, "start", end
    )


def _with_next_start(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``next_start`` per key. Only each hour's first and last rows need a cross-hour window."""
    hour_window = Window.partitionBy(*keys, "hour").orderBy("start")
    hourly = df.withColumn("hour", F.floor(F.col("start") / MICROS_PER_HOUR))
    next_start = F.lead("start").over(hour_window)
    is_interior = next_start.isNotNull() & F.lag("start").over(hour_window).isNotNull()
    rebucketed = hourly.withColumns(
        {"next_start": next_start, "hour": F.when(is_interior, F.col("hour"))}
    )
    return rebucketed.withColumn(
        "next_start", F.coalesce("next_start", next_start)
    ).drop("hour")


def _candidates_by_cell(offers: DataFrame, bits: int) -> DataFrame:
    """Clip offers to cells, prune dominated ones and count each cell's ``partial`` overlaps."""
    cells = F.sequence(
        F.shiftright("start", bits), F.shiftright(F.col("end") - 1, bits)
    )
    cell_start = F.shiftleft("cell", bits)
    clipped_bounds = {
        "start": F.greatest("start", cell_start),
        "end": F.least("end", cell_start + 2**bits),
    }
    intervals = offers.withColumn("cell", F.explode(cells)).withColumns(clipped_bounds)
    offer = F.col("offer")
    spans_cell = F.col("end") - F.col("start") == 2**bits
    aggregates = F.min(F.when(spans_cell, offer)).alias("cover"), F.count_if(
        ~spans_cell
    ).alias("partial")
    joined = skew_safe_join(
        intervals, intervals.groupBy(*_CELL_KEY).agg(*aggregates), _CELL_KEY
    )
    return joined.where(F.isnull("cover") | (offer <= F.col("cover"))).drop("cover")


def _best_offer_per_interval(candidates: DataFrame) -> DataFrame:
    """Return the best ``offer`` between consecutive interval boundaries in each small cell."""
    ranked_offers = F.sort_array(
        F.collect_list(F.struct("offer", "start", "end"))
    ).alias("pieces")
    boundaries = F.sort_array(F.array_union("pieces.start", "pieces.end"))

    def build_interval(time: Column, index: Column) -> Column:
        active_offers = F.filter(
            "pieces", lambda interval: (interval.start <= time) & (time < interval.end)
        )
        end = F.get("times", index + 1).alias("end")
        return F.struct(
            F.get(active_offers, 0).offer.alias("offer"), time.alias("start"), end
        )

    cells = (
        candidates.groupBy(*_CELL_KEY)
        .agg(ranked_offers)
        .withColumn("times", boundaries)
    )
    intervals = cells.select(
        *CONFIGURATION_KEY, F.inline(F.transform("times", build_interval))
    )
    return intervals.where(F.isnotnull("offer"))


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals, keeping only boundaries where the best offer changes or expires."""
    boundaries = F.stack(
        F.lit(2), "start", "offer", F.lit(None), "end", F.lit(None), "offer"
    )
    changes = (
        intervals.select(
            *CONFIGURATION_KEY, boundaries.alias("start", "opening", "closing")
        )
        .groupBy(*with_hash_prefix(*CONFIGURATION_KEY, "start"))
        .agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
        .where(~F.col("opening").eqNullSafe(F.col("closing")))
    )
    merged = _with_next_start(changes, CONFIGURATION_KEY).where(F.isnotnull("opening"))
    return merged.select(
        *CONFIGURATION_KEY,
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros("next_start").alias("valid_to"),
        *(f"opening.{name}" for name in (*LISTING_KEY, "price")),
    )
