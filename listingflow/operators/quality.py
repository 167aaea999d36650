"""Data quality checks that identify gaps in scraping and in the cleaning rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import match_key
from listingflow.functions.numbers import leading_number
from listingflow.functions.periods import utc_date
from listingflow.functions.spec_rules import FAMILIES_BY_SPEC, PATTERNS_BY_SPEC
from listingflow.functions.text import has, word_pairs, words
from listingflow.operators import cleaning
from listingflow.operators.cards import assemble_listings
from listingflow.operators.catalogue import filter_comparable_offers
from listingflow.operators.evaluation import filter_without_pushdown
from listingflow.operators.repeats import clean_distinct_descriptions
from listingflow.schema import CONFIGURATION_KEY, NOT_SPECIFIED, CARD_POSITION_KEY
from listingflow.shops import SHOP_NAMES
from listingflow.workspace import checkpoint, create_local_df

MONITORED_FIELDS = ("name", "price", "rating", "reviews_count", "url", "image")


def _catalogue_rules() -> dict[str, Column]:
    """Return the documented constraint for each validated column."""
    return {
        "price": F.col("price") > 0,
        "rating": F.col("rating").between(0, 5),
        "source": F.col("source").isin(*SHOP_NAMES),
        "brand": match_key("brand").isNotNull(),
        "url": F.col("url").rlike("^https?://"),
        "image": F.col("image").rlike("^https?://"),
        "ram": F.col("ram").rlike(rf"^(?:{NOT_SPECIFIED}|[0-9]+GB)\z"),
        "storage": F.col("storage").rlike(
            rf"^(?:{NOT_SPECIFIED}|[0-9]+[GT]B (?:SSD|HDD))\z"
        ),
    }


def find_catalogue_violations(catalogue: DataFrame) -> DataFrame:
    """Return one row per catalogue row and failed check. Nulls count as failures."""
    checks = _catalogue_rules()
    results = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
    checked = catalogue.select(
        "row_id", F.explode(results).alias("check_name", "passed"), "source"
    )
    return checked.where(~F.col("passed").eqNullSafe(True)).drop("passed")


def count_failures_per_check(violations: DataFrame) -> DataFrame:
    """Count violations per check, including checks with no failures."""
    check_names = list(_catalogue_rules())
    checks = create_local_df(
        violations.sparkSession, "check_name string", check_name=check_names
    )
    failure_counts = violations.groupBy("check_name").agg(
        F.count("*").alias("failures")
    )
    return checks.join(failure_counts, "check_name", "left").fillna(0)


def selector_health(
    cards: DataFrame, days: int = 7, alert_below: float = 0.5
) -> DataFrame:
    """Compare each card field's fill rate, per shop and day, with the preceding ``days``.

    A sudden drop means that the shop has changed its layout and a selector no longer matches.
    """
    field_presence = assemble_listings(cards, "fetched_at").select(
        *CARD_POSITION_KEY,
        "source",
        utc_date("fetched_at").alias("fetch_date"),
        *((F.col(field) != "").alias(field) for field in MONITORED_FIELDS),
    )
    daily_counts = (
        field_presence.distinct()
        .groupBy("source", "fetch_date")
        .agg(
            F.count("*").alias("card_count"),
            *(F.count_if(f).alias(f) for f in MONITORED_FIELDS),
        )
        .unpivot(
            ["source", "fetch_date", "card_count"],
            list(MONITORED_FIELDS),
            "field",
            "filled",
        )
    )
    field_window = Window.partitionBy("source", "field").orderBy(
        F.unix_date("fetch_date")
    )
    lookback = field_window.rangeBetween(-days, -1)
    rates = daily_counts.select(
        "source",
        "fetch_date",
        "field",
        "card_count",
        "filled",
        (F.col("filled") / F.col("card_count")).alias("fill_rate"),
        (F.sum("filled").over(lookback) / F.sum("card_count").over(lookback)).alias(
            "usual_rate"
        ),
    )
    is_below_threshold = F.col("fill_rate") < F.col("usual_rate") * alert_below
    return rates.withColumn("alert", is_below_threshold.eqNullSafe(True))


def unmapped_specs(listings: DataFrame) -> DataFrame:
    """Return the processor and GPU spellings in usable listings that match no family rule."""
    spec_texts = F.array(*(f"{spec}_detail" for spec in FAMILIES_BY_SPEC))
    exploded_specs = F.explode(
        F.map_from_arrays(F.lit(list(FAMILIES_BY_SPEC)), spec_texts)
    )
    spellings = (
        clean_distinct_descriptions(listings, "source")
        .select(
            "first_row_id", "copies", "source", exploded_specs.alias("spec", "text")
        )
        .groupBy("spec", "text", "source")
        .agg(F.sum("copies").alias("listings"), F.min("first_row_id").alias("row_id"))
        .withColumn("spelling", match_key("text"))
    )
    for spec in FAMILIES_BY_SPEC:
        spellings = cleaning.with_family_label(spellings, spec, "text", spec)
    label = F.coalesce(
        *(F.when(F.col("spec") == spec, F.col(spec)) for spec in FAMILIES_BY_SPEC)
    )
    return (
        filter_without_pushdown(
            spellings, F.isnotnull("spelling") & label.isNull(), ["spelling"]
        )
        .groupBy("spec", "spelling")
        .agg(
            F.sum("listings").alias("listings"),
            F.count_distinct("source").alias("sources"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def compute_rule_coverage(listings: DataFrame) -> DataFrame:
    """Count the raw rows each processor and GPU rule ``matches``, and matches first (``wins``).

    Mention rules are applied to titles and family rules to the recorded spec. A rule with no
    matches is obsolete, and one with matches but no wins is shadowed by an earlier rule.
    """
    reports = []
    for spec, families in FAMILIES_BY_SPEC.items():
        patterns = [pattern for pattern, _ in families]
        reports.append(
            _compute_pattern_coverage(
                listings, "name", f"{spec}_mention", PATTERNS_BY_SPEC[spec]
            )
        )
        reports.append(
            _compute_pattern_coverage(listings, spec, f"{spec}_family", patterns)
        )
    return reduce(DataFrame.union, reports)


def _compute_pattern_coverage(
    listings: DataFrame, column: str, rule_set: str, patterns: Sequence[str]
) -> DataFrame:
    text_counts = listings.groupBy(F.col(column).alias("text")).agg(
        F.count("*").alias("rows")
    )
    match_flags = F.array(*(has(F.col("text"), pattern) for pattern in patterns))
    rule_results = text_counts.select("rows", match_flags.alias("hits")).select(
        "rows",
        F.array_position("hits", True).alias("winner"),
        F.posexplode_outer("hits"),
    )
    rule_no = F.col("pos") + 1
    counts = rule_results.groupBy(rule_no.alias("rule_no")).agg(
        F.sum(F.when(F.col("col"), F.col("rows")).otherwise(0)).alias("matches"),
        F.sum(F.when(F.col("winner") == rule_no, F.col("rows")).otherwise(0)).alias(
            "wins"
        ),
    )
    pattern = F.element_at(F.lit(list(patterns)), F.col("rule_no")).alias("pattern")
    return counts.select(
        F.lit(rule_set).alias("rules"), "rule_no", pattern, "matches", "wins"
    )


def spec_conflicts(listings: DataFrame) -> DataFrame:
    """Return the raw listings whose recorded specs conflict with those parsed from the title.

    A flag is null when either side has no comparable value.
    """
    recorded_specs = cleaning.repair_ram_storage(
        cleaning.validate_screen_size(listings)
    )
    specs = cleaning.extract_title_specs(recorded_specs, only_if=F.isnotnull)
    for spec in FAMILIES_BY_SPEC:
        for column in (spec, f"title_{spec}"):
            specs = cleaning.with_family_label(specs, spec, column, column)
    flags = {
        "ram_conflict": leading_number("ram") != leading_number("title_ram"),
        "storage_conflict": leading_number("storage")
        != leading_number("title_storage"),
        "screen_conflict": F.col("screen_size") != F.col("title_screen_size"),
        "processor_conflict": F.col("processor") != F.col("title_processor"),
        "gpu_conflict": F.col("gpu") != F.col("title_gpu"),
    }
    flagged = specs.withColumns(flags).select("row_id", "source", *flags)
    return filter_without_pushdown(flagged, F.greatest(*flags), list(flags))


def dedup_collisions(listings: DataFrame) -> DataFrame:
    """Return configurations where deduplication merges offers differing in model, GPU or screen."""
    attributes = {
        "models": match_key("model_name"),
        "gpus": match_key("gpu"),
        "screens": F.col("screen_size"),
        "sources": F.col("source"),
    }
    variants = (
        filter_comparable_offers(
            clean_distinct_descriptions(listings, "brand", "model_name", "source")
        )
        .withColumns(attributes)
        .groupBy(*CONFIGURATION_KEY, *attributes)
        .agg(
            F.sum("copies").alias("offers"),
            F.min(F.struct("price", "row_id")).alias("cheapest"),
            F.max("max_price").alias("max_price"),
        )
    )
    configurations = variants.groupBy(*CONFIGURATION_KEY).agg(
        F.sum("offers").alias("offers"),
        *(F.count_distinct(attribute).alias(attribute) for attribute in attributes),
        F.min("cheapest")["row_id"].alias("kept_row_id"),
        F.min("cheapest")["price"].alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    return configurations.where(F.greatest("models", "gpus", "screens") > 1)


def frequent_unparsed_terms(listings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return bigrams found in at least ``min_percent`` of the titles with no recognised processor.

    These are candidates for new rules. Each distinct title is parsed once, and counts are exact.
    """
    titles = (
        listings.where(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.count("*").alias("rows"))
    )
    rule_matches = cleaning.with_rule_number(titles, "processor")
    unparsed = checkpoint(
        filter_without_pushdown(rule_matches, F.isnull("rule_no"), ["rule_no"])
    )
    bigrams = F.array_distinct(word_pairs(words(F.col("name"))))
    return (
        unparsed.select(F.explode(bigrams).alias("term"), "rows")
        .groupBy("term")
        .agg(F.sum("rows").alias("estimate"))
        .withColumn("titles", unparsed.agg(F.sum("rows")).scalar())
        .where(F.col("estimate") * 100 >= F.col("titles") * min_percent)
    )
