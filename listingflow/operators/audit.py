"""Audit metrics for a cleaning run, covering its input, each stage and the output catalogue.

Cleaned data and catalogues may have one row per listing, or be pre-aggregated with a ``copies``
count as the row weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listingflow.functions.keys import quoted_col, match_key
from listingflow.functions.numbers import percentage
from listingflow.functions.spec_rules import FAMILIES_BY_SPEC
from listingflow.functions.text import short_title
from listingflow.operators.cleaning import parse_price
from listingflow.operators.evaluation import filter_without_pushdown
from listingflow.operators.ordering import summarise_distribution, add_row_numbers
from listingflow.operators.repeats import row_weight
from listingflow.operators.skew import top_n_per_group
from listingflow.schema import NOT_SPECIFIED, SPEC_COLUMNS
from listingflow.shops import SHOPS, Shop
from listingflow.workspace import checkpoint, create_local_df

PREVIEW_ROWS = 5
TOP_FAMILY_LIMITS = {"processor": 12, "gpu": 10}
FILL_RATE_COLUMNS = ("price", *SPEC_COLUMNS, "rating", "reviews_count")

_STATUSES = ("missing", "unparsed", "kept")


def _sum_where(weight: Column, condition: Column | None = None) -> Column:
    """Sum the weights of the rows that match the condition, returning 0 if none do."""
    return F.zeroifnull(
        F.sum(weight if condition is None else F.when(condition, weight))
    )


def _count_by_condition(
    rows: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str,
    count_col: str,
    weight: Column,
) -> DataFrame:
    """Return one row per condition with its weighted count and ``total_rows``, in a single pass."""
    match_counts = F.array(
        *(_sum_where(weight, condition) for condition in conditions.values())
    )
    counts = F.map_from_arrays(F.lit(list(conditions)), match_counts)
    totals = rows.agg(counts.alias("counts"), _sum_where(weight).alias("total_rows"))
    return totals.select(F.explode("counts").alias(label_col, count_col), "total_rows")


def _top_n_rows(rows: DataFrame, sort_keys: list[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``sort_keys``, with their rank in ``place``.

    Only those rows are collected into a single partition.
    """
    entry = F.struct(F.struct(*sort_keys), F.struct(*rows.columns).alias("row"))
    top_rows = (
        rows.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("few"))
    )
    ranked = top_rows.select(F.posexplode("few.row").alias("index", "row"))
    return ranked.select((F.col("index") + 1).alias("place"), "row.*")


class RowCountObserver:
    """Counts the rows that match each condition during the first action on :attr:`rows`.

    Do not shuffle between :attr:`rows` and that action: Spark only guarantees that a retried task
    is counted exactly once in the final stage of a job.
    """

    def __init__(self, rows: DataFrame, conditions: Mapping[str, Column]):
        self._names = list(conditions)
        self._observation = Observation()
        counts = (
            F.count_if(condition).alias(str(i))
            for i, condition in enumerate(conditions.values())
        )
        self.rows = rows.observe(self._observation, F.count("*").alias("all"), *counts)

    def counts(self, label_col: str, count_col: str) -> DataFrame:
        """Return one row per condition with its count and ``total_rows``. Call after the action."""
        metrics = self._observation.get
        columns = {
            label_col: self._names,
            count_col: [metrics[str(i)] for i in range(len(self._names))],
        }
        counts_df = create_local_df(
            self.rows.sparkSession, f"{label_col} string, {count_col} bigint", **columns
        )
        return counts_df.withColumn("total_rows", F.lit(metrics["all"]).cast("bigint"))


def table_shape(rows: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    num_columns = F.lit(len(rows.columns)).alias("total_columns")
    return rows.agg(F.count("*").alias("total_rows"), num_columns)


def null_profile(rows: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, plus the table shape."""
    null_counts = _count_by_condition(
        rows, _null_conditions(rows), "column_name", "null_rows", F.lit(1)
    )
    return _null_profile(null_counts, len(rows.columns))


def _null_conditions(rows: DataFrame) -> dict[str, Column]:
    return {name: quoted_col(name).isNull() for name in rows.columns}


def _null_profile(null_counts: DataFrame, num_columns: int) -> DataFrame:
    return null_counts.where(F.col("null_rows") > 0).select(
        "column_name",
        "null_rows",
        percentage(F.col("null_rows"), F.col("total_rows")).alias("null_pct"),
        "total_rows",
        F.lit(num_columns).alias("total_columns"),
    )


def observe_input_counts(listings: DataFrame) -> RowCountObserver:
    """Observe the row and null counts of raw listings before cleaning."""
    return RowCountObserver(listings, _null_conditions(listings))


def observe_stage_counts(cleaned: DataFrame) -> RowCountObserver:
    """Observe row counts by ``status``, and repair counts for the kept rows."""
    repairs = {
        name: (F.col("status") == "kept") & condition
        for name, condition in _repair_conditions().items()
    }
    return RowCountObserver(
        cleaned, {name: F.col("status") == name for name in _STATUSES} | repairs
    )


def build_report_sections(
    input_observer: RowCountObserver,
    stage_observer: RowCountObserver,
    cleaned: DataFrame,
    catalogue: DataFrame,
) -> dict[str, DataFrame]:
    """Build the report for a run whose ``cleaned`` rows and ``catalogue`` are already materialised.

    The input is not rescanned, and ``cleaned`` is only read for shop and family counts.
    """
    null_counts = input_observer.counts("column_name", "null_rows")
    num_columns = len(input_observer.rows.columns)
    stage_metrics = stage_observer.counts("metric", "listings").drop("total_rows")
    is_status = F.col("metric").isin(*_STATUSES)
    return {
        "input": null_counts.limit(1).select(
            "total_rows", F.lit(num_columns).alias("total_columns")
        ),
        "input_nulls": _null_profile(null_counts, num_columns),
        "stage": _stage_row_counts(stage_metrics.where(is_status), catalogue),
        "source": source_counts(cleaned, catalogue),
        "repair": stage_metrics.where(~is_status),
        "family": top_families(cleaned.where("status = 'kept'")),
        "fill_rate": fill_rates(catalogue),
    }


def listings_per_shop(listings: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Count listings per source, flagging expected shops with no rows as ``skipped``."""
    expected = create_local_df(
        listings.sparkSession, "source string", source=[s.name for s in shops]
    )
    counts = listings.groupBy("source").agg(F.count("*").alias("listings"))
    all_shops = counts.join(expected, "source", "full")
    return all_shops.withColumn("skipped", F.isnull("listings")).fillna(0)


def source_counts(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count each shop's rows before and after cleaning, ranked by the cleaned count."""
    raw_weights = listings.select(
        "source", row_weight(listings).alias("raw"), F.lit(0).alias("clean")
    )
    shop_counts = (
        raw_weights.union(catalogue.select("source", F.lit(0), row_weight(catalogue)))
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("raw").alias("raw_rows"), F.sum("clean").alias("clean_rows"))
    )
    ranked = add_row_numbers(
        shop_counts.orderBy(F.desc("clean_rows"), "source"), "place"
    )
    return ranked.select(*shop_counts.columns, F.col("place").cast("int"))


def stage_row_counts(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return input and output row counts for each filtering stage and for the whole run."""
    return _stage_row_counts(
        parse_price(listings).select("status", F.lit(1)), catalogue
    )


def _stage_row_counts(status_counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    status, rows = F.col("status"), F.col("rows")
    published = catalogue.select(F.lit("published"), row_weight(catalogue))
    statuses = status_counts.union(published).toDF("status", "rows")
    totals = statuses.agg(
        _sum_where(rows, status != "published").alias("raw"),
        _sum_where(rows, status.isin("unparsed", "kept")).alias("complete"),
        _sum_where(rows, status == "kept").alias("priced"),
        _sum_where(rows, status == "published").alias("published"),
    )
    stages = {
        "missing": ("raw", "complete"),
        "unparsed": ("complete", "priced"),
        "duplicates": ("priced", "published"),
        "total": ("raw", "published"),
    }
    stack_args = (
        arg
        for stage, count_cols in stages.items()
        for arg in (F.lit(stage), *count_cols)
    )
    stage_counts = totals.select(
        F.stack(F.lit(len(stages)), *stack_args).alias("stage", "rows_in", "rows_out")
    )
    removed = F.col("rows_in") - F.col("rows_out")
    return stage_counts.withColumns(
        {"rows_removed": removed, "removed_pct": percentage(removed, F.col("rows_in"))}
    )


def repair_counts(cleaned: DataFrame) -> DataFrame:
    """Count ``clean_values`` outcomes: valid screens, swaps, clears and backfilled specs."""
    counts = _count_by_condition(
        cleaned, _repair_conditions(), "metric", "listings", row_weight(cleaned)
    )
    return counts.drop("total_rows")


def _repair_conditions() -> dict[str, Column]:
    return {
        "valid_screens": F.isnotnull("screen_size") & ~F.col("recovered_screen_size"),
        "swaps": F.col("action") == "swap",
        "clears": F.col("action").isin("clear_ram", "clear_storage"),
        **{f"recovered_{spec}": F.col(f"recovered_{spec}") for spec in SPEC_COLUMNS},
    }


def family_counts(cleaned: DataFrame) -> DataFrame:
    """Count listings per processor and GPU family in the output of ``clean_values``."""
    families = F.map_from_arrays(
        F.lit(list(FAMILIES_BY_SPEC)), F.array(*FAMILIES_BY_SPEC)
    )
    copies = row_weight(cleaned).alias("copies")
    exploded = cleaned.select(
        F.explode(families).alias("spec", "family"), copies
    ).dropna()
    return exploded.groupBy("spec", "family").agg(F.sum("copies").alias("listings"))


def top_families(
    cleaned: DataFrame, limits: Mapping[str, int] = TOP_FAMILY_LIMITS
) -> DataFrame:
    """Return the most frequent processor and GPU families, with the number of families omitted."""
    counts = checkpoint(family_counts(cleaned))
    totals = counts.groupBy("spec").agg(F.count("*").alias("families"))
    ranked = top_n_per_group(
        counts, ["spec"], [F.desc("listings"), "family"], max(limits.values())
    )
    limit = F.coalesce(
        *(F.when(F.col("spec") == spec, n) for spec, n in limits.items())
    )
    num_omitted = F.greatest(F.col("families") - limit, F.lit(0))
    top = ranked.where(F.col("place") <= limit).join(totals, "spec")
    top = top.withColumn("more_families", num_omitted)
    return top.select(
        "spec", "place", "family", "listings", "families", "more_families"
    )


def fill_rates(catalogue: DataFrame) -> DataFrame:
    """Return each catalogue column's fill rate, treating nulls and placeholders as missing."""
    dtypes = dict(catalogue.dtypes)
    filled_conditions = {
        name: (
            F.col(name) != NOT_SPECIFIED
            if dtypes[name] == "string"
            else F.isnotnull(name)
        )
        for name in FILL_RATE_COLUMNS
    }
    counts = _count_by_condition(
        catalogue,
        filled_conditions,
        "column_name",
        "filled_rows",
        row_weight(catalogue),
    )
    return counts.withColumn(
        "filled_pct", percentage(F.col("filled_rows"), F.col("total_rows"))
    )


def price_snapshot(catalogue: DataFrame) -> DataFrame:
    """Return the row count, price range and exact median price of an unweighted catalogue."""
    distribution = summarise_distribution(
        catalogue.withColumn("all", F.lit(True)), ["all"], "price"
    )
    price_stats = (
        F.max(name).alias(f"{name}_price") for name in ("min", "median", "max")
    )
    return distribution.agg(_sum_where(F.col("count")).alias("listings"), *price_stats)


def top_brands(catalogue: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` known brands by catalogue row count."""
    brand_counts = catalogue.groupBy("brand").agg(
        F.sum(row_weight(catalogue)).alias("listings")
    )
    known_brands = filter_without_pushdown(
        brand_counts, match_key("brand").isNotNull(), ["brand"]
    )
    return _top_n_rows(known_brands, [-F.col("listings"), "brand"], n)


def listing_preview(
    listings: DataFrame, per_shop_limit: int = PREVIEW_ROWS, overall_limit: int = 10
) -> DataFrame:
    """Return the first raw listings per shop and overall, with shortened titles."""
    rows = listings.select("row_id", "source", "name", "price")
    shop_previews = top_n_per_group(
        rows.where(F.isnotnull("source")), ["source"], ["row_id"], per_shop_limit
    )
    previews = shop_previews.withColumn("preview", F.lit("site")).unionByName(
        _top_n_rows(rows, ["row_id"], overall_limit).withColumn(
            "preview", F.lit("merged")
        )
    )
    title = short_title(F.col("name")).alias("short_title")
    return previews.select("preview", "row_id", "place", "source", title, "price")
