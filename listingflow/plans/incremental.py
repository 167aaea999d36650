"""Jobs that update stored tables incrementally instead of recomputing them."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions.keys import all_known
from listingflow.functions.periods import in_date_range, utc_date, utc_week
from listingflow.operators.catalogue import (
    build_catalogue,
    select_cheapest_offers,
    null_key_surrogate_id,
    format_for_publishing,
)
from listingflow.operators.cleaning import prepare_listings
from listingflow.operators.crawls import PRODUCT_KEY, merge_seen_keys, with_card_key
from listingflow.operators.skew import checkpoint_without_coalescing, skew_safe_join
from listingflow.schema import (
    CATALOGUE_COLUMNS,
    CATALOGUE_SCHEMA,
    CONFIGURATION_KEY,
    INPUT_COLUMNS,
    string_columns_ddl,
)
from listingflow.sources.storage import MIN_SPLIT_BYTES, Location
from listingflow.sources.stored_table import StoredTable, upsert_by_key
from listingflow.sources.tables import read_table
from listingflow.workspace import checkpoint, new_scratch_path

_MAX_MERGES_PER_WEEK = 10_000

_WEEKLY_SCHEMA = (
    f"row_id bigint, {CATALOGUE_SCHEMA}, {string_columns_ddl(CONFIGURATION_KEY)}, "
    "load_week date, revisions int"
)


def update_register(
    spark: SparkSession, seen_keys: str, cards: str, output: str
) -> DataFrame:
    """Upsert cards into the stored ``register`` of seen products, seeded from ``seen_keys``.

    Only the affected products are read and written, as a new batch, so the previous register stays
    readable until that batch commits. Each row's ``outcome`` refers to this merge. If ``seen_keys``
    has changed since the last run, its keys are merged in as well. Keys are never deleted.
    """
    keyed_cards = with_card_key(read_table(spark, cards, "cards"))

    def merge_batch(
        existing: DataFrame, crawled_cards: DataFrame, merge_no: int
    ) -> DataFrame:
        return merge_seen_keys(existing, crawled_cards).withColumn(
            "merge_no", F.lit(merge_no)
        )

    seed_keys = read_table(spark, seen_keys, "seen_keys")
    metadata = {"seen_keys": Location(spark, seen_keys).fingerprint()}
    initial_rows = merge_batch(seed_keys, keyed_cards.limit(0), 0)
    register = StoredTable(
        spark,
        f"{output}/register",
        initial_rows.schema,
        upsert_by_key(*PRODUCT_KEY),
        PRODUCT_KEY,
    )
    register.replace(0, initial_rows, lambda _: metadata)
    batch_id = register.batches()[-1] + 1
    pending_seed_keys = (
        seed_keys.limit(0) if register.note(batch_id - 1) == metadata else seed_keys
    )
    affected_keys = (
        keyed_cards.select(*PRODUCT_KEY)
        .union(pending_seed_keys.select(*PRODUCT_KEY))
        .distinct()
    )
    existing = skew_safe_join(
        register.versions(near=affected_keys), affected_keys, PRODUCT_KEY, "left_semi"
    )
    merged = merge_batch(
        existing.select(seed_keys.columns).union(pending_seed_keys),
        keyed_cards,
        batch_id,
    )
    unchanged = existing.select(*seed_keys.columns, F.lit("untouched").alias("outcome"))
    register.add(
        batch_id,
        skew_safe_join(merged, unchanged, unchanged.columns, "left_anti"),
        lambda _: metadata,
    )
    outcome = F.when(F.col("merge_no") == batch_id, F.col("outcome")).otherwise(
        "untouched"
    )
    return register.read().withColumn("outcome", outcome).drop("merge_no")


def open_weekly_catalogue(spark: SparkSession, output: str) -> StoredTable:
    """Open the catalogue table maintained by :func:`merge_weekly_loads`.

    A batch ID is the week's start date followed by its number of prior merges, e.g. 202501060000.
    """
    merge_key = [*CONFIGURATION_KEY, null_key_surrogate_id()]

    def select_latest_versions(versions: DataFrame) -> DataFrame:
        dedup_candidates, unique_offers = _split_dedup_candidates(versions)
        return upsert_by_key(*merge_key)(dedup_candidates).unionByName(unique_offers)

    return StoredTable(
        spark, f"{output}/catalogue", _WEEKLY_SCHEMA, select_latest_versions, merge_key
    )


def _split_dedup_candidates(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into those that may have duplicate keys and those known to be unique.

    An offer with an incomplete configuration key can only duplicate rows with the same ``row_id``.
    Unless one of those IDs repeats, only the IDs need to be shuffled.
    """
    null_key_offers = offers.where(~all_known())
    id_counts = null_key_offers.groupBy("row_id").count()
    [duplicate_id_count] = checkpoint_without_coalescing(
        id_counts.agg(F.count_if(F.col("count") > 1))
    ).first()
    if duplicate_id_count:
        return offers, offers.limit(0)
    return offers.where(all_known()), null_key_offers


def merge_weekly_loads(
    spark: SparkSession, listings: str, output: str, today: date | None = None
) -> DataFrame:
    """Upsert each weekly load into the stored ``catalogue``, oldest first, and return it.

    The last merged week is reprocessed because it may have received more rows; earlier weeks never
    are. Pass ``today`` to merge only complete weeks, so the next run can skip that reprocessing.
    """
    table = open_weekly_catalogue(spark, output)
    last_batch_id = max(table.batches(), default=0)
    last_week = None
    start_date = None
    if last_batch_id:
        last_week = date.fromisoformat(f"{last_batch_id // _MAX_MERGES_PER_WEEK:08}")
        start_date = last_week + timedelta(weeks=table.note(last_batch_id)["ended"])
    end_date = today - timedelta(days=today.weekday()) if today else None
    pending = (
        read_table(spark, listings, "raw_listings", spread=True)
        .where(in_date_range("stored_at", start_date, end_date))
        .select("row_id", *INPUT_COLUMNS, utc_week("stored_at").alias("load_week"))
    )

    # Clean and classify all pending weeks in one pass. Each merge reads only its own partition.
    cheapest_offers = checkpoint(
        select_cheapest_offers(prepare_listings(pending), per=["load_week"])
    )
    loads = _with_merge_outcomes(cheapest_offers, table)
    staging_path = new_scratch_path(spark, "weekly-loads")
    loads.write.partitionBy("load_week").parquet(staging_path)
    staged = spark.read.schema(loads.schema).parquet(staging_path)
    outcome_counts = (
        F.count_if(F.col("outcome") == outcome) for outcome in ("inserted", "replaced")
    )
    for week, inserted, replaced in sorted(
        staged.groupBy("load_week").agg(*outcome_counts).collect()
    ):
        if week == last_week and not inserted + replaced:
            continue
        batch_id = (
            last_batch_id + 1
            if week == last_week
            else int(f"{week:%Y%m%d}") * _MAX_MERGES_PER_WEEK
        )
        metadata = {
            "inserted": inserted,
            "replaced": replaced,
            "ended": today is not None,
        }
        changes = staged.where((F.col("load_week") == week) & F.isnotnull("outcome"))
        # Every task wrote a file for this week, so coalesce on write to compact small files.
        num_files = (
            Location(spark, f"{staging_path}/load_week={week}").size()
            // MIN_SPLIT_BYTES
            + 1
        )
        table.add(
            batch_id, changes.coalesce(num_files), lambda _, metadata=metadata: metadata
        )
    return format_for_publishing(table.read()).drop(*CONFIGURATION_KEY)


def _with_merge_outcomes(cheapest_offers: DataFrame, table: StoredTable) -> DataFrame:
    """Add the merge ``outcome`` and ``revisions`` count to each week's cheapest offers.

    An offer is inserted or replaces another if its ``(price, row_id)`` is lower than that of the
    stored offer and of all earlier weeks. Otherwise its outcome is null. Merging the same week
    again does not add a revision.
    """
    merge_key = [*CONFIGURATION_KEY, "loner"]
    sort_key = F.struct("price", "row_id")
    stored = table.versions(near=cheapest_offers).withColumn(
        "loner", null_key_surrogate_id()
    )
    cheapest_offers = cheapest_offers.withColumn("loner", null_key_surrogate_id())
    current_best = (
        skew_safe_join(
            stored,
            cheapest_offers.select(*merge_key).distinct(),
            merge_key,
            "left_semi",
        )
        .groupBy(*merge_key)
        .agg(
            F.min(F.struct(sort_key.alias("bid"), "load_week", "revisions")).alias(
                "held"
            )
        )
    )
    key_window = Window.partitionBy(*merge_key).orderBy("load_week")
    prior_weeks_best = F.min(sort_key).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_revision = F.isnotnull("outcome") & ~F.col("load_week").eqNullSafe(
        F.col("held.load_week")
    )

    def classify_offers(
        offers: DataFrame, previous_best: Column, added_revisions: Column
    ) -> DataFrame:
        outcome = F.when(previous_best.isNull(), "inserted").when(
            sort_key < previous_best, "replaced"
        )
        return (
            skew_safe_join(offers, current_best, merge_key, "left")
            .withColumn("outcome", outcome)
            .withColumn(
                "revisions",
                (F.zeroifnull("held.revisions") + added_revisions).cast("int"),
            )
            .drop("held", "loner")
        )

    dedup_candidates, unique_offers = _split_dedup_candidates(cheapest_offers)
    classified = classify_offers(
        dedup_candidates,
        F.least("held.bid", prior_weeks_best),
        F.count_if(is_revision).over(key_window),
    )
    return classified.unionByName(
        classify_offers(unique_offers, F.col("held.bid"), is_revision.cast("int"))
    )


def build_daily_catalogues(
    spark: SparkSession,
    listings: str,
    output: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Write one catalogue per scrape date as a partition of ``daily`` and return the full table.

    If ``days`` is given, only those partitions are rebuilt and all others are left untouched.
    """
    path = f"{output}/daily"
    scrape_date = utc_date("scraped_at")
    raw = read_table(spark, listings, "raw_listings", spread=True)
    if days is not None:
        date_range = (
            (min(days), max(days) + timedelta(days=1)) if days else (None, None)
        )
        raw = raw.where(
            in_date_range("scraped_at", *date_range) & scrape_date.isin(list(days))
        )
    dated_listings = raw.select(
        scrape_date.alias("scrape_date"), "row_id", *INPUT_COLUMNS
    )
    catalogues = build_catalogue(dated_listings, per=["scrape_date"]).hint(
        "rebalance", "scrape_date"
    )
    if days is not None:
        catalogues = checkpoint(catalogues)
        # Dynamic partition overwrite skips days that no longer have rows, so clear them explicitly.
        non_empty_days = {
            row.scrape_date
            for row in catalogues.select("scrape_date").distinct().collect()
        }
        empty_df = catalogues.drop("scrape_date").limit(0)
        for empty_day in set(days) - non_empty_days:
            empty_df.write.mode("overwrite").parquet(f"{path}/scrape_date={empty_day}")
    overwrite_mode = "static" if days is None else "dynamic"
    writer = catalogues.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy("scrape_date").parquet(path)
    stored = spark.read.schema(catalogues.schema).parquet(path)
    return stored.select("scrape_date", "row_id", *CATALOGUE_COLUMNS)


def refresh_late_days(
    spark: SparkSession, listings: str, output: str, since: datetime
) -> DataFrame:
    """Rebuild the daily partitions affected by late-arriving rows stored after ``since``."""
    late_rows = read_table(spark, listings, "raw_listings").where(
        F.col("stored_at") > since
    )
    days = [
        day for (day,) in late_rows.select(utc_date("scraped_at")).distinct().collect()
    ]
    return build_daily_catalogues(spark, listings, output, days)
