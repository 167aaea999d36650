"""Queries that clean raw listings into the catalogue: the full job and each individual step."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import catalogue, cleaning
from listingflow.plans import clean, end_to_end
from listingflow.schema import CATALOGUE_COLUMNS, CARD_POSITION_KEY, SPEC_COLUMNS
from listingflow.sources.tables import load, table_path
from listingflow.workspace import new_scratch_path


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings", spread=True)


def _extract_title_specs(spark: SparkSession, data_dir: str, *specs: str) -> DataFrame:
    extracted = cleaning.extract_title_specs(
        _load_listings(spark, data_dir).select("row_id", "name"), specs
    )
    return extracted.withColumnsRenamed({f"title_{spec}": spec for spec in specs})


def clean_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the catalogue (cheapest offer per configuration) and save it as CSV with a report."""
    output = output or new_scratch_path(spark, "clean")
    return clean.clean_table(spark, table_path(data_dir, "raw_listings"), output)


def pages_to_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the catalogue from stored pages, running collection and cleaning as one job."""
    output = output or new_scratch_path(spark, "catalogue")
    input_paths = (
        table_path(data_dir, table) for table in ("listing_pages", "brand_names")
    )
    stored = end_to_end.pages_to_catalogue(
        spark, *input_paths, output, table_path(data_dir, "crawls")
    )
    return stored.select(*CARD_POSITION_KEY, *CATALOGUE_COLUMNS)


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's numeric price and a status showing whether cleaning keeps the row."""
    parsed = cleaning.parse_price(load(spark, data_dir, "raw_listings"))
    return parsed.select("row_id", "price", "status")


def default_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's numeric rating and review count, defaulting missing values to 0."""
    filled = cleaning.fill_default_ratings(load(spark, data_dir, "raw_listings"))
    return filled.select("row_id", "rating", "reviews_count")


def validate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's recorded screen size in inches, or null if it is invalid for a laptop."""
    validated = cleaning.validate_screen_size(load(spark, data_dir, "raw_listings"))
    return validated.select("row_id", "screen_size")


def repair_ram_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's RAM and storage with misassigned values fixed, and the action taken."""
    repaired = cleaning.repair_ram_storage(load(spark, data_dir, "raw_listings"))
    return repaired.select("row_id", "action", "ram", "storage")


def recover_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plausible RAM, storage and screen size from each title using broad patterns."""
    return _extract_title_specs(spark, data_dir, "ram", "storage", "screen_size").drop(
        "name"
    )


def recover_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the processor from each title, along with the number of the matching rule."""
    extracted = _extract_title_specs(spark, data_dir, "processor")
    return cleaning.with_rule_number(extracted, "processor").drop("name")


def recover_gpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the GPU from each title, along with the number of the matching rule."""
    return cleaning.with_rule_number(
        _extract_title_specs(spark, data_dir, "gpu"), "gpu"
    ).drop("name")


def backfill_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each row's missing specs from its title and count how many were filled."""
    validated = cleaning.repair_ram_storage(
        cleaning.validate_screen_size(_load_listings(spark, data_dir))
    )
    filled = cleaning.backfill_specs(validated)
    recovered_count = sum(
        filled[f"recovered_{spec}"].cast("int") for spec in SPEC_COLUMNS
    )
    return filled.select("row_id", *SPEC_COLUMNS, recovered_count.alias("recovered"))


def processor_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family of each row's recorded processor, along with the original text."""
    with_families = cleaning.assign_families(_load_listings(spark, data_dir))
    return with_families.select("row_id", "processor", "processor_detail")


def gpu_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family of each row's recorded GPU, along with the original text."""
    with_families = cleaning.assign_families(_load_listings(spark, data_dir))
    return with_families.select("row_id", "gpu", "gpu_detail")


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid row as a typed offer, before deduplication."""
    offers = cleaning.prepare_listings(_load_listings(spark, data_dir))
    return offers.select("row_id", *CATALOGUE_COLUMNS)


def cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's cheapest offer and its offer count before deduplication."""
    offers = cleaning.prepare_listings(_load_listings(spark, data_dir))
    return catalogue.count_offers(offers, "row_id", "source", "price")


def cheapest_credible_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration's cheapest offer, excluding zero and misparsed prices."""
    return catalogue.select_cheapest_plausible_offers(
        cleaning.prepare_listings(_load_listings(spark, data_dir))
    )


def catalogue_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the catalogue in the published order and return each row's line number."""
    output = output or new_scratch_path(spark, "ordered")
    ordered = clean.export_in_order(spark, table_path(data_dir, "raw_listings"), output)
    return ordered.select("row_id", "line_no", "comparable", "name", "source", "price")


def listing_fates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each raw row's cleaning outcome and quarantine rejected rows with the reason."""
    output = output or new_scratch_path(spark, "fates")
    return clean.account_for_rows(spark, table_path(data_dir, "raw_listings"), output)
