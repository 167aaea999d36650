"""Row-level cleaning of raw listings. No step shuffles, so all also work on streaming DataFrames.

Order matters: screen validation and the RAM and storage repair set invalid values to null so that
they can be backfilled from the title, and families are then assigned from the final values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import numbers, specs
from listingflow.functions.spec_rules import (
    FAMILIES_BY_SPEC,
    PATTERNS_BY_SPEC,
    SCREEN_INCHES_RANGE,
)
from listingflow.functions.text import ascii_lower, strip
from listingflow.operators.evaluation import (
    MAX_REGEXES_PER_METHOD,
    with_pushdown_barrier,
    with_rule_columns,
)
from listingflow.schema import (
    CATALOGUE_COLUMNS,
    INPUT_COLUMNS,
    NOT_SPECIFIED,
    OPTIONAL_COLUMNS,
    SPEC_COLUMNS,
)

# String columns whose nulls are replaced with a placeholder in the catalogue.
PLACEHOLDER_COLUMNS = (
    "model_name",
    "processor",
    "processor_detail",
    "ram",
    "storage",
    "gpu",
    "gpu_detail",
)


def conform_input(listings: DataFrame) -> DataFrame:
    """Validate required columns, add missing optional ones and cast all input columns to string."""
    dtypes = dict(listings.dtypes)
    missing_cols = [name for name in INPUT_COLUMNS if name not in dtypes]
    if missing_required := [
        name for name in missing_cols if name not in OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"The listings lack required columns: {', '.join(missing_required)}"
        )

    def cast_to_string(name: str) -> Column:
        if dtypes.get(name) in ("float", "double"):
            return numbers.format_plain_decimal(F.nanvl(name, F.lit(None)))
        return (F.lit(None) if name in missing_cols else F.col(name)).cast("string")

    cols_to_cast = (name for name in INPUT_COLUMNS if dtypes.get(name) != "string")
    return listings.withColumns({name: cast_to_string(name) for name in cols_to_cast})


def parse_price(listings: DataFrame) -> DataFrame:
    """Parse ``price`` as a number and add ``status``: kept, missing (name or price) or unparsed."""
    status = (
        F.when(F.col("name").isNull() | F.col("price").isNull(), "missing")
        .when(F.col("_amount").isNull(), "unparsed")
        .otherwise("kept")
    )
    parsed = listings.withColumn(
        "_amount", with_pushdown_barrier(numbers.embedded_number("price"))
    )
    return parsed.withColumns({"price": F.col("_amount"), "status": status}).drop(
        "_amount"
    )


def filter_usable_listings(listings: DataFrame) -> DataFrame:
    """Return the listings with a name and a parseable price, with ``price`` as a number."""
    parsed = listings.withColumn(
        "price", with_pushdown_barrier(numbers.embedded_number("price"))
    )
    return parsed.where("name IS NOT NULL AND price IS NOT NULL")


def filter_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the rejected listings with their original values and their status as ``reason``."""
    parsed = parse_price(listings.withColumn("_price_text", F.col("price")))
    rejected = parsed.where(F.col("status") != "kept").withColumn(
        "price", F.col("_price_text")
    )
    return rejected.drop("_price_text").withColumnRenamed("status", "reason")


def fill_default_ratings(listings: DataFrame) -> DataFrame:
    """Parse ``rating`` and ``reviews_count`` as numbers, defaulting to 0 if missing or invalid."""
    return listings.withColumns(
        {
            "rating": F.coalesce(numbers.plain_number("rating"), F.lit(0.0)),
            "reviews_count": F.coalesce(
                numbers.displayed_count("reviews_count"), F.lit(0)
            ),
        }
    )


def validate_screen_size(listings: DataFrame) -> DataFrame:
    """Parse ``screen_size`` as inches, setting it to null if outside the valid laptop range."""
    parsed = listings.withColumn("screen_size", numbers.embedded_number("screen_size"))
    return parsed.withColumn(
        "screen_size",
        numbers.null_if_out_of_range(F.col("screen_size"), SCREEN_INCHES_RANGE),
    )


def repair_ram_storage(listings: DataFrame) -> DataFrame:
    """Swap or null out misassigned ``ram`` and ``storage`` values, recording the ``action``."""
    size_cols = {
        "_ram": numbers.leading_number("ram"),
        "_storage": numbers.leading_number("storage"),
    }
    action = specs.repair_action(*size_cols, "storage")
    with_action = listings.withColumns(size_cols).withColumn("action", action)
    return with_action.withColumns(specs.repaired("action")).drop(*size_cols)


def extract_title_specs(
    listings: DataFrame,
    spec_names: Sequence[str] = SPEC_COLUMNS,
    only_if: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Extract each of ``spec_names`` from ``name`` into ``title_<spec>``, using the broad rules.

    If ``only_if`` is given, such as ``F.isnull``, a spec is extracted only for rows where its
    existing column satisfies that predicate.
    """

    def apply_condition(spec: str, value: Column) -> Column:
        return F.when(only_if(spec), value) if only_if else value

    size_specs = [spec for spec in spec_names if spec not in PATTERNS_BY_SPEC]
    chip_specs = [spec for spec in spec_names if spec in PATTERNS_BY_SPEC]
    size_matches = {
        f"title_{spec}": apply_condition(spec, specs.size_mention(spec, "name"))
        for spec in size_specs
    }
    extracted = with_rule_columns(listings, size_matches)
    for spec in chip_specs:
        lowercased = extracted.withColumn(
            "_folded", apply_condition(spec, ascii_lower("name"))
        )
        extracted = _with_first_match(
            lowercased, PATTERNS_BY_SPEC[spec], f"title_{spec}"
        )
    values = {
        f"title_{spec}": specs.mentioned_value(spec, f"title_{spec}")
        for spec in spec_names
    }
    return with_rule_columns(extracted.drop("_folded"), values)


def _with_first_match(
    listings: DataFrame, patterns: tuple[str, ...], output_col: str
) -> DataFrame:
    """Add the first pattern match in ``name``, batching the patterns to support any list length."""
    for start in range(0, len(patterns), MAX_REGEXES_PER_METHOD):
        batch_match = specs.first_match(
            "name", "_folded", patterns[start : start + MAX_REGEXES_PER_METHOD]
        )
        listings = with_rule_columns(
            listings,
            {output_col: F.coalesce(output_col, batch_match) if start else batch_match},
        )
    return listings


def with_rule_number(listings: DataFrame, spec: str) -> DataFrame:
    """Add ``rule_no``: the 1-based index of the first processor or GPU rule matching ``name``."""
    numbered_rules = tuple(
        (pattern, number)
        for number, pattern in enumerate(PATTERNS_BY_SPEC[spec], start=1)
    )
    return _with_label(listings, "name", numbered_rules, "rule_no")


def with_family_label(
    listings: DataFrame, spec: str, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the processor or GPU family of ``input_col``; null if unmatched."""
    return _with_label(listings, input_col, FAMILIES_BY_SPEC[spec], output_col)


def _with_label(
    listings: DataFrame, input_col: str, rules: tuple, output_col: str
) -> DataFrame:
    lowercased = listings.withColumn("_folded", ascii_lower(input_col))
    labels = {output_col: specs.first_label(input_col, "_folded", rules)}
    return with_rule_columns(lowercased, labels).drop("_folded")


def backfill_specs(listings: DataFrame) -> DataFrame:
    """Backfill null specs from the title, flagging each filled value in ``recovered_<spec>``."""
    title_values = {spec: F.col(f"title_{spec}") for spec in SPEC_COLUMNS}
    filled = {spec: F.coalesce(spec, value) for spec, value in title_values.items()}
    flags = {
        f"recovered_{spec}": F.isnotnull(value) for spec, value in title_values.items()
    }
    extracted = extract_title_specs(listings, only_if=F.isnull)
    return extracted.withColumns(filled | flags).drop(
        *(f"title_{spec}" for spec in SPEC_COLUMNS)
    )


def assign_families(listings: DataFrame) -> DataFrame:
    """Map ``processor`` and ``gpu`` to their family, keeping the original in ``<spec>_detail``.

    Values that match no known family fall back to the trimmed original text.
    """
    detail_cols = {f"{spec}_detail": F.col(spec) for spec in FAMILIES_BY_SPEC}
    result = listings.withColumns(
        detail_cols | {spec: ascii_lower(spec) for spec in FAMILIES_BY_SPEC}
    )
    for spec, rules in FAMILIES_BY_SPEC.items():
        detail_col = f"{spec}_detail"
        family = F.coalesce(
            specs.first_label(detail_col, spec, rules), strip(F.col(detail_col))
        )
        result = with_rule_columns(result, {spec: family})
    return result


def clean_values(listings: DataFrame) -> DataFrame:
    """Clean ratings and specs, leaving unknown specs null and retaining the audit columns."""
    validated = repair_ram_storage(validate_screen_size(fill_default_ratings(listings)))
    return assign_families(backfill_specs(validated))


def with_placeholders(cleaned: DataFrame) -> DataFrame:
    """Replace nulls in the model name and string spec columns with the placeholder."""
    return cleaned.fillna(
        NOT_SPECIFIED, [c for c in PLACEHOLDER_COLUMNS if c in cleaned.columns]
    )


def to_offers(cleaned: DataFrame) -> DataFrame:
    """Select any passthrough columns followed by the catalogue columns, and fill placeholders."""
    audit_cols = {"action", *(f"recovered_{spec}" for spec in SPEC_COLUMNS)}
    passthrough_cols = [
        name
        for name in cleaned.columns
        if name not in audit_cols.union(CATALOGUE_COLUMNS)
    ]
    return with_placeholders(cleaned.selectExpr(*passthrough_cols, *CATALOGUE_COLUMNS))


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Convert usable raw listings to typed offers, without deduplicating or rounding."""
    return to_offers(clean_values(filter_usable_listings(listings)))
