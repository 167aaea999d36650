"""Extract brand and model names from titles.

Product cards provide neither, and deduplication requires a brand.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from listingflow.functions.keys import match_key
from listingflow.functions.specs import model_name
from listingflow.functions.text import fold_case, collapse_whitespace, unicode_pattern
from listingflow.operators.evaluation import filter_without_pushdown
from listingflow.operators.skew import first_per_group, skew_safe_join
from listingflow.workspace import create_local_df

# Maximum number of brand spellings to match with a single regex before falling back to a join.
MAX_INLINE_SPELLINGS = 500

_DERIVED_COLUMNS = ("brand", "model_name")

_MATCH_PREFIX_PATTERN = unicode_pattern(r"(?:^|\W)(")
_MATCH_SUFFIX_PATTERN = ")" + unicode_pattern(r"\b(.*)")
_TOKEN_PATTERN = unicode_pattern(r"\w+|.")
_WORD_CHARACTER = unicode_pattern(r"\w")


def with_brand(
    listings: DataFrame, brand_names: DataFrame, max_inline: int = MAX_INLINE_SPELLINGS
) -> DataFrame:
    """Add ``spelling``, ``brand`` and ``model_name`` from the first brand match in each ``name``.

    Matching is case-insensitive and on whole words, preferring the leftmost match, then the
    longest. Up to ``max_inline`` spellings are matched with an inline regex, which avoids a
    shuffle; longer lists use a join.
    """
    spellings = brand_names.where(F.col("spelling") != "").select(
        fold_case("spelling").alias("_hit"), "spelling", "brand"
    )
    spellings = spellings.withColumn(
        "_pattern", F.regexp_replace("_hit", r"\p{Punct}", r"\\$0")
    )
    normalised = listings.withColumn("_title", fold_case("name"))
    spelling_rows = spellings.take(max_inline + 1)
    if len(spelling_rows) <= max_inline:
        matched = _match_inline(normalised, spelling_rows)
    else:
        matched = _match_by_join(
            normalised, first_per_group(spellings, ["_hit"], ["spelling", "brand"])
        )
    model = model_name(F.right("name", "_rest_length"))
    return matched.select(
        *listings.columns, "spelling", "brand", model.alias("model_name")
    )


def _match_inline(listings: DataFrame, spellings: list[Row]) -> DataFrame:
    unique_spellings: dict[str, Row] = {}
    for row in sorted(spellings, key=lambda row: (-len(row["_hit"]), *row)):
        unique_spellings.setdefault(row["_hit"], row)
    alternation = (
        "|".join(row["_pattern"] for row in unique_spellings.values()) or "(?!)"
    )
    pattern = _MATCH_PREFIX_PATTERN + alternation + _MATCH_SUFFIX_PATTERN
    matches = listings.withColumns(
        {
            "_hit": F.regexp_extract("_title", pattern, 1),
            "_rest_length": F.length(F.regexp_extract("_title", pattern, 2)),
        }
    )
    brand_lookup = create_local_df(
        listings.sparkSession,
        "_hit string, spelling string, brand string",
        _hit=list(unique_spellings),
        spelling=[row["spelling"] for row in unique_spellings.values()],
        brand=[row["brand"] for row in unique_spellings.values()],
    )
    return matches.join(F.broadcast(brand_lookup), "_hit", "left")


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(column, F.lit(_TOKEN_PATTERN), 0)


def _match_by_join(listings: DataFrame, spellings: DataFrame) -> DataFrame:
    """Match spellings to distinct titles, using each spelling's first token as the blocking key."""
    titles = listings.select("_title").distinct()
    title_tokens = titles.withColumn(
        "_lead", F.explode(F.array_distinct(_tokenize("_title")))
    )
    spelling_tokens = spellings.withColumn("_wanted", _tokenize("_hit"))
    candidates = skew_safe_join(
        title_tokens,
        spelling_tokens.withColumn("_lead", F.col("_wanted")[0]),
        ["_lead"],
    )
    tokens = F.col("_parts")
    match_length = F.size("_wanted")

    def matches_at(index: Column) -> Column:
        adjacent = F.concat_ws(
            "", F.get(tokens, index - 1), F.get(tokens, index + match_length)
        )
        return (
            F.slice(tokens, index + 1, match_length) == F.col("_wanted")
        ) & ~adjacent.rlike(_WORD_CHARACTER)

    first_match_index = F.explode(
        F.slice(F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), matches_at), 1, 1)
    )
    suffix = F.array_join(
        F.slice(tokens, F.col("_at") + match_length + 1, F.size(tokens)), ""
    )
    matches = (
        candidates.withColumn("_parts", _tokenize("_title"))
        .withColumn("_at", first_match_index)
        .withColumn("_rest_length", F.length(suffix))
    )
    offset_from_end = F.length("_hit") + F.col("_rest_length")
    best_matches = first_per_group(
        matches, ["_title"], [offset_from_end.desc(), "_rest_length"]
    )
    brand_lookup = best_matches.select("_title", "spelling", "brand", "_rest_length")
    return skew_safe_join(listings, brand_lookup, ["_title"], "left")


def add_missing_brand_columns(listings: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Derive the brand and model columns if they are missing from the schema."""
    missing_cols = [name for name in _DERIVED_COLUMNS if name not in listings.columns]
    padded = listings.withColumns(
        {name: F.lit(None).cast("string") for name in missing_cols}
    )
    return _derive_where(padded, brand_names, lambda name: F.lit(name in missing_cols))


def fill_missing_brands(records: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Derive brand and model only for records whose source file lacked that column."""
    return _derive_where(records, brand_names, lambda name: ~F.col(f"has_{name}"))


def fill_unknown_brands(listings: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Derive brand and model wherever the existing value is null or unknown."""
    return _derive_where(listings, brand_names, lambda name: match_key(name).isNull())


def _derive_where(
    listings: DataFrame, brand_names: DataFrame, should_derive: Callable[[str], Column]
) -> DataFrame:
    original_cols, resolved_cols = {}, {}
    for name in _DERIVED_COLUMNS:
        original_cols[f"_{name}"] = F.struct(
            should_derive(name).alias("wanted"), F.col(name).alias("value")
        )
        original = F.col(f"_{name}")
        resolved_cols[name] = F.when(original["wanted"], F.col(name)).otherwise(
            original["value"]
        )
    derived = with_brand(
        listings.withColumns(original_cols).drop(*_DERIVED_COLUMNS), brand_names
    )
    return derived.withColumns(resolved_cols).select(*listings.columns)


def find_unlisted_brands(listings: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Find recorded brands that appear in titles with no match in the brand list.

    Each ``spelling`` is a candidate for the list; use its ``listings`` count to prioritise.
    """
    title_counts = listings.groupBy(
        "name", match_key("brand").alias("recorded")
    ).count()
    normalised_title = F.lower(collapse_whitespace(F.col("name")))
    unmatched = with_brand(title_counts, brand_names).where(F.isnull("spelling"))
    return (
        filter_without_pushdown(
            unmatched, F.contains(normalised_title, "recorded"), ["recorded"]
        )
        .groupBy(F.col("recorded").alias("spelling"))
        .agg(F.sum("count").alias("listings"), F.count("*").alias("titles"))
    )
