"""Extract hardware attributes from titles and spec columns using the rules in ``spec_rules``."""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions import spec_rules as rules
from listingflow.functions.numbers import normalize_digits, null_if_out_of_range
from listingflow.functions.text import (
    case_insensitive_pattern,
    find,
    has,
    null_if_empty,
    collapse_whitespace,
    strip,
)

_LITERAL_PREFIX = re.compile(r"(?:[A-Za-z]+\\s\+)*[A-Za-z]+(?![?*{])")
_INNER_GROUP = re.compile(r"\([^()]*\)")

_MODEL_END_PATTERNS = (
    r"[,،()\[\]]",
    r"\s[-–]\s",
    rules.TITLE_RAM,
    rules.TITLE_STORAGE,
    rules.TITLE_SCREEN,
    rules.TITLE_PROCESSOR,
    rules.TITLE_GPU,
)


@cache
def title_specs(column: str) -> dict[str, Column]:
    """Extract the five specs from a title as unvalidated strings, using the strict patterns."""
    title = F.col(column)
    return {
        "screen_size": F.concat(find(title, rules.TITLE_SCREEN, 1), F.lit('"')),
        "processor": strip(find(title, rules.TITLE_PROCESSOR)),
        "ram": F.concat(find(title, rules.TITLE_RAM, 1), F.lit("GB")),
        "storage": find(title, rules.TITLE_STORAGE),
        "gpu": find(title, rules.TITLE_GPU),
    }


def model_name(after_brand: Column) -> Column:
    """Extract the model name from the text after the brand, up to the first delimiter or spec."""
    suffix_pattern = case_insensitive_pattern(f"(?:{'|'.join(_MODEL_END_PATTERNS)}).*")
    return null_if_empty(strip(F.regexp_replace(after_brand, suffix_pattern, "")))


def extract_required_literal(pattern: str) -> str:
    """Return a lowercased literal that every match must contain, or ``""`` if none is found."""
    prefix_match = _LITERAL_PREFIX.match(pattern)
    if prefix_match is None or "|" in _INNER_GROUP.sub("", pattern):
        return ""
    return next(
        (w for w in reversed(prefix_match[0].lower().split(r"\s+")) if len(w) > 1), ""
    )


def _may_match(folded: str, pattern: str) -> Column:
    """Check whether the ``ascii_lower`` copy of a text contains the pattern's required literal.

    This prefilter is much cheaper than running the regex and rules out most patterns in a list.
    """
    return F.contains(folded, F.lit(extract_required_literal(pattern)))


@cache
def first_label(
    column: str, folded: str, labelled: tuple[tuple[str, str | int], ...]
) -> Column:
    """Return the label of the first pattern that matches the column, or null if none does.

    ``folded`` is the name of the column's ``ascii_lower`` copy.
    """
    text = F.col(column)
    candidate_labels = (
        F.when(_may_match(folded, pattern), F.when(has(text, pattern), label))
        for pattern, label in labelled
    )
    return F.coalesce(*candidate_labels)


@cache
def size_mention(spec: str, column: str) -> Column:
    """Extract the screen size, RAM or storage from a title using the loose fallback pattern."""
    title = F.col(column)
    if spec == "screen_size":
        return find(title, rules.LOOSE_SCREEN, 1)
    if spec == "ram":
        return find(find(title, rules.LOOSE_RAM), r"\d+")
    return find(title, rules.LOOSE_STORAGE)


@cache
def first_match(column: str, folded: str, patterns: tuple[str, ...]) -> Column:
    """Like :func:`first_label`, but return the matched text."""
    return F.coalesce(
        *(F.when(_may_match(folded, p), find(F.col(column), p)) for p in patterns)
    )


@cache
def mentioned_value(spec: str, column: str) -> Column:
    """Normalize an extracted spec to the catalogue format. Implausible values become null."""
    text = F.col(column)
    number = normalize_digits(column).try_cast("double")
    if spec == "screen_size":
        return null_if_out_of_range(number, rules.SCREEN_INCHES_RANGE)
    if spec == "ram":
        return F.concat(
            null_if_out_of_range(number, rules.RAM_GB_RANGE).cast("int").cast("string"),
            F.lit("GB"),
        )
    if spec == "storage":
        type_suffix = F.when(has(text, "HDD"), " HDD").otherwise(" SSD")
        return F.concat(find(text, r"\d+"), F.upper(find(text, "[TG]B")), type_suffix)
    return F.trim(collapse_whitespace(text))


@cache
def storage_label(column: str) -> Column:
    """Trim storage text and, if it includes a disk type, uppercase it and replace NVMe with SSD."""
    text = strip(F.col(column))
    normalized = F.replace(
        F.upper(collapse_whitespace(text)), F.lit("NVME"), F.lit("SSD")
    )
    return F.when(has(F.col(column), "SSD|HDD|NVMe"), normalized).otherwise(text)


@cache
def repair_action(ram_number: str, storage_number: str, storage: str) -> Column:
    """Choose the repair action for RAM and storage values that appear to be swapped."""
    ram_size = F.col(ram_number)
    storage_size = F.col(storage_number)
    storage_text = F.col(storage)
    is_ram_suspect = ram_size >= rules.SUSPECT_RAM_THRESHOLD_GB
    is_storage_suspect = storage_size <= rules.SUSPECT_STORAGE_THRESHOLD_GB
    has_disk_type = has(storage_text, "SSD|HDD")
    return (
        F.when(
            is_ram_suspect
            & (storage_text.isNull() | (is_storage_suspect & ~has_disk_type)),
            "swap",
        )
        .when(is_ram_suspect, "clear_ram")
        .when(
            is_storage_suspect & (F.abs(storage_size - ram_size) < 1) & has_disk_type,
            "clear_storage",
        )
        .otherwise("none")
    )


@cache
def repaired(action: str) -> dict[str, Column]:
    """Return the ``ram`` and ``storage`` columns after applying a :func:`repair_action`."""
    action_col = F.col(action)
    ram = F.col("ram")
    storage = F.col("storage")
    should_swap = action_col == "swap"
    return {
        "ram": F.when(should_swap, strip(storage)).when(action_col != "clear_ram", ram),
        "storage": F.when(should_swap, storage_label("ram")).when(
            action_col != "clear_storage", storage
        ),
    }


def disk_type(storage: Column) -> Column:
    """Classify storage text as ``SSD`` (including NVMe), ``HDD`` or null. SSD takes precedence."""
    return F.when(has(storage, "SSD|NVMe"), "SSD").when(has(storage, "HDD"), "HDD")


def is_dedicated_gpu(family: Column) -> Column:
    """Check whether a GPU family is dedicated rather than integrated."""
    return family.rlike(f"^(?:{'|'.join(rules.DEDICATED_GPU_PREFIXES)})")
