"""Unicode-aware column expressions for handling case, digits and whitespace in text."""

from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_NON_ASCII = r"[^\x00-\x7F]+"
_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Lowercase letters that share an uppercase form with another letter, such as the final sigma.
_LETTER_VARIANTS = {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if letter.islower()
    and len(letter.upper()) == 1
    and letter.upper().lower() != letter
}

# The only non-ASCII letters that match an ASCII letter case-insensitively.
_ASCII_CASE_EQUIVALENTS = {"İ": "i", "ı": "i", "ſ": "s", "\N{KELVIN SIGN}": "k"}


def unicode_pattern(pattern: str) -> str:
    r"""Make a regular expression Unicode-aware and enable DOTALL mode.

    ``\w`` matches a letter, number or underscore, and ``\b`` matches the end of a word.
    """
    pattern = pattern.replace(r"\b", r"(?!\w)")
    pattern = pattern.replace(r"\w", f"[{_WORD_CHARACTERS}]")
    return "(?sU)" + pattern.replace(r"\W", f"[^{_WORD_CHARACTERS}]")


def case_insensitive_pattern(pattern: str) -> str:
    """Return a case-insensitive :func:`unicode_pattern`."""
    return "(?i)" + unicode_pattern(pattern)


def has(text: Column, pattern: str) -> Column:
    """Return whether the text contains a case-insensitive match of the pattern."""
    return F.rlike(text, F.lit(case_insensitive_pattern(pattern)))


def find(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first case-insensitive match, or null if there is no match.

    Avoids ``regexp_substr`` and ``nullif``, which may evaluate the regex twice: once to test for a
    match and once to return it.
    """
    extracted = F.regexp_extract(text, case_insensitive_pattern(pattern), group)
    return F.get(F.array_remove(F.array(extracted), ""), 0)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, unicode_pattern(r"\s+"), " ")


def is_ascii(text: Column) -> Column:
    """Return whether the text is ASCII-only, in which case slower Unicode steps can be skipped."""
    return F.octet_length(text) == F.length(text)


@cache
def fold_case(column: str) -> Column:
    """Case-fold a column for case-insensitive comparison, preserving character positions."""
    text = F.col(column)
    lowered = F.lower(F.replace(text, F.lit("İ"), F.lit("i")))
    variants = "".join(_LETTER_VARIANTS)
    canonical = "".join(_LETTER_VARIANTS.values())
    return F.when(is_ascii(text), F.lower(text)).otherwise(
        F.translate(lowered, variants, canonical)
    )


@cache
def ascii_lower(column: str) -> Column:
    """Lowercase a column and drop non-ASCII characters, for case-insensitive ASCII word searches.

    This is much faster than :func:`fold_case` on titles that contain Arabic words.
    """
    text = F.col(column)
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        _ASCII_CASE_EQUIVALENTS.items(),
        text,
    )
    return F.lower(
        F.when(is_ascii(text), text).otherwise(
            F.regexp_replace(normalized, _NON_ASCII, "")
        )
    )


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters: ``e-tek4vo`` becomes ``E-Tek4Vo``."""
    runs = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0
    )
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_pairs(tokens: Column) -> Column:
    """Return the bigrams of a token array as space-separated strings."""
    return F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit(r"\G(?=([^ ]+ [^ ]+))[^ ]+ "), 1
    )


def short_title(title: Column, width: int = 65) -> Column:
    """Truncate a title for a one-line preview, using "Unknown" if it is null or empty."""
    return (
        F.when(null_if_empty(title).isNull(), "Unknown")
        .when(
            F.length(title) > width,
            F.concat(F.substring(title, 1, width), F.lit("...")),
        )
        .otherwise(title)
    )
