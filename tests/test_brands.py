"""Tests for extracting brands from titles, using both inline and join-based matching."""

import pytest

from listingflow.operators.brands import with_brand
from listingflow.schema import CARD_POSITION_KEY
from listingflow.sources.tables import load
from tests.support import assert_same_rows, create_df, run_sql, collect_tuples

BRAND_ALIASES = [
    ("Kestrune", "Kestrune"),
    ("Kestrune Nord", "Nord"),
    ("mzk", "Later"),
    ("MZK", "Second"),
    ("MZK", "First"),
    ("M.Z.K", "MZK"),
    ("Q+", "Plus"),
    (r"\w$", "Signs"),
    ("Weiß", "Sharp"),
    ("Weiss", "Double"),
    ("ΟΔΟΣ", "Greek"),
    ("", "Nobody"),
]

EXAMPLES = {
    "🔥 kestrune NORD Air 14, grey": ("Kestrune Nord", "Nord", "Air 14"),
    "Kestrune Nordic": ("Kestrune", "Kestrune", "Nordic"),
    "Kestrune\xa0Nord": ("Kestrune", "Kestrune", "Nord"),
    "İİ Mzk Go İ for Kestrune": ("MZK", "First", "Go İ for Kestrune"),
    "MxZxK or m.z.k": ("M.Z.K", "MZK", None),
    "Q+Bytel, Q+ One": ("Q+", "Plus", "One"),
    r"a \W$ b": (r"\w$", "Signs", "b"),
    "weiß 1": ("Weiß", "Sharp", "1"),
    "οδος 2": ("ΟΔΟΣ", "Greek", "2"),
    "_MZK éMZK MZK2 𝐀MZK": (None, None, None),
    "": (None, None, None),
    None: (None, None, None),
}


@pytest.mark.parametrize("max_inline", [500, 1], ids=["in place", "joined"])
def test_selects_leftmost_longest_whole_word_match(spark, max_inline):
    titles_df = create_df(spark, "name string", [(title,) for title in EXAMPLES] * 2)
    actual = collect_tuples(
        with_brand(
            titles_df, create_df(spark, "brand_names", BRAND_ALIASES), max_inline
        )
    )
    assert len(actual) == 2 * len(EXAMPLES)
    assert {title: tuple(values) for title, *values in actual} == EXAMPLES


def test_join_based_matching_derives_same_models_as_sql(spark, data_dir):
    titles_df = (
        load(spark, data_dir, "cards").select(*CARD_POSITION_KEY, "name").distinct()
    )
    joined_df = with_brand(
        titles_df, load(spark, data_dir, "brand_names"), max_inline=0
    )
    assert_same_rows(
        joined_df.drop("name", "spelling"), run_sql("derive_model", data_dir)
    )
