"""Tests for the reports used to maintain the rule and brand lists."""

import re

from listingflow.functions.spec_rules import FAMILIES_BY_SPEC, PATTERNS_BY_SPEC
from listingflow.queries import quality
from tests.support import assert_same_rows, make_listing, collect_tuples, write_tables


def test_rule_coverage_matches_brute_force(spark, tables, data_dir):
    rule_sets = {
        f"{spec}_mention": ("name", patterns)
        for spec, patterns in PATTERNS_BY_SPEC.items()
    }
    rule_sets |= {
        f"{spec}_family": (spec, list(dict(rules)))
        for spec, rules in FAMILIES_BY_SPEC.items()
    }
    expected = []
    for name, (column, patterns) in rule_sets.items():
        texts = [row[column] or "" for row in tables["raw_listings"]]
        already_matched = set()
        for rule_no, pattern in enumerate(patterns, start=1):
            matched = {
                n
                for n, text in enumerate(texts)
                if re.search(pattern, text, re.IGNORECASE)
            }
            counts = {"matches": len(matched), "wins": len(matched - already_matched)}
            expected.append(
                {"rules": name, "rule_no": rule_no, "pattern": pattern, **counts}
            )
            already_matched |= matched
    assert_same_rows(quality.rule_coverage(spark, data_dir), expected)


def test_suggests_only_brands_found_in_titles_with_no_listed_brand(spark, tmp_path):
    rows = [
        make_listing(1, name="Nova\xa0Tek Go", brand="nova tek"),
        make_listing(2, name="Nova\xa0Tek Go", brand=" NOVA  TEK"),
        make_listing(3, name="New NOVA TEK Air", brand="Nova Tek"),
        make_listing(4, name="Plain laptop", brand="Nova Tek"),
        make_listing(5, name="Nova Tek sleeve for Verlano", brand="Nova Tek"),
        make_listing(6, name="Banana stand", brand="nan"),
        make_listing(7, name=None, brand="Nova Tek"),
        make_listing(8, name="Nova Tek Go", brand=None),
        make_listing(9),
    ]
    data_dir = write_tables(
        tmp_path, raw_listings=rows, brand_names=[("Verlano", "Verlano")]
    )
    assert collect_tuples(quality.unlisted_brands(spark, data_dir)) == [
        ("nova tek", 3, 2)
    ]
