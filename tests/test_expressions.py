"""Example-based tests for the text and numeric column expressions."""

import pytest
from pyspark.sql import functions as F

from listingflow.functions import keys, numbers, specs, text
from tests.support import evaluate_expression, create_df, collect_tuples

EXAMPLES = {
    "embedded_number": (
        numbers.embedded_number,
        {
            "EGP 44,999.00": 44999,
            "12،500": 12500,
            "٢٥،٣٠٠": 25300,
            "१२.５": 12.5,
            "𝟗𝟗": 99,
            "-50": 50,
            "0": 0,
            "7.": 7,
            "EGP 1,000 - EGP 2,000": 10002000,
            "ج.م 500": 0.5,
            "1.2.3": None,
            "call us": None,
            ".": None,
            "²": None,
            "9" * 400: None,
            None: None,
        },
    ),
    "plain_number": (
        numbers.plain_number,
        {
            " 4.5\xa0": 4.5,
            "-1": -1,
            "+.5": 0.5,
            "4,3": None,
            "NaN": None,
            "1e3": None,
            "1d": None,
        },
    ),
    "displayed_count": (
        numbers.displayed_count,
        {
            "(1,234)": 1234,
            "[7]": 7,
            "1.2K": 1200,
            "1.001k": 1001,
            "4.35K": 4350,
            "12.9": 12,
            "-2.5": -2,
            "0." + "9" * 40: 0,
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "9" * 19 + "K": None,
            "3 K": None,
            "17+": None,
            "K": None,
        },
    ),
    "leading_number": (
        numbers.leading_number,
        {
            "16GB": 16,
            "\xa01.5TB": 1.5,
            "8.GB": 8,
            "٥١٢GB": 512,
            "DDR5 16GB": None,
            "": None,
        },
    ),
    "gigabytes": (
        numbers.gigabytes,
        {
            "16GB": 16,
            " 1.5 tb SSD": 1500,
            "8GB + 1TB": 8,
            "0GB": None,
            "512": None,
            "SSD 1TB": None,
        },
    ),
    "match_key": (
        keys.match_key,
        {
            " Intel\tCore  I7\xa0": "intel core i7",
            "ZÉPHRANE": "zéphrane",
            "Not  Specified": "not specified",
            "N/A": "n/a",
            "Not Specified ": None,
            "NaN": None,
            "__unknown__": None,
            " ": None,
        },
    ),
    "listing_url": (
        keys.listing_url,
        {"a/b?x#y": "a/b", "a/b#y?x": "a/b", "a": "a", "?x": ""},
    ),
    "storage_label": (
        specs.storage_label,
        {
            " 256gb  nvme": "256GB SSD",
            "512gb nvme ssd": "512GB SSD SSD",
            "512  gb ": "512  gb",
        },
    ),
    "ascii_lower": (
        text.ascii_lower,
        {
            "RTX 40": "rtx 40",
            "İrıſ® Xe": "iris xe",
            "لابتوب \N{KELVIN SIGN}el": " kel",
            None: None,
        },
    ),
    "fold_case": (
        text.fold_case,
        {"HQV": "hqv", "İı": "ii", "ΟΔΟΣ οδος": "οδοσ οδοσ", "ẞſ": "ßs"},
    ),
}

TEXT_EXAMPLES = {
    "title_case": (
        text.title_case,
        {
            "HP": "Hp",
            "e-tek4vo": "E-Tek4Vo",
            "O'RYMMO": "O'Rymmo",
            "élan  nord": "Élan  Nord",
            "aبb": "AبB",
            "": "",
            None: None,
        },
    ),
    "short_title": (
        text.short_title,
        {
            None: "Unknown",
            "": "Unknown",
            " ": " ",
            "🔥" * 65: "🔥" * 65,
            "x" * 66: "x" * 65 + "...",
        },
    ),
    "word_pairs": (
        lambda title: text.word_pairs(text.words(title)),
        {"Wi-Fi 6, عربي": ["wi fi", "fi 6", "6 عربي"], "one": [], "": []},
    ),
    "model_name": (
        specs.model_name,
        {
            ' Kel Go 15.6" Intel Core i7': "Kel Go",
            " X-1 (2025)": "X-1",
            " Air – grey": "Air",
            " لابتوب، رمادي": "لابتوب",
            " Slim\nRTX 4060": "Slim",
            " 8GB RAM": None,
        },
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_expressions_match_examples(spark, name):
    function, examples = EXAMPLES[name]
    assert (
        dict(
            zip(examples, evaluate_expression(spark, function("text"), list(examples)))
        )
        == examples
    )


@pytest.mark.parametrize("name", TEXT_EXAMPLES)
def test_text_expressions_match_examples(spark, name):
    function, examples = TEXT_EXAMPLES[name]
    assert (
        dict(
            zip(
                examples,
                evaluate_expression(spark, function(F.col("text")), list(examples)),
            )
        )
        == examples
    )


def test_extracts_specs_from_titles(spark):
    examples = {
        'Kel 15.6" Intel Core i7-13650HX, 16GB RAM, 512GB SSD, RTX 4060': (
            ('15.6"', "Intel Core i7-13650HX", "16GB", "512GB SSD", "RTX 4060")
        ),
        "Kel Intel Core i5-1235U 8GB RAM 256 GB ssd 15.6 inch": (
            (
                '15.6"',
                "Intel Core i5-1235U 8GB RAM 256 GB ssd 15",
                "8GB",
                "256 GB ssd",
                None,
            )
        ),
        "Pro 14-inch, Apple M4 Pro, 24GB, 1TB SSD": (
            '14"',
            "Apple M4",
            None,
            "1TB SSD",
            None,
        ),
        "AMD Ryzen 7 7735HS, Radeon RX 7600S": (
            None,
            "Ryzen 7 7735HS",
            None,
            None,
            "RX 7600",
        ),
        "Air ZQ313-inch": ('313"', None, None, None, None),
        "": (None,) * 5,
        None: (None,) * 5,
    }
    actual = evaluate_expression(
        spark, F.struct(*specs.title_specs("text").values()), list(examples)
    )
    assert dict(zip(examples, map(tuple, actual))) == examples


def test_rounds_half_to_even(spark):
    prices_df = create_df(spark, "price double", [(1.015,), (0.125,), (0.375,)])
    rounded_df = prices_df.select(numbers.round_price(F.col("price")))
    assert collect_tuples(rounded_df) == [(1.01,), (0.12,), (0.38,)]
    ratios_df = create_df(
        spark, "part int, whole int", [(1, 400), (3, 2000), (2, 7), (0, 0)]
    )
    actual = collect_tuples(
        ratios_df.select(numbers.percentage(F.col("part"), F.col("whole")))
    )
    assert actual == [(0.2,), (0.2,), (28.6,), (None,)]


@pytest.mark.parametrize(
    "pattern, word",
    [
        (r"Intel\s+Iris\s+Xe\s*(?:Graphics)?", "xe"),
        (r"Intel\s+Core\s+i[3579]", "core"),
        (r"AMD\s+Radeon\s+(?:Graphics|\d+)", "radeon"),
        (r"inches?", "inche"),
        (r"Intel|AMD", ""),
        (r"\d+GB", ""),
    ],
)
def test_extracts_required_literal_from_pattern(pattern, word):
    assert specs.extract_required_literal(pattern) == word
