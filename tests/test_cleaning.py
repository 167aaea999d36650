"""Example-based tests for the cleaning steps and deduplication."""

import pytest

from listingflow.functions.spec_rules import FAMILIES_BY_SPEC, PATTERNS_BY_SPEC
from listingflow.operators import audit, catalogue, cleaning
from tests.support import create_df, make_listing, records, collect_tuples

# One (title, expected match) pair per extraction rule, in rule order.
MENTION_EXAMPLES = {
    "processor": [
        ("Ryzen 5 7520U or Apple  M2\tMax", "Apple M2 Max"),
        ("Intel Core Ultra 7 155H,", "Intel Core Ultra 7 155H"),
        ("Intel Core i7-1165G7", "Intel Core i7-1165G"),
        ("INTEL CORE I5 laptop", "INTEL CORE I5"),
        ("Intel Core 7 150U", "Intel Core 7 150U"),
        ("Intel Core Ultra 7, grey", "Intel Core Ultra 7"),
        ("AMD Ryzen AI 9 HX 370", "AMD Ryzen AI 9 HX"),
        ("AMD Ryzen AI MAX+ 395", "AMD Ryzen AI MAX+ 395"),
        ("with Ryzen\xa05 7520U", "Ryzen 5 7520U"),
        ("Intel Celeron N4500", "Intel Celeron N4500"),
        ("İNTEL PENTİUM Gold", "İNTEL PENTİUM Gold"),
        ("Snapdragon X Elite chip", "Snapdragon X Elite"),
        ("Intel N100", "Intel N100"),
        ("AMD A4-9120e", "AMD A4-9120e"),
    ],
    "gpu": [
        (
            "Intel Arc A370M, NVIDIA GeForce RTX4070 Super",
            "NVIDIA GeForce RTX4070 Super",
        ),
        ("NVIDIA GeForce GTX 1650 4GB", "NVIDIA GeForce GTX 1650"),
        ("NVIDIA GeForce MX550", "NVIDIA GeForce MX550"),
        ("with GeForce RTX 3050 Ti 4GB", "GeForce RTX 3050 Ti"),
        ("rtx4060", "rtx4060"),
        ("GTX 1660 Ti", "GTX 1660 Ti"),
        ("AMD Radeon RX 7600S", "AMD Radeon RX 7600S"),
        ("AMD Radeon 780M", "AMD Radeon 780M"),
        ("Radeon R5 Graphics", "Radeon R5 Graphics"),
        ("Intel Arc 140V", "Intel Arc 140V"),
        ("Intel Iris Xe , grey", "Intel Iris Xe"),
        ("Intel Iris Plus Graphics", "Intel Iris Plus Graphics"),
        ("Intel UHD Graphics 16GB RAM", "Intel UHD Graphics 16"),
        ("Intel HD Graphics 520", "Intel HD Graphics 520"),
    ],
}

FAMILY_EXAMPLES = {
    "processor": {
        **{f"apple m{n} Max": f"Apple M{n}" for n in range(1, 6)},
        "Apple M4 Pro": "Apple M4 Pro",
        "Ultra 9 or Intel Core Ultra 5": "Intel Core Ultra 5",
        **{f"Ultra {n} 226V": f"Intel Core Ultra {n}" for n in (5, 7, 9)},
        **{f"Core i{n}-1235U": f"Intel Core i{n}" for n in (3, 5, 7, 9)},
        "Intel Core 7 150U": "Intel Core 7/9",
        "Intel Core 5 120U": "Intel Core 5",
        "AMD Ryzen AI MAX+ 395": "AMD Ryzen AI MAX",
        **{f"Ryzen AI {n} HX": f"AMD Ryzen {n}" for n in (3, 5, 7, 9)},
        "Intel Celeron N4500": "Intel Celeron",
        "Intel Pentium Gold": "Intel Pentium",
        "Intel N100": "Intel N-series",
        "Snapdragon 8cx": "Snapdragon X",
        "AMD A4-9120e": "AMD A-series",
        " Apple M12\xa0": "Apple M12",
        None: None,
    },
    "gpu": {
        **{f"rtx{n}060": f"NVIDIA RTX {n}0-series" for n in (2, 3, 4, 5)},
        "GeForce MX 550": "NVIDIA GeForce MX",
        "GTX 1650": "NVIDIA GTX",
        "AMD Radeon RX 7600S": "AMD Radeon RX",
        "AMD Radeon 8060S": "AMD Radeon Integrated",
        "Radeon R5 Graphics": "AMD Radeon Integrated",
        "Intel Arc 140V": "Intel Arc",
        "intel iris xe": "Intel Iris Xe",
        "Intel Iris Plus Graphics": "Intel Iris Plus",
        "Intel UHD": "Intel UHD Graphics",
        "Intel HD Graphics 520": "Intel HD Graphics",
        "RX 7600": "RX 7600",
        "AMD Radeon 780M": "AMD Radeon 780M",
    },
}


@pytest.mark.parametrize("spec", PATTERNS_BY_SPEC)
def test_extraction_rules_match_in_priority_order(spark, spec):
    examples = MENTION_EXAMPLES[spec]
    assert len(examples) == len(PATTERNS_BY_SPEC[spec])
    unmatched = ["laptop Intel Core i5", "Intel UHD", None]
    titles_df = create_df(
        spark,
        "name string",
        [(t,) for t in [title for title, _ in examples] + unmatched],
    )
    result_df = cleaning.with_rule_number(
        cleaning.extract_title_specs(titles_df, [spec]), spec
    ).drop("name")
    expected = [
        (mention, rule_number)
        for rule_number, (_, mention) in enumerate(examples, start=1)
    ]
    assert collect_tuples(result_df) == expected + [(None, None)] * len(unmatched)


@pytest.mark.parametrize("spec", FAMILIES_BY_SPEC)
def test_every_family_is_assigned(spark, spec):
    examples = FAMILY_EXAMPLES[spec]
    assert {label for _, label in FAMILIES_BY_SPEC[spec]} <= set(examples.values())
    specs_df = create_df(
        spark, "processor string, gpu string", [{spec: text} for text in examples]
    )
    assert (
        dict(
            collect_tuples(
                cleaning.assign_families(specs_df).select(f"{spec}_detail", spec)
            )
        )
        == examples
    )


def test_extracts_sizes_from_titles(spark):
    examples = {
        "16GB DDR5 512GB NVMe SSD 15.6-inch": ("16GB", "512GB SSD", 15.6),
        "RAM 8G, 1 tb hdd, 14”": ("8GB", "1TB HDD", 14),
        "08GB RAM, 256GB M.2 SSD, ZQ313-inch": ("8GB", "256GB SSD", 13),
        "١٢٨ GB LPDDR5X، ٥١٢GB SSD": ("128GB", "٥١٢GB SSD", None),
        "16GB 512GB SSD, 15.60 inch": (None, "16GB SSD", None),
        "RAM 512GB SSD 16GB DDR5": (None, "512GB SSD", None),
        "6GB GDDR6, 512GB PCIe Gen4 SSD, 27 inch or 14 inch": (None, None, None),
    }
    titles_df = create_df(spark, "name string", [(title,) for title in examples])
    actual = collect_tuples(
        cleaning.extract_title_specs(titles_df, ["ram", "storage", "screen_size"])
    )
    assert {title: tuple(sizes) for title, *sizes in actual} == examples


def test_repairs_ram_and_storage(spark):
    examples = {
        ("512GB", None): (None, "512GB", "swap"),
        ("512GB", " 16GB "): ("16GB", "512GB", "swap"),
        ("256gb nvme", "8GB"): ("8GB", "256GB SSD", "swap"),
        ("512GB", "1TB NVMe"): ("1TB NVMe", "512GB", "swap"),
        ("512GB", "1TB SSD"): (None, "1TB SSD", "clear_ram"),
        ("512GB", ""): (None, "", "clear_ram"),
        ("128GB", "65GB"): (None, "65GB", "clear_ram"),
        ("16GB", "16.5GB ssd"): ("16GB", None, "clear_storage"),
        ("1GB", "1TB HDD"): ("1GB", None, "clear_storage"),
        ("15GB", "16GB SSD"): ("15GB", "16GB SSD", "none"),
        (" 96GB", None): (" 96GB", None, "none"),
        (None, "512gb nvme"): (None, "512gb nvme", "none"),
    }
    sizes_df = create_df(spark, "ram string, storage string", list(examples))
    repaired_df = cleaning.repair_ram_storage(sizes_df)
    assert dict(zip(examples, collect_tuples(repaired_df))) == examples


def test_title_specs_fill_missing_values_without_overwriting(spark):
    title = "Kel 14 inch, Intel N100, 8GB RAM, 256GB SSD"
    rows = [
        make_listing(
            1,
            name=title,
            screen_size='313"',
            processor=None,
            ram="512GB",
            storage="1TB SSD",
        ),
        make_listing(
            2, name=title, screen_size="16", processor=" ", ram="N/A", storage=None
        ),
    ]
    prepared_df = cleaning.prepare_listings(create_df(spark, "raw_listings", rows))
    assert collect_tuples(
        prepared_df.select("screen_size", "processor", "ram", "storage", "gpu")
    ) == [
        (14, "Intel N-series", "8GB", "1TB SSD", "Not Specified"),
        (16, "", "N/A", "256GB SSD", "Not Specified"),
    ]


@pytest.fixture(scope="module")
def rivals(spark):
    rows = [
        make_listing(1, price="45000"),
        make_listing(
            2, price="43000.004", source="Amazon", brand="VERLANO ", storage="512gb ssd"
        ),
        make_listing(3, price="43000.004", source="Jumia"),
        make_listing(4, price="42000", storage="512 GB SSD"),
        make_listing(5, price="30000", storage=None),
        make_listing(6, price="29000", storage=None),
        make_listing(7, price="100", brand=None),
        make_listing(0, price="43000.0041"),
    ]
    return create_df(spark, "raw_listings", rows)


def test_orders_cheapest_offers_first_and_retains_unknown_configurations(rivals):
    deduplicated_df = catalogue.select_cheapest_offers(
        cleaning.prepare_listings(rivals)
    )
    ordered_df = catalogue.format_for_publishing(
        catalogue.with_line_numbers(deduplicated_df)
    )
    assert collect_tuples(ordered_df.select("line_no", "row_id", "price", "brand")) == [
        (1, 4, 42000, "Verlano"),
        (2, 2, 43000, "Verlano"),
        (3, 5, 30000, "Verlano"),
        (4, 6, 29000, "Verlano"),
        (5, 7, 100, None),
    ]


def test_deduplication_is_idempotent_and_ignores_partitioning(rivals):
    first_pass_df = catalogue.select_cheapest_offers(
        cleaning.prepare_listings(rivals.repartition(5))
    )
    second_pass_df = catalogue.select_cheapest_offers(first_pass_df.repartition(3))
    assert sorted(row["row_id"] for row in records(second_pass_df)) == [2, 4, 5, 6, 7]


def test_deduplication_key_is_configurable(rivals):
    deduplicated_df = catalogue.select_cheapest_offers(
        cleaning.prepare_listings(rivals), parts=["brand", "source"]
    )
    assert sorted(row["row_id"] for row in records(deduplicated_df)) == [2, 3, 6, 7]


def test_stage_row_counts_reconcile(rivals):
    counts_df = audit.stage_row_counts(rivals, catalogue.build_catalogue(rivals))
    assert collect_tuples(counts_df)[2:] == [
        ("duplicates", 8, 5, 3, 37.5),
        ("total", 8, 5, 3, 37.5),
    ]


def test_weighted_catalogue_counts_match_catalogue_rows(rivals):
    weighted_df = catalogue.build_weighted_catalogue(rivals).select("row_id", "copies")
    assert dict(collect_tuples(weighted_df)) == {2: 1, 4: 1, 6: 2, 7: 1}
