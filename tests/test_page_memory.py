"""Tests that tasks parse pages in small batches regardless of partition size, using synthetic pages."""

import sys

import pytest

from listingflow.batches import ARROW_BATCH_BYTES_CONF, MAX_SLICE_BYTES
from listingflow.functions.markup import CardParser
from listingflow.operators import cards
from listingflow.queries import get_queries_by_name
from tests.support import at, write_tables

PAGE_COUNT = 120

EXPECTED_ROW_COUNTS = {
    "pages_to_catalogue": PAGE_COUNT,
    "cards_jumia": PAGE_COUNT,
    "stream_listings": PAGE_COUNT,
    "feeds_to_history": PAGE_COUNT,
}


@pytest.fixture(scope="module")
def heavy_pages(tmp_path_factory) -> str:
    def make_page(page_no: int) -> tuple:
        card = f'<a class="core" href="/{page_no}"><h3 class="name">Go {page_no}</h3><div class="prc">9,000'
        padding = "x" * (2 * MAX_SLICE_BYTES if page_no == 7 else MAX_SLICE_BYTES // 10)
        html = f'<!--{padding}--><article class="prd">{card}</article>'
        return 1, "Jumia", page_no, "https://shop.example/", html, at(), at()

    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        listing_pages=[make_page(n) for n in (*range(1, PAGE_COUNT + 1), 1)],
        crawls=[
            {
                "crawl_id": 1,
                "source": "Jumia",
                "max_pages": PAGE_COUNT,
                "capture": "pages",
            }
        ],
        sites=[("Jumia", "https://shop.example/", "?page={n}")],
        brand_names=[],
        cards=[],
        listing_files=[],
    )


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_page_parsing_uses_bounded_arrow_batches(
    spark, heavy_pages, monkeypatch, query
):
    df_class = type(spark.range(0))
    intercepted_dfs = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, function, schema):
        def check_input_batches(batches):
            for batch in batches:
                assert batch.nbytes < 7 * MAX_SLICE_BYTES
                yield batch

        def run_with_size_checks(batches):
            for output_batch in function(check_input_batches(batches)):
                assert len(output_batch) <= 10
                yield output_batch

        if "html" not in df.columns:
            return original_map_in_arrow(df, function, schema)
        intercepted_dfs.append(df)
        return original_map_in_arrow(df.coalesce(1), run_with_size_checks, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    assert (
        get_queries_by_name()[query](spark, heavy_pages).count()
        == EXPECTED_ROW_COUNTS[query]
    )
    assert intercepted_dfs


def make_single_partition_pages(spark, count: int, crawl_id_expr: str):
    return spark.range(count, numPartitions=1).selectExpr(
        f"{crawl_id_expr} AS crawl_id",
        "1 AS page_no",
        "'Jumia' AS source",
        "string(id) AS url",
        "'' AS html",
        "now() AS fetched_at",
        "now() AS stored_at",
    )


def test_task_memory_does_not_grow_with_page_count(spark, configure):
    class AllocationCountingParser(CardParser):
        def cards(self, html, page_url):
            return (
                [{"name": str(sys.getallocatedblocks())}]
                if page_url.endswith("20000")
                else []
            )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    parsed_df = cards.parse_pages(
        make_single_partition_pages(spark, 121_000, "id"),
        reader=AllocationCountingParser,
    )
    blocks_before, blocks_after = (
        int(row.name) for row in cards.explode_cards(parsed_df).collect()
    )
    assert blocks_after - blocks_before < 10_000


def test_frequently_repeated_page_is_parsed_once(spark):
    other_page_count = 2 * cards.PAGE_CACHE_SIZE
    pages_df = make_single_partition_pages(spark, 2 * other_page_count, "id % 2 * id")
    assert cards.parse_pages(pages_df).count() == other_page_count + 1
