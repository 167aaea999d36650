"""Tests for query plan properties that matter at scale but do not affect results on small data."""

import re
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from listingflow.functions.specs import title_specs
from listingflow.operators.cards import parse_pages
from listingflow.operators.catalogue import build_catalogue, filter_comparable_offers
from listingflow.operators.cleaning import prepare_listings, extract_title_specs
from listingflow.operators.offers import current_offers
from listingflow.operators.ordering import add_row_numbers
from listingflow.operators.skew import broadcast_if_small, skew_safe_join
from listingflow.session import SHUFFLE_PARTITIONS_KEY, tune_shuffle_partitions
from listingflow.shops import JUMIA
from listingflow.sources.exports import unpack_archive
from listingflow.sources.tables import load
from listingflow.workspace import CHECKPOINT_DIR_KEY, checkpoint, get_shared_dir


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def listings(spark, data_dir):
    return load(spark, data_dir, "raw_listings")


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_catalogue_uses_one_scan_and_one_shuffle_after_window_group_limit(
    listings, explain
):
    plan_nodes = operators(explain(build_catalogue(listings)))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, 1)
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")
    assert not [node for node in plan_nodes if re.search("Python|Arrow|Pandas", node)]


def test_current_offers_uses_partial_aggregation_before_single_shuffle(
    listings, explain
):
    plan_nodes = operators(explain(current_offers(listings)))
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_cleaning_allows_predicate_pushdown_and_column_pruning(listings, explain):
    plan = explain(
        prepare_listings(listings).where("source = 'Noon'").select("price", "rating")
    )
    assert "EqualTo(source,Noon)" in plan
    assert "struct<name:string,price:string,rating:string,source:string>" in plan


def test_filter_on_cleaned_columns_does_not_reevaluate_rules(
    listings, explain, configure
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        explain(filter_comparable_offers(prepare_listings(listings))).count(
            r"Snapdragon\s+X"
        )
        == 1
    )


def test_cleaning_codegen_stays_under_jit_method_size_limit(listings, explain):
    generated_code = explain(prepare_listings(listings), "codegen")
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    )


def test_title_with_many_digits_is_parsed_in_linear_time(spark):
    def time_extraction(num_digits: int) -> float:
        titles_df = spark.range(1).selectExpr(
            f"repeat(string(id), {num_digits}) || ' 8GB RAM' AS name"
        )
        specs_df = extract_title_specs(titles_df).withColumns(title_specs("name"))
        start = time.perf_counter()
        assert specs_df.first().title_ram == "8GB"
        return time.perf_counter() - start

    assert time_extraction(100_000) < time_extraction(10) + 5


def test_parse_pages_pushes_down_source_filter_and_does_not_shuffle(
    spark, data_dir, explain
):
    plan = explain(parse_pages(load(spark, data_dir, "listing_pages"), [JUMIA]))
    assert "EqualTo(source,Jumia)" in plan
    assert "Exchange" not in operators(plan)


def test_skew_safe_join_splits_hot_key(spark, explain, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, null, id) AS key", "id"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.sum("count").alias("n"), F.max("id"))
        .where("n > 1")
    )
    assert [tuple(row) for row in totals_df.collect()] == [(None, 30_000**2, 89_997)]
    assert "skew=true" in explain(totals_df)


@pytest.mark.parametrize(
    "key_length, join", [(1, "BroadcastHashJoin"), (900, "SortMergeJoin")]
)
def test_broadcasts_aggregate_only_within_size_limit(
    spark, explain, configure, key_length, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).selectExpr(f"repeat(string(id % 3), {key_length}) AS key")
    counts_df = broadcast_if_small(df.groupBy("key").count(), max_bytes=1000)
    assert join in operators(explain(skew_safe_join(df, counts_df, ["key"])))


def fail_first_attempt(df):
    """Return the rows unchanged, with each task failing at the end of its first attempt."""

    def raise_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    return df.mapInArrow(raise_on_first_attempt, df.schema)


def test_row_numbers_are_correct_after_task_retries(spark):
    numbered_df = add_row_numbers(
        fail_first_attempt(spark.range(100, numPartitions=3)), "line"
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(range(100), start=1)
    )


def test_unpacked_files_are_correct_after_task_retries(spark, tmp_path):
    columns = ("id AS file_id", "'a.csv' AS file_name", "string(id) AS content")
    unpack_archive(
        fail_first_attempt(spark.range(3).selectExpr(*columns)), str(tmp_path)
    )
    unpacked_files = {file.name: file.read_text() for file in tmp_path.glob("*.csv")}
    assert unpacked_files == {f"{n}__a.csv": str(n) for n in range(3)}


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(spark):
    configured_session = spark.newSession()
    default_session = spark.newSession()
    default_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    tune_shuffle_partitions(default_session, 1024**2)
    assert default_session.conf.get(SHUFFLE_PARTITIONS_KEY) == "200"
    for session in (configured_session, default_session):
        tune_shuffle_partitions(session, 1024**4)
    assert [
        s.conf.get(SHUFFLE_PARTITIONS_KEY)
        for s in (configured_session, default_session)
    ] == ["4", "32768"]


def test_explicit_settings_override_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "256"


def test_checkpoint_writes_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
