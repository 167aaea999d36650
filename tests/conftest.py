import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listingflow.schema import TABLE_SCHEMAS
from listingflow.session import start_session
from listingflow.sources import csv_folders
from listingflow.sources.csv_records import read_files
from listingflow.workspace import keep_as_parquet
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session with task retries and a time zone far from UTC, to expose time zone bugs."""
    session = start_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def split_csv(spark, configure, monkeypatch):
    """Set the input split size for CSV files without affecting other reads."""
    conf_key = "spark.sql.files.maxPartitionBytes"

    def materialize(split_size: str, chunks):
        original_size = spark.conf.get(conf_key)
        configure({conf_key: split_size})
        materialized_df = keep_as_parquet(chunks)
        configure({conf_key: original_size})
        return materialized_df

    def set_split_size(split_size: str) -> None:
        patched_read_files = partial(read_files, keep=partial(materialize, split_size))
        monkeypatch.setattr(csv_folders, "read_files", patched_read_files)

    return set_split_size


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples) -> dict[str, list[dict]]:
    """Load the smallest sample dataset and append edge-case rows to every table."""
    edge_cases = make_edge_case_tables()
    return {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_cases[name]
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
