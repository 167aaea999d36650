"""Test helpers for building small tables and comparing results."""

import csv
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listingflow.queries import equivalent_sql
from listingflow.schema import TABLE_SCHEMAS

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or input table name."""
    columns = dict(
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema({n: _ARROW_TYPES[t] for n, t in columns.items()})
    )


def create_df(spark, schema: str, rows: list):
    return spark.createDataFrame(arrow_table(schema, rows))


def make_listing(row_id: int, **values) -> dict:
    """Build a complete raw listing for a synthetic laptop. ``values`` overrides the defaults."""
    return {
        "row_id": row_id,
        "name": "Verlano Go",
        "price": "30,000",
        "processor": "Intel Core i7",
        "ram": "16GB",
        "storage": "512GB SSD",
        "url": f"https://shop.example/{row_id}",
        "source": "Noon",
        "brand": "Verlano",
        "scraped_at": MONDAY,
        "stored_at": MONDAY,
        **values,
    }


def write_tables(folder: Path, **tables: list) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def evaluate_expression(spark, expression, texts: list) -> list:
    """Evaluate an expression over the ``text`` column and return one value per input text."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.coalesce(1).select(expression).collect()]


def run_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run a query's equivalent SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(equivalent_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert rows match in any order: floats to a relative tolerance of 1e-9, the rest exactly."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        float_columns = {name for name, dtype in df.dtypes if dtype == "double"}
        sort_columns = sorted(df.columns, key=float_columns.__contains__)
        return sorted(
            rows,
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    actual = records(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_floats = {
            k: pytest.approx(v, rel=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert row == expected_row | approx_floats, f"{row} instead of {expected_row}"


def count_shuffled_rows(df, column: str) -> int:
    """Execute a query and count the rows written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and f'"name":"{column}"' in node.schema().json()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def read_report(output_dir: Path) -> dict[str, list[dict]]:
    sections: dict[str, list[dict]] = {}
    for file in sorted((output_dir / "report").glob("part-*")):
        for line in file.read_bytes().splitlines():
            entry = json.loads(line)
            sections.setdefault(entry.pop("section"), []).append(entry)
    return sections


def read_batch_metadata(table_dir: Path) -> list[dict]:
    """Read the metadata of every batch of a stored table."""
    return [
        json.loads(file.read_text())
        for file in sorted(table_dir.glob("_batches/*.json"))
    ]


def read_csv_folder(folder: Path) -> list[dict]:
    """Read all CSV files in filename order, asserting that each starts with a UTF-8 BOM."""
    rows = []
    for file in sorted(folder.glob("*.csv")):
        assert file.read_bytes().startswith(b"\xef\xbb\xbf"), file
        with file.open(encoding="utf-8-sig", newline="") as lines:
            rows += csv.DictReader(lines)
    return rows
