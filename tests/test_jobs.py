"""Tests for the cleaning jobs run through the CLI: outputs, reports and input validation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from listingflow.cli import JOBS, main
from listingflow.plans.clean import clean_and_save
from listingflow.queries import get_queries_by_name
from listingflow.schema import CATALOGUE_COLUMNS, INPUT_COLUMNS, RAW_COLUMNS
from listingflow.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    create_df,
    make_listing,
    read_csv_folder,
    read_report,
    records,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def raw(data_dir) -> str:
    return table_path(data_dir, "raw_listings")


def test_clean_writes_catalogue_and_report(spark, data_dir, raw, tmp_path, capsys):
    main(["clean", raw, str(tmp_path)])
    actual = read_csv_folder(tmp_path / "catalogue_csv")
    expected = run_sql("clean_listings", data_dir)
    assert tuple(actual[0]) == CATALOGUE_COLUMNS
    assert sorted((row["name"], float(row["price"])) for row in actual) == sorted(
        (row["name"], row["price"]) for row in expected
    )
    report = read_report(tmp_path)
    query_by_section = {
        "input_nulls": "null_profile",
        "stage": "stage_row_counts",
        "repair": "repair_counts",
        "family": "top_families",
        "fill_rate": "fill_rates",
        "source": "source_counts",
    }
    for section, query in query_by_section.items():
        assert sorted(report[section], key=str) == sorted(
            run_sql(query, data_dir), key=str
        )
    assert "rows_removed" in capsys.readouterr().out


def test_clean_derives_brands_from_titles_for_scraped_csv(spark, tmp_path):
    title = '"Verlano Go 14"", Core i5, 8GB RAM, 1TB SSD"'
    prices = {"A": 9, "B": 7, "C": 7}
    lines = [
        f"{title},{price},,,,Core i5,,,,,,{shop}" for shop, price in prices.items()
    ]
    input_path = tmp_path / "all.csv"
    input_path.write_text(
        "\r\n".join([",".join(RAW_COLUMNS), *lines]), encoding="utf-8-sig"
    )
    args = ["clean", str(input_path), str(tmp_path / "out")]
    with pytest.raises(ValueError, match="lack required columns: brand"):
        main(args)
    (tmp_path / "brands.csv").write_text("brand,spelling\nVerlano,verlano\n")
    main([*args, "--brand-names", str(tmp_path / "brands.csv")])
    [output_row] = read_csv_folder(tmp_path / "out" / "catalogue_csv")
    actual = [
        output_row[name]
        for name in ("brand", "model_name", "screen_size", "source", "price")
    ]
    assert actual == ["Verlano", "Go", "14.0", "B", "7.0"]


def test_quarantines_record_with_unquoted_comma_in_price(spark, tmp_path):
    lines = [",".join(INPUT_COLUMNS), "Kel,21,500" + "," * 12, "Go,900"]
    (tmp_path / "all.csv").write_text("\n".join(lines))
    main(["clean", str(tmp_path / "all.csv"), str(tmp_path / "out")])
    assert [
        row["name"] for row in read_csv_folder(tmp_path / "out" / "catalogue_csv")
    ] == ["Go"]
    [quarantined] = records(spark.read.parquet(str(tmp_path / "out" / "quarantine")))
    assert (quarantined["record_no"], quarantined["overlong_record"]) == (1, lines[1])


def test_clean_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = create_df(
        spark, "raw_listings", [make_listing(1), make_listing(2), make_listing(3)]
    )
    clean_and_save(df.mapInArrow(count_rows, df.schema), str(tmp_path))
    assert rows_read.value == 3


def test_report_does_not_double_count_retried_tasks(spark, tmp_path):
    def raise_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    df = create_df(
        spark,
        "raw_listings",
        [make_listing(1), make_listing(2, price="free"), make_listing(3)],
    )
    clean_and_save(df.mapInArrow(raise_on_first_attempt, df.schema), str(tmp_path))
    stages = read_report(tmp_path)["stage"]
    row_counts = {row["stage"]: (row["rows_in"], row["rows_out"]) for row in stages}
    assert row_counts == {
        "missing": (3, 3),
        "unparsed": (3, 2),
        "duplicates": (2, 1),
        "total": (3, 1),
    }


def test_empty_input_reports_zero_rows_and_writes_header_only(
    spark, empty_dir, tmp_path
):
    main(["clean", table_path(empty_dir, "raw_listings"), str(tmp_path), "--one-file"])
    assert read_report(tmp_path)["input"] == [{"total_rows": 0, "total_columns": 17}]
    header = (tmp_path / "catalogue.csv").read_text(encoding="utf-8-sig")
    assert header == ",".join(CATALOGUE_COLUMNS) + "\n"


def test_accepts_numeric_columns_and_missing_optional_columns(spark, tmp_path):
    row = make_listing(
        1, price=12e6, rating=float("nan"), reviews_count=3, screen_size=15.6, gpu="x"
    )
    pq.write_table(
        pa.Table.from_pylist([row]).drop_columns("url"), tmp_path / "typed.parquet"
    )
    main(["export-ordered", str(tmp_path / "typed.parquet"), str(tmp_path / "out")])
    [output_row] = read_csv_folder(tmp_path / "out" / "catalogue_csv")
    actual = [
        output_row[name]
        for name in ("price", "rating", "reviews_count", "model_name", "url")
    ]
    assert actual == ["12000000.0", "0.0", "3", "Not Specified", ""]


def test_parts_option_sets_deduplication_key(spark, tmp_path):
    rows = [
        make_listing(n, screen_size=size)
        for n, size in enumerate(["14", '14"', "16", None])
    ]
    raw_path = table_path(write_tables(tmp_path, raw_listings=rows), "raw_listings")
    main(["clean", raw_path, str(tmp_path / "out"), "--parts", "brand", "screen_size"])
    catalogue_df = spark.read.parquet(str(tmp_path / "out" / "catalogue"))
    assert sorted(row["row_id"] for row in records(catalogue_df)) == [0, 2, 3]


def test_stream_command_processes_available_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", raw_listings=[make_listing(1), make_listing(2, price="free")]
    )
    main(["stream", "hours", data_dir, str(tmp_path / "out"), "--snapshot"])
    [hourly_counts] = records(spark.read.parquet(str(tmp_path / "out" / "snapshot")))
    assert (hourly_counts["listings"], hourly_counts["rejected"]) == (2, 1)


def test_export_preserves_catalogue_order_across_part_files(
    data_dir, raw, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    main(["export-ordered", raw, str(tmp_path)])
    assert len(list((tmp_path / "catalogue_csv").glob("*.csv"))) > 1
    expected = sorted(
        run_sql("catalogue_order", data_dir), key=lambda row: row["line_no"]
    )
    actual = read_csv_folder(tmp_path / "catalogue_csv")
    assert [(row["name"], float(row["price"])) for row in actual] == [
        (row["name"], row["price"]) for row in expected
    ]


def test_quarantines_rejected_rows_with_raw_values(
    spark, tables, data_dir, raw, tmp_path
):
    main(["fates", raw, str(tmp_path)])
    status_by_id = {
        row["row_id"]: row["status"] for row in run_sql("parse_price", data_dir)
    }
    rows_with_reason = [
        {**row, "reason": status_by_id[row["row_id"]]} for row in tables["raw_listings"]
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df, [row for row in rows_with_reason if row["reason"] != "kept"]
    )


def test_report_includes_checks_with_zero_failures(spark, empty_dir, tmp_path):
    main(["query", "catalogue_checks", empty_dir, "--output", str(tmp_path)])
    assert [row["failures"] for row in read_report(tmp_path)["check"]] == [0] * 8


def test_query_command_saves_result(spark, data_dir, tmp_path):
    main(["query", "null_profile", data_dir, "--output", str(tmp_path)])
    saved_df = spark.read.parquet(str(tmp_path / "null_profile"))
    assert len(records(saved_df)) == len(run_sql("null_profile", data_dir))


def test_list_command_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_queries_by_name())


@pytest.mark.parametrize("command", JOBS)
def test_every_job_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "output" in capsys.readouterr().out
