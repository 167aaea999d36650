"""Command-line interface. See ``python -m listingflow --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import listingflow
from listingflow import queries
from listingflow.operators.skew import top_n_per_group
from listingflow.plans import (
    clean,
    collect,
    dashboard,
    end_to_end,
    gather,
    incremental,
    learn,
    merge,
    review,
)
from listingflow.schema import CATALOGUE_COLUMNS, CONFIGURATION_PARTS
from listingflow.session import tune_shuffle_partitions, start_session
from listingflow.shops import SHOP_NAMES, Shop, get_shops_by_name
from listingflow.sources.storage import Location
from listingflow.sources.tables import report_path, save_table
from listingflow.streaming.jobs import STREAM_JOBS
from listingflow.streaming.live_table import LiveTable
from listingflow.streaming.uploads import ingest_exports

_MAX_REPORT_ROWS = 25


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a built-in query on a data directory and show the first rows."""
    query = queries.get_queries_by_name()[name]
    if "output" in inspect.signature(query).parameters:
        result_df = query(spark, data_dir, output)
    elif output:
        result_df = save_table(query(spark, data_dir), f"{output}/{name}")
    else:
        result_df = query(spark, data_dir)
    result_df.show(rows, truncate=40)


def run_weekly(
    spark: SparkSession, listings: str, output: str, today: date | None = None
) -> DataFrame:
    """Merge all weeks completed since the last run into the stored catalogue."""
    today = today or datetime.now(UTC).date()
    return incremental.merge_weekly_loads(spark, listings, output, today)


def run_leaders(
    spark: SparkSession,
    timeline: str,
    moment: datetime,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Show the best-priced listing for each configuration as of a given timestamp."""
    best_offers_df = dashboard.read_best_offers_as_of(spark, timeline, moment)
    (
        save_table(best_offers_df, f"{output}/leaders") if output else best_offers_df
    ).show(rows, truncate=40)


def _run_live(live_table: LiveTable, every: str | None) -> DataFrame:
    if not every:
        return live_table.catch_up()
    live_table.follow(every).awaitTermination()
    return live_table.read()


def run_ingest(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest the CSV exports that have landed in a directory since the last run."""
    return _run_live(ingest_exports(spark, folder, output), every)


def run_stream(
    spark: SparkSession,
    table: str,
    data_dir: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update a live table with the data added to a data directory since the last run."""
    return _run_live(STREAM_JOBS[table].open(spark, data_dir, output), every)


JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "collect": collect.collect_all,
    "collect-shop": collect.collect_shop,
    "refetch": collect.plan_refetch,
    "plan": collect.plan_crawls,
    "relearn": collect.relearn_layouts,
    "merge": merge.merge_exports,
    "gather": gather.gather_feeds,
    "reconcile": review.reconcile_exports,
    "clean": clean.clean_table,
    "clean-exports": clean.clean_exports,
    "export-ordered": clean.export_in_order,
    "fates": clean.account_for_rows,
    "build": end_to_end.pages_to_catalogue,
    "register": incremental.update_register,
    "weekly": run_weekly,
    "daily": incremental.build_daily_catalogues,
    "refresh-days": incremental.refresh_late_days,
    "ingest": run_ingest,
    "stream": run_stream,
    "train": learn.train,
    "predict": learn.predict,
    "products": learn.catalogue_products,
    "warehouse": dashboard.load_warehouse,
    "timeline": dashboard.build_timeline,
    "leaders": run_leaders,
    "forecast": dashboard.forecast_prices,
    "query": run_query,
}

# These jobs store their table as a change log, which external tools cannot read directly.
_INCREMENTAL_JOBS = ("register", "weekly", "ingest", "stream", "warehouse")


def shop_list(text: str) -> tuple[Shop, ...]:
    """Parse a comma-separated list of shop names."""
    try:
        return get_shops_by_name(text.split(","))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def shop(text: str) -> Shop:
    """Parse a single shop name."""
    (parsed_shop,) = shop_list(text)
    return parsed_shop


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Job parameters that are input paths, with their help text.
_INPUTS = {
    "pages": "table of stored result pages",
    "crawl_settings": "table of crawls, with their page caps",
    "sites": "table of the shops' start addresses",
    "cards": "table of crawled cards",
    "files": "table of archived CSV exports",
    "seen_keys": "table that the register starts from",
    "brand_names": "table of brand spellings",
    "listings": "table of raw listings",
    "selectors": "table of learned selectors, from the relearn command",
    "model": "a saved model, from the train command",
    "timeline": "table of leading offers, from the timeline command",
    "folder": "folder of CSV exports",
    "data_dir": "folder that holds the input tables",
}

# argparse settings for each job parameter. Parameters with a default become optional flags.
_ARGUMENTS = {
    **{name: {"help": help_text} for name, help_text in _INPUTS.items()},
    "output": {"help": "folder that receives the job's tables and report"},
    "shop": {"type": shop, "help": f"one of {', '.join(SHOP_NAMES)}"},
    "shops": {"type": shop_list, "help": "comma-separated shops to run (default: all)"},
    "max_pages": {
        "type": int,
        "help": "page cap that replaces every crawl's own; 0 for none",
    },
    "today": {"type": date.fromisoformat, "help": "run as if on this day"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rebuild only these days",
    },
    "since": {"type": instant, "help": "when the days were last built"},
    "moment": {"type": instant, "help": "an ISO 8601 time; UTC unless it names a zone"},
    "every": {"help": "keep watching, at an interval such as '1 minute'"},
    "name": {
        "choices": queries.get_queries_by_name(),
        "metavar": "name",
        "help": "see the list command",
    },
    "table": {"choices": STREAM_JOBS, "help": "the live table to keep"},
    "kind": {"choices": learn.MODELS, "help": "what the model tells"},
    "parts": {
        "nargs": "+",
        "choices": CATALOGUE_COLUMNS,
        "metavar": "COLUMN",
        "help": f"what makes two offers the same laptop (default: {' '.join(CONFIGURATION_PARTS)})",
    },
    "one_file": {
        "action": "store_true",
        "help": "write one CSV file instead of a folder of them",
    },
    "rows": {"type": int, "help": "how many rows to show"},
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("listingflow", description=listingflow.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_kwargs = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_kwargs)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, default=parameter.default, **arg_kwargs)
        if name in _INCREMENTAL_JOBS:
            help_text = (
                "afterwards, write the job's table to 'snapshot' as plain Parquet"
            )
            subparser.add_argument("--snapshot", action="store_true", help=help_text)
    return parser


def _print_report(spark: SparkSession, path: str) -> None:
    """Print the first rows of each report section as a table."""
    metadata_cols = {
        "section": F.get_json_object("value", "$.section"),
        "file": F.input_file_name(),
        "line": F.monotonically_increasing_id(),
    }
    lines_df = spark.read.text(path).withColumns(metadata_cols)
    preview_pdf = top_n_per_group(
        lines_df, ["section"], ["file", "line"], _MAX_REPORT_ROWS
    ).toPandas()
    for section, rows in preview_pdf.sort_values(["file", "line"]).groupby(
        "section", sort=False
    ):
        table = pd.DataFrame(map(json.loads, rows["value"])).drop(columns="section")
        print(f"\n{section}\n{table.to_string(index=False, na_rep='')}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    write_snapshot = args.pop("snapshot", False)
    if command == "list":
        for name, query in queries.get_queries_by_name().items():
            print(f"{name:26}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(listingflow.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    input_paths = filter(None, map(args.get, _INPUTS))
    tune_shuffle_partitions(
        spark, sum(Location(spark, path).size() for path in input_paths)
    )
    result_df = JOBS[command](spark, **args)
    output = args["output"]
    if write_snapshot:
        save_table(result_df, f"{output}/snapshot")
    if output and Location(spark, report_path(output)).exists():
        _print_report(spark, report_path(output))
    if output:
        print(f"\nDone. Output folder: {output}")
