"""Command-line interface: ``python -m weekwave run | query | list``."""

import argparse
from collections.abc import Sequence

from weekwave.functions.seasons import ANOMALY_THRESHOLD
from weekwave.operators.profiles import (
    PREVIEW_ROWS,
    monthly_sort_order,
    seasonality_sort_order,
    get_top_rows,
)
from weekwave.operators.report import ENGLISH, POLISH
from weekwave.plans.seasonality_run import RunSettings, run_seasonality
from weekwave.queries.catalog import all_queries
from weekwave.session import get_session

TRANSLATIONS = {"pl": POLISH, "en": ENGLISH}


def _handle_run(args: argparse.Namespace) -> None:
    spark = get_session(args.master)
    settings = RunSettings(
        threshold=args.threshold,
        wording=TRANSLATIONS[args.language],
        panel_format=args.panel_format,
        single_report_file=args.single_report_file,
    )
    country_names_df = spark.read.parquet(args.names) if args.names else None
    results = run_seasonality(
        spark, args.input, args.output, country_names_df, settings
    )
    get_top_rows(results.read_monthly(), monthly_sort_order()).show(
        PREVIEW_ROWS, truncate=False
    )
    get_top_rows(results.read_summary(), seasonality_sort_order()).show(
        PREVIEW_ROWS, truncate=False
    )


def _handle_query(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](get_session(args.master), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(PREVIEW_ROWS)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weekwave", description="Seasonality analysis of weekly death counts."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="analyse a wide CSV and write tables, report and chart data"
    )
    run_parser.add_argument(
        "input", help="a wide CSV file, or a folder of files with the same columns"
    )
    run_parser.add_argument(
        "output",
        help="the folder for the results; earlier ones move to _earlier/ in it",
    )
    run_parser.add_argument(
        "--names", help="a Parquet table of country and country_name"
    )
    run_parser.add_argument(
        "--threshold",
        type=float,
        default=ANOMALY_THRESHOLD,
        help="flag an index above this",
    )
    run_parser.add_argument(
        "--language",
        choices=TRANSLATIONS,
        default="pl",
        help="the language of the report",
    )
    run_parser.add_argument(
        "--panel-format", choices=["parquet", "csv"], default="parquet"
    )
    run_parser.add_argument(
        "--single-report-file",
        action="store_true",
        help="write the report from one task",
    )
    run_parser.set_defaults(command=_handle_run)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    query_parser.set_defaults(command=_handle_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_handle_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)
