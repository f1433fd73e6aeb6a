"""Load CSV files, or run a query, a job or a SQL statement, from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stallwise.plans.loading import Warehouse
from stallwise.queries import analyses, jobs, live, predictions
from stallwise.reports.adhoc import prepare_sql_session
from stallwise.session import build_session
from stallwise.sources.extracts import read_csv_files
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.schemas import DATASETS

# CLI options forwarded to the query as keyword arguments.
_QUERY_OPTIONS = ("output_dir", "database", "cutoff")


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `stallwise.queries`, keyed by name."""
    return {
        name: function
        for module in (analyses, jobs, live, predictions)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")

    run = subparsers.add_parser("run", help="run one query or job")
    run.add_argument("name", choices=available_queries(), metavar="NAME")
    run.add_argument(
        "--output-dir", help="where a job keeps its tables, models and checkpoints"
    )
    run.add_argument(
        "--database", help="catalog database in which to register what is written"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model learns up to this day"
    )

    sql = subparsers.add_parser(
        "sql", help="run a statement on the tables and dashboard views"
    )
    sql.add_argument("statement")

    load = subparsers.add_parser("load", help="load named CSV files into a warehouse")
    load.add_argument(
        "warehouse", help="folder of the tables; `run` and `sql` can read it"
    )
    load.add_argument(
        "--database", help="catalog database for the tables and dashboard views"
    )
    for dataset in DATASETS:
        load.add_argument(
            f"--{dataset.replace('_', '-')}", metavar="CSV", help="file or folder"
        )

    for command in (run, sql):
        command.add_argument("data_dir", help="folder of the input, or a warehouse")
    for command in (run, sql, load):
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        command.add_argument(
            "--format", default="parquet", help="format of the saved result"
        )
        command.add_argument(
            "--rows", type=int, default=40, help="rows to print without --save"
        )
    return parser


def _load_warehouse(
    path: str, csv_paths: dict[str, str], database: str | None
) -> DataFrame:
    warehouse = Warehouse(build_session(), path)
    warehouse.load(read_csv_files(warehouse.spark, csv_paths))
    if database:
        warehouse.register(database)
    return warehouse.line_counts()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)
    if args.command == "load":
        csv_paths = {
            dataset: vars(args)[dataset] for dataset in DATASETS if vars(args)[dataset]
        }
        if not csv_paths:
            parser.error("name the CSV file of at least one table")
        result = _load_warehouse(args.warehouse, csv_paths, args.database)
    elif args.command == "sql":
        market = Marketplace.from_folder(build_session(), args.data_dir)
        result = prepare_sql_session(market).sql(args.statement)
    else:
        query = queries[args.name]
        options = {
            name: vars(args)[name] for name in _QUERY_OPTIONS if vars(args)[name]
        }
        accepted_params = inspect.signature(query).parameters.keys()
        for name in options.keys() - accepted_params:
            parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
        if "output_dir" in accepted_params - options.keys():
            parser.error(f"{args.name} writes tables, so it needs --output-dir")
        result = query(build_session(), args.data_dir, **options)

    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.rows, truncate=False)
