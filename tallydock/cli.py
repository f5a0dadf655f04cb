"""Command-line interface. Exit codes: 0 for success, 1 for issues found, 2 for a refused request."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.dates import date_range
from tallydock.plans.audits import Audit, AuditRequest, OpenTable, run_audits
from tallydock.plans.daily_load import DailyLoad
from tallydock.plans.mart import get_pending_dates, refresh_mart
from tallydock.plans.warehouse import Warehouse
from tallydock.queries.catalog import QUERIES
from tallydock.session import build_session
from tallydock.sources import jdbc
from tallydock.sources.bikeshare import SCHEMAS, discover_source
from tallydock.sources.declared import Source

_EXIT_CODES = {"clean": 0, "issues": 1, "refused": 2}
_LOAD_MODES = {
    "all": DailyLoad.run,
    "missing": DailyLoad.resume,
    "changed": DailyLoad.catch_up,
}

# Warehouse tables must persist after the loading process exits, so they need a metastore.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "warehouse" in args and args.first and not _get_run_dates(args):
        parser.error("the last run date is before the first")
    if args.command == "load" and not args.first:
        parser.error("a load needs a run date")
    if args.command == "list":
        return _run_list(args.name)
    logging.basicConfig(format="%(levelname)s %(message)s")
    uses_catalog = "warehouse" in args or not (args.data or args.database)
    return args.run(
        spark or build_session(conf=_PERSISTENT_CATALOG_CONF if uses_catalog else None),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new folder for all result rows, as Parquet"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )

    database_options = argparse.ArgumentParser(add_help=False)
    database_options.add_argument(
        "--database",
        type=_load_database_config,
        help="JSON file with a JDBC url and connection options",
    )

    daily_options = argparse.ArgumentParser(add_help=False)
    daily_options.add_argument(
        "--warehouse", required=True, help="the warehouse's shared folder"
    )
    daily_options.add_argument(
        "--prefix", default="", help="prefix of the warehouse's namespaces"
    )
    daily_options.add_argument(
        "first", type=date.fromisoformat, nargs="?", help="first run date"
    )
    daily_options.add_argument(
        "last", type=date.fromisoformat, nargs="?", help="last run date"
    )

    parser = argparse.ArgumentParser(prog="tallydock", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    list_parser = commands.add_parser(
        "list", help="list the ready-made jobs, or describe one"
    )
    list_parser.add_argument("name", choices=QUERIES, metavar="name", nargs="?")

    query_parser = commands.add_parser(
        "query", parents=[output_options], help="run a ready-made job"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    query_parser.set_defaults(run=_run_query)

    audit_parser = commands.add_parser(
        "audit", parents=[database_options, output_options], help="audit a table"
    )
    audit_parser.add_argument(
        "audit", choices=[choice.name.lower() for choice in Audit]
    )
    audit_parser.add_argument(
        "table", help="a table of the catalog, of --data or of --database"
    )
    audit_parser.add_argument("fields", nargs="*", help="key columns")
    audit_parser.add_argument(
        "--expression", action="append", default=[], help="a computed key, in SQL"
    )
    audit_parser.add_argument("--check", help="the table that should hold the keys")
    audit_parser.add_argument("--data", help="folder of Parquet tables")
    audit_parser.add_argument(
        "--split", help="column by which reads from --database are divided"
    )
    audit_parser.set_defaults(run=_run_audit)

    load_parser = commands.add_parser(
        "load", parents=[daily_options, database_options], help="run the daily load"
    )
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of trips, stations and regions")
    source_group.add_argument(
        "--sources", help="JSON file with the kind, location and schema of each"
    )
    load_parser.add_argument(
        "--dates",
        choices=_LOAD_MODES,
        default="all",
        help="load all run dates, those without a signal, or those and the changed ones",
    )
    load_parser.add_argument(
        "--direct", action="store_true", help="do not land the sources as CSV"
    )
    load_parser.set_defaults(run=_load)

    publish_parser = commands.add_parser(
        "publish",
        parents=[daily_options],
        help="refresh the mart; by default, all newly loaded dates",
    )
    publish_parser.set_defaults(run=_run_publish)
    return parser


def _run_list(query_name: str | None) -> int:
    if query_name:
        print(QUERIES[query_name].description)
    else:
        for name, query in QUERIES.items():
            print(f"{name:27} {query.description.splitlines()[0]}")
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    _output_result(QUERIES[args.name].run(spark, args.data), args)
    return 0


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    fields = [*args.fields, *map(F.expr, args.expression)]
    request = AuditRequest(Audit[args.audit.upper()], args.table, fields, args.check)
    (result,) = run_audits(spark, [request], _get_table_reader(spark, args))
    print(result)
    if result.findings is not None:
        _output_result(result.findings, args)
    return _EXIT_CODES[result.verdict]


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    daily_load = DailyLoad.from_sources(
        warehouse, _resolve_sources(args), through_csv=not args.direct
    )
    run_dates = _get_run_dates(args)
    report_df = _LOAD_MODES[args.dates](daily_load, run_dates)
    report_df.show(len(run_dates))
    return 0 if report_df.filter(~F.col("complete")).isEmpty() else 1


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    run_dates = _get_run_dates(args) if args.first else get_pending_dates(warehouse)
    published_dates = refresh_mart(warehouse, run_dates)
    print(f"Published {len(published_dates)} of {len(run_dates)} run dates")
    return 0 if published_dates == run_dates else 1


def _resolve_sources(args: argparse.Namespace) -> dict[str, Source]:
    if args.sources:
        configs = json.loads(Path(args.sources).read_text(encoding="utf-8"))
        return {
            name: Source(**config, database=args.database)
            for name, config in configs.items()
        }
    sources = {
        name: Source("parquet", f"{args.data}/{name}.parquet", SCHEMAS[name])
        for name in ("trips", "stations", "regions")
    }
    if args.database:
        query = "SELECT * FROM stations"
        sources["stations"] = Source(
            "query", query, SCHEMAS["stations"], args.database, "capacity"
        )
    return sources


def _get_table_reader(spark: SparkSession, args: argparse.Namespace) -> OpenTable:
    if args.database:
        return partial(jdbc.read_table, spark, args.database, split_column=args.split)
    return partial(discover_source, spark, args.data) if args.data else spark.table


def _load_database_config(path: str) -> jdbc.Database:
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return jdbc.Database(options.pop("url"), options)


def _get_run_dates(args: argparse.Namespace) -> list[date]:
    return date_range(args.first, args.last or args.first)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
        df = df.sparkSession.read.parquet(args.output)
    df.show(args.show, truncate=False)
