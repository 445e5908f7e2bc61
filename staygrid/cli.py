"""Load, build, check, refresh and query a warehouse of rental listings."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staygrid.analyses import prices, queries, revenue, stays
from staygrid.analyses.inputs import flag_mart_nights_with_amenities
from staygrid.catalog import discover_queries
from staygrid.incremental.compaction import compact
from staygrid.incremental.tables import refresh_mart
from staygrid.operators.flags import MAX_FLAGS
from staygrid.plans.build import Build, MergedUpdatesError
from staygrid.plans.lineage import MART, MODELS, with_downstream, with_upstream
from staygrid.plans.publishing import publish_models
from staygrid.plans.quarantine import build_with_quarantine
from staygrid.quality.suite import ChecksFailedError
from staygrid.runtime import local_table
from staygrid.sources.csv_load import load_delivery, load_summary
from staygrid.sources.tables import (
    EXPORTS,
    FEEDS,
    fingerprint,
    read_exports,
    read_table,
)
from staygrid.sources.warehouse import NotBuiltError, Warehouse


def _selection(text: str) -> set[str]:
    name = text.strip("+")
    if name not in MODELS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(MODELS)}")
    upstream = with_upstream(name) if text.startswith("+") else set()
    downstream = with_downstream(name) if text.endswith("+") else set()
    return {name} | upstream | downstream


def _get_selected_models(args: argparse.Namespace) -> set[str]:
    return set().union(*args.select) if args.select else set(MODELS)


def _get_build_options(args: argparse.Namespace) -> dict:
    return {"max_flags": args.max_flags, "discard_updates": args.discard_updates}


def _open_build(spark: SparkSession, args: argparse.Namespace) -> Build:
    sources = read_exports(spark, args.data) if args.data else {}
    return Build(
        Warehouse(spark, args.warehouse),
        sources,
        args.as_of,
        args.strict,
        **_get_build_options(args),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the raw tables with a folder of CSV files, and count what was accepted and rejected."""
    warehouse = Warehouse(spark, args.warehouse)
    load_delivery(warehouse, args.delivery, multiline=not args.single_line)
    return load_summary(warehouse).orderBy("source_table", "rejected_reason")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the models without checking them."""
    build = _open_build(spark, args)
    if args.resume and args.data:
        build.input_id = fingerprint(spark, args.data)
    elif args.resume:
        # Every load writes to new folders, so their names identify it.
        loaded = (
            table for name, table in build.warehouse.tables.items() if name in EXPORTS
        )
        build.input_id = " ".join(
            sorted(folder for table in loaded for folder in table.folders)
        )
    build.run(_get_selected_models(args))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the built models and store the report."""
    _open_build(spark, args).check(_get_selected_models(args))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and check the models, skipping whatever depends on a failed check."""
    _open_build(spark, args).run_with_checks(_get_selected_models(args))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all models from the rows that pass the checks, and set the others aside."""
    build = _open_build(spark, args)
    build_with_quarantine(
        build.warehouse, build.sources, build.as_of, **_get_build_options(args)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a folder with one batch of each feed to the built tables."""
    feeds = (read_table(spark, args.feeds, feed) for feed in FEEDS)
    refresh_mart(Warehouse(spark, args.warehouse), *feeds, max_flags=args.max_flags)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold what merges have written into few files, and list the folders that no table needs any more."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in args.tables or list(warehouse.tables):
        if name not in warehouse.tables:
            raise NotBuiltError(f"{name} has not been built in {warehouse.root}")
        compact(warehouse, name)
    return local_table(
        spark, zip(warehouse.superseded_folders()), "superseded_folder string"
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the current models in Spark's catalog, where other sessions find them by name."""
    publish_models(_open_build(spark, args), args.namespace)


def _monthly_revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split each month's revenue by whether the listing had an amenity."""
    mart = Warehouse(spark, args.warehouse).read(MART.name)
    return revenue.monthly_revenue_by_amenity(
        flag_mart_nights_with_amenities(mart, [args.amenity]), args.amenity
    )


def _price_change(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Average the change in nightly price between two dates per neighborhood."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = local_table(spark, [(args.start,), (args.end,)], "calendar_date date")
    days = warehouse.read(
        "calendar_daily", warehouse.partitions_of("calendar_daily", dates)
    )
    return prices.price_change_by_neighborhood(
        days, warehouse.read("listing_dimension"), args.start, args.end
    )


def _longest_stay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find each listing's longest possible stay with some amenities."""
    mart = Warehouse(spark, args.warehouse).read(MART.name)
    return stays.longest_possible_stay(
        flag_mart_nights_with_amenities(mart, args.amenities)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the built models and all other tables of the warehouse."""
    _open_build(spark, args).expose()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of raw Parquet tables."""
    return discover_queries()[args.name](spark, args.data)


def _parser() -> argparse.ArgumentParser:
    day = dt.date.fromisoformat
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    stored, built, selecting, widening, replacing, printing = groups
    stored.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    built.add_argument(
        "--data",
        help="a folder of raw Parquet tables to use instead of the loaded ones",
    )
    built.add_argument(
        "--as-of",
        type=day,
        default=dt.date.today(),
        help="the end of open amenity periods",
    )
    built.set_defaults(strict=False, max_flags=MAX_FLAGS, discard_updates=False)
    widening.add_argument(
        "--max-flags",
        type=int,
        default=MAX_FLAGS,
        help="the most labels of a wide table",
    )
    replacing.add_argument(
        "--discard-updates",
        action="store_true",
        help="also replace tables that were refreshed",
    )
    selecting.add_argument(
        "--strict", action="store_true", help="stop on an unreadable value"
    )
    selecting.add_argument(
        "--select",
        nargs="+",
        type=_selection,
        metavar="MODEL",
        help="+MODEL adds upstream, MODEL+ downstream",
    )
    printing.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    printing.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="staygrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    load = command(_load, stored, printing)
    load.add_argument(
        "delivery", help="a folder with LISTINGS*, CALENDAR* and AMENITIES_CHANGELOG*"
    )
    load.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, so files may be split",
    )
    command(_run, stored, built, selecting, widening, replacing).add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a run with --resume finished from this input",
    )
    command(_check, stored, built, selecting)
    command(_build, stored, built, selecting, widening, replacing)
    command(_quarantine, stored, built, widening, replacing)
    command(_refresh, stored, widening).add_argument(
        "feeds", help=f"a folder with {', '.join(FEEDS)} as Parquet"
    )
    command(_compact, stored, printing).add_argument(
        "tables", nargs="*", help="all stored tables by default"
    )
    command(_publish, stored, built).add_argument("namespace")
    command(_monthly_revenue, stored, printing).add_argument(
        "--amenity", default=queries.REVENUE_AMENITY
    )
    price_change = command(_price_change, stored, printing)
    price_change.add_argument("--start", type=day, default=queries.PRICE_START)
    price_change.add_argument("--end", type=day, default=queries.PRICE_END)
    command(_longest_stay, stored, printing).add_argument(
        "--amenities", nargs="+", default=queries.STAY_AMENITIES
    )
    command(_sql, stored, built, printing).add_argument("statement")
    query = command(_query, printing)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder of the tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if data checks fail, a needed table is missing or a build is refused."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("staygrid").setLevel(logging.INFO)
    try:
        result = args.action(
            SparkSession.builder.appName("staygrid").getOrCreate(), args
        )
    except (ChecksFailedError, MergedUpdatesError, NotBuiltError) as failure:
        print(failure, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
