"""Predefined queries that run a full build of a data directory in a scratch warehouse and report on it."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from staygrid.incremental.tables import refresh_mart
from staygrid.models.market import AS_OF
from staygrid.models.mart import mart_digest, mart_overview
from staygrid.operators.stacking import stack
from staygrid.plans.build import STATUS_TABLE, Build, BuildStoppedError, build_delivery
from staygrid.plans.lineage import MART, MODELS, TABLES, with_downstream
from staygrid.quality.suite import REPORT_TABLE, ChecksFailedError, repeated_days
from staygrid.sources.queries import land_delivery
from staygrid.sources.tables import FEEDS, fingerprint, read_exports, read_table
from staygrid.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def _run_build(
    spark: SparkSession, data_dir: str, query_name: str, as_of: dt.date
) -> Build:
    build = Build(
        Warehouse.scratch(spark, query_name), read_exports(spark, data_dir), as_of
    )
    build.run()
    return build


def listings_daily_mart(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the daily mart and return it with three of its amenity flags and counts of the others."""
    mart_df = _run_build(spark, data_dir, "listings_daily_mart", as_of).read(MART.name)
    return mart_overview(mart_df, ["air conditioning", "first aid kit", "lockbox"])


def check_mart_grain(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the daily mart and return the days duplicated by join fan-out."""
    return repeated_days(
        _run_build(spark, data_dir, "check_mart_grain", as_of).read(MART.name)
    )


def quality_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build all models, run every quality check and return the stored report."""
    build = _run_build(spark, data_dir, "quality_report", as_of)
    try:
        build.check()
    except ChecksFailedError as exc:
        _log.warning("%s", exc)
    return build.warehouse.read(REPORT_TABLE)


def build_from_csv(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load the CSV delivery, build the mart from it and return a digest of every mart row."""
    warehouse = Warehouse.scratch(spark, "build_from_csv")
    built_warehouse = build_delivery(
        spark, land_delivery(warehouse, data_dir), warehouse.root, as_of
    )
    return mart_digest(built_warehouse.read(MART.name))


def build_with_checks(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load the CSV delivery, build the models whose upstream checks pass and return each model's status."""
    warehouse = Warehouse.scratch(spark, "build_with_checks")
    try:
        build_delivery(
            spark,
            land_delivery(warehouse, data_dir),
            warehouse.root,
            as_of,
            checks=True,
        )
    except ChecksFailedError as exc:
        _log.warning("%s", exc)
    return Warehouse(spark, warehouse.root).read(STATUS_TABLE)
