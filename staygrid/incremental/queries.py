"""Predefined queries that build a table, apply a data folder's feeds in batches, and return the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygrid.analyses.inputs import calendar_month
from staygrid.incremental import snapshots, tables
from staygrid.incremental.compaction import compact, read_stored_records
from staygrid.models.listings import LISTING_LAYOUT
from staygrid.models.market import AS_OF, Market
from staygrid.models.mart import mart_digest
from staygrid.operators.flags import collapse_flags
from staygrid.plans.build import Build
from staygrid.plans.lineage import with_upstream
from staygrid.sources.tables import FEEDS, read_exports, read_table
from staygrid.sources.warehouse import Warehouse


def _build_with_upstream(
    spark: SparkSession, data_dir: str, model: str, as_of: dt.date = AS_OF
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, f"refresh_{model}")
    Build(warehouse, read_exports(spark, data_dir), as_of).run(with_upstream(model))
    return warehouse
