"""Predefined queries that load the CSV delivery stored in a data directory's ``csv_files`` table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staygrid.functions.text import quoted, text_literal
from staygrid.operators.stacking import stack
from staygrid.runtime import run_concurrently, repartition_small_scan
from staygrid.sources.csv_inference import FORCED_TYPES, infer_types, load_inferred
from staygrid.sources.csv_load import (
    DATASETS,
    land_files,
    load_delivery,
    load_summary,
    rejects_table_name,
)
from staygrid.sources.tables import SCHEMAS, read_table
from staygrid.sources.warehouse import Warehouse


def land_delivery(
    warehouse: Warehouse, data_dir: str, datasets: Iterable[str] = DATASETS
) -> str:
    """Write the contents of ``csv_files`` as files under the warehouse root and return the delivery directory."""
    delivery_dir = f"{warehouse.root}/delivery"
    land_files(
        read_table(warehouse.spark, data_dir, "csv_files"), delivery_dir, datasets
    )
    return delivery_dir


def _load(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "load_csv")
    load_delivery(warehouse, land_delivery(warehouse, data_dir, [dataset]), [dataset])
    return warehouse.read(DATASETS[dataset])


def load_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings table from the delivery, keeping prices as strings."""
    return _load(spark, data_dir, "LISTINGS")


def load_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw calendar table from the delivery, keeping reservation IDs as strings."""
    return _load(spark, data_dir, "CALENDAR")


def load_amenities_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw amenities changelog from the delivery, leaving its JSON unparsed."""
    return _load(spark, data_dir, "AMENITIES_CHANGELOG")


def csv_infer_types(
    spark: SparkSession,
    data_dir: str,
    forced_types: Mapping[tuple[str, str], str] = FORCED_TYPES,
) -> DataFrame:
    """Infer the type of each column in the delivery from all of its values."""
    return infer_types(
        repartition_small_scan(read_table(spark, data_dir, "csv_files"), "file_name"),
        forced_types,
    ).drop("position")


def _load_inferred(files: DataFrame, dataset: str) -> Warehouse:
    warehouse = Warehouse.scratch(files.sparkSession, "load_inferred")
    table = DATASETS[dataset]
    land_files(files, f"{warehouse.root}/delivery", [dataset])
    forced_types = {
        column: type_name
        for (dataset_name, column), type_name in FORCED_TYPES.items()
        if dataset_name == dataset
    }
    load_inferred(
        warehouse,
        table,
        f"{warehouse.root}/delivery/{dataset}",
        forced_types,
        if_empty=SCHEMAS[table],
    )
    return warehouse


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, dataset: str = "CALENDAR"
) -> DataFrame:
    """Load one dataset from the delivery using its header names and inferred types instead of a declared schema."""
    return _load_inferred(read_table(spark, data_dir, "csv_files"), dataset).read(
        DATASETS[dataset]
    )


def csv_mixed_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in ``csv_mixed_files``, whose headers differ, and profile each column's type and completeness."""

    def profile_dataset(dataset: str) -> DataFrame:
        warehouse = _load_inferred(
            read_table(spark, data_dir, "csv_mixed_files"), dataset
        )
        table = DATASETS[dataset]
        df = warehouse.read(table)
        stack_args = (
            f"{text_literal(name)}, '{type_name}', count({quoted(name)})"
            for name, type_name in df.dtypes
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (column_name, inferred_type, value_count)",
            "count(*) AS row_count",
            f"{warehouse.read(rejects_table_name(table)).count()}L AS rejected_count",
        )

    profiles = run_concurrently(
        spark, [partial(profile_dataset, dataset) for dataset in DATASETS]
    )
    return stack(dict(zip(DATASETS, profiles)), "dataset")


def csv_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full delivery and count each table's records by rejection reason (null for accepted records)."""
    warehouse = Warehouse.scratch(spark, "csv_load_summary")
    load_delivery(warehouse, land_delivery(warehouse, data_dir))
    return load_summary(warehouse)
