"""Load CSV deliveries into typed raw tables, quarantining malformed records in rejects tables.

A delivery is a directory in which each dataset is a file, several files or a subdirectory prefixed with
the dataset name, such as ``CALENDAR.csv``. Quoted fields may contain line breaks unless the files are
read with ``multiline=False``. Large files are split across tasks in both modes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lower, transform, when
from pyspark.sql.types import StructType

from staygrid.functions.parsing import parse_typed_field
from staygrid.functions.text import quoted, text_literal
from staygrid.operators.stacking import stack
from staygrid.runtime import run_concurrently, repartition_small_scan, temporary_tables
from staygrid.sources.csv_records import read_csv_records
from staygrid.sources.tables import SCHEMAS
from staygrid.sources.warehouse import DESTINATION, Warehouse

# Maps each dataset in a delivery to its target raw table.
DATASETS = {
    "LISTINGS": "listings",
    "CALENDAR": "listing_calendar",
    "AMENITIES_CHANGELOG": "amenities_changelog",
}

REJECT_COLUMNS = ("rejected_file", "rejected_reason", "rejected_record")


def rejects_table_name(table: str) -> str:
    """Return the name of the table that stores a raw table's rejected records."""
    return f"{table}_rejects"


def land_files(
    files: DataFrame, delivery_dir: str, datasets: Iterable[str] = DATASETS
) -> None:
    """Write a DataFrame of ``dataset`` and ``csv_text`` as a delivery; executors write one file per row."""

    def write_dataset(dataset: str) -> None:
        contents = repartition_small_scan(
            files.filter(col("dataset") == dataset).select("csv_text"), "csv_text"
        )
        contents.write.option("maxRecordsPerFile", 1).text(f"{delivery_dir}/{dataset}")

    run_concurrently(
        files.sparkSession, [partial(write_dataset, dataset) for dataset in datasets]
    )


def cast_records(
    records: DataFrame, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Cast the data rows from ``read_csv_records`` to ``schema`` and append the ``REJECT_COLUMNS``.

    The reject columns hold a malformed record's source file, first error and raw text; they are null for valid records.
    Fields map to columns by position, or case-insensitively with ``by_name``, where columns missing from a file are null.
    """
    raw_exprs, typed_exprs, reject_rules = {}, {}, {}
    if by_name:
        records = records.withColumn(
            "header", transform("header", lambda name: lower(name))
        )
        reject_rules["size(array_distinct(header)) < size(header)"] = (
            "'the header repeats a name'"
        )
    field_count = "size(header)" if by_name else len(schema)
    reject_rules[f"size(fields) != {field_count}"] = (
        f"'not ' || {field_count} || ' fields'"
    )

    for position, column in enumerate(schema):
        raw_col, typed_col, type_name = (
            f"_text_{position}",
            f"_value_{position}",
            column.dataType.simpleString(),
        )
        index = (
            f"int(array_position(header, lower({text_literal(column.name)}))) - 1"
            if by_name
            else position
        )
        raw_exprs[raw_col], typed_exprs[typed_col] = expr(
            f"nullif(get(fields, {index}), '')"
        ), parse_typed_field(raw_col, type_name)
        if type_name != "string":
            reject_rules[f"{raw_col} IS NOT NULL AND {typed_col} IS NULL"] = (
                text_literal(f"{column.name} is no {type_name}")
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason in reject_rules.items()
    )
    return (
        records.filter("NOT is_header")
        .withColumns(raw_exprs)
        .withColumns(typed_exprs)
        .withColumn("rejected_reason", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            *(
                f"{typed_col} AS {quoted(name)}"
                for typed_col, name in zip(typed_exprs, schema.names)
            ),
            "if(rejected_reason IS NULL, NULL, file) AS rejected_file",
            "rejected_reason",
            "if(rejected_reason IS NULL, NULL, record) AS rejected_record",
        )
    )


def store_records(warehouse: Warehouse, table: str, typed_df: DataFrame) -> None:
    """Overwrite a table with the valid rows from ``cast_records`` and its rejects table with the rest, in one pass."""
    destination = when(isnull("rejected_reason"), table).otherwise(
        rejects_table_name(table)
    )
    columns_by_table = {
        table: typed_df.drop(*REJECT_COLUMNS).columns,
        rejects_table_name(table): REJECT_COLUMNS,
    }
    warehouse.replace_split(
        typed_df.withColumn(DESTINATION, destination), columns_by_table
    )


def load_csv(
    warehouse: Warehouse,
    table: str,
    path: str,
    schema: StructType,
    multiline: bool = True,
) -> None:
    """Load the files under ``path``, mapping fields to columns by position and ignoring header names."""
    with temporary_tables(warehouse.spark):
        store_records(
            warehouse,
            table,
            cast_records(read_csv_records(warehouse.spark, path, multiline), schema),
        )


def load_delivery(
    warehouse: Warehouse,
    delivery_dir: str,
    datasets: Iterable[str] = DATASETS,
    multiline: bool = True,
) -> None:
    """Overwrite the raw tables with the datasets in a delivery directory, in a single transaction."""

    def load_dataset(txn: Warehouse, dataset: str) -> None:
        table = DATASETS[dataset]
        load_csv(
            txn,
            table,
            f"{delivery_dir}/{dataset}*",
            StructType.fromDDL(SCHEMAS[table]),
            multiline,
        )

    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            [partial(load_dataset, txn, dataset) for dataset in datasets],
        )


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Count the latest load's records by raw table and ``rejected_reason`` (null for accepted records)."""
    records_by_table = {
        table: warehouse.read(rejects_table_name(table)).unionByName(
            warehouse.read(table).select(), allowMissingColumns=True
        )
        for table in DATASETS.values()
    }
    grouped = stack(records_by_table, "source_table").groupBy(
        "source_table", "rejected_reason"
    )
    return grouped.agg(expr("count(*) AS record_count"))
