"""Schema inference for CSV files, based on a full scan of their records.

Spark's built-in inference uses one header for all files, treats ``t`` and ``f`` as strings, and includes records
with the wrong field count. This module matches each file to its own header and infers types in one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lower, when
from pyspark.sql.types import StructType

from staygrid.functions.parsing import parse_typed_field
from staygrid.functions.text import quoted
from staygrid.runtime import (
    collect_at_most,
    local_table,
    materialize_as_table,
    temporary_tables,
)
from staygrid.sources.csv_load import REJECT_COLUMNS, rejects_table_name, cast_records
from staygrid.sources.csv_records import read_csv_records, split_fields_sql
from staygrid.sources.warehouse import Warehouse

# Columns that are always strings, because the models parse ``NULL`` and ``$`` in them.
FORCED_TYPES = {
    ("CALENDAR", "RESERVATION_ID"): "string",
    ("LISTINGS", "PRICE"): "string",
}

MAX_COLUMNS = 20_000

_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++)'

# Each value gets a bitmask of its compatible types. A column's type is the lowest bit set for all its values.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def _storage_type(type_name: str) -> str:
    return "timestamp_ntz" if type_name == "timestamp" else type_name


def _explode_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per field, skipping those whose field count differs from their header's.

    Fields of the header row itself have a null ``value``.
    """
    return records.selectExpr(
        "*",
        "posexplode(if(size(fields) = size(header), fields, NULL)) AS (position, field)",
    ).selectExpr(
        "*", "header[position] AS column_name", "if(is_header, NULL, field) AS value"
    )


def _infer_narrowest_types(
    fields: DataFrame, *keys: str, ignore_case: bool = False
) -> DataFrame:
    """Aggregate ``_explode_fields`` output into a type, counts, and minimum name and position per key and column.

    Fields are pre-aggregated by column name, since taking the minimum name directly would force a sort aggregate.
    """
    type_mask = when(expr("value IS NULL OR value = ''"), None)
    for type_name, bit in _TYPE_BITS.items():
        double_bit = _TYPE_BITS["double"] if type_name == "bigint" else 0
        type_mask = type_mask.when(
            isnotnull(parse_typed_field("value", _storage_type(type_name))),
            bit | double_bit,
        )
    when_clauses = " ".join(
        f"WHEN bit_and(fits) & {bit} > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return (
        fields.withColumn("fits", type_mask.otherwise(0))
        .groupBy(*keys, "column_name")
        .agg(
            expr("bit_and(fits) AS fits"),
            expr("count(fits) AS value_count"),
            expr("count_if(value = '') AS empty_count"),
            expr("min(position) AS position"),
        )
        .groupBy(*keys, lower("column_name") if ignore_case else "column_name")
        .agg(
            expr(f"CASE {when_clauses} ELSE 'string' END AS found_type"),
            expr("coalesce(sum(value_count), 0) AS value_count"),
            expr("coalesce(sum(empty_count), 0) AS empty_count"),
            expr("min(column_name) AS name"),
            expr("min(position) AS position"),
        )
    )


def infer_types(
    files: DataFrame, forced_types: Mapping[tuple[str, str], str] = FORCED_TYPES
) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values, for each dataset and column name.

    ``files`` has ``dataset`` and ``csv_text`` columns. ``forced_types`` overrides the type per (dataset, column).
    """
    records = (
        files.selectExpr(
            "dataset", f"regexp_extract_all(csv_text, r'{_RECORD_PATTERN}') AS records"
        )
        .selectExpr(
            "dataset", "records", f"{split_fields_sql('get(records, 0)')} AS header"
        )
        .selectExpr("dataset", "header", "posexplode(records) AS (line, record)")
        .selectExpr(
            "dataset",
            "header",
            "line = 0 AS is_header",
            f"{split_fields_sql('record')} AS fields",
        )
    )
    overrides = local_table(
        files.sparkSession,
        [(*column_key, type_name) for column_key, type_name in forced_types.items()],
        "dataset string, column_name string, forced_type string",
    )
    return (
        _infer_narrowest_types(_explode_fields(records), "dataset")
        .join(broadcast(overrides), ["dataset", "column_name"], "left")
        .selectExpr(
            "dataset",
            "column_name",
            "coalesce(forced_type, found_type) AS inferred_type",
            "forced_type IS NOT NULL AS is_forced",
            "value_count",
            "empty_count",
            "position",
        )
    )


def infer_schema(
    records: DataFrame, forced_types: Mapping[str, str] | None = None
) -> StructType:
    """Infer a schema from ``read_csv_records`` output, merging the columns of all headers case-insensitively."""
    overrides = {
        name.lower(): type_name for name, type_name in (forced_types or {}).items()
    }
    inferred = collect_at_most(
        _infer_narrowest_types(_explode_fields(records), ignore_case=True),
        MAX_COLUMNS,
        "columns",
    )
    types = {
        column.name: _storage_type(
            overrides.get(column.name.lower(), column.found_type)
        )
        for column in sorted(
            inferred, key=lambda column: (column.position, column.name)
        )
    }
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {type_name}" for name, type_name in types.items())
    )


def load_inferred(
    warehouse: Warehouse,
    table: str,
    path: str,
    forced_types: Mapping[str, str] | None = None,
    if_empty: str = "value string",
    multiline: bool = True,
) -> None:
    """Load CSV files with an inferred schema, resolving columns by name from each file's own header.

    Files may have reordered, missing or extra columns. ``if_empty`` is the fallback DDL schema, used
    when no file has a header.
    """
    with temporary_tables(warehouse.spark):
        records = materialize_as_table(
            read_csv_records(warehouse.spark, path, multiline)
        )
        schema = infer_schema(records, forced_types) or StructType.fromDDL(if_empty)
        # A single partitioned write would sort each task's entire input. Two filtered writes avoid that memory cost.
        typed_df = materialize_as_table(cast_records(records, schema, by_name=True))
        with warehouse.transaction() as txn:
            txn.replace(
                table, typed_df.filter("rejected_reason IS NULL").drop(*REJECT_COLUMNS)
            )
            txn.replace(
                rejects_table_name(table),
                typed_df.filter("rejected_reason IS NOT NULL").select(*REJECT_COLUMNS),
            )
