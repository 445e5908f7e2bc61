"""Data quality checks that return violations. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull

from staygrid.functions.text import quoted
from staygrid.operators.ordering import with_adjacent_rows


def count_nulls(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Count nulls per column and key, returning ``column_name``, the key and ``null_rows`` for nonzero counts."""
    null_rows_df = df.filter(
        " OR ".join(f"{quoted(column)} IS NULL" for column in columns)
    )
    null_counts = (
        expr(f"count_if({quoted(column)} IS NULL) AS {quoted(column)}")
        for column in columns
    )
    return (
        null_rows_df.groupBy(expr(f"{quoted(key)} AS _key"))
        .agg(*null_counts)
        .unpivot("_key", None, "column_name", "null_rows")
        .filter("null_rows > 0")
        .selectExpr("column_name", f"_key AS {quoted(key)}", "null_rows")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring rows with a null in any key column."""
    non_null_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return (
        non_null_df.groupBy(*keys)
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return the column's non-null values that are not in ``accepted_values``, with their ``row_count``."""
    is_invalid = isnotnull(column) & ~col(column).isin(*accepted_values)
    return df.filter(is_invalid).groupBy(column).agg(expr("count(*) AS row_count"))


def overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Return periods that start at or before ``previous_valid_to``, the end of the same key's previous period."""
    non_null_start_df = periods.select(key, "valid_from", "valid_to").filter(
        "valid_from IS NOT NULL"
    )
    return (
        with_adjacent_rows(
            non_null_start_df, [key], "valid_from", ["valid_to"], [desc("valid_to")]
        )
        .selectExpr(
            quoted(key),
            "valid_from",
            "valid_to",
            "previous.valid_to AS previous_valid_to",
        )
        .filter("valid_from <= previous_valid_to")
    )
