"""Test helpers for comparing a DataFrame with the result of a query's reference SQL definition."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from staygrid.sources.tables import SCHEMAS
from staygrid.sql_definitions import statement


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def _sort_for_comparison(connection, table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last so that rounding errors do not affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    connection.register("unsorted", table)
    return pa.table(
        connection.sql(
            "FROM unsorted ORDER BY " + ", ".join(f'"{field.name}"' for field in fields)
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    connection = duckdb.connect()
    actual = _sort_for_comparison(connection, actual)
    expected = _sort_for_comparison(connection, expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0].as_py() != pair[1].as_py()
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def assert_matches_definition(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    connection = connect(data_dir)
    assert_same_table(actual.toArrow(), pa.table(connection.sql(statement(query_name))))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def sql_frame(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query, expanding each ``{name}`` placeholder to that query's SQL definition."""
    rendered_sql = re.sub(r"\{(\w+)\}", lambda match: f"({statement(match[1])})", query)
    connection = connect(data_dir)
    return pa.table(connection.sql(rendered_sql)).to_pandas()


def parquet_row_counts(folder: str) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a local folder."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).rglob("part-*.parquet")
    }
