"""Helpers for labeling per-table results and unioning them into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from staygrid.functions.text import quoted, text_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_label_columns(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend a string literal column for each label."""
    return rows.selectExpr(
        *(f"{text_literal(value)} AS {quoted(name)}" for name, value in labels.items()),
        "*",
    )


def stack(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        with_label_columns(df, **{label_col: name}) for name, df in tables.items()
    )
