"""Operators for daily time series: tables with at most one row per key and date.

Rows per key are bounded by the number of dates, so windows partitioned by key stay small at any scale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_sub,
    expr,
    lag,
    row_number,
    unix_date,
    when,
)

# Number of dates from 0001-01-01 through 9999-12-31.
MAX_DATES = 3_652_059


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per run of consecutive dates: ``run_from``, ``run_to``, ``run_days`` and ``extra_aggs``."""
    # Gaps and islands: date and row number increase together within a run, so their difference identifies it.
    run_id = unix_date(date_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    run_aggs = [
        F.min(date_col).alias("run_from"),
        F.max(date_col).alias("run_to"),
        expr("count(*) AS run_days"),
    ]
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*run_aggs, *extra_aggs)
        .drop("_run")
    )


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per range of missing dates within a series: ``gap_from``, ``gap_to``, ``missing_days``."""
    previous_date = lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(
            *keys,
            date_add(previous_date, 1).alias("gap_from"),
            date_sub(date_col, 1).alias("gap_to"),
        )
        .selectExpr("*", "datediff(gap_to, gap_from) + 1 AS missing_days")
        .filter("missing_days > 0")
    )


def change_between_dates(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Compute ``change``, the value on ``end_date`` minus the value on ``start_date``, for keys with both dates."""
    is_start = col(date_col) == start_date
    is_end = col(date_col) == end_date
    value = col(value_col).cast("double")
    return (
        df.filter(is_start | is_end)
        .groupBy(*keys)
        .agg(
            (F.max(when(is_end, value)) - F.max(when(is_start, value))).alias("change"),
            (bool_or(is_start) & bool_or(is_end)).alias("_has_both"),
        )
        .filter("_has_both")
        .drop("_has_both")
    )
