"""Build validity periods from a changelog and use them in point-in-time joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from staygrid.functions.text import quoted
from staygrid.operators.ordering import with_adjacent_rows


def period_end(next_time_sql: str, as_of: dt.date | None = None) -> Column:
    """Return ``next_time_sql`` minus 24 hours or, if it is null, the start of ``as_of`` (default: today)."""
    default_end = (lit(as_of) if as_of else current_date()).cast("timestamp_ntz")
    return coalesce(expr(f"{next_time_sql} - INTERVAL 24 HOURS"), default_end)


def changelog_to_periods(
    changelog_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    as_of: dt.date | None = None,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive bounds ``valid_from`` and ``valid_to`` to every change.

    A change is valid from its timestamp until 24 hours before the key's next change. If there is no
    next change with a timestamp, it is valid until the start of ``as_of`` (default: today).
    Changes less than a day apart therefore produce periods that end before they start.
    """
    # Any number of changes can share a timestamp, and time-based blocks cannot split them. To avoid skew, each
    # input partition sends only its last change per key and timestamp to the key-wide window. Changes superseded
    # at the same timestamp, and those with a null timestamp, are isolated by salting with their partition ID.
    timestamp_window = Window.partitionBy(*keys, time_col, "_input").orderBy(
        time_col, *tiebreakers
    )
    is_null_or_superseded = isnull(time_col) | lead(lit(True)).over(timestamp_window)
    salted_df = changelog_df.withColumn("_input", spark_partition_id()).withColumn(
        "_lane", when(is_null_or_superseded, col("_input"))
    )
    next_time_sql = (
        f"if(_lane IS NULL, following.{quoted(time_col)}, {quoted(time_col)})"
    )
    return (
        with_adjacent_rows(
            salted_df, [*keys, "_lane"], time_col, [time_col], tiebreakers
        )
        .withColumns(
            {"valid_from": col(time_col), "valid_to": period_end(next_time_sql, as_of)}
        )
        .drop("_input", "_lane", "previous", "following")
    )


def _next_midnight(time_col: str) -> str:
    """Return SQL for the date of the first midnight at or after a timestamp."""
    return f"date_add(CAST({quoted(time_col)} - INTERVAL 1 MICROSECOND AS DATE), 1)"


def periods_by_day(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    as_of: dt.date | None = None,
    state_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the keys, ``state_cols`` and bounds of the ``changelog_to_periods`` periods that can cover a midnight.

    Only the last change at or before each midnight qualifies, with ties broken by ``state_cols``. Aggregating
    to that change leaves one row per key and date, which is small enough for a regular window.
    """
    next_time = lead("_earliest").over(Window.partitionBy(*keys).orderBy("_earliest"))
    return (
        df.filter(isnotnull(time_col))
        .groupBy(*keys, expr(_next_midnight(time_col)))
        .agg(
            F.min(time_col).alias("_earliest"),
            F.max(struct(time_col, *state_cols)).alias("_last"),
        )
        .select(*keys, "_last.*", next_time.alias("_next"))
        .select(
            *keys,
            *state_cols,
            col(time_col).alias("valid_from"),
            period_end("_next", as_of).alias("valid_to"),
        )
    )


def with_covered_days(periods_df: DataFrame) -> DataFrame:
    """Filter to periods that cover a midnight and add the first and last covered dates.

    The new columns are ``first_day`` and ``last_day``. For periods built from a changelog, this
    leaves at most one period per key and date, regardless of how often the key changed.
    """
    date_bounds = (
        f"{_next_midnight('valid_from')} AS first_day",
        "CAST(valid_to AS DATE) AS last_day",
    )
    return periods_df.selectExpr("*", *date_bounds).filter("first_day <= last_day")


def join_point_in_time(
    daily_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each daily row to the periods with the same key that are valid at the start of its date.

    This is not an as-of join: a date between two periods stays unmatched. It runs as an equi-join on
    the key. With one row per key and date, the rows per key on each side are bounded by the number of dates.
    """
    coverage_df = with_covered_days(periods_df).withColumnRenamed(key, "_period_key")
    join_condition = expr(
        f"{quoted(key)} = _period_key AND {quoted(date_col)} BETWEEN first_day AND last_day"
    )
    return daily_df.join(coverage_df, join_condition, how).drop(
        "_period_key", "first_day", "last_day"
    )
