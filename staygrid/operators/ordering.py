"""Skew-resistant lag/lead, row numbering and ranking.

A window partitioned only by key sends every row of a hot key to a single task. These operators split
the sort order into blocks, process each block separately, and combine the results using one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from staygrid.functions.text import quoted
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import local_table, materialize, materialize_as_table


def _hour_number(time_col: str) -> Column:
    return expr(
        f"unix_date(CAST({quoted(time_col)} AS DATE)) * 24L + hour({quoted(time_col)})"
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``columns`` per key, ordered by time.

    They are null on a key's first and last row, respectively. Adjacent rows are resolved within each
    hour first, so only the first and last row of each hour enter the key-wide window partition.
    """
    values = struct(*columns)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col, *tiebreakers)
    adjacent_df = df.withColumn("_hour", _hour_number(time_col)).withColumns(
        {
            "previous": lag(values).over(hour_window),
            "following": lead(values).over(hour_window),
            "_place": F.row_number().over(hour_window),
            "_has_later": lead(lit(True)).over(hour_window),
        }
    )
    interior_row_hour = expr("CASE WHEN _place > 1 AND _has_later THEN _hour END")
    boundary_window = Window.partitionBy(*keys, interior_row_hour).orderBy(
        "_hour", "_place"
    )
    return adjacent_df.withColumns(
        {
            "previous": coalesce("previous", lag(values).over(boundary_window)),
            "following": coalesce("following", lead(values).over(boundary_window)),
        }
    ).drop("_hour", "_place", "_has_later")


def with_position(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``position`` (the 1-based row number per key, ordered by time) and ``last_position``.

    Keys and timestamps must be non-null, and timestamps must be unique within a key.
    """
    return _position_in_blocks(
        df.withColumn("_block", _hour_number(time_col)), keys, time_col
    )


def with_sorted_position(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Like ``with_position``, for a column of any type. Blocks come from Spark's sampled range partitioning."""
    partitioned_df = df.repartitionByRange(*keys, order_col).withColumn(
        "_block", spark_partition_id()
    )
    return _position_in_blocks(materialize_as_table(partitioned_df), keys, order_col)


def _position_in_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy(*keys, "_block")
        .agg(expr("count(*) AS _rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(preceding_window),
                "last_position": F.sum("_rows").over(key_window),
            }
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        df.join(offsets_df, [*keys, "_block"])
        .withColumn(
            "position", zeroifnull("_before") + F.row_number().over(block_window)
        )
        .drop("_block", "_rows", "_before")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in the ``rank`` column.

    Spark applies the per-key limit before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{quoted(rank)} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, treating nulls as oldest."""
    return top_per_key(
        df, keys, [desc(column) for column in order_by], rank="_age"
    ).drop("_age")


def with_global_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Rank all rows by a non-null integer column in descending order and add running totals.

    Adds ``rank`` (equal for ties), ``running_total`` (over rows with an equal or greater value) and
    ``grand_total``. Values are bucketed on a logarithmic scale. 64-bit integers span fewer than
    23,000 buckets, so the subtotals can be collected and broadcast regardless of row count.
    """
    value_sql = quoted(value_col)
    bucket = expr(f"floor(signum({value_sql}) * log1p(abs(double({value_sql}))) * 256)")
    bucketed_df = materialize(df.withColumn("_band", bucket))

    offsets, running_count, running_total = [], 0, 0
    subtotals = bucketed_df.groupBy("_band").agg(count("*"), F.sum(value_col)).collect()
    for bucket_id, bucket_size, bucket_total in sorted(subtotals, reverse=True):
        offsets.append((bucket_id, running_count, running_total))
        running_count += bucket_size
        running_total += bucket_total
    offsets_df = local_table(
        df.sparkSession,
        offsets,
        "_band bigint, _rows_above bigint, _total_above bigint",
    )

    window_sql = f"OVER (PARTITION BY _band ORDER BY {value_sql} DESC)"
    ranks_df = (
        bucketed_df.groupBy("_band", value_col)
        .agg(expr("count(*) AS _ties"))
        .join(broadcast(offsets_df), "_band")
        .selectExpr(
            value_sql,
            f"_rows_above + sum(_ties) {window_sql} - _ties + 1 AS rank",
            f"_total_above + sum(_ties * {value_sql}) {window_sql} AS running_total",
            f"{running_total}L AS grand_total",
        )
    )
    return bucketed_df.drop("_band").join(prepare_skew_join_lookup(ranks_df), value_col)
