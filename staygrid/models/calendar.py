"""Clean raw calendar records and aggregate them to one row per listing and date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from staygrid.functions.parsing import RawField, tf_flag, whole_number
from staygrid.functions.text import tidy
from staygrid.runtime import (
    detect_skewed_keys,
    repartition_by_keys,
    estimate_task_count,
)
from staygrid.sources.layout import Layout

DAY_KEYS = ("listing_id", "calendar_date")
WEEK = "_week"
DAILY_COLUMNS = (
    *DAY_KEYS,
    "is_available",
    "reservation_count",
    "reservation_ids",
    "nightly_price",
    "minimum_nights",
    "maximum_nights",
)
HAS_DAY_KEYS = "listing_id IS NOT NULL AND calendar_date IS NOT NULL"

DAY_LAYOUT = Layout.monthly("calendar_date", *DAY_KEYS)
DAILY_LAYOUT = replace(DAY_LAYOUT, prearranged=True)

# A day is unavailable if any of its records is. The price and night limits take the maximum value.
_DAILY_AGGREGATIONS = {
    "is_available": "bool_and",
    "nightly_price": "max",
    "minimum_nights": "max",
    "maximum_nights": "max",
}

# Keep low-cardinality columns adjacent, since repeated byte sequences improve shuffle compression.
_RECORD_SHUFFLE_COLUMNS = (
    "reservation_id",
    "is_available",
    "minimum_nights",
    "maximum_nights",
    "nightly_price",
    "calendar_date",
    "listing_id",
)


def _is_null_reservation(column: str) -> Column:
    return coalesce(tidy(column), lit("NULL")) == "NULL"


RESERVATION = RawField("reservation_id", whole_number, _is_null_reservation)


def calendar_clean(
    calendar: DataFrame, strict: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse rows that have a listing ID and a date into typed records, keeping duplicates.

    Malformed reservation IDs become null, or fail the job if ``strict`` is set.
    ``carry`` lists additional columns to pass through.
    """
    return calendar.filter(HAS_DAY_KEYS).select(
        *DAY_KEYS,
        tf_flag("available").alias("is_available"),
        RESERVATION.read(strict).alias("reservation_id"),
        expr("price AS nightly_price"),
        "minimum_nights",
        "maximum_nights",
        *carry,
    )


def _build_agg_exprs(aggregations: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"{agg_func}({name}) AS {name}") for name, agg_func in aggregations.items()
    ]


def repartition_by_listing_week(
    df: DataFrame, row_count: int | None = None, whole_listings: bool = False
) -> DataFrame:
    """Repartition by listing and week into partitions that fit in memory, and add the ``WEEK`` column.

    This balances partitions despite skew by listing or month, and keeps consecutive days together for better
    compression. Triggers a count unless ``row_count`` (exact or an upper bound) is given. The week is derived from
    the date, so the column is added after the shuffle to reduce shuffle size.

    More partitions scatter a listing's weeks further, which increases the storage size per day. With
    ``whole_listings``, a large table therefore has only its skewed listings split by week.
    """
    num_partitions = estimate_task_count(
        df.sparkSession, df.count() if row_count is None else row_count
    )
    week = expr("unix_date(calendar_date) div 7")
    if whole_listings and num_partitions:
        if (is_skewed := detect_skewed_keys(df, "listing_id")) is None:
            return repartition_by_keys(df, num_partitions, "listing_id").withColumn(
                WEEK, week
            )
        week = when(is_skewed, week)
    return repartition_by_keys(df, num_partitions, "listing_id", week).withColumn(
        WEEK, week
    )


def calendar_daily(records: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per listing and date, with the count and IDs of its distinct reservations.

    ``summed`` lists additional columns to sum. Most days have one record, so partial aggregation before the only
    shuffle would sort a whole input partition to save few rows. Instead, the records are counted and then
    aggregated in partitions of bounded size.
    """
    agg_exprs = _build_agg_exprs(
        {**_DAILY_AGGREGATIONS, **dict.fromkeys(summed, "sum")}
    )
    daily_df = (
        repartition_by_listing_week(
            records.select(*_RECORD_SHUFFLE_COLUMNS, *summed), whole_listings=True
        )
        .groupBy(*DAY_KEYS, WEEK)
        .agg(*agg_exprs, expr("sort_array(collect_set(reservation_id)) AS ids"))
        .selectExpr(
            "*",
            "bigint(size(ids)) AS reservation_count",
            "if(size(ids) > 0, ids, NULL) AS reservation_ids",
        )
    )
    return DAILY_LAYOUT.sort(daily_df.select(*DAILY_COLUMNS, *summed))


def nights_from_records(records: DataFrame) -> DataFrame:
    """Build the daily calendar with ``is_reserved`` instead of the reservation count and IDs.

    This is sufficient for most analyses and requires only one aggregation.
    """
    is_reserved = expr("bool_or(reservation_id IS NOT NULL) AS is_reserved")
    return records.groupBy(*DAY_KEYS).agg(
        *_build_agg_exprs(_DAILY_AGGREGATIONS), is_reserved
    )


def nights_from_daily(daily_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the ``nights_from_records`` columns and any ``extra_columns`` from an existing daily calendar or mart."""
    is_reserved = expr("reservation_count > 0 AS is_reserved")
    return daily_df.select(*DAY_KEYS, *_DAILY_AGGREGATIONS, is_reserved, *extra_columns)
