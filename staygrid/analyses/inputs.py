"""Inputs and column expressions shared by several analyses."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, expr, lit, when

from staygrid.models.amenities import AMENITY, standardize_label_set
from staygrid.models.calendar import DAY_KEYS, nights_from_daily
from staygrid.operators.flags import has_label
from staygrid.operators.periods import join_point_in_time


def calendar_month(alias: str) -> Column:
    return expr(f"trunc(calendar_date, 'month') AS {alias}")


def nightly_aggregates() -> list[Column]:
    """Return day count and revenue aggregates. Revenue sums reserved nights' prices, regardless of availability."""
    return [
        expr("count(*) AS listing_days"),
        expr("count_if(is_reserved) AS reserved_days"),
        expr("count_if(is_available) AS available_days"),
        expr("coalesce(sum(if(is_reserved, nightly_price, 0)), 0) AS revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and coalescing a null result to 0."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def get_amenity_periods(history: DataFrame) -> DataFrame:
    """Return each period's bounds and ``amenities``, a possibly empty array of distinct standardized labels."""
    return history.select(
        "listing_id",
        "valid_from",
        "valid_to",
        standardize_label_set().alias("amenities"),
    )


def flag_periods_with_amenities(
    history: DataFrame, amenities: Sequence[str]
) -> DataFrame:
    """Return each period's bounds and ``is_equipped``: whether it has all ``amenities``, or null if it lists none."""
    required = lit(list(amenities)).cast("array<string>")
    has_all = array_size(array_except(required, "amenities")) == 0
    is_equipped = when(expr("size(amenities) > 0"), has_all)
    return (
        get_amenity_periods(history)
        .withColumn("is_equipped", is_equipped)
        .drop("amenities")
    )


def flag_nights_with_amenities(
    nights: DataFrame, history: DataFrame, amenities: Sequence[str]
) -> DataFrame:
    """Add ``is_equipped``: whether the listing had all ``amenities`` on that night, or null if unknown.

    Matches the mart's result without building the mart, by joining a single boolean per period.
    """
    joined = join_point_in_time(
        nights,
        flag_periods_with_amenities(history, amenities),
        "listing_id",
        "calendar_date",
    )
    return joined.select(*nights.columns, "is_equipped")


def flag_mart_nights_with_amenities(
    mart: DataFrame, amenities: Sequence[str]
) -> DataFrame:
    """Return a built mart's nights with ``is_equipped``, dropping duplicate days caused by duplicate listings."""
    has_all = reduce(
        operator.and_, (has_label(mart, AMENITY, label) for label in amenities)
    )
    return nights_from_daily(mart, has_all.alias("is_equipped")).dropDuplicates(
        DAY_KEYS
    )
