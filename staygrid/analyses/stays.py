"""Analyses of reservations, availability windows and bookable stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, unix_date

from staygrid.models.calendar import DAY_KEYS
from staygrid.operators.ordering import top_per_key
from staygrid.operators.series import find_consecutive_runs

_WINDOW_COLUMN_RENAMES = {
    "run_from": "available_from",
    "run_to": "available_to",
    "run_days": "available_days",
}


def availability_windows(nights: DataFrame) -> DataFrame:
    """Return each run of consecutive available days, with its first day's stay limits and its total price."""
    runs = find_consecutive_runs(
        nights.filter("is_available"),
        ["listing_id"],
        "calendar_date",
        expr("min_by(minimum_nights, calendar_date) AS minimum_nights"),
        expr("min_by(maximum_nights, calendar_date) AS maximum_nights"),
        expr("coalesce(sum(nightly_price), 0) AS open_value"),
    )
    too_short = expr("(minimum_nights > run_days) IS TRUE")
    return runs.withColumn("too_short", too_short).withColumnsRenamed(
        _WINDOW_COLUMN_RENAMES
    )


def longest_possible_stay(flagged_nights: DataFrame) -> DataFrame:
    """Return each listing's longest possible stay with the required amenities, sorted longest first.

    Stay length is the availability window's length, capped at its first day's ``maximum_nights``. Ties go to the
    earliest window. ``flagged_nights`` comes from ``flag_nights_with_amenities`` or
    ``flag_mart_nights_with_amenities``.
    """
    stay_days_col = "longest_possible_stay_days"
    windows = availability_windows(flagged_nights.filter("is_equipped"))
    capped_windows = windows.withColumn(
        stay_days_col, least("available_days", "maximum_nights")
    )
    return (
        top_per_key(
            capped_windows, ["listing_id"], [desc(stay_days_col), "available_from"]
        )
        .select(
            "listing_id",
            *_WINDOW_COLUMN_RENAMES.values(),
            "maximum_nights",
            stay_days_col,
        )
        .orderBy(desc(stay_days_col), "listing_id")
    )


def bookable_stays(
    nights: DataFrame, listings: DataFrame, guests: int, length: int
) -> DataFrame:
    """Return every available stay of ``length`` nights at listings that accommodate ``guests``, with its price.

    The stay must satisfy the check-in day's minimum and maximum nights. The price is null if any night lacks one.
    """
    if length < 1:
        raise ValueError("A stay lasts at least one night")
    eligible_listings = (
        listings.filter(col("accommodates_count") >= guests)
        .select("listing_id")
        .distinct()
    )
    stay_window = (
        Window.partitionBy("listing_id")
        .orderBy(unix_date("calendar_date"))
        .rangeBetween(0, length - 1)
    )
    return (
        nights.filter("is_available AND NOT is_reserved")
        .join(eligible_listings, "listing_id")
        .withColumns(
            {
                "free_nights": count("*").over(stay_window),
                "priced_nights": count("nightly_price").over(stay_window),
                "price": F.sum("nightly_price").over(stay_window),
            }
        )
        .filter(
            f"free_nights = {length} AND (minimum_nights > {length} OR maximum_nights < {length}) IS NOT TRUE"
        )
        .selectExpr(
            "listing_id",
            "calendar_date AS check_in",
            f"date_add(calendar_date, {length}) AS check_out",
            "if(priced_nights = free_nights, price, NULL) AS total_price",
        )
    )


def reservation_stays(records: DataFrame) -> DataFrame:
    """Aggregate nightly records into reservations, counting missing and double-booked nights."""
    reserved_records = records.filter("reservation_id IS NOT NULL")
    double_booked_nights = (
        reserved_records.groupBy(*DAY_KEYS)
        .agg(expr("min(reservation_id) < max(reservation_id) AS is_shared"))
        .filter("is_shared")
    )
    return (
        reserved_records.groupBy(*DAY_KEYS, "reservation_id")
        .agg(expr("max(nightly_price) AS nightly_price"))
        .join(double_booked_nights, list(DAY_KEYS), "left")
        .groupBy("listing_id", "reservation_id")
        .agg(
            expr("min(calendar_date) AS first_night"),
            expr("max(calendar_date) AS last_night"),
            expr("count(*) AS night_count"),
            expr(
                "datediff(max(calendar_date), min(calendar_date)) + 1 - count(*) AS missing_nights"
            ),
            expr("coalesce(sum(nightly_price), 0) AS stay_value"),
            expr("count(is_shared) AS shared_nights"),
        )
    )
