"""Query entry points that run a single check or audit on a data directory and return its results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staygrid.models import amenities, listings
from staygrid.models.market import AS_OF, Market
from staygrid.models.mart import listings_daily_mart
from staygrid.operators.checks import (
    count_nulls,
    overlapping_periods,
    find_duplicate_keys,
    find_unaccepted_values,
)
from staygrid.operators.stacking import with_label_columns, stack, union_all
from staygrid.quality import audits, suite
from staygrid.runtime import materialize_as_table, run_concurrently
from staygrid.sources.tables import read_exports, read_table

# Accepted values for the raw columns that the availability and room type flags are derived from.
ACCEPTED_VALUES = {
    ("listing_calendar", "available"): ("t", "f"),
    ("listings", "room_type"): (
        "Entire home/apt",
        "Private room",
        "Shared room",
        "Hotel room",
    ),
}


def _periods(market: Market) -> DataFrame:
    """Return the wide amenity table without flags. No check uses them, so skip the job that collects the labels."""
    return amenities.amenities_wide(market.standardized, flags=[])


def _listing_models(clean_listings: DataFrame) -> dict[str, DataFrame]:
    verifications_long = listings.verifications_long(clean_listings)
    verifications_wide = listings.verifications_wide(verifications_long, flags=[])
    return {
        "listings_clean": clean_listings,
        "verifications_long": verifications_long,
        "verifications_wide": verifications_wide,
        "listing_dimension": listings.listing_dimension(
            clean_listings, verifications_wide
        ),
    }


def check_not_null(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return listings with nulls in required columns, by model and column.

    Upstream models are materialized first so that each is computed only once.
    """
    market = Market(spark, data_dir, as_of)
    daily, history, clean_listings = run_concurrently(
        spark,
        [
            partial(materialize_as_table, df)
            for df in (market.daily, market.history, market.listings)
        ],
    )
    labels = amenities.amenities_long(history)
    standardized = amenities.amenities_standardized(labels)
    periods = materialize_as_table(amenities.amenities_wide(standardized, flags=[]))
    models = {
        **_listing_models(clean_listings),
        "calendar_clean": market.records,
        "calendar_daily": daily,
        "amenity_changes_clean": market.changes,
        "amenity_history": history,
        "amenities_long": labels,
        "amenities_standardized": standardized,
        "amenities_wide": periods,
    }
    models["listings_daily_mart"] = listings_daily_mart(
        daily, models["listing_dimension"], periods
    )
    null_counts = {
        name: count_nulls(df, suite.CHECKS[name].not_null, "listing_id")
        for name, df in models.items()
    }
    return stack(null_counts, "model")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate listing ids and history keys in models that declare them unique."""
    market = Market(spark, data_dir)
    models = {**_listing_models(market.listings), "amenity_history": market.history}
    return union_all(
        with_label_columns(
            find_duplicate_keys(df, [column]).selectExpr(
                f"string({column}) AS repeated_value", "row_count"
            ),
            model=name,
            column_name=column,
        )
        for name, df in models.items()
        for column in suite.CHECKS[name].unique
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    accepted_values: Mapping[tuple[str, str], Sequence] = ACCEPTED_VALUES,
) -> DataFrame:
    """Return raw values that are not in the accepted list for their table and column."""
    return union_all(
        with_label_columns(
            find_unaccepted_values(
                read_table(spark, data_dir, table), column, values
            ).selectExpr(f"string({column}) AS raw_value", "row_count"),
            source_table=table,
            column_name=column,
        )
        for (table, column), values in accepted_values.items()
    )


def check_period_overlap(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return amenity periods that start at or before the end of the previous period."""
    return overlapping_periods(_periods(Market(spark, data_dir, as_of)), "listing_id")


def check_period_order(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return amenity periods that end before they start."""
    return _periods(Market(spark, data_dir, as_of)).filter(suite.ENDS_BEFORE_START)


def check_daily_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (listing, date) keys, before and after records are aggregated to the daily grain."""
    market = Market(spark, data_dir)
    models = {"calendar_clean": market.records, "calendar_daily": market.daily}
    record_count = market.records.count()
    return stack(
        {name: suite.repeated_days(df, record_count) for name, df in models.items()},
        "model",
    )


def check_single_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a listing has more than one reservation."""
    return Market(spark, data_dir).daily.filter(suite.DOUBLE_BOOKED)


def check_night_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with a negative stay limit or a minimum stay above the maximum."""
    return Market(spark, data_dir).daily.filter(suite.INVALID_STAY_LIMITS)


def check_listing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with an invalid capacity, room count, price or review metric."""
    invalid_listings = Market(spark, data_dir).listings.filter(suite.INVALID_LISTING)
    return invalid_listings.select(
        "listing_id",
        "accommodates_count",
        "bedrooms_count",
        "beds_count",
        "bathroom_count",
        "price",
        "review_count",
        "review_scores_rating",
    )


def check_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose last review date precedes their first review date."""
    out_of_order = Market(spark, data_dir).listings.filter(suite.REVIEWS_OUT_OF_ORDER)
    return out_of_order.select(
        "listing_id", "first_review_date", "last_review_date", "review_count"
    )


def audit_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable raw values, which fail a strict build and become null in a lenient one."""
    return audits.unreadable_values(read_exports(spark, data_dir))


def audit_calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing days whose duplicate records conflict on price, stay limits or availability."""
    return audits.calendar_conflicts(Market(spark, data_dir).records)


def audit_listing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing ids that appear in some but not all of the three raw tables."""
    return audits.unmatched_listings(read_exports(spark, data_dir))


def audit_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each listing's calendar."""
    return audits.calendar_gaps(Market(spark, data_dir).records)


def audit_amenity_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Count calendar days with no amenity data in the mart, by listing and reason."""
    market = Market(spark, data_dir, as_of)
    return audits.amenity_coverage(market.nights, market.changes, market.periods, as_of)


def audit_amenity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amenities that differ between the listing export and the latest changelog entry."""
    market = Market(spark, data_dir)
    return audits.amenity_drift(market.raw("listings"), market.changes)


def audit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly prices that are far from their listing's usual price."""
    return audits.price_outliers(Market(spark, data_dir).nights)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of the three raw tables."""
    profiles = {
        name: audits.column_profile(df)
        for name, df in read_exports(spark, data_dir).items()
    }
    return stack(profiles, "source_table")
