"""Audits of the assumptions behind the quality checks: parseable values, consistent records and complete sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, least, when

from staygrid.functions.numbers import HLL_LG_CONFIG_K
from staygrid.functions.parsing import RawField
from staygrid.functions.text import quoted, text_literal
from staygrid.models.amenities import AMENITIES, explode_exported_amenities
from staygrid.models.calendar import DAY_KEYS, HAS_DAY_KEYS, RESERVATION
from staygrid.models.listings import (
    BATHROOMS,
    PRICE,
    VERIFICATIONS,
    filter_listings_with_id,
)
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import latest_per_key
from staygrid.operators.periods import join_point_in_time
from staygrid.operators.series import find_date_gaps
from staygrid.operators.stacking import stack

_CONFLICT_COLUMNS = {
    "nightly_price": "price_values",
    "minimum_nights": "minimum_values",
    "maximum_nights": "maximum_values",
    "is_available": "availability_values",
}


def _count_unparseable(df: DataFrame, *fields: RawField) -> DataFrame:
    unparseable_columns = [
        when(field.is_unreadable(), col(field.column)).alias(field.column)
        for field in fields
    ]
    return (
        df.select("listing_id", *unparseable_columns)
        .unpivot("listing_id", None, "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(expr("count(*) AS row_count"), expr("min(listing_id) AS first_listing_id"))
    )


def unreadable_values(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw value that would fail a strict build, with its row count and minimum listing id."""
    unparseable_by_table = {
        "listings": _count_unparseable(
            filter_listings_with_id(exports["listings"]),
            BATHROOMS,
            PRICE,
            VERIFICATIONS,
        ),
        "listing_calendar": _count_unparseable(
            exports["listing_calendar"].filter(HAS_DAY_KEYS), RESERVATION
        ),
        "amenities_changelog": _count_unparseable(
            exports["amenities_changelog"].filter("listing_id IS NOT NULL"), AMENITIES
        ),
    }
    return stack(unparseable_by_table, "source_table")


def calendar_conflicts(records: DataFrame) -> DataFrame:
    """Return listing days whose records conflict on price, stay limits or availability.

    Four distinct counts would shuffle every record five times. Comparing min and max finds the few
    conflicting days with one shuffle, so the distinct counts only run on their records.
    """
    conflict_sql = " OR ".join(
        f"min({column}) != max({column})" for column in _CONFLICT_COLUMNS
    )
    conflicting_days = (
        records.groupBy(*DAY_KEYS)
        .agg(expr(f"{conflict_sql} AS differs"))
        .filter("differs")
    )
    return (
        records.join(
            prepare_skew_join_lookup(conflicting_days), list(DAY_KEYS), "left_semi"
        )
        .groupBy(*DAY_KEYS)
        .agg(
            expr("count(*) AS row_count"),
            *(
                expr(f"count(DISTINCT {column}) AS {alias}")
                for column, alias in _CONFLICT_COLUMNS.items()
            ),
            expr("min(nightly_price) AS lowest_price"),
            expr("max(nightly_price) AS highest_price"),
        )
    )


def unmatched_listings(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return listing ids missing from at least one of the three raw tables, with their row count in each."""
    ids_by_source = {
        "listing_rows": filter_listings_with_id(exports["listings"]).select(
            "listing_id"
        ),
        "calendar_rows": exports["listing_calendar"].select("listing_id"),
        "change_rows": exports["amenities_changelog"].select("listing_id"),
    }
    return (
        stack(ids_by_source, "source")
        .filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(
            *(expr(f"count_if(source = '{name}') AS {name}") for name in ids_by_source)
        )
        .filter(least(*ids_by_source) == 0)
    )


def calendar_gaps(records: DataFrame) -> DataFrame:
    """Return the date ranges missing between each listing's first and last calendar date."""
    return find_date_gaps(
        records.select(*DAY_KEYS).distinct(), ["listing_id"], "calendar_date"
    )


def amenity_coverage(
    days: DataFrame, changes: DataFrame, history: DataFrame, as_of: dt.date
) -> DataFrame:
    """Count calendar days with no amenity data, by listing and reason."""
    periods = history.selectExpr(
        "listing_id",
        "valid_from",
        "valid_to",
        "array_max(amenities_list) IS NOT NULL AS has_labels",
    )
    change_bounds = changes.groupBy("listing_id").agg(
        expr("min(change_at) AS first_change"), expr("max(change_at) AS last_change")
    )
    reason_sql = f"""
        CASE WHEN first_change IS NULL THEN 'no_history'
             WHEN midnight < first_change THEN 'before_first_change'
             WHEN NOT has_labels THEN 'no_labels'
             WHEN calendar_date > DATE '{as_of}' AND midnight >= last_change THEN 'after_as_of'
             ELSE 'between_periods'
        END AS reason
    """
    return (
        join_point_in_time(
            days.select(*DAY_KEYS), periods, "listing_id", "calendar_date"
        )
        .filter("has_labels IS NOT TRUE")
        .join(change_bounds, "listing_id", "left")
        .selectExpr("*", "CAST(calendar_date AS TIMESTAMP_NTZ) AS midnight")
        .groupBy("listing_id", expr(reason_sql))
        .agg(
            expr("count(*) AS day_count"),
            expr("min(calendar_date) AS first_date"),
            expr("max(calendar_date) AS last_date"),
        )
    )


def amenity_drift(raw_listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return amenity labels that differ between a listing's export and its latest changelog entry."""
    timestamped_changes = changes.filter("change_at IS NOT NULL")
    changelog_labels = (
        latest_per_key(
            timestamped_changes, ["listing_id"], ["change_at", "amenities_list"]
        )
        .join(
            filter_listings_with_id(raw_listings).select("listing_id").distinct(),
            "listing_id",
        )
        .selectExpr(
            "listing_id", "coalesce(array_compact(amenities_list), array()) AS logged"
        )
    )
    export_labels = (
        explode_exported_amenities(raw_listings)
        .groupBy("listing_id")
        .agg(expr("collect_set(amenity) AS labels"))
    )
    return (
        changelog_labels.join(export_labels, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "array_except(labels, logged) AS export",
            "array_except(logged, coalesce(labels, array())) AS changelog",
        )
        .unpivot("listing_id", None, "only_in", "labels")
        .selectExpr("listing_id", "explode(labels) AS amenity", "only_in")
    )


def price_outliers(nights: DataFrame, factor: float = 5) -> DataFrame:
    """Return days priced at or below zero, or more than ``factor`` times above or below the listing's median."""
    median_price = expr("median(if(nightly_price > 0, nightly_price, NULL))").over(
        Window.partitionBy("listing_id")
    )
    reason_sql = f"""
        CASE WHEN nightly_price <= 0 THEN 'not_positive'
             WHEN nightly_price > {factor}D * median_price THEN 'high'
             WHEN {factor}D * nightly_price < median_price THEN 'low'
        END AS reason
    """
    return (
        nights.filter("nightly_price IS NOT NULL")
        .select(*DAY_KEYS, "nightly_price", median_price.alias("median_price"))
        .selectExpr("*", reason_sql)
        .filter("reason IS NOT NULL")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan, using HLL sketches."""

    def profile_sql(name: str) -> str:
        column = quoted(name)
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"
        return f"""named_struct(
            'column_name', {text_literal(name)},
            'row_count', count(*),
            'null_count', count(*) - count({column}),
            'approx_distinct', hll_sketch_estimate({sketch}))"""

    return df.selectExpr(
        f"array({', '.join(map(profile_sql, df.columns))}) AS columns"
    ).selectExpr("inline(columns)")
