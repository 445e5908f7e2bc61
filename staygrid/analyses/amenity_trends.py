"""Amenity changes over time and their effect on price and occupancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lead, least

from staygrid.analyses.inputs import get_amenity_periods, calendar_month
from staygrid.models.amenities import standardize_label_set
from staygrid.operators.ordering import (
    latest_per_key,
    with_adjacent_rows,
    with_position,
)
from staygrid.operators.periods import period_end, with_covered_days
from staygrid.runtime import materialize


def build_amenity_versions(
    changes: DataFrame, labels: Column | None = None
) -> DataFrame:
    """Deduplicate the changelog to the last change per listing and ``change_at``, with its ``amenities``.

    ``amenities`` defaults to the standardized labels. Pass ``labels`` to derive it from ``amenities_list`` differently.
    """
    timestamped = changes.filter("change_at IS NOT NULL")
    deduplicated = latest_per_key(
        timestamped, ["listing_id", "change_at"], ["amenities_list"]
    )
    labels = standardize_label_set() if labels is None else labels
    return deduplicated.select("listing_id", "change_at", labels.alias("amenities"))


def amenity_deltas(changes: DataFrame) -> DataFrame:
    """Convert the full-state changelog into per-amenity ``initial``, ``added`` and ``removed`` events."""
    return (
        with_adjacent_rows(
            build_amenity_versions(changes), ["listing_id"], "change_at", ["amenities"]
        )
        .selectExpr(
            "listing_id",
            "change_at",
            "if(previous IS NULL, amenities, NULL) AS initial",
            "array_except(amenities, previous.amenities) AS added",
            "array_except(previous.amenities, amenities) AS removed",
        )
        .unpivot(["listing_id", "change_at"], None, "change_type", "amenities")
        .selectExpr(
            "listing_id", "change_at", "explode(amenities) AS amenity", "change_type"
        )
    )


def amenity_lifetimes(changes: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Return each run of consecutive versions in which a listing offered an amenity.

    Rows are generated only for the versions where an amenity starts or stops. Each start is then
    paired with the next stop.
    """
    numbered_versions = with_position(
        build_amenity_versions(changes), ["listing_id"], "change_at"
    )
    boundaries = (
        with_adjacent_rows(
            numbered_versions, ["listing_id"], "change_at", ["change_at", "amenities"]
        )
        .withColumn("valid_to", period_end("following.change_at", as_of))
        .selectExpr(
            "listing_id",
            "change_at",
            "struct(position, valid_to, following IS NULL AS is_last) AS version",
            "array_except(amenities, coalesce(previous.amenities, array())) AS starting",
            "array_except(amenities, coalesce(following.amenities, array())) AS stopping",
        )
        .selectExpr("*", "explode(array_union(starting, stopping)) AS amenity")
        .selectExpr(
            "* EXCEPT (starting, stopping)",
            "array_contains(starting, amenity) AS starts",
            "array_contains(stopping, amenity) AS stops",
        )
    )
    return (
        with_adjacent_rows(
            boundaries, ["listing_id", "amenity"], "change_at", ["version"]
        )
        .filter("starts")
        .selectExpr("*", "if(stops, version, following.version) AS final")
        .selectExpr(
            "listing_id",
            "amenity",
            "change_at AS offered_from",
            "final.valid_to AS offered_to",
            "final.position - version.position + 1 AS version_count",
            "final.is_last AS is_current",
        )
    )


def amenity_adoption(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the daily count of listings with each amenity and their share of listings with any amenity.

    Periods are never exploded into days. Each emits +1 on its first day and -1 on the day after its
    last, and a running sum of those deltas gives the counts.
    """
    # Also count each period under a null label to get the number of listings with any amenity.
    deltas = (
        with_covered_days(get_amenity_periods(history))
        .selectExpr(
            "*",
            "explode(if(size(amenities) > 0, array_append(amenities, string(NULL)), NULL)) AS amenity",
        )
        .selectExpr(
            "amenity",
            "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (since, step)",
        )
        .groupBy("amenity", "since")
        .agg(F.expr("sum(step) AS step"))
    )
    window = Window.partitionBy("amenity").orderBy("since")
    running_counts = (
        deltas.withColumns(
            {
                "listing_count": F.sum("step").over(window),
                "until": lead("since").over(window),
            }
        )
        .filter("listing_count > 0")
        .selectExpr(
            "*",
            "explode(sequence(trunc(since, 'month'), until, INTERVAL 1 MONTH)) AS month",
        )
    )
    dates = (
        records.select("calendar_date")
        .distinct()
        .select("calendar_date", calendar_month("month"))
    )
    known_listings_sql = "max(listing_count) OVER (PARTITION BY calendar_date)"
    return (
        running_counts.join(dates, "month")
        .filter("calendar_date >= since AND calendar_date < until")
        .selectExpr(
            "calendar_date",
            "amenity",
            "listing_count",
            f"{known_listings_sql} AS known_listings",
        )
        .filter("amenity IS NOT NULL")
        .selectExpr("*", "listing_count / known_listings AS adoption")
    )


def amenity_price_effect(
    nights: DataFrame, changes: DataFrame, window_days: int = 28, min_days: int = 14
) -> DataFrame:
    """Return mean price and occupancy in the ``window_days`` before and after listings added each amenity.

    An addition is included only if both periods have at least ``min_days`` priced days. Metrics are computed
    once per listing and date, regardless of how many amenities were added on that date.
    """
    additions = materialize(
        amenity_deltas(changes)
        .filter("change_type = 'added'")
        .groupBy("listing_id", F.expr("CAST(change_at AS DATE) AS added_on"), "amenity")
        .agg(F.expr("count(*) AS additions"))
    )
    period_filters = {
        "before": "calendar_date < added_on",
        "after": "calendar_date > added_on",
    }
    metrics = {
        f"{name}_{period}": f"avg({expr}) FILTER (WHERE {condition})"
        for name, expr in {
            "price": "nightly_price",
            "occupancy": "int(is_reserved)",
        }.items()
        for period, condition in period_filters.items()
    }
    shorter_period_days = least(
        *(F.expr(f"count_if({condition})") for condition in period_filters.values())
    )
    listing_metrics = (
        nights.filter("nightly_price > 0")
        .join(additions.select("listing_id", "added_on").distinct(), "listing_id")
        .filter(F.abs(datediff("calendar_date", "added_on")) <= window_days)
        .groupBy("listing_id", "added_on")
        .agg(
            shorter_period_days.alias("days"),
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
        .filter(col("days") >= min_days)
    )
    return (
        additions.join(listing_metrics, ["listing_id", "added_on"])
        .groupBy("amenity")
        .agg(
            F.expr("sum(additions) AS addition_count"),
            *(
                F.expr(f"sum(additions * {name}) / sum(additions) AS {name}")
                for name in metrics
            ),
        )
    )
