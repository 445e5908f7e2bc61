"""Revenue breakdowns by amenity, listing, host and verification method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from staygrid.analyses.inputs import (
    get_amenity_periods,
    calendar_month,
    nightly_aggregates,
    sum_columns,
)
from staygrid.functions.numbers import percentage
from staygrid.models.amenities import AMENITY
from staygrid.models.listings import listing_neighborhoods
from staygrid.operators.flags import name_flags
from staygrid.operators.ordering import top_per_key, with_global_rank
from staygrid.operators.periods import join_point_in_time, with_covered_days
from staygrid.runtime import materialize

# Revenue for a single night. Null for a reserved night without a price.
NIGHT_REVENUE = "if(is_reserved, nightly_price, 0)"


def compute_monthly_shares(totals: DataFrame, amenity: str) -> DataFrame:
    """Build the sorted monthly share report from ``total_revenue`` per ``revenue_month`` and ``is_equipped``."""
    report = (
        totals.select("revenue_month", "is_equipped", "total_revenue")
        .withColumn(
            "monthly_total_revenue",
            F.sum("total_revenue").over(Window.partitionBy("revenue_month")),
        )
        .withColumn(
            "perc_monthly_total_rev",
            percentage("total_revenue", "monthly_total_revenue"),
        )
        .orderBy("revenue_month", asc_nulls_last("is_equipped"))
    )
    (flag,) = name_flags(AMENITY, [amenity], report.columns)
    return report.withColumnRenamed("is_equipped", flag.column)


def monthly_revenue_by_amenity(flagged_nights: DataFrame, amenity: str) -> DataFrame:
    """Return monthly revenue from nights with the amenity, without it, and with unknown amenities.

    ``flagged_nights`` comes from ``flag_nights_with_amenities`` or ``flag_mart_nights_with_amenities``
    for that amenity.
    """
    grouped = flagged_nights.groupBy(calendar_month("revenue_month"), "is_equipped")
    return compute_monthly_shares(
        grouped.agg(expr(f"sum({NIGHT_REVENUE}) AS total_revenue")), amenity
    )


def monthly_revenue_all_amenities(nights: DataFrame, history: DataFrame) -> DataFrame:
    """Return monthly night counts, revenue and revenue share per amenity, for the nights it was offered.

    Nights are pre-aggregated by period and month, so only those totals are exploded by label.
    """
    periods = get_amenity_periods(history)
    per_period = (
        join_point_in_time(
            nights, periods.drop("amenities"), "listing_id", "calendar_date"
        )
        .groupBy("listing_id", "valid_from", calendar_month("revenue_month"))
        .agg(*nightly_aggregates())
        .join(with_covered_days(periods), ["listing_id", "valid_from"], "left")
    )
    # Also count each total under a null label to get the overall total for the month.
    per_label = (
        per_period.selectExpr(
            "*",
            "explode(array_append(coalesce(amenities, array()), string(NULL))) AS amenity",
        )
        .groupBy("revenue_month", "amenity")
        .agg(*sum_columns("listing_days", "reserved_days", "revenue"))
    )
    monthly_total_sql = (
        "max(if(amenity IS NULL, revenue, NULL)) OVER (PARTITION BY revenue_month)"
    )
    with_share = per_label.selectExpr(
        "*", f"try_divide(revenue, {monthly_total_sql}) AS revenue_share"
    )
    return with_share.filter("amenity IS NOT NULL")


def top_listings_by_revenue(
    nights: DataFrame, listings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top listings by revenue per neighborhood and month, with their share of the group's revenue.

    Only listings with positive revenue are counted. Totals come from an aggregate rather than a window,
    so Spark can apply the top-N limit before the shuffle.
    """
    group_keys = ["host_neighborhood", "revenue_month"]
    listing_revenue = materialize(
        nights.groupBy("listing_id", calendar_month("revenue_month"))
        .agg(*nightly_aggregates())
        .filter("revenue > 0")
        .join(listing_neighborhoods(listings), "listing_id")
        .select(*group_keys, "listing_id", "reserved_days", "revenue")
    )
    return (
        top_per_key(
            listing_revenue,
            group_keys,
            [desc("revenue"), "listing_id"],
            top_n,
            "revenue_rank",
        )
        .join(
            listing_revenue.groupBy(*group_keys).agg(
                expr("sum(revenue) AS group_revenue")
            ),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "revenue_rank",
            "listing_id",
            "reserved_days",
            "revenue",
            "revenue / group_revenue AS revenue_share",
        )
    )


def host_portfolios(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each host's listing count, night counts, revenue and revenue rank.

    ``cumulative_share`` is the revenue share of all hosts that earn at least as much.
    """
    listing_hosts = (
        listings.groupBy("listing_id")
        .agg(expr("min(host_id) AS host_id"))
        .filter("host_id IS NOT NULL")
    )
    portfolios = (
        listing_hosts.join(
            nights.groupBy("listing_id").agg(*nightly_aggregates()),
            "listing_id",
            "left",
        )
        .groupBy("host_id")
        .agg(
            expr("count(*) AS listing_count"),
            *sum_columns("listing_days", "reserved_days", "revenue"),
        )
    )
    return with_global_rank(portfolios, "revenue").selectExpr(
        *portfolios.columns,
        "rank AS revenue_rank",
        "try_divide(running_total, grand_total) AS cumulative_share",
    )


def revenue_by_verification(nights: DataFrame, verifications: DataFrame) -> DataFrame:
    """Return occupancy and revenue for listings with each verification method, without it, and with none known.

    Each method aggregates only the listings that have it. Totals for listings without it are derived by
    subtracting from the totals for all verified listings, which avoids a cross join of listings and methods.
    """
    metrics = ("listing_count", "listing_days", "reserved_days", "revenue")
    methods = verifications.groupBy("listing_id").agg(
        expr("collect_set(host_verification) AS methods")
    )
    per_listing = nights.groupBy("listing_id").agg(
        expr("1L AS listing_count"), *nightly_aggregates()
    )
    # Also count each listing under a null method to get the overall verified and unverified totals.
    totals = materialize(
        per_listing.join(methods.filter("size(methods) > 0"), "listing_id", "full")
        .selectExpr(
            "*",
            "methods IS NOT NULL AS is_verified",
            "explode(array_append(coalesce(methods, array()), string(NULL))) AS host_verification",
        )
        .groupBy("is_verified", "host_verification")
        .agg(*sum_columns(*metrics))
    )
    overall_totals = {
        row.is_verified: row.asDict()
        for row in totals.filter("host_verification IS NULL").collect()
    }
    verified_totals = overall_totals.get(True, {})
    unverified_totals = overall_totals.get(False, {})
    metrics_by_flag = {
        "true": metrics,
        "false": [
            f"{verified_totals.get(metric, 0)}L - {metric}" for metric in metrics
        ],
        "NULL": [f"{unverified_totals.get(metric, 0)}L" for metric in metrics],
    }
    stack_args = ", ".join(
        ", ".join([flag, *exprs]) for flag, exprs in metrics_by_flag.items()
    )
    return (
        totals.filter("host_verification IS NOT NULL")
        .selectExpr(
            "host_verification",
            f"stack(3, {stack_args}) AS (has_method, {', '.join(metrics)})",
        )
        .filter("listing_count > 0")
        .selectExpr(
            "host_verification",
            "has_method",
            "listing_count",
            "listing_days",
            "reserved_days / listing_days AS occupancy",
            "revenue",
        )
    )
