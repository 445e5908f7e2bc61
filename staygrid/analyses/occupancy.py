"""Occupancy metrics for listings and neighborhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_agg

from staygrid.analyses.inputs import calendar_month, nightly_aggregates, sum_columns
from staygrid.functions.numbers import HLL_LG_CONFIG_K
from staygrid.models.calendar import DAY_KEYS
from staygrid.models.listings import listing_neighborhoods
from staygrid.operators.joins import prepare_skew_join_lookup


def occupancy_by_neighborhood(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Return occupancy, revenue and average daily rate per neighborhood (null if unknown) and month."""
    metrics = ("listing_days", "reserved_days", "available_days", "revenue")
    paid_days = expr("count_if(is_reserved AND nightly_price IS NOT NULL) AS paid_days")
    window_sql = "OVER (PARTITION BY host_neighborhood ORDER BY calendar_month)"
    has_previous_month = (
        f"lag(calendar_month) {window_sql} = add_months(calendar_month, -1)"
    )
    return (
        nights.groupBy("listing_id", calendar_month("calendar_month"))
        .agg(*nightly_aggregates(), paid_days)
        .join(listing_neighborhoods(listings), "listing_id", "left")
        .groupBy("host_neighborhood", "calendar_month")
        .agg(expr("count(*) AS listing_count"), *sum_columns(*metrics, "paid_days"))
        .selectExpr(
            "* EXCEPT (paid_days)",
            "reserved_days / listing_days AS occupancy",
            "try_divide(revenue, paid_days) AS avg_daily_rate",
            f"if({has_previous_month}, revenue - lag(revenue) {window_sql}, NULL) AS revenue_change",
        )
    )


def rolling_occupancy(nights: DataFrame, window_days: int = 30) -> DataFrame:
    """Return occupancy and revenue per listing and date over the ``window_days`` calendar days ending on that date."""
    window = (
        Window.partitionBy("listing_id")
        .orderBy("_day")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        nights.selectExpr(
            *DAY_KEYS,
            "unix_date(calendar_date) AS _day",
            "bigint(is_reserved) AS _reserved",
            "coalesce(if(is_reserved, nightly_price, 0), 0) AS _earned",
        )
        .withColumns(
            {
                "known_days": count("*").over(window),
                "reserved_days": F.sum("_reserved").over(window),
                "revenue": F.sum("_earned").over(window),
            }
        )
        .selectExpr(
            "* EXCEPT (_day, _reserved, _earned)",
            "reserved_days / known_days AS occupancy",
        )
    )


def estimate_distinct_reservations(
    records: DataFrame, listings: DataFrame
) -> DataFrame:
    """Estimate distinct reservations by neighborhood and month, by each dimension alone, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for coarser grains, so a stay
    that spans two months is not double-counted in the rollups.
    """
    grain_sql = "elt(int(grouping_id()) + 1, 'neighborhood_month', 'neighborhood', 'month', 'all') AS grain"
    return (
        records.filter("reservation_id IS NOT NULL")
        .join(
            prepare_skew_join_lookup(listing_neighborhoods(listings)),
            "listing_id",
            "left",
        )
        .groupBy("host_neighborhood", calendar_month("calendar_month"))
        .agg(
            expr("count(*) AS records"),
            hll_sketch_agg("reservation_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .cube("host_neighborhood", "calendar_month")
        .agg(
            expr(grain_sql),
            expr("sum(records) AS record_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_reservations"),
        )
        .select(
            "grain",
            "host_neighborhood",
            "calendar_month",
            "record_count",
            "approx_reservations",
        )
    )
