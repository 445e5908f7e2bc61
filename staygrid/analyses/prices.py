"""Price analyses across neighborhoods and over time."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, expr, percentile_approx

from staygrid.analyses.inputs import calendar_month
from staygrid.functions.numbers import vector_literal
from staygrid.models.listings import listing_neighborhoods
from staygrid.operators.series import (
    MAX_DATES,
    change_between_dates,
    find_consecutive_runs,
)
from staygrid.runtime import (
    collect_at_most,
    local_table,
    materialize,
    materialize_as_table,
)

# A quantile's rank error is at most its group's row count divided by this value.
QUANTILE_ACCURACY = 1_000


def price_change_by_neighborhood(
    nights: DataFrame, listings: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """The mean change in nightly price from ``start`` to ``end``, over the listings that have both dates.

    A listing counts once in each neighborhood that its rows name.
    """
    neighborhoods = (
        listings.select("listing_id", "host_neighborhood").dropna().distinct()
    )
    return (
        change_between_dates(
            nights, ["listing_id"], "calendar_date", "nightly_price", start, end
        )
        .join(neighborhoods, "listing_id")
        .groupBy("host_neighborhood")
        .agg(expr("avg(change) AS avg_price_change"))
        .orderBy("host_neighborhood")
    )


def price_quantiles(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimated quartiles and 95th percentile of the positive nightly prices per neighborhood and month."""
    percentiles = (25, 50, 75, 95)
    quantiles = percentile_approx(
        "nightly_price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        nights.filter("nightly_price > 0")
        .join(listing_neighborhoods(listings), "listing_id", "left")
        .groupBy("host_neighborhood", calendar_month("calendar_month"))
        .agg(expr("count(*) AS day_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def seasonal_price_index(nights: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a daily price index (first date = 100) that controls for listings entering or leaving the market.

    Fits a two-way fixed effects model to log price by alternately estimating listing and date effects.
    Nights are aggregated once. Each iteration then needs only a listing's mean and its runs of consecutive
    days, since the sum of date effects over a run is the difference of two prefix sums.
    """
    spark = nights.sparkSession
    log_prices = materialize_as_table(
        nights.filter("nightly_price > 0").selectExpr(
            "listing_id", "calendar_date", "ln(nightly_price) AS y"
        )
    )
    per_date = log_prices.groupBy(expr("unix_date(calendar_date) AS day")).agg(
        count("*"), avg("y")
    )
    date_rows = sorted(collect_at_most(per_date, MAX_DATES, "calendar dates"))
    days, listing_counts, mean_log_prices = (
        np.array(date_rows, dtype=float).reshape(-1, 3).T
    )

    date_effects = np.zeros(len(date_rows))
    if date_rows:
        listing_stats = materialize(
            _summarize_listing_spans(log_prices, [row.day for row in date_rows])
        )
        for _ in range(iterations):
            date_effects = (
                mean_log_prices
                - _sum_levels_by_date(listing_stats, date_effects) / listing_counts
            )

    price_index = 100 * np.exp(date_effects - date_effects[:1])
    rows = zip(
        days.astype(int).tolist(),
        listing_counts.astype(int).tolist(),
        price_index.tolist(),
    )
    return local_table(
        spark, rows, "day int, listing_count bigint, price_index double"
    ).selectExpr(
        "date_from_unix_date(day) AS calendar_date", "listing_count", "price_index"
    )


def _summarize_listing_spans(log_prices: DataFrame, days: list[int]) -> DataFrame:
    """Return each listing's day count, total log price, and consecutive runs as index ranges into ``days``."""
    positions = local_table(
        log_prices.sparkSession, enumerate(days), "position int, day int"
    )
    return (
        find_consecutive_runs(
            log_prices, ["listing_id"], "calendar_date", expr("sum(y) AS y")
        )
        .join(broadcast(positions), expr("unix_date(run_from) = day"))
        .groupBy("listing_id")
        .agg(
            expr("sum(run_days) AS days"),
            expr("sum(y) AS y"),
            expr(
                "collect_list(struct(position AS first, int(position + run_days) AS after)) AS runs"
            ),
        )
    )


def _sum_levels_by_date(
    listing_stats: DataFrame, date_effects: np.ndarray
) -> np.ndarray:
    """Estimate each listing's level (fixed effect) given ``date_effects`` and sum over each date's listings."""
    prefix_sums = vector_literal(np.concatenate([[0], np.cumsum(date_effects)]))
    effect_sum_sql = "aggregate(runs, 0D, (total, run) -> total + running[run.after] - running[run.first])"
    deltas_df = (
        listing_stats.withColumn("running", prefix_sums)
        .selectExpr("runs", f"(y - {effect_sum_sql}) / days AS level")
        .selectExpr("level", "inline(runs)")
        .selectExpr("stack(2, first, level, after, -level) AS (position, step)")
        .groupBy("position")
        .sum("step")
    )
    deltas = np.zeros(len(date_effects) + 1)
    for position, delta in deltas_df.collect():
        deltas[position] = delta
    return np.cumsum(deltas)[:-1]
