"""Daily occupancy forecast by neighborhood."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, datediff, expr, lit

from staygrid.models.listings import listing_neighborhoods
from staygrid.operators.series import MAX_DATES
from staygrid.runtime import collect_at_most, local_table, materialize

# Recency weight half-lives, in days, for the current market level and for a neighborhood's deviation from the market.
_MARKET_HALF_LIFE = 7
_NEIGHBORHOOD_HALF_LIFE = 120
# Pseudo-count, in listing days, used to shrink a neighborhood's deviation from the market toward zero.
_PRIOR_LISTING_DAYS = 30
# Ridge penalty that keeps yearly and weekly effects small when the history is too short to estimate them.
_SEASONALITY_PENALTY = 2.0


def _forecast_market_occupancy(
    offsets: np.ndarray,
    listing_days: np.ndarray,
    reserved_days: np.ndarray,
    horizon: int,
) -> list[tuple]:
    """Return fitted and forecast market occupancy by day offset, where offset 0 is the first forecast day.

    Fits yearly seasonality plus day-of-week effects. Forecasts are shifted by the recency-weighted mean residual.
    """
    if not len(offsets):
        return []
    all_offsets = np.concatenate([offsets, np.arange(horizon)])
    angle = 2 * np.pi * all_offsets / 365.25
    design = np.column_stack(
        [
            np.ones(len(all_offsets)),
            np.sin(angle),
            np.cos(angle),
            np.eye(7)[all_offsets % 7],
        ]
    )

    x_train = design[: len(offsets)]
    occupancy = reserved_days / listing_days
    weights = listing_days / listing_days.max()
    penalty = np.diag([0] + [_SEASONALITY_PENALTY] * (design.shape[1] - 1))
    predictions = design @ np.linalg.solve(
        x_train.T @ (x_train * weights[:, None]) + penalty,
        x_train.T @ (weights * occupancy),
    )
    recency_weights = weights * 0.5 ** ((offsets.max() - offsets) / _MARKET_HALF_LIFE)
    predictions[len(offsets) :] += np.average(
        occupancy - predictions[: len(offsets)], weights=recency_weights
    )
    return list(zip(all_offsets.tolist(), predictions.tolist()))


def occupancy_forecast(
    nights: DataFrame, listings: DataFrame, start: dt.date, horizon: int = 28
) -> DataFrame:
    """Forecast each neighborhood's occupancy for ``horizon`` days from ``start``, with actuals where available.

    Trains only on days before ``start``. Seasonality is estimated at the market level, where there is
    enough data, and each neighborhood's typical deviation from the market is then added.
    """
    daily = materialize(
        nights.filter(col("calendar_date") < start + dt.timedelta(days=horizon))
        .join(listing_neighborhoods(listings), "listing_id")
        .groupBy(
            "host_neighborhood", datediff("calendar_date", lit(start)).alias("offset")
        )
        .agg(expr("count(*) AS days"), expr("count_if(is_reserved) AS reserved"))
    )
    history = daily.filter("offset < 0")
    totals = collect_at_most(
        history.groupBy("offset").sum("days", "reserved"), MAX_DATES, "calendar dates"
    )
    market_rows = _forecast_market_occupancy(
        *np.array(sorted(totals), dtype=np.int64).reshape(-1, 3).T, horizon
    )
    market_occupancy = broadcast(
        local_table(nights.sparkSession, market_rows, "offset int, market double")
    )

    decay_sql = f"pow(0.5, -offset / {_NEIGHBORHOOD_HALF_LIFE})"
    deviation_sql = f"sum({decay_sql} * (reserved - market * days)) / (sum({decay_sql} * days) + {_PRIOR_LISTING_DAYS})"
    return (
        history.join(market_occupancy, "offset")
        .groupBy("host_neighborhood")
        .agg(expr(f"{deviation_sql} AS lead"))
        .selectExpr("*", f"explode(sequence(0, {horizon - 1})) AS offset")
        .join(market_occupancy, "offset")
        .join(daily, ["host_neighborhood", "offset"], "left")
        .selectExpr(
            "host_neighborhood",
            f"date_add(DATE '{start}', offset) AS calendar_date",
            "coalesce(days, 0) AS listing_days",
            "reserved / days AS actual_occupancy",
            "greatest(least(market + lead, 1D), 0D) AS forecast_occupancy",
        )
    )
