"""Booking probability model for listing nights.

The model is a logistic regression on the listing's historical occupancy, the nightly price relative to the
listing's typical price, and the weekday. Hosts raise prices in high season, so price acts as a proxy for
seasonality in months that the training data doesn't cover.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staygrid.models.calendar import DAY_KEYS
from staygrid.models.listings import LISTING_LAYOUT
from staygrid.runtime import (
    local_table,
    materialize,
    materialize_as_table,
    run_concurrently,
)
from staygrid.sources.warehouse import Warehouse

WEIGHTS_TABLE = "booking_model_weights"
PROFILES_TABLE = "booking_model_listings"
ERRORS_TABLE = "booking_model_errors"

# Pseudo-count, in days, used to smooth a listing's occupancy toward the market rate.
_PRIOR_DAYS = 20

_FEATURES = {
    "habit": "habit",
    "markup": "markup",
    **{f"weekday_{day}": f"double(weekday = {day})" for day in range(1, 7)},
}


def _feature_inputs_sql(
    days_sql: str, reserved_days_sql: str, market_rate: float
) -> list[str]:
    """Build SQL expressions for a night's feature inputs from its listing's total and reserved day counts."""
    rate_sql = f"(coalesce({reserved_days_sql}, 0) + {_PRIOR_DAYS * market_rate}D) / (coalesce({days_sql}, 0) + {_PRIOR_DAYS})"
    return [
        f"ln({rate_sql}) - ln(1 - {rate_sql}) AS habit",
        "greatest(least(coalesce(ln(nightly_price) - usual_log_price, 0), 0.5), -0.5) AS markup",
        "weekday(calendar_date) AS weekday",
    ]


def _fit(
    nights: DataFrame, monthly_stats: DataFrame, profiles: DataFrame, market_rate: float
) -> dict[str, float]:
    # Exclude each night's own month from its listing's occupancy to avoid target leakage.
    feature_exprs = _feature_inputs_sql(
        "days - month_days", "reserved_days - month_reserved_days", market_rate
    )
    # Aggregate nights with similar features into weighted bins to bound the training set size.
    binned = materialize(
        nights.join(monthly_stats.join(profiles, "listing_id"), ["listing_id", "month"])
        .selectExpr(*feature_exprs, "is_reserved")
        .groupBy(
            F.expr("rint(habit * 10) / 10 AS habit"),
            F.expr("rint(markup * 25) / 25 AS markup"),
            "weekday",
        )
        .agg(
            F.expr("double(count(*)) AS nights"),
            F.expr("avg(int(is_reserved)) AS label"),
        )
        .selectExpr(
            "nights",
            "label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    training = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(binned)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="nights", regParam=1e-4, maxIter=8, tol=1e-3
    )
    model = estimator.fit(training)
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray().tolist())),
    }


def train_booking_model(warehouse: Warehouse, nights: DataFrame) -> None:
    """Train the model on ``nights`` and write its weights and per-listing profiles to the warehouse."""
    training = nights.selectExpr("*", "trunc(calendar_date, 'month') AS month")
    monthly_stats = materialize_as_table(
        training.groupBy("listing_id", "month").agg(
            F.expr("count(*) AS month_days"),
            F.expr("count_if(is_reserved) AS month_reserved_days"),
            F.expr("sum(ln(nightly_price)) AS log_prices"),
            F.expr("count_if(nightly_price > 0) AS priced_days"),
        )
    )
    profiles = monthly_stats.groupBy("listing_id").agg(
        F.expr("sum(month_days) AS days"),
        F.expr("sum(month_reserved_days) AS reserved_days"),
        F.expr("try_divide(sum(log_prices), sum(priced_days)) AS usual_log_price"),
    )
    days, reserved_days = monthly_stats.selectExpr(
        "sum(month_days)", "sum(month_reserved_days)"
    ).first()
    market_rate = ((reserved_days or 0) + 1) / ((days or 0) + 2)

    def fit_and_write_weights() -> None:
        weights = (
            _fit(training, monthly_stats, profiles, market_rate)
            if days and 0 < reserved_days < days
            else {"habit": 1.0}
        )
        rows = {"market_rate": market_rate, **weights}.items()
        txn.replace(
            WEIGHTS_TABLE,
            local_table(txn.spark, rows, "name string, value double").coalesce(1),
        )

    with warehouse.transaction() as txn:
        run_concurrently(
            txn.spark,
            [
                fit_and_write_weights,
                partial(txn.replace, PROFILES_TABLE, profiles, LISTING_LAYOUT),
            ],
        )


def score_nights(warehouse: Warehouse, nights: DataFrame) -> DataFrame:
    """Add a ``probability`` column using the stored model. Unseen listings default to the market average."""
    weights = dict(warehouse.read(WEIGHTS_TABLE).collect())
    terms = (
        f"{weights.get(name, 0)}D * {expr}"
        for name, expr in {"intercept": 1, **_FEATURES}.items()
    )
    return (
        nights.join(warehouse.read(PROFILES_TABLE), "listing_id", "left")
        .selectExpr(
            "*", *_feature_inputs_sql("days", "reserved_days", weights["market_rate"])
        )
        .selectExpr(
            *nights.columns, f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability"
        )
    )


def backtest_booking_model(
    warehouse: Warehouse, nights: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on nights before ``cutoff`` and return the rest with their predicted probability and outcome.

    Stores the model and writes its Brier score to ``booking_model_errors``, along with the score of a
    baseline that always predicts the training occupancy rate.
    """
    labeled = materialize_as_table(
        nights.select(*DAY_KEYS, "is_reserved", "nightly_price")
    )
    train_booking_model(warehouse, labeled.filter(col("calendar_date") < cutoff))
    scored = score_nights(
        warehouse, labeled.filter(col("calendar_date") >= cutoff)
    ).drop("nightly_price")

    market_rate = dict(warehouse.read(WEIGHTS_TABLE).collect())["market_rate"]
    metrics = scored.selectExpr(
        "count(*) AS scored_nights",
        "avg(pow(probability - int(is_reserved), 2)) AS brier_score",
        f"avg(pow({market_rate}D - int(is_reserved), 2)) AS baseline_brier_score",
    )
    warehouse.replace(ERRORS_TABLE, metrics)
    return scored
