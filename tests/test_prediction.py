"""Test prediction models against closed-form solutions and for holdout accuracy, synthetic effects and target leakage."""

from __future__ import annotations

import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from staygrid.models.amenities import amenity_changes_clean
from staygrid.models.market import AS_OF, Market
from staygrid.operators.regression import NotConvergedError, fit_ridge, with_features
from staygrid.prediction import bookings, list_prices, queries
from staygrid.prediction.forecast import occupancy_forecast
from staygrid.prediction.recommendations import amenity_recommendations
from staygrid.runtime import local_table
from tests.comparison import assert_same_rows, sorted_rows, sql_frame
from tests.samples import at, day, raw, write_tables

CUTOFF = day("2022-04-01")
FORECAST_START = day("2022-06-14")


def with_outcomes_flipped(nights, start_date):
    should_flip = col("calendar_date") >= start_date
    return nights.withColumns(
        {name: col(name) != should_flip for name in ("is_reserved", "is_available")}
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "medium_dir"])
def test_premiums_match_closed_form_ridge_solution(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    offered = sql_frame(data_dir, "FROM {offered_amenities}")
    listings = sql_frame(
        data_dir,
        """
        SELECT listing_id, price, accommodates_count, bedrooms_count, bathroom_count,
               is_entire_property, is_private_room
        FROM {listings_clean} QUALIFY count(*) OVER (PARTITION BY listing_id) = 1 AND price > 0
        """,
    ).set_index("listing_id")
    indicators = (
        pd.crosstab(offered.listing_id, "amenity:" + offered.amenity)
        .reindex(listings.index)
        .dropna()
    )
    features = (
        listings.join(indicators.loc[:, indicators.any()], how="inner")
        .astype(float)
        .fillna(0)
    )
    target = np.log(features.pop("price"))
    features.insert(0, "intercept", 1.0)
    penalty = np.diag([0] + [0.01] * (features.shape[1] - 1))
    weights = np.linalg.solve(
        features.T @ features / len(features) + penalty,
        features.T @ target / len(features),
    )

    result = (
        queries.amenity_price_premiums(spark, data_dir).toPandas().set_index("feature")
    )
    assert sorted(result.index) == sorted(features.columns)
    np.testing.assert_allclose(
        result.price_factor[features.columns], np.exp(weights), rtol=1e-9
    )
    assert (result.listing_count[features.columns] == (features != 0).sum()).all()


@pytest.mark.parametrize("amenities", [['["a"]'], ['["a"]', '["b"]', '["a", "c"]']])
def test_equal_prices_give_no_premiums(spark, tmp_path, amenities):
    listings = [
        {"id": n, "price": "$70", "accommodates": n, "amenities": text}
        for n, text in enumerate(amenities)
    ]
    result = queries.amenity_price_premiums(
        spark, write_tables(tmp_path, {"listings": listings})
    )
    factors = dict(sorted_rows(result, "feature", "price_factor"))
    assert factors.pop("intercept") == pytest.approx(70)
    assert list(factors.values()) == pytest.approx([1] * len(factors))


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_price_model_beats_mean_baseline(request, spark, warehouse, folder):
    data_dir = request.getfixturevalue(folder)
    market = Market(spark, data_dir)
    result = list_prices.predict_list_prices(
        warehouse, market.listings, market.amenity_sets
    ).toPandas()
    actual_sql = "SELECT listing_id, max(price) FILTER (price > 0) AS actual_price FROM {listings_clean} GROUP BY ALL"
    assert len(result) == len(
        result.merge(sql_frame(data_dir, actual_sql), how="outer")
    )
    assert (np.isfinite(result.predicted_price) & (result.predicted_price > 0)).all()

    log_prices = np.log(result.dropna()[["actual_price", "predicted_price"]])
    rmse = np.sqrt(((log_prices.predicted_price - log_prices.actual_price) ** 2).mean())
    assert rmse <= 0.8 * log_prices.actual_price.std(ddof=0)
    assert warehouse.read(
        list_prices.ERRORS_TABLE
    ).first().log_price_error == pytest.approx(rmse)


def test_listing_price_does_not_leak_into_its_own_prediction(
    spark, warehouse, small_dir
):
    market = Market(spark, small_dir)
    is_chosen = (
        col("listing_id") == market.listings.where("price > 0").first().listing_id
    )
    perturbed = market.listings.withColumn(
        "price", when(is_chosen, 1e6).otherwise(col("price"))
    )
    before, after = (
        list_prices.predict_list_prices(warehouse, listings, market.amenity_sets)
        .where(is_chosen)
        .first()
        .predicted_price
        for listings in (market.listings, perturbed)
    )
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_booking_model_beats_training_base_rate(request, spark, warehouse, folder):
    data_dir = request.getfixturevalue(folder)
    result = (
        bookings.backtest_booking_model(
            warehouse, Market(spark, data_dir).nights, CUTOFF
        )
        .toArrow()
        .to_pandas()
    )
    days = sql_frame(
        data_dir, "SELECT listing_id, calendar_date, is_reserved FROM {located_days}"
    )
    holdout = days[days.calendar_date >= CUTOFF]
    assert (
        len(result) == len(holdout) == len(result.merge(holdout))
        and result.probability.between(0, 1).all()
    )

    brier_score = ((result.probability - result.is_reserved) ** 2).mean()
    baseline_score = (
        (days.drop(holdout.index).is_reserved.mean() - result.is_reserved) ** 2
    ).mean()
    assert brier_score <= 0.95 * baseline_score
    assert warehouse.read(bookings.ERRORS_TABLE).first().brier_score == pytest.approx(
        brier_score
    )


def test_future_outcomes_do_not_leak_into_booking_probabilities(
    spark, warehouse, awkward_dir
):
    nights = Market(spark, awkward_dir).nights
    original, flipped = (
        bookings.backtest_booking_model(warehouse, df, CUTOFF).drop("is_reserved")
        for df in (nights, with_outcomes_flipped(nights, CUTOFF))
    )
    assert_same_rows(flipped, original)


@pytest.mark.parametrize(
    "training",
    ["false", "is_reserved", "listing_id = 1 AND weekday(calendar_date) = 2"],
)
def test_degenerate_training_data_gives_valid_probabilities(
    spark, warehouse, awkward_dir, training
):
    nights = Market(spark, awkward_dir).nights
    bookings.train_booking_model(warehouse, nights.where(training))
    assert (
        bookings.score_nights(warehouse, nights)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_forecast_beats_historical_neighborhood_average(spark, large_dir):
    days_sql = "{located_days} WHERE host_neighborhood IS NOT NULL AND calendar_date"
    baseline = sql_frame(
        large_dir,
        f"SELECT host_neighborhood, avg(is_reserved::INT) AS usual FROM {days_sql} < '2022-06-14' GROUP BY ALL",
    )
    actual = sql_frame(
        large_dir,
        f"""
        SELECT host_neighborhood, calendar_date, count(*) AS listing_days, avg(is_reserved::INT) AS occupancy
        FROM {days_sql} BETWEEN '2022-06-14' AND '2022-07-11' GROUP BY ALL
        """,
    )
    result = (
        queries.occupancy_forecast(spark, large_dir)
        .toPandas()
        .merge(baseline)
        .merge(actual, how="left")
    )
    assert (
        len(result) == 28 * len(baseline)
        and result.forecast_occupancy.between(0, 1).all()
    )
    np.testing.assert_allclose(result.actual_occupancy, result.occupancy)

    def weighted_absolute_error(forecast) -> float:
        return (abs(forecast - result.occupancy) * result.listing_days).sum()

    assert weighted_absolute_error(
        result.forecast_occupancy
    ) <= 0.85 * weighted_absolute_error(result.usual)


def test_future_outcomes_do_not_leak_into_forecast(spark, small_dir):
    market = Market(spark, small_dir)
    original, flipped = (
        occupancy_forecast(nights, market.listings, FORECAST_START).drop(
            "actual_occupancy"
        )
        for nights in (
            market.nights,
            with_outcomes_flipped(market.nights, FORECAST_START),
        )
    )
    assert_same_rows(flipped, original)


def test_recommendations_control_for_neighborhood_confounding(spark):
    """A sauna raises the price by 30%. A piano has no effect, but is correlated with the expensive neighborhood.

    Edge cases: a few listings use a different sauna label, and a few have a new sauna that appears only in the
    listings export. One listing has no changelog, and one has no peers in its neighborhood.
    """
    rng = random.Random(5)
    listings = []
    changes = []
    nights = []
    ids_without_sauna = set()
    for listing_id in range(4000):
        is_expensive = listing_id % 2
        amenity_probabilities = {
            "sauna": 0.4,
            "piano": 0.8 if is_expensive else 0.2,
            "wifi": 1,
        }
        amenities = [
            label
            for label, probability in amenity_probabilities.items()
            if rng.random() < probability
        ]
        price = (
            (300 if is_expensive else 100)
            * (1.3 if "sauna" in amenities else 1)
            * rng.uniform(0.9, 1.1)
        )
        changelog_json = json.dumps(amenities).replace(
            "sauna", "a sauna" if listing_id % 51 == 0 else "sauna"
        )
        export_json = '["Sauna"]' if listing_id % 97 == 0 else None
        listings.append(
            {
                "id": listing_id,
                "neighborhood": f"Area {is_expensive}",
                "amenities": export_json,
            }
        )
        changes.append((listing_id, at("2021-01-01"), changelog_json))
        nights.append((listing_id, day("2022-01-01"), False, True, int(price)))
        if "sauna" not in amenities and not export_json:
            ids_without_sauna.add(listing_id)
    listings += [
        {"id": 5000, "neighborhood": "Area 0"},
        {"id": 5001, "neighborhood": "Far", "accommodates": 9},
    ]
    changes.append((5001, at("2021-01-01"), '["wifi"]'))
    ids_without_sauna |= {5000, 5001}

    schema = "listing_id bigint, calendar_date date, is_available boolean, is_reserved boolean, nightly_price bigint"
    result = amenity_recommendations(
        local_table(spark, nights, schema),
        raw(spark, "listings", listings),
        amenity_changes_clean(raw(spark, "amenities_changelog", changes)),
        AS_OF,
    ).toPandas()
    sauna_rows = result[result.amenity == "sauna"]
    assert (
        set(sauna_rows.listing_id) == ids_without_sauna
        and (sauna_rows.recommendation_rank == 1).all()
    )
    assert sauna_rows.revenue_uplift.between(0.2, 0.3).all()
    assert (result.drop(sauna_rows.index).revenue_uplift < 0.02).all()


def test_small_neighborhood_keeps_premium_when_excluded_from_joint_fit(
    spark, warehouse, tmp_path
):
    neighborhoods = {"Large": (100, 600), "Small": (400, 40), "Tiny": (30, 30)}
    rows = [
        (name, price)
        for name, (price, count) in neighborhoods.items()
        for _ in range(count)
    ]
    listings = [
        {"id": key, "neighborhood": name, "price": f"${price}"}
        for key, (name, price) in enumerate(rows)
    ]
    market = Market(spark, write_tables(tmp_path / "raw", {"listings": listings}))
    result = list_prices.predict_list_prices(
        warehouse, market.listings, market.amenity_sets, joint_traits=3
    ).toPandas()
    predicted = result.groupby("actual_price").predicted_price
    assert predicted.min()[400] > 270 and predicted.max()[30] < 46


def test_price_model_distinguishes_capacities_above_sixteen(spark, warehouse, tmp_path):
    listings = [
        {"id": key, "accommodates": size, "price": f"${10 * size}"}
        for key, size in enumerate([20, 80] * 100)
    ]
    market = Market(spark, write_tables(tmp_path / "raw", {"listings": listings}))
    result = list_prices.predict_list_prices(
        warehouse, market.listings, market.amenity_sets
    ).toPandas()
    np.testing.assert_allclose(result.predicted_price, result.actual_price, rtol=0.05)


def test_high_dimensional_iterative_fit_matches_closed_form_solution(spark):
    rng = np.random.default_rng(1)
    num_features = 4_200
    penalty = 0.01
    features = (rng.random((300, num_features)) < 0.01) | (
        np.arange(num_features) % 300 == np.arange(300)[:, None]
    )
    target = rng.normal(size=300)
    centered = features - features.mean(axis=0)
    weights = centered.T @ np.linalg.solve(
        centered @ centered.T + 300 * penalty * np.eye(300), target - target.mean()
    )

    rows = [
        ([str(index) for index in np.flatnonzero(row)], value)
        for row, value in zip(features, target)
    ]
    df = local_table(spark, rows, "tokens array<string>, target double").coalesce(1)
    training_df = with_features(
        df, "tokens", [str(index) for index in range(num_features)]
    )
    np.testing.assert_allclose(
        fit_ridge(training_df, "target", penalty).weights, weights, atol=1e-7
    )
    with pytest.raises(NotConvergedError):
        fit_ridge(training_df, "target", penalty, max_iterations=3)
