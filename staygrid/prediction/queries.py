"""Query entry points that fit a model on a data directory and return its results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staygrid.models.market import AS_OF, Market
from staygrid.prediction import bookings, forecast, list_prices, recommendations
from staygrid.sources.warehouse import Warehouse


def amenity_price_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amenity's list price premium, controlling for size and room type."""
    market = Market(spark, data_dir)
    return list_prices.amenity_price_premiums(market.listings, market.amenity_sets)


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a list price for every listing, including those with a missing or unparseable price."""
    market = Market(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "price_model")
    return list_prices.predict_list_prices(
        warehouse, market.listings, market.amenity_sets
    )


def booking_probability_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2022, 4, 1)
) -> DataFrame:
    """Predict the booking probability of each night on or after ``cutoff``, training on earlier nights."""
    warehouse = Warehouse.scratch(spark, "booking_model")
    return bookings.backtest_booking_model(
        warehouse, Market(spark, data_dir).nights, cutoff
    )


def occupancy_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2022, 6, 14)
) -> DataFrame:
    """Forecast each neighborhood's daily occupancy for four weeks from ``start``, alongside actuals."""
    market = Market(spark, data_dir)
    return forecast.occupancy_forecast(market.nights, market.listings, start)


def amenity_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = 3, as_of: dt.date = AS_OF
) -> DataFrame:
    """Recommend the missing amenities most likely to raise each listing's revenue, based on similar listings."""
    market = Market(spark, data_dir)
    return recommendations.amenity_recommendations(
        market.nights, market.raw("listings"), market.changes, as_of, top_n
    )
