"""Predefined queries that each run one analysis directly on the raw tables in a data directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staygrid.analyses import amenity_trends, occupancy, prices, revenue, stays
from staygrid.analyses.inputs import flag_nights_with_amenities
from staygrid.models.market import AS_OF, Market

# Default parameters for the three standard reports.
REVENUE_AMENITY = "air conditioning"
PRICE_START = dt.date(2021, 7, 12)
PRICE_END = dt.date(2022, 7, 11)
STAY_AMENITIES = ("lockbox", "first aid kit")


def monthly_revenue_by_amenity(
    spark: SparkSession,
    data_dir: str,
    amenity: str = REVENUE_AMENITY,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Return monthly revenue, split by whether the listing had the amenity on each night."""
    market = Market(spark, data_dir, as_of)
    return revenue.monthly_revenue_by_amenity(
        flag_nights_with_amenities(market.nights, market.periods, [amenity]), amenity
    )


def price_change_by_neighborhood(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = PRICE_START,
    end: dt.date = PRICE_END,
) -> DataFrame:
    """Each neighborhood's mean change in nightly price between two dates."""
    market = Market(spark, data_dir)
    return prices.price_change_by_neighborhood(
        market.nights, market.listings, start, end
    )


def longest_possible_stay(
    spark: SparkSession,
    data_dir: str,
    amenities: Sequence[str] = STAY_AMENITIES,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Return each listing's longest possible stay with all the given amenities."""
    market = Market(spark, data_dir, as_of)
    return stays.longest_possible_stay(
        flag_nights_with_amenities(market.nights, market.periods, amenities)
    )


def availability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive available days, flagging those shorter than the host's minimum stay."""
    return stays.availability_windows(Market(spark, data_dir).nights)


def bookable_stays(
    spark: SparkSession, data_dir: str, guests: int = 4, nights: int = 7
) -> DataFrame:
    """Return every bookable stay for the given number of guests and nights, with its price."""
    market = Market(spark, data_dir)
    return stays.bookable_stays(market.nights, market.listings, guests, nights)


def reservation_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's dates, value, and counts of missing and double-booked nights."""
    return stays.reservation_stays(Market(spark, data_dir).records)


def monthly_revenue_all_amenities(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return, for every amenity, the monthly revenue earned while listings offered it."""
    market = Market(spark, data_dir, as_of)
    return revenue.monthly_revenue_all_amenities(market.nights, market.periods)


def top_listings_by_revenue(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top listings by revenue per neighborhood and month."""
    market = Market(spark, data_dir)
    return revenue.top_listings_by_revenue(market.nights, market.listings, top)


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's listing count, booked nights and revenue, ranked to show market concentration."""
    market = Market(spark, data_dir)
    return revenue.host_portfolios(market.nights, market.listings)


def revenue_by_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and revenue with and without each host verification method."""
    market = Market(spark, data_dir)
    return revenue.revenue_by_verification(market.nights, market.verifications)


def occupancy_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly occupancy, revenue and average daily rate per neighborhood."""
    market = Market(spark, data_dir)
    return occupancy.occupancy_by_neighborhood(market.nights, market.listings)


def rolling_occupancy(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return each listing's occupancy and revenue over a trailing window of days."""
    return occupancy.rolling_occupancy(Market(spark, data_dir).nights, days)


def approx_distinct_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reservations by neighborhood and month, with rollups that don't double-count stays."""
    market = Market(spark, data_dir)
    return occupancy.estimate_distinct_reservations(market.records, market.listings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated spread of nightly prices for each neighborhood and month."""
    market = Market(spark, data_dir)
    return prices.price_quantiles(market.nights, market.listings)


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index that controls for listings entering or leaving the market."""
    return prices.seasonal_price_index(Market(spark, data_dir).nights)


def amenity_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's amenity additions and removals, with their timestamps."""
    return amenity_trends.amenity_deltas(Market(spark, data_dir).changes)


def amenity_lifetimes(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the continuous periods during which each listing offered each amenity."""
    return amenity_trends.amenity_lifetimes(Market(spark, data_dir).changes, as_of)


def amenity_adoption(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the daily count and market share of listings offering each amenity."""
    market = Market(spark, data_dir, as_of)
    return amenity_trends.amenity_adoption(market.records, market.periods)


def amenity_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price and occupancy in the four weeks before and after listings added each amenity."""
    market = Market(spark, data_dir)
    return amenity_trends.amenity_price_effect(market.nights, market.changes)
