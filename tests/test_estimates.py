"""Tests that sketch-based approximate aggregations are within tolerance of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from staygrid.analyses.queries import (
    approx_distinct_reservations,
    approx_price_quantiles,
)
from staygrid.quality.queries import approx_source_profile
from tests.comparison import sql_frame


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= np.maximum(0.05 * exact, 2)


def test_source_profile(spark, data_dir):
    profile = approx_source_profile(spark, data_dir).collect()
    assert len(profile) == 30
    for table, column, row_count, null_count, estimate in profile:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        exact_row_count, exact_null_count, distinct_count = sql_frame(
            data_dir, query
        ).iloc[0]
        assert (row_count, null_count) == (
            exact_row_count,
            exact_null_count,
        ) and is_close(estimate, distinct_count)


def test_profile_of_empty_tables_is_all_zeros(spark, empty_dir):
    assert {row[2:] for row in approx_source_profile(spark, empty_dir).collect()} == {
        (0, 0, 0)
    }


def test_distinct_reservations(spark, data_dir):
    exact = sql_frame(
        data_dir,
        """
        SELECT ['neighborhood_month', 'neighborhood', 'month', 'all'][1 + grouping(host_neighborhood, calendar_month)]
                   AS grain,
               host_neighborhood, calendar_month, count(*) AS record_count, count(DISTINCT reservation_id) AS exact
        FROM (SELECT *, date_trunc('month', calendar_date)::DATE AS calendar_month FROM {calendar_clean})
        LEFT JOIN {listing_neighborhoods} USING (listing_id)
        WHERE reservation_id IS NOT NULL
        GROUP BY CUBE (host_neighborhood, calendar_month)
        """,
    )
    joined = exact.merge(
        approx_distinct_reservations(spark, data_dir).toPandas(), how="outer"
    )
    assert (
        len(joined) == len(exact)
        and is_close(joined.approx_reservations, joined.exact).all()
    )


def test_price_quantiles(spark, data_dir):
    exact = sql_frame(
        data_dir,
        """
        SELECT host_neighborhood, calendar_month, count(*) AS day_count, list(nightly_price) AS prices
        FROM {located_days} WHERE nightly_price > 0 GROUP BY ALL
        """,
    )
    joined = exact.merge(
        approx_price_quantiles(spark, data_dir).toPandas(), how="outer"
    )
    assert len(joined) == len(exact)
    for group in joined.itertuples():
        assert group.p25 <= group.p50 <= group.p75 <= group.p95
        for quantile, estimate in {
            0.25: group.p25,
            0.5: group.p50,
            0.75: group.p75,
            0.95: group.p95,
        }.items():
            assert estimate in group.prices
            assert (group.prices < estimate).sum() <= (
                quantile + 0.01
            ) * group.day_count + 1
            assert (group.prices <= estimate).sum() >= (
                quantile - 0.01
            ) * group.day_count - 1
