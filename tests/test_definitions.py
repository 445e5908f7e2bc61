"""Run every built-in query on typical, edge-case and empty tables and compare it with its SQL definition, if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from staygrid.catalog import discover_queries
from staygrid.sql_definitions import defined_names, statement
from tests.comparison import assert_same_table, connect

QUERIES = discover_queries()

# These queries are approximate, ML-based or file-dependent, so they have no SQL definition. Each is tested separately.
MODELS_WITHOUT_DEFINITION = {
    "amenity_price_premiums",
    "amenity_recommendations",
    "amenity_synonym_suggestions",
    "approx_distinct_reservations",
    "approx_price_quantiles",
    "approx_source_profile",
    "booking_probability_model",
    "csv_mixed_header_columns",
    "csv_scan_inferred",
    "listing_price_model",
    "listing_segments",
    "occupancy_forecast",
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in MODELS_WITHOUT_DEFINITION]
)
def test_query_matches_sql_definition(results, data_dir, name):
    connection = connect(data_dir)
    assert_same_table(results[name].result(), pa.table(connection.sql(statement(name))))


@pytest.mark.parametrize("name", sorted(MODELS_WITHOUT_DEFINITION))
def test_query_without_sql_definition_runs(results, name):
    assert name not in defined_names()
    results[name].result().validate()
