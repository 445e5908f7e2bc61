"""Test which columns are shuffled when daily calendar rows are joined into the mart."""

from __future__ import annotations

from staygrid.models.calendar import DAILY_COLUMNS
from staygrid.models.market import AS_OF
from staygrid.plans.build import Build
from staygrid.plans.lineage import MART, MODELS
from tests.samples import tiny_exports
from tests.shuffles import shuffled_columns


def test_mart_shuffle_keeps_slowly_changing_columns_adjacent(spark, warehouse):
    Build(warehouse, tiny_exports(spark), AS_OF).run(set(MODELS) - {MART.name})
    mart = MART.define(*map(warehouse.read, MART.inputs))
    (columns,) = shuffled_columns(mart, "nightly_price")
    assert sorted(columns) == sorted(DAILY_COLUMNS) and columns[-2:] == [
        "nightly_price",
        "calendar_date",
    ]
    assert tuple(mart.columns[: len(DAILY_COLUMNS)]) == DAILY_COLUMNS
