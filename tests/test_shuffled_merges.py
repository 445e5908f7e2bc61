"""Test which columns are shuffled when a table is read after large merges."""

from __future__ import annotations

from staygrid.models.calendar import DAY_LAYOUT, DAY_KEYS
from tests.comparison import assert_same_rows
from tests.shuffles import shuffled_columns


def test_merge_on_read_shuffles_stored_rows_without_key_hash(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("staygrid.sources.warehouse.MAX_BROADCAST_KEY_BYTES", 0)
    days = spark.range(90).selectExpr(
        "id % 2 AS listing_id",
        "date_add(DATE '2022-01-01', int(id div 2)) AS calendar_date",
        "id AS price",
    )
    updates = days.filter("price % 7 = 0")
    warehouse.replace("days", days, DAY_LAYOUT)
    warehouse.merge(
        "days",
        updates,
        [updates.select(*DAY_KEYS)],
        warehouse.tables["days"].partitions,
    )
    assert shuffled_columns(warehouse.read("days"), "price") == [
        [*days.columns, "merge-number"]
    ]
    assert_same_rows(warehouse.read("days"), days)
