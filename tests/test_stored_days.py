"""Test the partitioning and compression that reduce the storage and downstream shuffle size of a large daily calendar."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from staygrid import runtime
from staygrid.models.calendar import DAILY_LAYOUT, calendar_daily
from tests.comparison import assert_same_rows, parquet_row_counts
from tests.shuffles import shuffled_columns


@pytest.fixture
def records(spark):
    """Return 30 days for each of 400 listings, plus skewed listing 0 with ten records per day for 300 days."""
    return spark.range(15_000).selectExpr(
        "if(id < 12000, id div 30 + 1, 0) AS listing_id",
        "date_add(DATE '2022-01-01', int(id % if(id < 12000, 30, 300))) AS calendar_date",
        "id % 2 = 0 AS is_available",
        *(
            f"id AS {name}"
            for name in (
                "reservation_id",
                "nightly_price",
                "minimum_nights",
                "maximum_nights",
            )
        ),
    )


@pytest.mark.parametrize("busy", [{0}, set()], ids=["one busy listing", "none"])
def test_only_skewed_listings_are_split_across_partitions(records, monkeypatch, busy):
    records = records if busy else records.filter("listing_id > 0")
    expected = calendar_daily(records)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1_000)
    days = calendar_daily(records)
    task_counts = (
        days.withColumn("task", spark_partition_id())
        .groupBy("listing_id")
        .agg(count_distinct("task"))
    )
    assert {
        listing_id for listing_id, count in task_counts.collect() if count > 1
    } == busy
    assert len(shuffled_columns(days, "nightly_price")) == 1
    assert_same_rows(days, expected)


def test_tables_are_written_with_zstd_compression(warehouse, records):
    warehouse.replace(
        "days", calendar_daily(records.filter("listing_id = 1")), DAILY_LAYOUT
    )
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parquet_row_counts(warehouse.root)
    }
    assert codecs == {"ZSTD"}
