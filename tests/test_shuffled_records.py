"""Test which columns are shuffled when calendar records are aggregated into daily rows."""

from __future__ import annotations

from staygrid.models.calendar import calendar_clean, calendar_daily
from tests.samples import tiny_exports
from tests.shuffles import shuffled_columns


def test_records_are_shuffled_once_without_week_column(spark):
    records = calendar_clean(tiny_exports(spark)["listing_calendar"])
    (columns,) = shuffled_columns(calendar_daily(records), "nightly_price")
    assert sorted(columns) == sorted(records.columns)
