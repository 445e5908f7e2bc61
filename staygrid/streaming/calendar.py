"""Streaming jobs that maintain the cleaned calendar feed and the daily calendar."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from staygrid.incremental.compaction import fold_recent_merges
from staygrid.incremental.merge import append_rows, filter_unapplied_updates
from staygrid.models.calendar import (
    DAILY_LAYOUT,
    DAY_KEYS,
    HAS_DAY_KEYS,
    calendar_clean,
    calendar_daily,
)
from staygrid.runtime import materialize_as_table, run_concurrently
from staygrid.sources.layout import Layout
from staygrid.sources.tables import SCHEMAS
from staygrid.sources.warehouse import Warehouse
from staygrid.streaming.job import StreamJob

IS_LATE = "received_at > updated_at + INTERVAL 72 HOURS"

FEED_SCHEMA = """
    update_id bigint, listing_id bigint, calendar_date date, is_available boolean, reservation_id bigint,
    nightly_price bigint, minimum_nights int, maximum_nights int, updated_at timestamp_ntz,
    received_at timestamp_ntz, is_late boolean
"""
ARRIVAL_LAYOUT = Layout.monthly("received_at", "update_id")

_DAILY_SCHEMA = """
    listing_id bigint, calendar_date date, is_available boolean, reservation_count bigint,
    reservation_ids array<bigint>, nightly_price bigint, minimum_nights int, maximum_nights int,
    record_count bigint, is_double_booked boolean
"""
_ALERT_SCHEMA = "listing_id bigint, calendar_date date, reservation_ids array<bigint>"


def clean_updates(updates: DataFrame) -> DataFrame:
    """Conform calendar updates to ``FEED_SCHEMA``, dropping those without a listing or date."""
    cleaned = calendar_clean(updates, carry=["update_id", "updated_at", "received_at"])
    return cleaned.selectExpr(
        "update_id", "* EXCEPT (update_id)", f"{IS_LATE} AS is_late"
    )


def append_unseen(warehouse: Warehouse, name: str, updates: DataFrame) -> None:
    append_rows(warehouse, name, filter_unapplied_updates(warehouse, name, updates))


class CalendarIngest(StreamJob):
    """Cleans, deduplicates and appends calendar updates, and quarantines those without a listing or date."""

    source = "calendar_updates"
    table = "calendar_feed"
    quarantine = "calendar_feed_quarantine"

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(self.table, FEED_SCHEMA, ARRIVAL_LAYOUT)
        txn.create_if_missing(self.quarantine, SCHEMAS[self.source], ARRIVAL_LAYOUT)

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        outputs = {
            self.table: clean_updates(batch_df),
            self.quarantine: batch_df.filter(f"NOT ({HAS_DAY_KEYS})"),
        }
        run_concurrently(
            txn.spark,
            [partial(append_unseen, txn, *output) for output in outputs.items()],
        )


class LiveCalendar(StreamJob):
    """Merges raw records into the daily calendar, and writes an alert when a day becomes double-booked."""

    source = "listing_calendar"
    table = "live_calendar"
    alerts = "double_booking_alerts"

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(self.table, _DAILY_SCHEMA, DAILY_LAYOUT)
        txn.create_if_missing(self.alerts, _ALERT_SCHEMA, Layout(cluster_by=DAY_KEYS))

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        keys = list(DAY_KEYS)
        records = calendar_clean(batch_df).selectExpr("*", "1L AS record_count")
        months = txn.partitions_of(self.table, records)
        existing = materialize_as_table(
            txn.read_keys(self.table, records.select(*keys), months)
        )

        # Explode each stored day into one record per reservation, so it can be re-aggregated with the new records.
        exploded = existing.selectExpr(
            "*", "posexplode_outer(reservation_ids) AS (place, reservation_id)"
        ).selectExpr(
            "* EXCEPT (record_count)", "if(place > 0, 0, record_count) AS record_count"
        )
        merged = calendar_daily(
            records.union(exploded.select(*records.columns)), summed=["record_count"]
        )
        upserts = merged.selectExpr("*", "reservation_count > 1 AS is_double_booked")

        # New days replace nothing, so readers only need delete keys for the existing days.
        last_merge = txn.tables[self.table].merges
        txn.merge(
            self.table,
            upserts,
            [existing.select(*keys)],
            txn.partitions_of(self.table, existing),
        )
        new_files = txn.tables[self.table].written_after(last_merge)
        double_booked = txn.scan(new_files.folders, new_files.file_schema()).filter(
            "is_double_booked"
        )
        alerts = double_booked.join(
            existing.filter("is_double_booked"), keys, "left_anti"
        )
        run_concurrently(
            txn.spark,
            [
                partial(fold_recent_merges, txn, self.table),
                partial(
                    append_rows,
                    txn,
                    self.alerts,
                    alerts.select(*keys, "reservation_ids"),
                ),
            ],
        )
