"""Streaming jobs that derive booking events, booking pace and revenue from the calendar feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.analyses.inputs import (
    flag_periods_with_amenities,
    calendar_month,
    sum_columns,
)
from staygrid.analyses.revenue import NIGHT_REVENUE, compute_monthly_shares
from staygrid.incremental.merge import (
    append_rows,
    filter_newer_updates,
    replace_keys,
    filter_unapplied_updates,
)
from staygrid.incremental.tables import CALENDAR_VERSION_COLUMNS, to_daily_updates
from staygrid.models.calendar import DAY_LAYOUT, DAY_KEYS, nights_from_daily
from staygrid.models.listings import listing_neighborhoods
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import with_adjacent_rows
from staygrid.operators.periods import join_point_in_time
from staygrid.operators.stacking import union_all
from staygrid.runtime import materialize_as_table, run_concurrently, repartition_by_keys
from staygrid.sources.layout import Layout
from staygrid.sources.warehouse import Warehouse
from staygrid.streaming.calendar import (
    ARRIVAL_LAYOUT,
    FEED_SCHEMA,
    append_unseen,
    clean_updates,
)
from staygrid.streaming.job import StreamJob


class BookingEvents(StreamJob):
    """Classifies each update that books, releases or rebooks a night.

    A late update can create or retract an event on the adjacent update. The table therefore stores every update,
    with a null ``event_type`` when the reservation is unchanged, and each batch reprocesses the nights it affects.
    """

    source = "calendar_updates"
    table = "booking_events"

    _UPDATE = ("update_id", *DAY_KEYS, "updated_at", "reservation_id")
    _SCHEMA = """
        update_id bigint, listing_id bigint, calendar_date date, updated_at timestamp_ntz,
        event_type string, reservation_id bigint, previous_reservation_id bigint
    """
    _EVENT_TYPE = """
        CASE WHEN reservation_id <=> previous.reservation_id THEN NULL
             WHEN previous.reservation_id IS NULL THEN 'booked'
             WHEN reservation_id IS NULL THEN 'released'
             ELSE 'replaced'
        END AS event_type
    """

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(self.table, self._SCHEMA, DAY_LAYOUT)

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        updates = clean_updates(batch_df).select(*self._UPDATE)
        night_keys = updates.select(*DAY_KEYS).distinct()
        months = txn.partitions_of(self.table, updates)
        existing = txn.read(self.table, months).join(
            prepare_skew_join_lookup(night_keys), list(DAY_KEYS), "left_semi"
        )
        history = updates.union(existing.select(*self._UPDATE)).distinct()
        events = with_adjacent_rows(
            history, DAY_KEYS, "updated_at", ["reservation_id"], ["update_id"]
        ).selectExpr(
            "update_id",
            *DAY_KEYS,
            "updated_at",
            self._EVENT_TYPE,
            "reservation_id",
            "previous.reservation_id AS previous_reservation_id",
        )
        replace_keys(txn, self.table, events, night_keys, partitions=months)

    def result(self) -> DataFrame:
        return super().result().filter("event_type IS NOT NULL")


class BookingPace(StreamJob):
    """Aggregates booked nights, booking value and lead time per neighborhood over windows that slide by one day.

    Lateness is determined from an update's own event and arrival times rather than a watermark, so results do
    not depend on how files are split into batches. Late updates are written to a side table.
    """

    source = "calendar_updates"
    table = "booking_pace"
    counted = "booking_pace_updates"
    too_late = "booking_pace_too_late"

    _KEYS = ("window_start", "host_neighborhood")
    _TOTALS = ("night_count", "booked_value", "lead_days")
    _SCHEMA = "window_start date, host_neighborhood string, night_count bigint, booked_value bigint, lead_days bigint"

    def __init__(self, warehouse: Warehouse, listings: DataFrame, window_days: int = 7):
        super().__init__(warehouse)
        self._neighborhoods = materialize_as_table(listing_neighborhoods(listings))
        self._window_days = window_days

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(
            self.table, self._SCHEMA, Layout.monthly("window_start", *self._KEYS)
        )
        txn.create_if_missing(self.counted, FEED_SCHEMA, ARRIVAL_LAYOUT)
        txn.create_if_missing(self.too_late, FEED_SCHEMA, ARRIVAL_LAYOUT)

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        bookings = clean_updates(batch_df).filter("reservation_id IS NOT NULL")
        new_bookings = materialize_as_table(
            filter_unapplied_updates(txn, self.counted, bookings.filter("NOT is_late"))
        )
        run_concurrently(
            txn.spark,
            [
                partial(self._add_to_windows, txn, new_bookings),
                partial(append_rows, txn, self.counted, new_bookings),
                partial(append_unseen, txn, self.too_late, bookings.filter("is_late")),
            ],
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr(
                "* EXCEPT (lead_days)", "lead_days / night_count AS avg_lead_days"
            )
        )

    def _add_to_windows(self, txn: Warehouse, bookings: DataFrame) -> None:
        """Add bookings to the window totals, pre-aggregating so that only daily totals are exploded into windows."""
        booked_on_sql = "CAST(updated_at AS DATE)"
        window_start_sql = f"explode(sequence(date_sub(booked_on, {self._window_days - 1}), booked_on)) AS window_start"
        dated_bookings = bookings.selectExpr("*", f"{booked_on_sql} AS booked_on")
        deltas = materialize_as_table(
            dated_bookings.join(self._neighborhoods, "listing_id", "left")
            .groupBy("booked_on", "host_neighborhood")
            .agg(
                expr("count(*) AS night_count"),
                expr("sum(nightly_price) AS booked_value"),
                expr("sum(datediff(calendar_date, booked_on)) AS lead_days"),
            )
            .selectExpr(window_start_sql, "host_neighborhood", *self._TOTALS)
        )
        months = txn.partitions_of(self.table, deltas)
        changed_keys = deltas.select(*self._KEYS).distinct()
        stored = txn.read(self.table, months)
        existing = stored.join(
            changed_keys,
            [stored[key].eqNullSafe(changed_keys[key]) for key in self._KEYS],
            "left_semi",
        )
        window_totals = (
            existing.unionByName(deltas)
            .groupBy(*self._KEYS)
            .agg(*sum_columns(*self._TOTALS))
        )
        replace_keys(txn, self.table, window_totals, changed_keys, partitions=months)


class LiveRevenue(StreamJob):
    """Incrementally maintains monthly revenue split by an amenity, on top of the warehouse's ``calendar_daily``.

    The daily calendar is not modified; the latest state of each updated night is stored in a separate table.
    Each batch retracts its nights' previous contributions from the totals and adds their new ones.
    """

    source = "calendar_updates"
    table = "live_monthly_revenue"
    updated_nights = "live_monthly_revenue_nights"

    _NIGHT = (*DAY_KEYS, "is_reserved", "nightly_price")
    _NIGHTS_SCHEMA = """
        listing_id bigint, calendar_date date, is_reserved boolean, nightly_price bigint,
        updated_at timestamp_ntz, update_id bigint
    """

    def __init__(self, warehouse: Warehouse, amenity_history: DataFrame, amenity: str):
        super().__init__(warehouse)
        self._periods = materialize_as_table(
            flag_periods_with_amenities(amenity_history, [amenity])
        )
        self._amenity = amenity

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(self.updated_nights, self._NIGHTS_SCHEMA, DAY_LAYOUT)
        if self.table not in txn:
            num_tasks = txn.tasks_to_shuffle(txn.tables["calendar_daily"])
            nights = repartition_by_keys(
                nights_from_daily(txn.read("calendar_daily")), num_tasks, "listing_id"
            )
            txn.replace(self.table, self._totals(self._signed(nights, 1)))

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        keys = list(DAY_KEYS)
        updates = nights_from_daily(
            to_daily_updates(batch_df), *CALENDAR_VERSION_COLUMNS
        ).select(*self._NIGHT, *CALENDAR_VERSION_COLUMNS)
        months = txn.partitions_of(self.updated_nights, updates)
        upserts = filter_newer_updates(
            txn.read(self.updated_nights, months),
            updates,
            DAY_KEYS,
            CALENDAR_VERSION_COLUMNS,
        )

        prior_updates = materialize_as_table(
            txn.read_keys(self.updated_nights, upserts.select(*keys), months)
        )
        base_nights = nights_from_daily(
            txn.read_keys("calendar_daily", upserts.select(*keys), months)
        )
        update_flags = prior_updates.selectExpr(*keys, "true AS was_updated")
        never_updated = base_nights.join(update_flags, keys, "left").filter(
            "was_updated IS NULL"
        )
        retractions = (
            self._signed(nights, -1) for nights in (prior_updates, never_updated)
        )
        deltas = self._totals(union_all([self._signed(upserts, 1), *retractions]))
        totals = (
            txn.read(self.table)
            .unionByName(deltas)
            .groupBy("revenue_month", "is_equipped")
        )
        run_concurrently(
            txn.spark,
            [
                partial(
                    txn.replace,
                    self.table,
                    totals.agg(*sum_columns("days", "valued_days", "revenue")),
                ),
                partial(
                    replace_keys,
                    txn,
                    self.updated_nights,
                    upserts,
                    upserts.select(*keys),
                    partitions=months,
                ),
            ],
        )

    def result(self) -> DataFrame:
        totals = super().result().filter("days > 0")
        monthly_revenue = totals.selectExpr(
            "*", "if(valued_days > 0, revenue, NULL) AS total_revenue"
        )
        return compute_monthly_shares(monthly_revenue, self._amenity)

    def _signed(self, nights: DataFrame, sign: int) -> DataFrame:
        return nights.selectExpr(*self._NIGHT, f"{sign} AS sign")

    def _totals(self, signed_nights: DataFrame) -> DataFrame:
        """Compute additive totals that support retraction, with counts to distinguish null revenue from zero."""
        return (
            join_point_in_time(
                signed_nights, self._periods, "listing_id", "calendar_date"
            )
            .groupBy(calendar_month("revenue_month"), "is_equipped")
            .agg(
                expr("sum(sign) AS days"),
                expr(f"sum(if({NIGHT_REVENUE} IS NULL, 0, sign)) AS valued_days"),
                expr(f"sum(sign * {NIGHT_REVENUE}) AS revenue"),
            )
        )
