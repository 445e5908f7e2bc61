"""Models for a single data directory, computed on demand and not persisted."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staygrid.models import amenities, calendar, listings
from staygrid.sources.tables import read_table

# The built-in queries close open-ended amenity periods on this date, so results do not depend on the run date.
AS_OF = dt.date(2022, 7, 31)


class Market:
    """Lazy DataFrames for the models that queries build on. Only ``daily`` triggers a job, to count its records."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = AS_OF,
        strict: bool = False,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._as_of = as_of
        self._strict = strict

    def raw(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table_name)

    @cached_property
    def listings(self) -> DataFrame:
        return listings.listings_clean(self.raw("listings"), self._strict)

    @cached_property
    def verifications(self) -> DataFrame:
        return listings.verifications_long(self.listings)

    @cached_property
    def records(self) -> DataFrame:
        return calendar.calendar_clean(self.raw("listing_calendar"), self._strict)

    @cached_property
    def daily(self) -> DataFrame:
        return calendar.calendar_daily(self.records)

    @cached_property
    def nights(self) -> DataFrame:
        return calendar.nights_from_records(self.records)

    @cached_property
    def changes(self) -> DataFrame:
        return amenities.amenity_changes_clean(
            self.raw("amenities_changelog"), self._strict
        )

    @cached_property
    def history(self) -> DataFrame:
        return amenities.amenity_history(self.changes, self._as_of)

    @cached_property
    def periods(self) -> DataFrame:
        return amenities.amenity_periods(self.changes, self._as_of)

    @cached_property
    def labels(self) -> DataFrame:
        return amenities.amenities_long(self.history)

    @cached_property
    def standardized(self) -> DataFrame:
        return amenities.amenities_standardized(self.labels)

    @cached_property
    def logged_amenities(self) -> DataFrame:
        """The listing IDs and labels of ``standardized``, omitting validity periods to avoid a shuffle."""
        labels_df = self.changes.selectExpr(
            "listing_id", "explode(array_compact(amenities_list)) AS amenity"
        )
        return amenities.amenities_standardized(labels_df)

    @cached_property
    def amenity_sets(self) -> DataFrame:
        return amenities.current_amenity_sets(self.raw("listings"))
