"""Streaming job that maintains each listing's current amenities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.incremental.merge import append_rows, replace_keys
from staygrid.models.amenities import amenity_changes_clean, standardize_label_set
from staygrid.models.listings import LISTING_LAYOUT
from staygrid.runtime import materialize_as_table, run_concurrently
from staygrid.sources.warehouse import Warehouse
from staygrid.streaming.job import StreamJob


class CurrentAmenities(StreamJob):
    """Maintains the latest change for each listing, even when the changelog arrives out of order.

    The original amenity list is also stored, as a tiebreaker for changes with the same timestamp. A second
    table tracks the timestamps already seen, so that no version is counted twice.
    """

    source = "amenities_changelog"
    table = "current_amenities"
    change_times = "current_amenities_times"

    _SCHEMA = """
        listing_id bigint, changed_at timestamp_ntz, amenities_list array<string>, version_count bigint,
        amenities array<string>
    """

    def prepare(self, txn: Warehouse) -> None:
        txn.create_if_missing(self.table, self._SCHEMA, LISTING_LAYOUT)
        layout = txn.tables[self.table].layout
        txn.create_if_missing(
            self.change_times, "listing_id bigint, changed_at timestamp_ntz", layout
        )

    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        valid_changes = amenity_changes_clean(batch_df).filter("change_at IS NOT NULL")
        changes = materialize_as_table(
            valid_changes.withColumnRenamed("change_at", "changed_at")
        )
        listing_ids = changes.select("listing_id").distinct()
        buckets = txn.partitions_of(self.table, changes)

        seen_times = txn.read(self.change_times, buckets)
        new_times = (
            changes.select(*seen_times.columns)
            .distinct()
            .join(seen_times, seen_times.columns, "left_anti")
        )
        latest_amenities = (
            txn.read(self.table, buckets)
            .join(listing_ids, "listing_id", "left_semi")
            .unionByName(changes, allowMissingColumns=True)
            .unionByName(
                new_times.selectExpr("*", "1L AS version_count"),
                allowMissingColumns=True,
            )
            .groupBy("listing_id")
            .agg(
                expr("max(struct(changed_at, amenities_list)) AS latest"),
                expr("sum(version_count) AS version_count"),
            )
            .select("listing_id", "latest.*", "version_count")
            .withColumn("amenities", standardize_label_set())
        )
        run_concurrently(
            txn.spark,
            [
                partial(
                    replace_keys,
                    txn,
                    self.table,
                    latest_amenities,
                    listing_ids,
                    partitions=buckets,
                ),
                partial(append_rows, txn, self.change_times, new_times),
            ],
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select("listing_id", "changed_at", "amenities", "version_count")
        )
