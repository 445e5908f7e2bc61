"""Incrementally refresh the built tables with a batch from each feed."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.incremental.merge import (
    filter_newer_updates,
    one_batch,
    replace_keys,
    filter_unapplied_updates,
    upsert,
)
from staygrid.models import amenities, calendar, listings
from staygrid.models.calendar import DAY_KEYS
from staygrid.models.listings import EXPORT_VERSION_COLUMNS
from staygrid.models.mart import listings_daily_mart
from staygrid.operators.flags import MAX_FLAGS, get_flags
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import materialize_as_table, run_concurrently
from staygrid.sources.warehouse import Warehouse

CALENDAR_VERSION_COLUMNS = ("updated_at", "update_id")
# Cleaned exports merged into the dimension since it was built. Unlike the dimension, they keep the verification lists.
APPLIED_EXPORTS_TABLE = "applied_listing_exports"


def to_daily_updates(updates: DataFrame) -> DataFrame:
    """Convert calendar updates to the daily calendar schema, followed by ``update_id`` and ``updated_at``."""
    return (
        calendar.calendar_clean(updates, carry=CALENDAR_VERSION_COLUMNS)
        .selectExpr(
            "*",
            "bigint(reservation_id IS NOT NULL) AS reservation_count",
            "if(reservation_id IS NULL, NULL, array(reservation_id)) AS reservation_ids",
        )
        .select(*calendar.DAILY_COLUMNS, "update_id", "updated_at")
    )


def _upsert_days(draft: Warehouse, updates: DataFrame) -> DataFrame:
    return upsert(
        draft,
        "calendar_daily",
        to_daily_updates(updates),
        DAY_KEYS,
        CALENDAR_VERSION_COLUMNS,
    ).select(*DAY_KEYS)


def upsert_calendar(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest update for each listing and date into ``calendar_daily``."""
    with one_batch(warehouse) as draft:
        _upsert_days(draft, updates)


def _clean_listing_updates(updates: DataFrame) -> DataFrame:
    return listings.listings_clean(updates, carry=("update_id", "exported_at"))


def upsert_listings(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest export for each listing into a stored ``listings_clean`` table."""
    with one_batch(warehouse) as draft:
        upsert(
            draft,
            "listings_clean",
            _clean_listing_updates(updates),
            ["listing_id"],
            EXPORT_VERSION_COLUMNS,
        )


def _refresh_dimension(
    draft: Warehouse, updates: DataFrame, max_flags: int
) -> DataFrame:
    """Apply listing exports to ``verifications_wide`` and ``listing_dimension``; return the changed ids."""
    target_df = draft.read("listing_dimension")
    newer_df = filter_newer_updates(
        target_df,
        _clean_listing_updates(updates),
        ["listing_id"],
        EXPORT_VERSION_COLUMNS,
    )
    changed_ids_df = newer_df.select("listing_id")

    verifications_df = listings.verifications_long(newer_df)
    flags = listings.verification_flags(
        verifications_df, get_flags(draft.read("verifications_wide", ())), max_flags
    )
    wide_df = listings.verifications_wide(verifications_df, flags)
    replacements = {
        "verifications_wide": wide_df,
        "listing_dimension": listings.listing_dimension(newer_df, wide_df),
    }
    if not draft.tables["listing_dimension"].merges:
        draft.create(
            APPLIED_EXPORTS_TABLE, newer_df.schema.toDDL(), listings.LISTING_LAYOUT
        )
    replacements[APPLIED_EXPORTS_TABLE] = newer_df
    run_concurrently(
        draft.spark,
        [
            partial(replace_keys, draft, *item, changed_ids_df)
            for item in replacements.items()
        ],
    )
    return changed_ids_df


def _build_updated_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Rebuild the amenity history for only the listings that have unapplied updates."""
    as_of = dt.date.fromisoformat(warehouse.tables["amenity_history"].notes["as_of"])
    if "update_id" not in warehouse.read("amenity_history", ()).columns:
        warehouse.add_columns("amenity_history", "update_id bigint")
    cleaned_df = amenities.amenity_changes_clean(
        updates, carry=["update_id"]
    ).withColumnRenamed("change_at", "valid_from")
    unapplied_df = materialize_as_table(
        filter_unapplied_updates(warehouse, "amenity_history", cleaned_df)
    )
    changed_ids_df = prepare_skew_join_lookup(
        unapplied_df.select("listing_id").distinct()
    )
    existing_df = (
        warehouse.read("amenity_history")
        .join(changed_ids_df, "listing_id", "left_semi")
        .select(*unapplied_df.columns)
    )
    changes_df = existing_df.union(unapplied_df).withColumnRenamed(
        "valid_from", "change_at"
    )
    return materialize_as_table(
        amenities.amenity_history(changes_df, as_of, carry=["update_id"])
    )


def _replace_history(warehouse: Warehouse, history: DataFrame) -> None:
    partitions = warehouse.partitions_of("amenity_history", history)
    replace_keys(
        warehouse,
        "amenity_history",
        history,
        history.select("listing_id").distinct(),
        partitions=partitions,
    )


def _replace_wide(warehouse: Warehouse, history: DataFrame, max_flags: int) -> None:
    labels_df = amenities.amenities_standardized(amenities.amenities_long(history))
    flags = amenities.amenity_flags(
        labels_df, get_flags(warehouse.read("amenities_wide", ())), max_flags
    )
    wide_df = amenities.amenities_wide(labels_df, flags)
    replace_keys(
        warehouse, "amenities_wide", wide_df, history.select("listing_id").distinct()
    )


def merge_history(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge new and backdated changes into ``amenity_history``, preserving the table's as-of date."""
    with one_batch(warehouse) as draft:
        _replace_history(draft, _build_updated_history(draft, updates))


def _refresh_amenities(
    draft: Warehouse, updates: DataFrame, max_flags: int
) -> DataFrame:
    history = _build_updated_history(draft, updates)
    write_tasks = [
        partial(_replace_history, draft, history),
        partial(_replace_wide, draft, history, max_flags),
    ]
    run_concurrently(draft.spark, write_tasks)
    return history.select("listing_id")


def refresh_amenities(
    warehouse: Warehouse, updates: DataFrame, max_flags: int = MAX_FLAGS
) -> None:
    """Apply amenity changes to ``amenity_history`` and ``amenities_wide``.

    Columns for new labels are appended; existing columns keep their names.
    """
    with one_batch(warehouse) as draft:
        _refresh_amenities(draft, updates, max_flags)


def _get_affected_days(
    draft: Warehouse, changed_days_df: DataFrame, changed_ids_df: DataFrame
) -> DataFrame:
    """Return calendar rows for the changed days and all days of the changed listings, using a single semi join."""
    changes_df = changed_days_df.unionByName(changed_ids_df, allowMissingColumns=True)
    changes_by_listing_df = materialize_as_table(
        changes_df.groupBy(expr("listing_id AS changed_id")).agg(
            expr("bool_or(calendar_date IS NULL) AS all_dates"),
            expr("collect_set(calendar_date) AS dates"),
        )
    )
    is_affected = expr(
        "listing_id = changed_id AND (all_dates OR array_contains(dates, calendar_date))"
    )
    return materialize_as_table(
        draft.read("calendar_daily").join(
            changes_by_listing_df, is_affected, "left_semi"
        )
    )


def refresh_mart(
    warehouse: Warehouse,
    listing_updates: DataFrame,
    calendar_updates: DataFrame,
    amenity_updates: DataFrame,
    max_flags: int = MAX_FLAGS,
) -> None:
    """Apply a batch from each feed to all six built tables in a single transaction.

    Only the changed days and the days of listings whose attributes or amenities changed are joined and rewritten.
    """
    with one_batch(warehouse) as draft:
        changed_days_df, dimension_changes_df, amenity_changes_df = run_concurrently(
            draft.spark,
            [
                partial(_upsert_days, draft, calendar_updates),
                partial(_refresh_dimension, draft, listing_updates, max_flags),
                partial(_refresh_amenities, draft, amenity_updates, max_flags),
            ],
        )
        changed_ids_df = dimension_changes_df.union(amenity_changes_df).distinct()
        affected_days_df = _get_affected_days(draft, changed_days_df, changed_ids_df)
        mart_df = listings_daily_mart(
            affected_days_df,
            draft.read("listing_dimension"),
            draft.read("amenities_wide"),
        )
        partitions = draft.partitions_of("listings_daily_mart", affected_days_df)
        replace_keys(
            draft,
            "listings_daily_mart",
            mart_df,
            changed_days_df,
            changed_ids_df,
            partitions=partitions,
        )
