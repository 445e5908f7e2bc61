"""SCD Type 2 amenity history derived from repeated listing exports, for use when there is no changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staygrid.functions.parsing import label_list
from staygrid.incremental.merge import one_batch, replace_keys, upsert
from staygrid.models.listings import LISTING_LAYOUT, filter_listings_with_id
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import with_adjacent_rows, with_position
from staygrid.operators.relabel import relabel_set
from staygrid.runtime import materialize_as_table
from staygrid.sources.warehouse import Warehouse

EXPORTS_TABLE = "amenity_exports"
VERSIONS_TABLE = "amenity_snapshot"

_EXPORTS_SCHEMA = "listing_id bigint, exported_at timestamp_ntz, update_id bigint, amenities_list array<string>"
_VERSIONS_SCHEMA = """
    listing_id bigint, valid_from timestamp_ntz, valid_until timestamp_ntz,
    amenities_list array<string>, export_count bigint
"""


def extract_amenity_sets(updates: DataFrame) -> DataFrame:
    """Return each export's distinct labels in byte order, skipping exports whose amenity list cannot be parsed."""
    parsed_df = (
        filter_listings_with_id(updates)
        .withColumn("labels", label_list("amenities"))
        .filter("labels IS NOT NULL")
    )
    return parsed_df.select(
        "listing_id",
        "exported_at",
        "update_id",
        relabel_set("labels").alias("amenities_list"),
    )


def build_snapshot_versions(exports_df: DataFrame) -> DataFrame:
    """Collapse a listing's consecutive exports with the same amenities into one row. ``valid_until`` is exclusive."""
    numbered_df = with_position(exports_df, ["listing_id"], "exported_at")
    version_starts_df = (
        with_adjacent_rows(
            numbered_df, ["listing_id"], "exported_at", ["amenities_list"]
        )
        .filter("amenities_list IS DISTINCT FROM previous.amenities_list")
        .drop("previous", "following")
    )
    return with_adjacent_rows(
        version_starts_df, ["listing_id"], "exported_at", ["exported_at", "position"]
    ).selectExpr(
        "listing_id",
        "exported_at AS valid_from",
        "following.exported_at AS valid_until",
        "amenities_list",
        "coalesce(following.position, last_position + 1) - position AS export_count",
    )


def snapshot_amenities(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply a batch of listing exports to the ``amenity_snapshot`` table, creating it if needed.

    A late-arriving export can split any version, so every export's amenity set is retained in a second table,
    which is used to rebuild the versions of the listings in the batch.
    """
    with one_batch(warehouse) as draft:
        draft.create_if_missing(EXPORTS_TABLE, _EXPORTS_SCHEMA, LISTING_LAYOUT)
        draft.create_if_missing(VERSIONS_TABLE, _VERSIONS_SCHEMA, LISTING_LAYOUT)
        incoming_df = materialize_as_table(extract_amenity_sets(updates))
        applied_df = upsert(
            draft,
            EXPORTS_TABLE,
            incoming_df,
            ["listing_id", "exported_at"],
            ["update_id"],
        )
        changed_ids_df = applied_df.select("listing_id").distinct()
        exports_df = draft.read(
            EXPORTS_TABLE, draft.partitions_of(EXPORTS_TABLE, changed_ids_df)
        )
        versions_df = build_snapshot_versions(
            exports_df.join(
                prepare_skew_join_lookup(changed_ids_df), "listing_id", "left_semi"
            )
        )
        replace_keys(draft, VERSIONS_TABLE, versions_df, changed_ids_df)
