"""The daily mart: each calendar day enriched with listing attributes and point-in-time amenities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staygrid.models.amenities import AMENITY
from staygrid.models.calendar import DAILY_COLUMNS, DAY_KEYS
from staygrid.models.listings import EXPORT_VERSION_COLUMNS, VERIFICATION
from staygrid.operators.flags import (
    count_true,
    get_flags,
    has_label,
    name_flags,
    pack_flags,
    resolve_flag_collisions,
    get_non_flag_columns,
    unpack_flags,
)
from staygrid.operators.joins import salted_left_join
from staygrid.operators.periods import join_point_in_time
from staygrid.runtime import repartition_by_keys, estimate_task_count
from staygrid.sources.layout import Layout

MART_LAYOUT = Layout.monthly("calendar_date", *DAY_KEYS, prearranged=True)

_MART_COLUMN_RENAMES = {
    "price": "listing_price",
    "valid_from": "amenities_valid_from",
    "valid_to": "amenities_valid_to",
}
_PERIOD_BOUNDS = ("amenities_valid_from", "amenities_valid_to")

# Approximate memory use of a daily row with its listing attributes, relative to a narrow row.
_ROW_WEIGHT = 2

# Columns that rarely change between days come first, forming one repeated byte sequence for shuffle compression.
_DAILY_SHUFFLE_COLUMNS = (
    "reservation_count",
    "is_available",
    "reservation_ids",
    "listing_id",
    "minimum_nights",
    "maximum_nights",
    "nightly_price",
    "calendar_date",
)


def listings_daily_mart(
    daily: DataFrame, dimension: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Join the daily calendar, the listing dimension and the wide amenity table.

    All calendar rows are kept. If no listing or amenity period matches, its columns are null, including flags.
    A row is duplicated only if the dimension has duplicate rows for its listing.

    The calendar is shuffled once, by listing, while it is still narrow. Both joins and the sort for
    ``MART_LAYOUT`` reuse that partitioning, and flags stay bit-packed until the final projection. The calendar
    is counted first so that partitions can be sized to sort in memory.
    """
    attributes = (
        name
        for name in get_non_flag_columns(dimension)
        if name not in ("listing_id", *EXPORT_VERSION_COLUMNS)
    )
    fixed_columns = [
        *DAILY_COLUMNS,
        *(_MART_COLUMN_RENAMES.get(name, name) for name in attributes),
    ]
    reserved_names = [*fixed_columns, *_PERIOD_BOUNDS, MART_LAYOUT.partition_name]
    verification_flags = resolve_flag_collisions(get_flags(dimension), reserved_names)
    amenity_flags = resolve_flag_collisions(
        get_flags(amenities),
        [*reserved_names, *(flag.column for flag in verification_flags)],
    )

    num_partitions = estimate_task_count(
        daily.sparkSession, daily.count() * _ROW_WEIGHT
    )
    days_df = repartition_by_keys(
        daily.select(*_DAILY_SHUFFLE_COLUMNS), num_partitions, "listing_id"
    )
    periods_df = repartition_by_keys(
        pack_flags(amenities, amenity_flags), num_partitions, "listing_id"
    )
    enriched_df = join_point_in_time(days_df, periods_df, "listing_id", "calendar_date")
    joined_df = salted_left_join(
        enriched_df,
        pack_flags(dimension, verification_flags),
        "listing_id",
        tasks=num_partitions,
    )
    return unpack_flags(
        MART_LAYOUT.sort(joined_df.withColumnsRenamed(_MART_COLUMN_RENAMES)),
        [*fixed_columns, *verification_flags, *_PERIOD_BOUNDS, *amenity_flags],
    )


def mart_overview(mart_df: DataFrame, selected_amenities: Sequence[str]) -> DataFrame:
    """Return the mart's fixed columns, the selected amenity flags, and the number of true flags per family."""
    fixed_columns = [
        name for name in get_non_flag_columns(mart_df) if name not in _PERIOD_BOUNDS
    ]
    selected_flags = name_flags(
        AMENITY, selected_amenities, get_non_flag_columns(mart_df)
    )
    return mart_df.select(
        *fixed_columns,
        count_true(mart_df, VERIFICATION).alias("verification_flags_true"),
        *_PERIOD_BOUNDS,
        *(
            has_label(mart_df, AMENITY, flag.label).alias(flag.column)
            for flag in selected_flags
        ),
        count_true(mart_df, AMENITY).alias("amenity_flags_true"),
    )


def mart_digest(mart_df: DataFrame) -> DataFrame:
    """Return all mart rows with a few columns from each of the three sources, to sanity-check a build."""
    return mart_overview(mart_df, ["air conditioning"]).select(
        *DAY_KEYS,
        "is_available",
        "reservation_count",
        "nightly_price",
        "host_id",
        "host_neighborhood",
        "listing_price",
        "verification_flags_true",
        *_PERIOD_BOUNDS,
        "air_conditioning",
        "amenity_flags_true",
    )
