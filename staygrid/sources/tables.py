"""Schemas and readers for the raw tables and update feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LISTING_SCHEMA = """
    id bigint, listing_name string, host_id bigint, host_name string, host_since timestamp_ntz,
    host_location string, host_verifications string, neighborhood string, property_type string,
    room_type string, accommodates int, bathrooms_text string, bedrooms int, beds int, amenities string,
    price string, number_of_reviews int, first_review date, last_review date, review_scores_rating double
"""
_CALENDAR_RECORD_SCHEMA = """
    listing_id bigint, calendar_date date, available string, reservation_id string, price bigint,
    minimum_nights int, maximum_nights int
"""
_AMENITY_CHANGE_SCHEMA = "listing_id bigint, change_at timestamp_ntz, amenities string"
_CSV_FILE_SCHEMA = "file_name string, dataset string, csv_text string"

SCHEMAS = {
    "listings": _LISTING_SCHEMA,
    "listing_calendar": _CALENDAR_RECORD_SCHEMA,
    "amenities_changelog": _AMENITY_CHANGE_SCHEMA,
    "listing_updates": f"update_id bigint, {_LISTING_SCHEMA}, exported_at timestamp_ntz",
    "calendar_updates": (
        f"update_id bigint, {_CALENDAR_RECORD_SCHEMA}, updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "amenity_updates": f"update_id bigint, {_AMENITY_CHANGE_SCHEMA}, received_at timestamp_ntz",
    "amenity_rules": "rule_no bigint, all_of array<string>, any_of array<string>, new_labels array<string>",
    "csv_files": _CSV_FILE_SCHEMA,
    "csv_mixed_files": _CSV_FILE_SCHEMA,
}

EXPORTS = ("listings", "listing_calendar", "amenities_changelog")
FEEDS = ("listing_updates", "calendar_updates", "amenity_updates")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw input tables for a build, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in EXPORTS}


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes whenever a file in the three raw tables is added, removed or rewritten.

    It is computed from file paths, sizes and modification times; file contents are not read.
    """
    paths = [_path(data_dir, name) for name in EXPORTS]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
