"""Built-in queries that each publish one model from a data directory and return the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staygrid.functions.text import tidy
from staygrid.models import amenities, calendar, listings
from staygrid.models.market import AS_OF, Market
from staygrid.operators.flags import collapse_flags, with_column_names
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import with_sorted_position
from staygrid.operators.relabel import match_rule_table
from staygrid.operators.stacking import stack
from staygrid.sources.layout import Layout
from staygrid.sources.warehouse import Warehouse


def _as_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _as_table(name: str, df: DataFrame, layout: Layout) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession, name)
    warehouse.replace(name, df, layout)
    return warehouse.read(name)


def listings_clean(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the listing export with typed, normalized attributes."""
    return _as_view("listings_clean", Market(spark, data_dir, strict=strict).listings)


def calendar_clean(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return calendar records with boolean availability and numeric reservation IDs."""
    return _as_view("calendar_clean", Market(spark, data_dir, strict=strict).records)


def amenity_changes_clean(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return amenity changes with their JSON parsed into lowercase arrays."""
    return _as_view(
        "amenity_changes_clean", Market(spark, data_dir, strict=strict).changes
    )


def amenity_history(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write and return each listing's amenity versions with their validity periods."""
    return _as_table(
        "amenity_history",
        Market(spark, data_dir, as_of).history,
        amenities.HISTORY_LAYOUT,
    )


def amenities_long(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return one row per amenity version and label."""
    return _as_view("amenities_long", Market(spark, data_dir, as_of).labels)


def amenities_standardized(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each amenity version's labels mapped to their standard names."""
    return _as_view(
        "amenities_standardized", Market(spark, data_dir, as_of).standardized
    )


def amenities_wide(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write the wide amenity table and return it with its flags collapsed into summary columns."""
    market = Market(spark, data_dir, as_of)
    wide_df = amenities.amenities_wide(
        market.standardized, amenities.amenity_flags(market.logged_amenities)
    )
    return collapse_flags(_as_table("amenities_wide", wide_df, listings.LISTING_LAYOUT))


def verifications_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing, host and verification method."""
    return _as_view("verifications_long", Market(spark, data_dir).verifications)


def verifications_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide verification table and return it with its flags collapsed into summary columns."""
    wide_df = listings.verifications_wide(Market(spark, data_dir).verifications)
    return collapse_flags(
        _as_table("verifications_wide", wide_df, listings.LISTING_LAYOUT)
    )


def listing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing dimension and return it with its verification flags collapsed into summary columns."""
    market = Market(spark, data_dir)
    dimension_df = listings.listing_dimension(
        market.listings, listings.verifications_wide(market.verifications)
    )
    return collapse_flags(
        _as_table("listing_dimension", dimension_df, listings.DIMENSION_LAYOUT)
    )


def calendar_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calendar with one row per listing and date."""
    return _as_table(
        "calendar_daily", Market(spark, data_dir).daily, calendar.DAILY_LAYOUT
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text value in the listing export before and after normalization."""
    raw_df = (
        Market(spark, data_dir).raw("listings").withColumnRenamed("id", "listing_id")
    )
    unpivoted_df = raw_df.unpivot(
        "listing_id", listings.FREE_TEXT_COLUMNS, "column_name", "raw_value"
    )
    return unpivoted_df.withColumn("clean_value", tidy("raw_value"))


def clean_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host location with its parsed city, state and country, and its row count."""
    by_location = Market(spark, data_dir).listings.groupBy(
        "host_location", "host_city", "host_state", "host_country"
    )
    return by_location.agg(expr("count(*) AS row_count"))


def flag_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flag label with its position, column name and distinct listing count."""
    market = Market(spark, data_dir)
    labels_by_family = {
        amenities.AMENITY: market.logged_amenities.withColumnRenamed(
            "amenity", "label"
        ),
        listings.VERIFICATION: market.verifications.selectExpr(
            "listing_id", "host_verification AS label"
        ),
    }
    by_label = stack(labels_by_family, "family").dropna().groupBy("family", "label")
    counts_df = by_label.agg(expr("count(DISTINCT listing_id) AS listing_count"))
    named_df = with_column_names(
        with_sorted_position(counts_df, ["family"], "label"), listings.WIDE_TABLE_KEYS
    )
    return named_df.selectExpr(
        "family",
        "label",
        "int(position) AS flag_position",
        "column_name",
        "listing_count",
    )


def relabel_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``amenity_rules`` table to each change's labels and return the results with the rule applied."""
    market = Market(spark, data_dir)
    labels_df = market.changes.selectExpr(
        "listing_id", "change_at", "explode(array_compact(amenities_list)) AS raw_label"
    )
    mapping_df = match_rule_table(
        labels_df.select("raw_label").distinct(),
        "raw_label",
        market.raw("amenity_rules"),
    )
    return (
        labels_df.distinct()
        .join(prepare_skew_join_lookup(mapping_df), "raw_label")
        .selectExpr(
            "listing_id",
            "change_at",
            "raw_label",
            "explode(new_labels) AS amenity",
            "rule_no",
        )
    )
