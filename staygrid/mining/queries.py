"""Predefined data mining queries over the listings and labels in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staygrid.mining import bundles, labels, listings, segments
from staygrid.models.market import Market
from staygrid.sources.warehouse import Warehouse


def similar_listing_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of listings in the same neighborhood with nearly identical amenities."""
    market = Market(spark, data_dir)
    return listings.similar_listing_pairs(
        market.amenity_sets, market.listings, threshold
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing ids that appear to be the same property, including transitive matches."""
    return listings.duplicate_listing_groups(Market(spark, data_dir).raw("listings"))


def amenity_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of amenity labels and suggest a canonical spelling for each group."""
    return labels.group_spelling_variants(Market(spark, data_dir).changes)


def amenity_synonym_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonymous labels as candidates for new standardization rules."""
    return labels.suggest_synonyms(Market(spark, data_dir).changes)


def frequent_amenity_bundles(
    spark: SparkSession, data_dir: str, least_support: float = 0.15
) -> DataFrame:
    """Return frequent bundles of two to four amenities, with their lift."""
    return bundles.frequent_bundles(Market(spark, data_dir).amenity_sets, least_support)


def listing_segments(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Assign each listing to a market segment based on its amenities."""
    warehouse = Warehouse.scratch(spark, "listing_segments")
    return segments.listing_segments(
        warehouse, Market(spark, data_dir).amenity_sets, count
    )
