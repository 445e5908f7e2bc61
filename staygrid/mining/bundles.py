"""Frequent itemset mining for amenities that are often offered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, product

from staygrid.operators.itemsets import frequent_itemsets


def frequent_bundles(
    amenity_sets: DataFrame, least_support: float = 0.15, largest: int = 4
) -> DataFrame:
    """Return each bundle of two to ``largest`` amenities with support of at least ``least_support``, and its lift."""
    baskets = amenity_sets.selectExpr("amenities AS items")
    itemsets = frequent_itemsets(baskets, least_support, largest).selectExpr(
        "items AS amenities",
        "size(items) AS bundle_size",
        "count AS listing_count",
        "support",
    )
    item_support = itemsets.filter("bundle_size = 1").selectExpr(
        "amenities[0] AS amenity", "support AS own_support"
    )
    return (
        itemsets.filter("bundle_size > 1")
        .selectExpr("*", "explode(amenities) AS amenity")
        .join(item_support, "amenity")
        .groupBy(*itemsets.columns)
        .agg((col("support") / product("own_support")).alias("lift"))
    )
