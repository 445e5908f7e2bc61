"""Find similar listings and duplicate listings of the same property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, expr, lower

from staygrid.functions.parsing import label_list
from staygrid.functions.text import tidy
from staygrid.models.listings import filter_listings_with_id, listing_neighborhoods
from staygrid.operators.components import find_connected_components
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.relabel import relabel_set
from staygrid.operators.similarity import similar_sets
from staygrid.runtime import materialize

# Smaller amenity sets are too common to distinguish a listing.
MIN_AMENITIES = 10

# Approximate number of listings per tile when expanding an amenity set into listing pairs.
TILE_SIZE = 500


def similar_listing_pairs(
    amenity_sets: DataFrame,
    listings: DataFrame,
    threshold: float = 0.8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all same-neighborhood listing pairs whose amenity Jaccard similarity is at least ``threshold``.

    Identical sets are deduplicated before the similarity join. Only matches are expanded back into listings, tile
    by tile, so that the pairs of a heavily duplicated set, which are all in the output, are spread across tasks.
    """
    blocking_keys = ["host_neighborhood"]
    members = materialize(
        amenity_sets.filter(array_size("amenities") >= MIN_AMENITIES)
        .join(listing_neighborhoods(listings), "listing_id")
        .withColumnRenamed("amenities", "elements")
    )
    distinct_sets = materialize(
        members.groupBy(*blocking_keys, "elements").agg(
            expr("min(listing_id) AS set_id"),
            expr("count(*) AS copies"),
            expr(f"ceil(count(*) / {tile_size}) AS tiles"),
        )
    )
    exact_matches = distinct_sets.filter("copies > 1").selectExpr(
        "set_id AS set_id_a",
        "set_id AS set_id_b",
        *blocking_keys,
        "size(elements) AS shared_count",
        "1D AS similarity",
    )
    matches = similar_sets(distinct_sets, blocking_keys, threshold).unionByName(
        exact_matches
    )

    tiled = members.join(distinct_sets, [*blocking_keys, "elements"]).selectExpr(
        "*", "pmod(xxhash64(listing_id), tiles) AS tile"
    )
    for side in "ab":
        tiles = distinct_sets.selectExpr(
            f"set_id AS set_id_{side}",
            f"explode(sequence(0, tiles - 1)) AS tile_{side}",
        )
        matches = matches.join(tiles, f"set_id_{side}")
    num_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side in "ab":
        tile_keys = [f"set_id_{side}", f"tile_{side}"]
        tile_listings = tiled.select("set_id", "tile", "listing_id").toDF(
            *tile_keys, f"listing_{side}"
        )
        matches = matches.repartition(num_partitions, *tile_keys).join(
            tile_listings, tile_keys
        )
    return matches.filter("set_id_a != set_id_b OR listing_a < listing_b").selectExpr(
        "least(listing_a, listing_b) AS listing_a",
        "greatest(listing_a, listing_b) AS listing_b",
        *blocking_keys,
        "shared_count",
        "similarity",
    )


def duplicate_listing_groups(raw_listings: DataFrame) -> DataFrame:
    """Return each listing's group of suspected duplicates, identified by its minimum id, and the group size.

    Two rows are linked if they have the same host and name, or the same neighborhood and amenity set.
    """
    normalized = filter_listings_with_id(raw_listings).select(
        "listing_id",
        "host_id",
        lower(tidy("listing_name")).alias("name"),
        tidy("neighborhood").alias("neighborhood"),
        label_list("amenities").alias("labels"),
    )
    name_key_sql = "if(host_id IS NOT NULL AND name IS NOT NULL, to_json(struct(host_id, name)), NULL)"
    is_distinctive_sql = f"neighborhood IS NOT NULL AND size(labels) >= {MIN_AMENITIES}"
    amenity_key_sql = (
        f"if({is_distinctive_sql}, to_json(struct(neighborhood, labels)), NULL)"
    )
    memberships = (
        normalized.withColumn("labels", relabel_set("labels"))
        .selectExpr(
            "listing_id AS item",
            f"stack(2, {name_key_sql}, {amenity_key_sql}) AS traits",
        )
        .filter("traits IS NOT NULL")
        .selectExpr("item", "sha2(traits, 256) AS key")
    )
    components = find_connected_components(memberships).toDF("listing_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    return (
        normalized.select("listing_id")
        .distinct()
        .join(components, "listing_id", "left")
        .selectExpr("listing_id", "coalesce(group_id, listing_id) AS group_id")
        .join(prepare_skew_join_lookup(group_sizes), "group_id", "left")
        .selectExpr("listing_id", "group_id", "coalesce(group_size, 1) AS group_size")
    )
