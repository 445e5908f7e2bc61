"""Cluster listings into market segments by their amenities."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from staygrid.operators.regression import collect_token_counts, with_features
from staygrid.runtime import materialize
from staygrid.sources.warehouse import Warehouse

PROFILE_TABLE = "segment_profiles"


def _cluster(distinct_sets: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Cluster amenity sets with k-means, or assign all to segment 0 if there are at most ``num_segments`` sets."""
    if distinct_sets.count() <= num_segments:
        return distinct_sets.selectExpr("*", "0 AS segment")
    vectors = with_features(
        distinct_sets,
        "amenities",
        list(collect_token_counts(distinct_sets, "amenities")),
    )
    model = KMeans(
        k=num_segments, seed=seed, weightCol="listings", predictionCol="segment"
    ).fit(vectors)
    return materialize(model.transform(vectors).drop("features"))


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with one set from the segment that has the most sets."""
    for _ in range(num_segments):
        set_counts = dict(assignments.groupBy("segment").count().collect())
        empty_segments = sorted(set(range(num_segments)) - set(set_counts))
        if not empty_segments or max(set_counts.values(), default=0) < 2:
            break
        set_to_move = (
            assignments.filter(f"segment = {max(set_counts, key=set_counts.get)}")
            .agg(F.max("amenities"))
            .first()[0]
        )
        segment = when(
            col("amenities") == lit(set_to_move), empty_segments[0]
        ).otherwise(col("segment"))
        assignments = assignments.withColumn("segment", segment)
    return assignments


def listing_segments(
    warehouse: Warehouse, amenity_sets: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each listing's k-means segment and its squared distance to the segment's centroid.

    Identical sets are deduplicated and weighted by listing count. Writes the ``segment_profiles`` table, with each
    segment's size and the share of its listings that offer each amenity; those shares form its centroid.
    """
    members = materialize(amenity_sets)
    distinct_sets = materialize(
        members.groupBy("amenities").agg(expr("count(*) AS listings"))
    )
    assignments = _fill_empty_segments(
        _cluster(distinct_sets, num_segments, seed), num_segments
    )

    exploded = assignments.selectExpr("*", "explode(amenities) AS amenity")
    segment_sizes = assignments.groupBy("segment").agg(
        expr("sum(listings) AS segment_size")
    )
    warehouse.replace(
        PROFILE_TABLE,
        exploded.groupBy("segment", "amenity")
        .agg(expr("sum(listings) AS listing_count"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr(
            "segment",
            "segment_size",
            "amenity",
            "listing_count / segment_size AS share",
        ),
    )
    profiles = warehouse.read(PROFILE_TABLE)

    squared_norms = profiles.groupBy("segment").agg(
        expr("sum(share * share) AS squared_norm")
    )
    return (
        members.join(assignments, "amenities")
        .selectExpr("listing_id", "segment", "explode(amenities) AS amenity")
        .join(profiles, ["segment", "amenity"])
        .groupBy("listing_id", "segment")
        .agg(expr("int(count(*)) AS amenity_count"), expr("sum(share) AS overlap"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "listing_id",
            "amenity_count",
            "segment",
            "greatest(amenity_count - 2 * overlap + squared_norm, 0D) AS squared_distance",
        )
    )
