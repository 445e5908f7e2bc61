"""Find near-duplicate vectors with cross-polytope LSH and verify them by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from staygrid.llm.arrays import flatten, list_array, slice_by_size
from staygrid.llm.cross_polytope import (
    NUM_AXES,
    SKETCH_WORDS,
    CrossPolytopeLSH,
    plan_lsh,
    max_hamming_distance,
    unit_rows,
)
from staygrid.llm.tables import column, materialize_ids
from staygrid.llm.tiles import aggregate_items, link_in_tiles, with_components
from staygrid.runtime import materialize_as_table

BLOCK_VECTORS = 1_024
# Buckets with more entries than this skip the sketch filter and go straight to tiled comparison.
LARGE_BUCKET_THRESHOLD = 256

_VALUES_PER_CHUNK = 1 << 16
# Allows for floating-point error when a cosine similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 4 * np.finfo(np.float64).eps


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the row indices and unit vectors of each group."""
    values, dims = flatten(vectors)
    groups = {}
    for dim in np.unique(dims).tolist():
        has_dim = dims == dim
        groups[dim] = np.flatnonzero(has_dim), unit_rows(
            values[np.repeat(has_dim, dims)].reshape(-1, dim)
        )
    return groups


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashing: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(
            np.maximum(batch["vector"].value_lengths().to_numpy(), NUM_AXES),
            _VALUES_PER_CHUNK,
        ):
            for rows, unit_vectors in _group_by_dimension(
                batch["vector"][chunk]
            ).values():
                fields = {
                    "sketch": hashing.sketches(unit_vectors),
                    "keys": hashing.buckets(unit_vectors),
                }
                lists = {
                    name: list_array(arr.ravel(), np.full(len(rows), arr[0].size))
                    for name, arr in fields.items()
                }
                yield pa.record_batch(
                    {"item": batch["item"][chunk].take(rows), **lists}
                )


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    is_similar = np.zeros((len(left), len(right)), bool)
    right_groups = _group_by_dimension(right["vector"])
    for dim, (left_rows, left_vectors) in _group_by_dimension(left["vector"]).items():
        if dim in right_groups:
            right_rows, right_vectors = right_groups[dim]
            is_similar[np.ix_(left_rows, right_rows)] = (
                left_vectors @ right_vectors.T >= threshold - _ROUNDING_TOLERANCE
            )
    return is_similar


def _get_candidate_postings(
    items: DataFrame, hashing: CrossPolytopeLSH, threshold: float
) -> DataFrame:
    """Return the buckets each item shares with an item of similar sketch. Only sketches are shuffled, not vectors."""
    schema = "item long, sketch array<long>, keys array<long>"
    hashed_df = items.select("item", "vector").mapInArrow(
        partial(_hash_vectors, hashing=hashing), schema
    )
    sketch_exprs = [f"sketch[{word}] AS bits{word}" for word in range(SKETCH_WORDS)]
    postings = (
        materialize_as_table(hashed_df)
        .selectExpr("item", *sketch_exprs, "posexplode(keys) AS (place, key)")
        .selectExpr("* EXCEPT (place)", f"place % {hashing.probes} = 0 AS is_home")
    )
    large_buckets = materialize_ids(
        postings.groupBy("key")
        .count()
        .filter(f"count > {LARGE_BUCKET_THRESHOLD}")
        .select("key")
    )

    distance = " + ".join(
        f"bit_count(a.bits{word} ^ b.bits{word})" for word in range(SKETCH_WORDS)
    )
    is_candidate = f"(a.is_home OR b.is_home) AND a.item != b.item AND {distance} <= {max_hamming_distance(threshold)}"
    filtered_postings = (
        postings.join(large_buckets, "key", "anti")
        .repartition("key")
        .groupBy("key")
        .agg(collect_list(struct(*postings.drop("key").columns)).alias("held"))
        .selectExpr("key", "held", "filter(held, a -> a.is_home) AS homes")
        .selectExpr(
            "key",
            f"explode(filter(held, a -> exists(if(a.is_home, held, homes), b -> {is_candidate})).item) AS item",
        )
    )
    return filtered_postings.unionByName(
        postings.join(large_buckets, "key", "semi").select("key", "item")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def link_embeddings(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``.

    Returns one row per input row: the key, ``n_links`` (the number of directly linked rows, including exact
    duplicates), ``component_id`` (the minimum key in its connected component) and ``kept`` (whether that is the
    row's own key). Other columns are ignored. Pairs below the threshold are never linked. Recall is about
    ``recall`` for pairs exactly at the threshold, regardless of table size, and higher for more similar pairs.

    A vector that is null, empty or zero, or contains a null or non-finite value, is never linked. Vectors of
    different dimensions never link to each other. Repeated rows count as exact duplicates. A row with a null key
    is linked normally, but its key is never chosen as a component id. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    vectors_df = embeddings.select(
        column(key).alias("id"), column(vector).alias("vector")
    )
    members = vectors_df.withColumn(
        "item", when(_is_finite_nonzero(col("vector")), xxhash64("vector"))
    )
    items = materialize_as_table(aggregate_items(members, "vector"))

    lsh = plan_lsh(items.count(), threshold, recall, seed)
    postings = _get_candidate_postings(items, lsh, threshold).withColumn(
        "weight", lit(1 / block_vectors)
    )
    compare = partial(_find_similar_pairs, threshold=threshold)
    links = link_in_tiles(
        items.drop("least_id"), materialize_as_table(postings), compare
    )
    return with_components(members, items, links).select(
        col("id").alias(key),
        "n_links",
        "component_id",
        expr("id <=> component_id AS kept"),
    )
