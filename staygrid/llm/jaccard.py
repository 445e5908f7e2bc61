"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings (Rong et al., 2013).

Two similar sets share a prefix shingle under *every* global ordering of the shingles. The first ordering, by corpus
frequency, generates candidate pairs. The others are pseudo-random, and only pairs that pass all of these
filters are verified.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from staygrid.functions.text import quoted
from staygrid.llm.arrays import (
    sizes_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    mix64,
)
from staygrid.llm.shingles import find_candidate_sets, summarize_sets
from staygrid.llm.tables import column, materialize_ids
from staygrid.llm.tiles import aggregate_items, link_in_tiles, with_components
from staygrid.runtime import materialize_as_table, repartition_small_scan

BLOCK_SETS = 1_024
BLOCK_SHINGLES = 400_000

_CELLS_PER_CHUNK = 1 << 22

RaggedArray = tuple[np.ndarray, np.ndarray]


def _incidence_matrix(lists: RaggedArray, vocabulary: np.ndarray) -> np.ndarray:
    """Build a binary matrix marking which entries of the sorted ``vocabulary`` each list contains."""
    values, sizes = lists
    in_range = np.flatnonzero((values >= vocabulary[0]) & (values <= vocabulary[-1]))
    vocab_indices = np.searchsorted(vocabulary, values[in_range])
    in_vocab = vocabulary[vocab_indices] == values[in_range]
    matrix = np.zeros((len(sizes), len(vocabulary)), np.float32)
    matrix[parent_indices(sizes)[in_range[in_vocab]], vocab_indices[in_vocab]] = 1
    return matrix


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size for every pair of left and right lists."""
    vocabulary = np.intersect1d(left[0], right[0])
    counts = np.zeros((len(left[1]), len(right[1])), np.int64)
    chunk_size = _CELLS_PER_CHUNK // max(counts.shape)
    for start in range(0, len(vocabulary), chunk_size):
        chunk = vocabulary[start : start + chunk_size]
        counts += (
            _incidence_matrix(left, chunk) @ _incidence_matrix(right, chunk).T
        ).astype(np.int64)
    return counts


def _get_prefixes(sets: pa.Table, order: int) -> RaggedArray:
    """Return each set's prefix under one global ordering. Order 0 is the stored ordering, by frequency."""
    shingles, sizes = flatten(sets["shared"])
    if order:
        shingles = shingles[
            np.lexsort((mix64(mix64(shingles + order)), parent_indices(sizes)))
        ]
    prefix_lengths = sets["prefix"].to_numpy()
    return (
        shingles[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)],
        prefix_lengths,
    )


def candidate_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction, orders: int
) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and the prefix filter under every ordering."""
    sizes = left["size"].to_numpy()[:, None], right["size"].to_numpy()
    is_candidate = (
        np.minimum(*sizes) * threshold.denominator
        >= np.maximum(*sizes) * threshold.numerator
    )
    for order in range(orders):
        if is_candidate.any():
            is_candidate &= (
                _intersection_sizes(
                    _get_prefixes(left, order), _get_prefixes(right, order)
                )
                > 0
            )
    return is_candidate


def _similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction, orders: int
) -> np.ndarray:
    pair_mask = left["item"].to_numpy()[:, None] != right["item"].to_numpy()
    if pair_mask.any():
        pair_mask &= candidate_pairs(left, right, threshold, orders)
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    if len(rows):
        left, right = left.take(rows), right.take(columns)
        intersection = _intersection_sizes(
            flatten(left["shared"]), flatten(right["shared"])
        )
        union = (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection
        )
        pair_mask[np.ix_(rows, columns)] &= (
            intersection * threshold.denominator >= union * threshold.numerator
        )
    return pair_mask


def jaccard_join(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    orders: int = 3,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the key, ``n_shingles``, ``component_id`` (the minimum key in the connected
    component) and ``n_links`` (the number of other rows linked directly, including exact duplicates). Other columns
    are ignored. ``count_links=False`` omits ``n_links`` and avoids quadratic time on large near-duplicate clusters.

    Words are split on ASCII whitespace, with A-Z lowercased, and texts are never truncated. A null or blank text
    has no shingles and no links. The threshold is inclusive. Repeated rows count as exact duplicates of each other.
    A row with a null key is linked like any other, but its key is never chosen as the component ID.
    Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = repartition_small_scan(
        documents.select(
            column(key).alias("id"), column(text).cast("string").alias("text")
        ),
        "id",
    )

    members, common_shingles = summarize_sets(texts, shingle_words)
    items = materialize_as_table(aggregate_items(members, "size"))
    sets = materialize_as_table(
        find_candidate_sets(texts, items, common_shingles, shingle_words, ratio)
    )
    postings = sets.selectExpr(
        "item",
        f"greatest(1 / {block_sets}, size(shared) / {BLOCK_SHINGLES}) AS weight",
        "explode(slice(shared, 1, int(prefix))) AS key",
    )
    links = link_in_tiles(
        sets,
        postings,
        partial(_similar_pairs, threshold=ratio, orders=orders),
        count_links,
    )
    result = with_components(members, items, links).select(
        col("id").alias(key), col("size").alias("n_shingles"), "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the document with the minimum key in each ``jaccard_join`` component, preserving all columns.

    Rows with the same key and text are deduplicated. Rows that share only a key, including a null key, are kept or
    dropped together: they are kept if any of them is a component's representative. Texts without words are kept.
    """
    components = jaccard_join(documents, key, text, count_links=False, **options)
    key_stats = components.groupBy(column(key).alias("id")).agg(
        bool_or(column(key).eqNullSafe(col("component_id"))).alias("leads"),
        expr("count(*) AS row_count"),
    )
    duplicate_keys = materialize_as_table(
        key_stats.filter("NOT leads OR row_count > 1")
    )

    def join_on_key(ids: DataFrame, how: str) -> DataFrame:
        materialized_ids = materialize_ids(ids.select("id"))
        return documents.join(
            materialized_ids,
            documents[quoted(key)].eqNullSafe(materialized_ids["id"]),
            how,
        )

    unique_docs = join_on_key(duplicate_keys, "anti")
    keys_to_dedup = duplicate_keys.filter("leads")
    return (
        unique_docs
        if keys_to_dedup.isEmpty()
        else unique_docs.union(
            join_on_key(keys_to_dedup, "semi").dropDuplicates([key, text])
        )
    )
