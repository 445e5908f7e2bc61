"""Compute link counts and connected components from blocking keys without materializing candidate pairs.

Identical rows are deduplicated into one *item*. Items that share a key are candidates. Items with the same minimum
candidate (the *pivot*), as is typical of near duplicates, form a group (``party``), which is split into blocks of
bounded weight. Two blocks that share a key form a *tile*, which is compared as a matrix in one call. Each pair of
items belongs to exactly one tile, however many keys it shares, so links can be counted per tile, and each tile
returns one row per linked item.

Counting links is quadratic in the size of a near-duplicate group. Computing only components avoids this: members of
a large group are first compared with its pivot, and those connected to it skip further comparisons with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, xxhash64, zeroifnull

from staygrid.operators.components import find_connected_components
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import materialize_as_table

TileComparator = Callable[[pa.Table, pa.Table], np.ndarray]

# Maximum number of splits per block when splitting only to increase parallelism.
_FINEST_CUT = 12


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add ``blocks``, the block count of each item's ``party``, and ``block``, the item's block index.

    Groups too small to give every task a tile of full blocks are split into smaller blocks.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks_sql = f"ceil(greatest(sum(weight), least(sum(weight) * {_FINEST_CUT}, {math.isqrt(2 * num_partitions)})))"
    block_counts = members.groupBy("party").agg(
        expr(f"bigint({num_blocks_sql}) AS blocks")
    )
    joined = members.join(prepare_skew_join_lookup(block_counts), "party")
    return materialize_as_table(
        joined.withColumn("block", expr("pmod(xxhash64(item), blocks)"))
    )


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign each block to its own diagonal tile and add the group's pivot to that tile."""
    assignments = members.selectExpr(
        "stack(2, item, party) AS item", "xxhash64(party, block) AS low"
    ).distinct()
    return assignments.selectExpr("*", "low AS high", "true AS is_left")


def _regroup_connected_items(
    members: DataFrame, diagonal_links: DataFrame
) -> DataFrame:
    """Move items connected to the pivot in their diagonal tile to a separate group flagged ``is_settled``."""
    connected = diagonal_links.selectExpr(
        "item", "key AS party", "true AS is_settled"
    ).distinct()
    flagged = (
        members.select("item", "weight", "party")
        .join(connected, ["item", "party"], "left")
        .fillna(False)
    )
    return _assign_blocks(flagged.withColumn("party", xxhash64("party", "is_settled")))


def _assign_candidate_tiles(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return the tiles (``low`` and ``high`` block) where each item may have a candidate, and its side in each."""
    member_postings = postings.select("item", "key").join(members, "item")
    key_blocks = member_postings.selectExpr(
        "key", "party AS other", "block AS first", "block AS last"
    )
    range_aggs = expr("min(first) AS first"), expr("max(last) AS last")
    return (
        member_postings.join(key_blocks.groupBy("key", "other").agg(*range_aggs), "key")
        .filter("NOT (is_settled AND party = other)")
        .groupBy("item", expr("xxhash64(party, block) AS own"), "other")
        .agg(*range_aggs)
        .selectExpr(
            "item",
            "own",
            "explode(transform(sequence(first, last), block -> xxhash64(other, block))) AS met",
        )
        .selectExpr(
            "item",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
            "own <= met AS is_left",
        )
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def _find_linked_rows(
    tile: pa.Table, compare: TileComparator
) -> tuple[np.ndarray, np.ndarray]:
    if tile["low"][0] == tile["high"][0]:
        return np.nonzero(np.triu(compare(tile, tile), 1))
    is_left = tile["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    if not (len(left) and len(right)):
        return left[:0], right[:0]
    rows, columns = np.nonzero(compare(tile.take(left), tile.take(right)))
    return left[rows], right[columns]


def _link_tile(tile: pa.Table, compare: TileComparator) -> pa.Table:
    """Return each linked item's link count in the tile (``partners``) and its component's minimum item (``key``)."""
    tile = tile.take(np.argsort(tile["item"].to_numpy()))
    src, dst = _find_linked_rows(tile, compare)
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(items), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = items[_label_components(len(items), src, dst)]
    is_linked = link_counts > 0
    return pa.table(
        {
            "item": items[is_linked],
            "partners": link_counts[is_linked],
            "key": roots[is_linked],
        }
    )


def link_in_tiles(
    items: DataFrame,
    postings: DataFrame,
    compare: TileComparator,
    count_links: bool = True,
) -> DataFrame:
    """Compare items that share a key and return their links for ``with_components``.

    ``items`` has ``item``, ``copies`` and any columns that ``compare`` needs to build a boolean matrix of links
    between the rows of two tables. ``postings`` has distinct pairs of ``item`` and ``key``, plus the item's
    ``weight``: the fraction of a block that it occupies. If ``count_links`` is false, the components are the same
    but the link counts are not meaningful.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, compare)

    def compute_links(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(items, "item").groupBy("low", "high")
        return materialize_as_table(
            tiles.applyInArrow(process_tile, "item long, partners long, key long")
        )

    key_stats = postings.groupBy("key").agg(
        expr("min(item) AS least"), expr("count(*) AS holders")
    )
    shared_postings = materialize_as_table(
        postings.join(
            prepare_skew_join_lookup(key_stats.filter("holders > 1").drop("holders")),
            "key",
        )
    )
    # Cast weights to decimal so that their sum does not depend on row order.
    by_item = shared_postings.groupBy(
        "item", col("weight").cast("decimal(18, 9)").alias("weight")
    )
    members = _assign_blocks(
        by_item.agg(expr("min(least) AS party"), expr("false AS is_settled"))
    )

    multi_block_members = members.filter("blocks > 1")
    if count_links or multi_block_members.isEmpty():
        return compute_links(_assign_candidate_tiles(shared_postings, members))
    diagonal_links = compute_links(_assign_diagonal_tiles(multi_block_members))
    return diagonal_links.union(
        compute_links(
            _assign_candidate_tiles(
                shared_postings, _regroup_connected_items(members, diagonal_links)
            )
        )
    )


def aggregate_items(members: DataFrame, *constant_cols: str) -> DataFrame:
    """Return one row per non-null ``item``, with its ``constant_cols``, row count (``copies``) and ``least_id``."""
    by_item = members.filter("item IS NOT NULL").groupBy("item", *constant_cols)
    return by_item.agg(expr("count(*) AS copies"), expr("min(id) AS least_id"))


def with_components(
    members: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows with an ``id`` and an ``item``. Null items have no links."""
    link_counts = links.groupBy("item").agg(expr("sum(partners) AS partners"))
    item_roots = materialize_as_table(
        items.join(link_counts, "item", "left")
        .join(find_connected_components(links), "item", "left")
        .selectExpr(
            "item",
            "least_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "nvl(root, item) AS root",
        )
    )
    component_ids = item_roots.groupBy("root").agg(
        expr("min(least_id) AS component_id")
    )
    labels = item_roots.join(prepare_skew_join_lookup(component_ids), "root").select(
        "item", "n_links", "component_id"
    )
    return members.join(labels, "item", "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )
