"""Connected components of items linked directly or transitively by shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import materialize


def _link_to_min_item(members_df: DataFrame) -> DataFrame:
    """Add the minimum ``item`` per ``hub`` to each row as ``least``."""
    return members_df.join(
        prepare_skew_join_lookup(
            members_df.groupBy("hub").agg(expr("min(item) AS least"))
        ),
        "hub",
    )


def _run_star_iteration(edges_df: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014) on edges from larger to smaller items."""
    neighbors_df = edges_df.selectExpr(
        "stack(2, item, parent, parent, item) AS (hub, item)"
    )
    large_star_df = (
        _link_to_min_item(neighbors_df)
        .filter("item > hub")
        .selectExpr("item AS hub", "least(hub, least) AS item")
    )
    return (
        _link_to_min_item(large_star_df)
        .selectExpr("if(item = least, hub, item) AS item", "least AS parent")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root item has exactly one parent and that parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, item, true, parent, false) AS (item, has_parent)"
    )
    status_df = endpoints_df.groupBy("item").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS is_unsettled")
    )
    return status_df.filter("is_unsettled").isEmpty()


def find_connected_components(memberships_df: DataFrame) -> DataFrame:
    """Given ``item`` and ``key`` pairs, map each non-root item to ``root``, the minimum item in its component.

    Items that share a key are linked to its minimum item rather than pairwise, so the edge count is linear in
    the number of items per key. The iteration count grows logarithmically with the longest path.
    """
    members_df = materialize(memberships_df.selectExpr("item", "key AS hub"))
    edges_df = materialize(
        _link_to_min_item(members_df)
        .filter("item > least")
        .selectExpr("item", "least AS parent")
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_run_star_iteration(edges_df))
    return edges_df.withColumnRenamed("parent", "root")
