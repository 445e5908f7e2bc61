"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, and a single 40-item basket repeated across many rows has a trillion
frequent subsets. This module uses a level-wise bitmap search instead (Zaki, 2000): rows are grouped into blocks
of 64, one bitmap per block marks the rows containing an itemset, and a larger itemset's bitmap is the AND of two.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from staygrid.operators.stacking import union_all
from staygrid.runtime import materialize, materialize_as_table


def _build_singleton_itemsets(indexed_df: DataFrame) -> DataFrame:
    return (
        indexed_df.selectExpr("number", "explode(items) AS item")
        .groupBy(expr("number div 64 AS block"), "item")
        .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS holders"))
        .selectExpr("block", "array_repeat(item, 0) AS prefix", "item", "holders")
    )


def _generate_candidates(frequent_df: DataFrame) -> DataFrame:
    """Merge pairs of frequent itemsets that differ only in their last item; no other candidate can be frequent."""
    suffixes = expr("sort_array(collect_list(struct(item, holders))) AS endings")
    return (
        materialize(frequent_df.groupBy("block", "prefix").agg(suffixes))
        .selectExpr("*", "posexplode(endings) AS (place, first)")
        .selectExpr("*", "explode(slice(endings, place + 2, size(endings))) AS second")
        .selectExpr(
            "block",
            "array_append(prefix, first.item) AS prefix",
            "second.item AS item",
            "first.holders & second.holders AS holders",
        )
        .filter("holders != 0")
    )


def frequent_itemsets(
    baskets_df: DataFrame, min_support: float, max_size: int
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items whose support is at least ``min_support``.

    ``baskets_df`` needs an ``items`` array without nulls. Returns sorted ``items``, ``count`` and ``support``.
    """
    # The generated IDs are nondeterministic, so materialize them before anything depends on them.
    indexed_df = materialize(
        baskets_df.withColumn("number", monotonically_increasing_id())
    )
    total = indexed_df.count()
    min_count = math.ceil(Fraction(str(min_support)) * total)

    candidates_df = _build_singleton_itemsets(indexed_df)
    levels = []
    for size in range(1, max_size + 1):
        counts_df = candidates_df.groupBy("prefix", "item").agg(
            expr("sum(bit_count(holders)) AS count")
        )
        levels.append(materialize_as_table(counts_df.filter(col("count") >= min_count)))
        if size < max_size:
            candidates_df = _generate_candidates(
                candidates_df.join(levels[-1], ["prefix", "item"], "left_semi")
            )
    return union_all(levels).selectExpr(
        "array_append(prefix, item) AS items", "count", f"count / {total} AS support"
    )
