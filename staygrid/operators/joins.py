"""Join helpers for skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from staygrid.functions.text import quoted
from staygrid.runtime import local_table

COPIES_PER_TASK = 1_000
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000


def prepare_skew_join_lookup(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame that may have skewed keys.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle. A join
    would reuse the partitioning of an aggregate grouped by the join key, so this forces a separate shuffle.
    """
    return lookup_df.hint("rebalance")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    copies_per_task: int = COPIES_PER_TASK,
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, "left")``, salting the keys that are skewed on the right side.

    AQE can split only the left side of a left join, so a single task would produce all the output
    for a key with many right rows. For the hottest keys, right rows are distributed round-robin
    across salts and left rows are replicated to every salt. Other keys are joined unsalted. Salting
    adds a shuffle, into ``tasks`` partitions if specified.
    """
    hot_keys_df = (
        right.groupBy(key)
        .count()
        .filter(f"count > {copies_per_task} AND {quoted(key)} IS NOT NULL")
    )
    hot_keys = hot_keys_df.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
    if not hot_keys:
        return left.join(right, key, "left")

    salt_counts = [
        (value, min(math.ceil(count / copies_per_task), MAX_SALTS))
        for value, count in hot_keys
    ]
    schema = f"{quoted(key)} {right.schema[key].dataType.simpleString()}, _salts int"
    salt_counts_df = broadcast(local_table(left.sparkSession, salt_counts, schema))

    # Order by row hash within each input partition so salt assignment is deterministic across task retries.
    row_hash = xxhash64(*map(quoted, right.columns))
    row_index = row_number().over(
        Window.partitionBy(key, "_input").orderBy(row_hash)
    ) + col("_input")
    salted_right_df = (
        right.withColumn("_input", spark_partition_id())
        .join(salt_counts_df, key, "left")
        .withColumn("_salt", zeroifnull(pmod(row_index, "_salts")))
        .drop("_input", "_salts")
    )
    replicated_left_df = left.join(salt_counts_df, key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    if tasks:
        replicated_left_df = replicated_left_df.repartition(tasks, key, "_salt")
    return replicated_left_df.join(
        salted_right_df.hint("merge"), [key, "_salt"], "left"
    ).drop("_salt")
