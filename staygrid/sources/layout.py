"""Physical table layout: directory partitioning and sort order within files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staygrid.functions.text import quoted
from staygrid.operators.flags import get_flags
from staygrid.runtime import collect_at_most

DEFAULT_BUCKETS = 8
MAX_PARTITIONS = 200_000

# Helper column names contain a hyphen, so they cannot collide with flag columns.
SLICE = "write-slice"

# With a year of monthly partitions, this gives every shuffle task about two slices.
_TASKS_PER_SLICE = 6


@dataclass(frozen=True)
class Layout:
    """Partition directories named ``<partition_name>=<partition_value>``, with files sorted by ``cluster_by``.

    ``partition_value`` is an integer SQL expression. With ``prearranged``, the input is already clustered
    and sorted this way and is written without another shuffle.
    """

    cluster_by: Sequence[str] = ()
    partition_name: str | None = None
    partition_value: str | None = None
    prearranged: bool = False

    @classmethod
    def monthly(
        cls, column: str, *cluster_by: str, prearranged: bool = False
    ) -> Layout:
        """Partition by the month (``yyyymm``) of a date or timestamp column. Nulls go to partition 0."""
        month_expr = f"coalesce(year({column}) * 100 + month({column}), 0)"
        return cls(cluster_by, f"{column}_month", month_expr, prearranged)

    @classmethod
    def bucketed(
        cls, column: str, *cluster_by: str, buckets: int = DEFAULT_BUCKETS
    ) -> Layout:
        """Hash-partition into a fixed number of buckets by ``column``, which is also the leading sort key."""
        return cls(
            (column, *cluster_by),
            f"{column}-bucket",
            f"pmod(xxhash64({column}), {buckets})",
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``. An unpartitioned table has only partition 0."""
        partition_values = df.selectExpr(self.partition_value or "0").distinct()
        return {
            value
            for (value,) in collect_at_most(
                partition_values, MAX_PARTITIONS, "partitions"
            )
        }

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the shuffle key for the write, which groups a subset of the keys in one partition.

        Each task then writes a few large files, whereas shuffling by key alone would produce one small file
        per task and partition.
        """
        key = self.cluster_by[0]
        if not self.partition_name:
            return df.selectExpr("*", f"hash({key}) AS {quoted(SLICE)}")
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = max(shuffle_partitions // _TASKS_PER_SLICE, 1)
        return df.selectExpr(
            "*",
            f"hash({self.partition_value}, pmod(hash({key}), {num_slices})) AS {quoted(SLICE)}",
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows into write order: partition value, then clustering columns."""
        partition_exprs = [expr(self.partition_value)] if self.partition_name else []
        return (
            df.sortWithinPartitions(*partition_exprs, *self.cluster_by)
            if partition_exprs or self.cluster_by
            else df
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. AQE coalesces small slices and splits skewed ones."""
        if not self.cluster_by:
            return df.hint("rebalance")
        return self.sort(self._with_slice(df).hint("rebalance", col(SLICE)).drop(SLICE))

    def arrange(self, df: DataFrame, *outer_partition_cols: str) -> DataFrame:
        """Prepare ``df`` for writing and add the partition column, which nests under ``outer_partition_cols``."""
        if self.cluster_by and not self.prearranged:
            df = self.cluster(df)
        if not self.partition_name:
            return df
        df = df.selectExpr(
            "*", f"{self.partition_value} AS {quoted(self.partition_name)}"
        )
        if get_flags(df):
            return df
        # Spark replaces the earlier sort with this one, which avoids evaluating the partition expression per comparison.
        return df.sortWithinPartitions(
            *outer_partition_cols, self.partition_name, *self.cluster_by
        )
