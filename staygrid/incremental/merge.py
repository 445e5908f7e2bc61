"""Merge rows into stored tables. Write volume scales with the batch size, not the table size."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from staygrid.incremental.compaction import fold_recent_merges
from staygrid.operators.flags import new_flag_defaults, align_flag_names
from staygrid.operators.ordering import latest_per_key
from staygrid.runtime import materialize_as_table, temporary_tables
from staygrid.sources.warehouse import Warehouse


@contextmanager
def one_batch(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Open a transaction and drop its temporary tables on exit."""
    with temporary_tables(warehouse.spark), warehouse.transaction() as draft:
        yield draft


def append_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Append rows to a table that receives many small batches, compacting periodically."""
    warehouse.append(name, rows)
    fold_recent_merges(warehouse, name)


def replace_keys(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    *keys: DataFrame,
    partitions: Collection[int] | None = None,
) -> None:
    """Atomically delete the stored rows that match any of the ``keys`` DataFrames and insert ``rows``.

    ``partitions`` must cover both the old and new rows; by default they are derived from ``keys[0]``.
    Existing flag columns keep their names, and new ones default to false in older rows whose labels are known.
    """
    if partitions is None:
        partitions = warehouse.partitions_of(name, keys[0])
    target_df = warehouse.read(name, ())
    aligned_df = align_flag_names(target_df, rows)
    if (new_flags := new_flag_defaults(target_df, aligned_df)) or partitions:
        warehouse.merge(name, aligned_df, keys, partitions, new_flags)
        fold_recent_merges(warehouse, name)


def filter_newer_updates(
    target_df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest update per key by ``version_columns``, unless the target has the same or a later version.

    Target rows without a version are treated as older than any update. The result is materialized.
    """
    latest_df = latest_per_key(updates, keys, version_columns)
    if set(version_columns) <= set(target_df.columns):
        version_sql = ", ".join(version_columns)
        stored_versions_df = target_df.filter(isnotnull(version_columns[0])).selectExpr(
            *(f"{key} AS _stored_{key}" for key in keys),
            f"struct({version_sql}) AS _stored_version",
        )
        conditions = [
            *(f"{key} = _stored_{key}" for key in keys),
            f"struct({version_sql}) <= _stored_version",
        ]
        latest_df = latest_df.join(
            stored_versions_df, expr(" AND ".join(conditions)), "left_anti"
        )
    return materialize_as_table(latest_df)


def upsert(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Upsert the latest update for each key and return the updates that were applied.

    The key columns must determine a row's partition.
    """
    layout = warehouse.tables[name].layout
    newer_df = filter_newer_updates(
        warehouse.read(name, layout.partitions_of(updates)),
        updates,
        keys,
        version_columns,
    )
    replace_keys(warehouse, name, layout.sort(newer_df), newer_df.select(*keys))
    return newer_df


def filter_unapplied_updates(
    warehouse: Warehouse, name: str, updates: DataFrame
) -> DataFrame:
    """Return the deduplicated updates whose ``update_id`` is not yet in the table.

    A redelivered update is an exact duplicate and lands in the same partition as the original, so only the batch's
    partitions are scanned. Filtering on the batch's id range also lets the scan skip files from other batches.
    """
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    target_df = warehouse.read(name, warehouse.partitions_of(name, updates))
    in_range_df = target_df.filter(col("update_id").between(min_id, max_id))
    return (
        updates.distinct()
        .join(in_range_df, "update_id", "left_anti")
        .select(*updates.columns)
    )
