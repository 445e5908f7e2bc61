"""Compact the files written by merges without changing the rows visible to readers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from staygrid.functions.text import quoted
from staygrid.operators.flags import pack_like, unpack_like
from staygrid.operators.stacking import union_all
from staygrid.sources.warehouse import MERGE_NUMBER, StoredTable, Warehouse

MERGES_PER_COMPACTION = 4


def _get_fragmented_partitions(table: StoredTable) -> StoredTable:
    """Restrict the table to partitions that have multiple folders or replaced rows."""
    folder_counts = Counter(map(table.partition_of, table.folders))
    multi_folder_partitions = {
        partition for partition, count in folder_counts.items() if count > 1
    }
    return table.within(
        multi_folder_partitions.union(*(keys.partitions for keys in table.replaced))
    )


def _cluster_rows(warehouse: Warehouse, table: StoredTable) -> DataFrame:
    """Cluster the rows for rewriting. If the join with the replaced keys already shuffled them by key, only sort."""
    df = warehouse.read_part(table)
    apply_layout = (
        table.layout.sort
        if warehouse.has_many_replaced(table)
        else table.layout.cluster
    )
    return unpack_like(apply_layout(pack_like(df, df)), df)


def compact(warehouse: Warehouse, name: str) -> None:
    """Rewrite each fragmented partition as a single folder without replaced rows, in one commit.

    Other partitions keep their files, so a second run is a no-op. Old files are retained for active readers;
    ``Warehouse.superseded_folders`` lists them.
    """
    fragmented = _get_fragmented_partitions(warehouse.tables[name])
    if fragmented.folders or fragmented.replaced:
        warehouse.rewrite(name, fragmented, _cluster_rows(warehouse, fragmented))


def fold_recent_merges(warehouse: Warehouse, name: str) -> None:
    """Run tiered compaction: compact the last 4 merges after every 4th, the last 16 after every 16th, and so on.

    This keeps the folder count per partition and the write amplification logarithmic in the
    number of merges. Files written by a build or by ``compact`` are never read.
    """
    table, tier_size = warehouse.tables[name], 1
    while table.merges and table.merges % (tier_size * MERGES_PER_COMPACTION) == 0:
        tier_size *= MERGES_PER_COMPACTION
    fragmented = _get_fragmented_partitions(
        table.written_after(table.merges - tier_size)
    )
    if tier_size > 1 and (fragmented.folders or fragmented.replaced):
        latest_merge = F.max(quoted(MERGE_NUMBER)).alias(MERGE_NUMBER)
        replaced_key_dfs = [
            warehouse.scan(folders, fragmented.file_schema(columns))
            .groupBy(*map(quoted, columns))
            .agg(latest_merge)
            for columns, folders in fragmented.key_folders.items()
        ]
        warehouse.rewrite(
            name,
            fragmented,
            _cluster_rows(warehouse, fragmented),
            replaced_key_dfs,
            table.merges,
        )


def read_stored_records(warehouse: Warehouse, name: str, column: str) -> DataFrame:
    """Read one column and the source ``file`` from all of a table's active files, including replaced rows and keys."""
    table = warehouse.tables[name]
    scans = (
        warehouse.scan(folders, table.file_schema([column]))
        for folders in (table.folders, *table.key_folders.values())
    )
    return union_all(
        scan.select(quoted(column), input_file_name().alias("file")) for scan in scans
    )
