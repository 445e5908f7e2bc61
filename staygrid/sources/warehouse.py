"""Named Parquet tables under one root folder, with atomic commits so readers never see a partial write.

Overwriting Parquet in place deletes the old files before the new ones are complete, and cannot update
multiple tables or partitions atomically. Instead, every write goes to a new folder, and a small versioned
manifest records which folders make up each table. Files are never deleted.

Upserts are merge-on-read: a merge writes only its new rows and delete keys for the rows they replace, both
tagged with its merge number. Until compaction, reads anti join rows against the delete keys of later merges.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, isnull
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from staygrid.functions.text import quoted
from staygrid.operators.flags import pack_like, unpack_like
from staygrid.runtime import (
    local_table,
    run_concurrently,
    new_scratch_folder,
    repartition_by_keys,
    estimate_task_count,
)
from staygrid.sources.files import Folder
from staygrid.sources.layout import Layout

DESTINATION = "destination-table"
MERGE_NUMBER = "merge-number"
KEY_GROUP = "key-group"

# Delete keys up to this size on disk are broadcast to avoid shuffling the stored rows.
MAX_BROADCAST_KEY_BYTES = 1 << 19
# Broadcast threshold for lookup keys, as a row count.
MAX_BROADCAST_KEYS = 100_000

_MANIFESTS = "_manifests"
# Parquet bit-packs booleans, and Spark's default codec compresses long runs of them poorly.
_COMPRESSION = "zstd"


class NotBuiltError(LookupError):
    """Raised when the warehouse has no table or view with the requested name."""


@dataclass(frozen=True)
class ReplacedKeys:
    """A folder of delete keys written by a merge, and the partitions they apply to."""

    folder: str
    columns: list[str]
    partitions: list[int]


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest.

    ``notes`` holds writer-defined metadata, and ``merges`` counts the merges since the last full overwrite.
    ``defaults`` holds SQL default expressions for columns that older files lack and that should not read as null.
    """

    schema: dict
    layout: Layout
    folders: list[str]
    notes: dict = field(default_factory=dict)
    merges: int = 0
    replaced: list[ReplacedKeys] = field(default_factory=list)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def partitions(self) -> set[int]:
        return set(map(self.partition_of, self.folders))

    @property
    def key_folders(self) -> dict[tuple[str, ...], list[str]]:
        """The delete key folders, grouped by key columns."""
        folders_by_columns: dict[tuple[str, ...], list[str]] = {}
        for keys in self.replaced:
            folders_by_columns.setdefault(tuple(keys.columns), []).append(keys.folder)
        return folders_by_columns

    def partition_of(self, folder: str) -> int:
        return int(folder.rpartition("=")[2]) if self.layout.partition_name else 0

    def file_schema(self, columns: Collection[str] | None = None) -> StructType:
        """Return the schema of ``columns`` (default: all) plus the merge number, null if no merge wrote the row."""
        fields = [
            column
            for column in StructType.fromJson(self.schema)
            if columns is None or column.name in columns
        ]
        return StructType(
            [*fields, StructField(MERGE_NUMBER, IntegerType())]
        ).toNullable()

    def key_group(self, key_columns: Sequence[str]) -> str:
        """Return SQL for ``KEY_GROUP``, the shuffle key used to join rows to keys with these columns.

        It hashes the columns common to all delete key sets, so their joins can reuse one shuffle. Dates are
        truncated to the month, which colocates adjacent rows and improves compression.
        """
        shared_columns = sorted(
            set(key_columns).intersection(*self.key_folders) or key_columns
        )
        date_columns = {
            column.name
            for column in self.file_schema(shared_columns)
            if column.dataType == DateType()
        }
        exprs = (
            f"trunc({quoted(name)}, 'MM')" if name in date_columns else quoted(name)
            for name in shared_columns
        )
        return f"xxhash64({', '.join(exprs)}) AS {quoted(KEY_GROUP)}"

    def within(self, partitions: Collection[int]) -> StoredTable:
        """Return this entry pruned to the folders and delete keys needed to read the given partitions."""
        folders = [
            folder for folder in self.folders if self.partition_of(folder) in partitions
        ]
        delete_keys = [
            keys
            for keys in self.replaced
            if not set(keys.partitions).isdisjoint(partitions)
        ]
        return replace(self, folders=folders, replaced=delete_keys)

    def written_after(self, merge: int) -> StoredTable:
        """Return this entry pruned to the folders and delete keys written after the given merge number."""
        folders = [
            folder for folder in self.folders if _parse_merge_number(folder) > merge
        ]
        delete_keys = [
            keys for keys in self.replaced if _parse_merge_number(keys.folder) > merge
        ]
        return replace(self, folders=folders, replaced=delete_keys)


def is_replaced_sql(key_columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when a delete key in ``replaced`` supersedes a ``stored`` row."""
    merge_column = quoted(MERGE_NUMBER)
    key_conditions = (
        f"stored.{quoted(name)} <=> replaced.{quoted(name)}" for name in key_columns
    )
    return " AND ".join(
        [
            *key_conditions,
            f"coalesce(stored.{merge_column}, 0) < replaced.{merge_column}",
        ]
    )


def key_aliases(key_columns: Sequence[str]) -> dict[str, str]:
    """Return column aliases for the key side of a join that avoid collisions with stored columns."""
    return {
        name: f"replaced-{name}" for name in (*key_columns, MERGE_NUMBER, KEY_GROUP)
    }


def is_replaced_in_group_sql(key_columns: Sequence[str]) -> str:
    """Return the equivalent of ``is_replaced_sql`` for ``key_aliases``, with ``KEY_GROUP`` as the only join key.

    Use it in a left join. Spark would push an anti join below the flag packing and the shuffle.
    """
    aliases = {name: quoted(alias) for name, alias in key_aliases(key_columns).items()}
    keys_match = " AND ".join(
        f"{quoted(name)} <=> {aliases[name]}" for name in key_columns
    )
    is_older = f"coalesce({quoted(MERGE_NUMBER)}, 0) < if({keys_match}, {aliases[MERGE_NUMBER]}, 0)"
    return f"{quoted(KEY_GROUP)} = {aliases[KEY_GROUP]} AND {is_older}"


def _repartition_by_group(
    rows: DataFrame, group_sql: str, num_tasks: int | None
) -> DataFrame:
    """Repartition by ``group_sql``, adding it as a column only after the shuffle because hashes do not compress."""
    return repartition_by_keys(
        rows.drop(KEY_GROUP), num_tasks, expr(group_sql)
    ).selectExpr("*", group_sql)


def _parse_merge_number(folder: str) -> int:
    prefix, separator, _ = folder.split("/")[2].partition("-")
    return int(prefix) if separator else 0


def _manifest_path(version: int) -> str:
    return f"{_MANIFESTS}/{version:012d}.json"


class Warehouse:
    """A snapshot of the tables under ``root`` at the time it was opened, plus changes made through this instance.

    Supports one writer process at a time, with one thread per table. Committing from a stale snapshot
    raises ``FileExistsError``. Views are session-scoped and are registered as temporary views with
    ``view_prefix`` prepended to their name.
    """

    def __init__(self, spark: SparkSession, root: str, view_prefix: str = ""):
        self.spark = spark
        self.view_prefix = view_prefix
        self._folder = Folder(spark, root)
        self._lock = threading.Lock()
        self._is_draft = False
        self._views: dict[str, DataFrame] = {}
        self._tables: dict[str, StoredTable] = {}
        self._version = self._latest_version()
        if self._version:
            for name, entry in json.loads(
                self._folder.read_text(_manifest_path(self._version))
            ).items():
                deletes = [ReplacedKeys(**keys) for keys in entry.get("replaced", ())]
                self._tables[name] = StoredTable(
                    **{
                        **entry,
                        "layout": Layout(**entry["layout"]),
                        "replaced": deletes,
                    }
                )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(
            spark, new_scratch_folder(spark, purpose), view_prefix=f"{purpose}__"
        )

    @property
    def root(self) -> str:
        return self._folder.path

    @property
    def tables(self) -> Mapping[str, StoredTable]:
        return self._tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._views

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a view, a table or selected table partitions as a snapshot unaffected by later writes."""
        if name in self._views:
            return self._views[name]
        if name not in self._tables:
            raise NotBuiltError(f"{name} has not been built in {self.root}")
        table = self._tables[name]
        return self.read_part(table if partitions is None else table.within(partitions))

    def read_part(self, subset: StoredTable) -> DataFrame:
        """Read the current rows from a subset of a table's folders, applying its delete keys."""
        df = self._records(subset)
        if self.has_many_replaced(subset):
            current_df = self._without_many(
                pack_like(df, df), subset, self.tasks_to_shuffle(subset)
            )
            return unpack_like(current_df, df.drop(MERGE_NUMBER))
        df = df.alias("stored")
        for key_columns, folders in subset.key_folders.items():
            delete_keys = self.scan(folders, subset.file_schema(key_columns)).alias(
                "replaced"
            )
            df = df.join(
                broadcast(delete_keys), expr(is_replaced_sql(key_columns)), "left_anti"
            )
        return df.drop(MERGE_NUMBER)

    def read_keys(
        self, name: str, keys: DataFrame, partitions: Collection[int]
    ) -> DataFrame:
        """Read the current rows matching ``keys``, which must all fall in ``partitions``. Triggers a count of the keys.

        Key sets too large to broadcast are joined on the same key groups as delete keys, in tasks of bounded size.
        """
        subset = self._tables[name].within(partitions)
        columns = keys.columns
        key_count = keys.count()
        df = self._records(subset)
        template = df.drop(MERGE_NUMBER)
        if key_count <= MAX_BROADCAST_KEYS:
            matched = self.read_part(subset).join(broadcast(keys), columns, "left_semi")
            return matched.select(*map(quoted, template.columns))

        group_sql = subset.key_group(columns)
        aliases = key_aliases(columns)
        num_tasks = self.tasks_to_shuffle(subset, key_count)
        typed_keys = keys.to(template.select(*map(quoted, columns)).schema)
        lookup = (
            _repartition_by_group(typed_keys, group_sql, num_tasks)
            .distinct()
            .withColumnsRenamed(aliases)
        )
        # Count the matching columns, because Spark would use separate equality conditions as shuffle keys.
        match_count = " + ".join(
            f"int({quoted(key)} = {quoted(aliases[key])})" for key in columns
        )
        condition = expr(
            f"{quoted(KEY_GROUP)} = {quoted(aliases[KEY_GROUP])} AND {match_count} = {len(columns)}"
        )
        matched = _repartition_by_group(pack_like(df, df), group_sql, num_tasks).join(
            lookup.hint("merge"), condition
        )
        return unpack_like(
            self._without_many(
                matched.drop(*aliases.values()), subset, num_tasks, group_sql
            ),
            template,
        )

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read all records in the given folders without applying delete keys."""
        if not folders:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def has_many_replaced(self, subset: StoredTable) -> bool:
        """Return whether the delete keys exceed the broadcast threshold, so that reading requires a shuffle."""
        return (
            sum(self._folder.size(keys.folder) for keys in subset.replaced)
            > MAX_BROADCAST_KEY_BYTES
        )

    def tasks_to_shuffle(
        self, subset: StoredTable, extra_row_count: int = 0
    ) -> int | None:
        """Return ``estimate_task_count`` for a table subset, using the row counts in its Parquet footers."""
        return estimate_task_count(
            self.spark,
            self.scan(subset.folders, subset.file_schema(())).count() + extra_row_count,
        )

    def partitions_of(self, name: str, rows: DataFrame) -> set[int]:
        """Return the table partitions that the given rows map to."""
        return self._tables[name].layout.partitions_of(rows)

    def publish_view(self, name: str, rows: DataFrame) -> None:
        """Register a DataFrame as a view without materializing it."""
        self._publish({}, {name: rows})

    def create(self, name: str, schema: str, layout: Layout = Layout()) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._publish(
            {name: StoredTable(StructType.fromDDL(schema).jsonValue(), layout, [])}
        )

    def create_if_missing(
        self, name: str, schema: str, layout: Layout = Layout()
    ) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self._tables:
            self.create(name, schema, layout)

    def replace(
        self, name: str, rows: DataFrame, layout: Layout = Layout(), **notes
    ) -> None:
        """Create or overwrite a table with the given rows."""
        folders = self._folders_in(self._write(name, rows, layout), layout)
        self._publish(
            {name: StoredTable(rows.schema.jsonValue(), layout, folders, notes)}
        )

    def replace_split(
        self,
        rows: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        layout: Layout = Layout(),
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named in its ``DESTINATION`` column.

        ``columns_by_table`` maps each table name to the columns in its schema.
        """
        output_folder = self._write(
            next(iter(columns_by_table)), rows, layout, DESTINATION
        )
        tables = {}
        for name, columns in columns_by_table.items():
            schema = StructType([rows.schema[column] for column in columns])
            folders = self._folders_in(f"{output_folder}/{DESTINATION}={name}", layout)
            tables[name] = StoredTable(schema.jsonValue(), layout, folders)
        self._publish(tables)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key_dfs: Sequence[DataFrame] = (),
        partitions: Collection[int] = (),
        defaults: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert rows, replacing stored rows that match any of ``key_dfs``. All keys must fall in ``partitions``.

        Existing files are neither read nor rewritten. The table adopts the schema of ``rows``.
        """
        table = self._tables[name]
        merged = replace(
            table,
            schema=rows.schema.jsonValue(),
            merges=table.merges + 1,
            defaults={**table.defaults, **(defaults or {})},
        )
        affected = sorted(table.partitions.intersection(partitions))
        self._publish(
            {
                name: self._with_files(
                    name,
                    merged,
                    rows,
                    table.layout,
                    key_dfs if affected else (),
                    affected,
                )
            }
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table as new files."""
        self.merge(name, rows)

    def rewrite(
        self,
        name: str,
        subset: StoredTable,
        rows: DataFrame,
        key_dfs: Sequence[DataFrame] = (),
        merge: int = 0,
    ) -> None:
        """Replace the files of a table subset with pre-clustered rows and the delete keys that still apply.

        The new files are assigned merge number ``merge``. The default of 0 orders them before all merges.
        """
        table = self._tables[name]
        old_folders = set(subset.folders)
        retained = replace(
            table,
            folders=[folder for folder in table.folders if folder not in old_folders],
            merges=merge,
            replaced=[keys for keys in table.replaced if keys not in subset.replaced],
        )
        affected = sorted(
            {partition for keys in subset.replaced for partition in keys.partitions}
        )
        rewritten = self._with_files(
            name,
            retained,
            rows,
            replace(table.layout, prearranged=True),
            key_dfs,
            affected,
        )
        self._publish(
            {
                name: replace(
                    rewritten,
                    merges=table.merges,
                    defaults=table.defaults if retained.folders else {},
                )
            }
        )

    def add_columns(self, name: str, columns_ddl: str) -> None:
        """Add columns to the schema without writing data files. The new columns are null in existing rows."""
        table = self._tables[name]
        schema = StructType(
            [*StructType.fromJson(table.schema), *StructType.fromDDL(columns_ddl)]
        )
        self._publish({name: replace(table, schema=schema.jsonValue())})

    def annotate(self, name: str, **notes) -> None:
        """Add or update entries in a table's metadata."""
        table = self._tables[name]
        self._publish({name: replace(table, notes={**table.notes, **notes})})

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a staging warehouse whose changes are committed atomically on exit, or discarded on error."""
        txn = copy.copy(self)
        txn._is_draft = True
        base_tables, base_views = txn._tables, txn._views
        yield txn
        self._publish(
            {
                name: table
                for name, table in txn._tables.items()
                if table is not base_tables.get(name)
            },
            {
                name: view
                for name, view in txn._views.items()
                if view is not base_views.get(name)
            },
        )

    def superseded_folders(self) -> list[str]:
        """List the output folders and partition subfolders that no table references.

        A retention job may delete them once the catalog has been synced, provided no job is running.
        """
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        referenced |= {
            keys.folder for table in self._tables.values() for keys in table.replaced
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(parent: str) -> Iterator[str]:
            for folder in (f"{parent}/{name}" for name in self._folder.names(parent)):
                if folder in ancestors:
                    yield from find_unreferenced(folder)
                elif folder not in referenced:
                    yield f"{self.root}/{folder}"

        return [
            folder
            for name in self._folder.names("tables")
            for folder in find_unreferenced(f"tables/{name}")
        ]

    def _records(self, subset: StoredTable) -> DataFrame:
        """Read all records of a table subset and fill in column defaults, without applying delete keys."""

        def apply_default(column: StructField) -> Column | str:
            if column.name not in subset.defaults:
                return quoted(column.name)
            value = coalesce(quoted(column.name), expr(subset.defaults[column.name]))
            return value.alias(column.name, metadata=column.metadata)

        df = self.scan(subset.folders, subset.file_schema())
        return (
            df.select(*map(apply_default, subset.file_schema()))
            if subset.defaults
            else df
        )

    def _without_many(
        self,
        rows: DataFrame,
        subset: StoredTable,
        num_tasks: int | None,
        partitioned_by: str | None = None,
    ) -> DataFrame:
        """Apply delete keys by sort-merge join, shuffling on ``KEY_GROUP`` unless ``partitioned_by`` matches it."""
        for columns, folders in subset.key_folders.items():
            group_sql = subset.key_group(columns)
            aliases = key_aliases(columns)
            if group_sql != partitioned_by:
                rows = _repartition_by_group(rows, group_sql, num_tasks)
                partitioned_by = group_sql
            keys = (
                self.scan(folders, subset.file_schema(columns))
                .selectExpr("*", group_sql)
                .withColumnsRenamed(aliases)
            )
            joined = rows.join(
                keys.hint("merge"), expr(is_replaced_in_group_sql(columns)), "left"
            )
            rows = joined.filter(isnull(quoted(aliases[KEY_GROUP]))).drop(
                *aliases.values()
            )
        return rows

    def _latest_version(self) -> int:
        """Find the latest manifest by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            found = self._folder.exists(_manifest_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        return version

    def _with_files(
        self,
        name: str,
        table: StoredTable,
        rows: DataFrame,
        layout: Layout,
        key_dfs: Sequence[DataFrame],
        affected_partitions: list[int],
    ) -> StoredTable:
        """Write rows and delete keys and return the updated manifest entry. Keys retain any existing merge number."""

        def write(df: DataFrame, output_layout: Layout) -> str:
            if MERGE_NUMBER not in df.columns:
                df = df.selectExpr("*", f"{table.merges} AS {quoted(MERGE_NUMBER)}")
            return self._write(name, df, output_layout, merge=table.merges)

        key_writes = (
            partial(write, key_df.hint("rebalance"), Layout()) for key_df in key_dfs
        )
        output_folder, *key_folders = run_concurrently(
            self.spark, [partial(write, rows, layout), *key_writes]
        )
        key_columns = (key_df.drop(MERGE_NUMBER).columns for key_df in key_dfs)
        delete_keys = [
            ReplacedKeys(*key_spec, affected_partitions)
            for key_spec in zip(key_folders, key_columns)
        ]
        folders = self._folders_in(output_folder, layout)
        return replace(
            table,
            folders=table.folders + folders,
            replaced=table.replaced + delete_keys,
        )

    def _write(
        self, name: str, rows: DataFrame, layout: Layout, *split_by: str, merge: int = 0
    ) -> str:
        folder = f"tables/{name}/{merge}-{uuid.uuid4().hex}"
        partition_by = (
            [*split_by, layout.partition_name]
            if layout.partition_name
            else list(split_by)
        )
        output_df = layout.arrange(rows, *split_by)
        output_df.write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression=_COMPRESSION
        )
        return folder

    def _folders_in(self, output_folder: str, layout: Layout) -> list[str]:
        if layout.partition_name:
            return [
                f"{output_folder}/{partition}"
                for partition in self._folder.names(output_folder)
            ]
        return [output_folder] if self._folder.exists(output_folder) else []

    def _publish(
        self,
        tables: Mapping[str, StoredTable],
        views: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit tables and views, or stage them in a transaction. If they share a name, the later one wins."""
        views = views or {}
        with self._lock:
            updated_tables = {
                name: table for name, table in self._tables.items() if name not in views
            } | tables
            if not self._is_draft:
                if updated_tables != self._tables:
                    manifest = json.dumps(
                        {name: asdict(table) for name, table in updated_tables.items()}
                    )
                    self._folder.create_text(
                        _manifest_path(self._version + 1), manifest
                    )
                    self._version += 1
                for name, df in views.items():
                    df.createOrReplaceTempView(self.view_prefix + name)
            self._tables = updated_tables
            self._views = {
                name: df for name, df in self._views.items() if name not in tables
            } | views
