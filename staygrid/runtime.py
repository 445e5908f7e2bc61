"""Spark runtime helpers: shared scratch storage, checkpointing, repartitioning and small local tables."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staygrid.sources.files import Folder

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Number of narrow rows that one task can sort or aggregate within a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# Skew detection: the number of hash buckets, and the minimum number of buckets that should fit in one task.
_KEY_HASH_BUCKETS = 1 << 14
_BUCKETS_PER_TASK = 10

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


class TooManyRowsError(ValueError):
    """A result that must fit in a single process exceeds its row limit."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="staygrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/staygrid/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet: much smaller for large data, and gives the planner size statistics."""
    path = new_scratch_folder(rows.sparkSession, "intermediate")
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize_as_table`` created within this context."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            Folder(spark, path).remove()


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has enough partitions already."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Estimate how many tasks are needed to process ``row_count`` narrow rows in memory.

    The result is rounded up to a multiple of the core count, or is None if the session defaults are sufficient.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = row_count / ROWS_PER_TASK
    if required_tasks <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return None
    return math.ceil(required_tasks / cores) * cores


def repartition_by_keys(
    rows: DataFrame, tasks: int | None, *keys: Column | str
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, or let Spark choose the number if it is None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def detect_skewed_keys(
    rows: DataFrame, key: str, row_weight: float = 1
) -> Column | None:
    """Return a predicate matching every key with too many rows for one task, or None if there is no skew.

    All rows are counted per hash bucket, so the predicate also matches the few keys that collide with a skewed key.
    ``row_weight`` is the memory footprint of a row relative to a narrow row.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_HASH_BUCKETS))
    oversized_df = (
        rows.groupBy(bucket)
        .count()
        .where(col("count") * row_weight > ROWS_PER_TASK / _BUCKETS_PER_TASK)
    )
    skewed_buckets = [bucket_id for bucket_id, _ in oversized_df.collect()]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"There are more than {limit} {description}")
    return collected


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
