"""Reduce executor memory overhead from Arrow batches and long-lived Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES`` for this session, unless a limit is already configured.

    Several copies of a batch are held during transfer, so Spark's 64 MB default costs each task a multiple of that.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def use_system_memory_pool() -> None:
    """Switch Arrow to the system allocator in this worker, so Arrow and NumPy can reuse each other's freed memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_unused_memory() -> None:
    """Release this worker's unused memory to the OS, so it is not retained in later stages."""
    pa.default_memory_pool().release_unused()
