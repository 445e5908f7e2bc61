"""Base class for file-source streaming jobs with exactly-once writes to the warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staygrid.incremental.merge import one_batch
from staygrid.sources.tables import SCHEMAS
from staygrid.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Reads Parquet files with the schema of the raw table ``source`` and maintains the output table ``table``.

    A micro-batch's writes are committed atomically with its batch ID. When Spark replays the last batch after
    a restart, it is either applied in full or skipped as already committed.
    """

    source: str
    table: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, txn: Warehouse) -> None:
        """Create the job's tables if they do not exist."""

    @abstractmethod
    def apply(self, txn: Warehouse, batch_df: DataFrame) -> None:
        """Apply one micro-batch of raw rows to the job's tables."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.warehouse.read(self.table)

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from a folder, triggering every ``interval``. If unset, process available files and stop."""
        with self.warehouse.transaction() as txn:
            self.prepare(txn)
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(input_dir)
            .writeStream.foreachBatch(self.apply_once)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{self.table}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.result()

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch idempotently, skipping a replay of the last committed batch."""
        last_batch_id = self.warehouse.tables[self.table].notes.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table} holds batch {last_batch_id}, but the stream's checkpoint is at {batch_id}"
            )
        if batch_id > last_batch_id:
            with one_batch(self.warehouse) as txn:
                self.apply(txn, batch_df)
                txn.annotate(self.table, last_batch=batch_id)
