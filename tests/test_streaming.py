"""Test that streaming jobs produce correct tables despite interruptions, out-of-order data and redeliveries."""

from __future__ import annotations

from pathlib import Path

import pytest

from staygrid.models.calendar import DAILY_LAYOUT
from staygrid.runtime import get_checkpoint_dir
from staygrid.sources.tables import read_table
from staygrid.streaming.amenities import CurrentAmenities
from staygrid.streaming.bookings import BookingEvents
from staygrid.streaming.calendar import CalendarIngest
from tests.comparison import parquet_row_counts
from tests.samples import at, day, raw


def inject_failure_after(job, method_name: str):
    """Patch the named method to raise InterruptedError after each completed call, and return the job."""
    original = getattr(job, method_name)

    def run_then_fail(*args):
        original(*args)
        raise InterruptedError("stopped for the test")

    setattr(job, method_name, run_then_fail)
    return job


def test_stale_checkpoint_is_rejected(spark, warehouse, awkward_dir):
    job = CalendarIngest(warehouse)
    job.prepare(warehouse)
    warehouse.annotate(job.table, last_batch=5)
    with pytest.raises(RuntimeError, match="holds batch 5"):
        job.apply_once(read_table(spark, awkward_dir, job.source), 0)


@pytest.mark.parametrize("job_type", [CalendarIngest, BookingEvents])
def test_small_batch_write_volume_does_not_scale_with_table_size(
    spark, warehouse, job_type
):
    def apply_batch(batch_id: int, ids: range) -> int:
        timestamps = (at("2022-01-01"), at("2022-01-01"))
        updates = [
            (key, key, day("2022-02-01"), "f", "7", 100, 1, 9, *timestamps)
            for key in ids
        ]
        existing_files = parquet_row_counts(warehouse.root)
        job.apply_once(raw(spark, job.source, updates), batch_id)
        return sum(
            count
            for file, count in parquet_row_counts(warehouse.root).items()
            if file not in existing_files
        )

    job = job_type(warehouse)
    job.prepare(warehouse)
    apply_batch(0, range(1_000, 6_000))
    warehouse.replace(
        job.table, warehouse.read(job.table), warehouse.tables[job.table].layout
    )

    rows_written = [
        apply_batch(batch_id, range(5 * batch_id, 5 * batch_id + 5))
        for batch_id in range(1, 21)
    ]
    assert (
        rows_written[0] == rows_written[18] <= 10
        and sum(rows_written) <= 3 * 20 * rows_written[0]
    )
    assert (
        len(warehouse.tables[job.table].folders) <= 3 and job.result().count() == 5_100
    )


def test_batch_cleans_up_intermediate_tables(spark, warehouse, awkward_dir):
    job = CurrentAmenities(warehouse)
    job.prepare(warehouse)
    existing_paths = set(Path(get_checkpoint_dir(spark)).glob("*/*"))
    job.apply_once(read_table(spark, awkward_dir, job.source), 0)
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("*/*")) <= existing_paths
        and job.result().count()
    )
