"""Tests for CSV files too large for one task, using a reduced task size. All records, valid or not, are synthetic."""

from __future__ import annotations

import csv

import pytest

from staygrid import runtime
from staygrid.models.market import AS_OF
from staygrid.plans.build import Build
from staygrid.sources.csv_load import load_delivery, load_summary
from staygrid.sources.csv_records import read_csv_records
from tests.comparison import sorted_rows, parquet_row_counts
from tests.settings import session_settings
from tests.test_large_tables import get_max_partition_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 500)


def test_large_file_is_split_across_tasks_at_record_boundaries(spark, tmp_path):
    notes = [
        "plain",
        "two\nlines",
        'a "quote",\n\nand more',
        "ends with a break\n",
        "",
        "\n",
        "x,y",
    ]
    files = {
        "large.csv": [
            ["ID", "THE\nNOTE"],
            *([str(n), notes[n % 7]] for n in range(1_500)),
            ["last", "long\n" * 90],
        ],
        "small.csv": [["OTHER"], ["a\nb"]],
    }
    for name, rows in files.items():
        with open(tmp_path / name, "w", newline="") as file:
            file.write("\r\n" * 40)
            csv.writer(file).writerows(rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        records_df = read_csv_records(spark, str(tmp_path))
        actual = sorted(
            map(tuple, records_df.select("header", "is_header", "fields").collect())
        )
        assert actual == sorted(
            (rows[0], row is rows[0], row) for rows in files.values() for row in rows
        )
        assert get_max_partition_rows(records_df) < 300


@pytest.fixture
def delivery(tmp_path) -> str:
    """Create one calendar file with 2,000 valid records and 20 with missing fields, plus two header-only files."""
    folder = tmp_path / "delivery"
    folder.mkdir()
    records = (
        f"{n},2022-01-01,t,NULL,100,1,9\n" if n % 101 else f"{n},short\n"
        for n in range(2_020)
    )
    (folder / "CALENDAR.csv").write_text("A,B,C,D,E,F,G\n" + "".join(records))
    for dataset in ("LISTINGS", "AMENITIES_CHANGELOG"):
        (folder / f"{dataset}.csv").write_text("ID\n")
    return str(folder)


def test_single_file_calendar_loads_in_small_tasks_and_passes_checks(
    warehouse, delivery
):
    load_delivery(warehouse, delivery, ["CALENDAR"])
    assert max(parquet_row_counts(warehouse.root).values()) < 300
    Build(warehouse, as_of=AS_OF).run_with_checks(["calendar_clean", "calendar_daily"])
    assert (
        sorted_rows(warehouse.read("build_status"), "status", "row_count")
        == [("passed", 2_000)] * 2
    )


def test_load_summary_counts_records_across_file_splits(warehouse, delivery):
    load_delivery(warehouse, delivery)
    assert max(parquet_row_counts(warehouse.root).values()) < 300
    counts = dict(
        load_summary(warehouse).select("rejected_reason", "record_count").collect()
    )
    assert counts == {None: 2_000, "not 7 fields": 20}
