"""Test that warehouse tables are published atomically and with their declared layout."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from staygrid.incremental.compaction import compact
from staygrid.incremental.merge import replace_keys
from staygrid.runtime import (
    local_table,
    materialize_as_table,
    run_concurrently,
    get_checkpoint_dir,
    temporary_tables,
)
from staygrid.sources.layout import Layout
from staygrid.sources.warehouse import NotBuiltError, Warehouse
from tests.comparison import sorted_rows, parquet_row_counts
from tests.samples import day

MONTHLY_LAYOUT = Layout.monthly("date", "key", "date")


@pytest.fixture
def days(spark):
    return spark.range(900).selectExpr(
        "hash(id) % 50 AS key", "date_add(DATE '2022-01-01', int(id % 90)) AS date"
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_each_file_has_one_partition_sorted_by_cluster_keys(warehouse, days):
    warehouse.replace("days", days, MONTHLY_LAYOUT)
    stored = reopen_warehouse(warehouse).read("days")
    assert sorted_rows(stored) == sorted_rows(days)
    for url in stored.inputFiles():
        path = Path(unquote(urlparse(url).path))
        rows = [
            (row["key"], row["date"]) for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert rows == sorted(rows)
        assert {f"date_month={date:%Y%m}" for _, date in rows} == {path.parent.name}


def test_merge_and_compaction_preserve_other_partitions_and_earlier_snapshots(
    warehouse, days
):
    warehouse.replace("days", days, MONTHLY_LAYOUT)
    snapshot = warehouse.read("days")
    january_files = warehouse.read("days", [202201]).inputFiles()
    later_dates = days.filter("date >= '2022-02-01'").select("date").distinct()
    warehouse.merge(
        "days", days.filter("date = '2022-02-01'"), [later_dates], [202202, 202203]
    )
    merged = sorted_rows(reopen_warehouse(warehouse).read("days"))
    assert warehouse.superseded_folders() == []

    compact(warehouse, "days")
    assert warehouse.tables["days"].partitions == {202201, 202202}
    assert warehouse.read("days", [202201]).inputFiles() == january_files
    assert (snapshot.count(), len(merged)) == (900, 320) and sorted_rows(
        reopen_warehouse(warehouse).read("days")
    ) == merged

    superseded_files = {
        file
        for folder in warehouse.superseded_folders()
        for file in parquet_row_counts(folder)
    }
    active_files = {
        Path(unquote(urlparse(url).path)) for url in warehouse.read("days").inputFiles()
    }
    compact(warehouse, "days")
    assert superseded_files == parquet_row_counts(warehouse.root).keys() - active_files


@pytest.mark.parametrize(
    "layout", [MONTHLY_LAYOUT, Layout()], ids=["by month", "unpartitioned"]
)
def test_random_upserts_and_compaction_match_reference_dict(spark, warehouse, layout):
    rng, expected = random.Random(1), {}
    schema = "key int, date date, value int"
    dates = [day(f"2022-0{month}-01") for month in (1, 2, 3)]
    warehouse.create_if_missing("values", schema, layout)
    for step in range(18):
        key, date = rng.choice([None, 1, 2]), rng.choice(dates)
        update_df = local_table(spark, [(key, date, step)], schema)
        if step % 5 == 4:
            expected = {
                row_key: value
                for row_key, value in expected.items()
                if row_key[0] != key
            }
            replace_keys(
                warehouse,
                "values",
                update_df,
                update_df.select("key"),
                partitions=[0, 202201, 202202, 202203],
            )
        else:
            replace_keys(
                warehouse, "values", update_df, update_df.select("key", "date")
            )
        expected[key, date] = step
        if step == 5:
            compact(warehouse, "values")
            compacted_folders = {
                folder
                for folder in warehouse.tables["values"].folders
                if "/0-" in folder
            }
        actual = warehouse.read("values").collect()
        assert (
            len(actual) == len(expected)
            and {(key, date): value for key, date, value in actual} == expected
        )
    assert compacted_folders and compacted_folders <= set(
        warehouse.tables["values"].folders
    )


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_df = materialize_as_table(spark.range(3))
    with temporary_tables(spark):
        (temp_files,) = run_concurrently(
            spark, [lambda: materialize_as_table(spark.range(3)).inputFiles()]
        )
    assert (
        outer_df.count() == 3 and not Path(urlparse(temp_files[0]).path).parent.exists()
    )


def test_failed_write_publishes_nothing(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost task"):
        warehouse.replace(
            "numbers",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('lost task'), id) AS id"
            ),
        )
    assert sorted_rows(reopen_warehouse(warehouse).read("numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_transaction_is_atomic(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.replace("first", spark.range(1))
        txn.publish_view("abandoned_view", spark.range(1))
        raise InterruptedError
    assert not warehouse.tables and not spark.catalog.tableExists("abandoned_view")

    with warehouse.transaction() as txn:
        txn.replace("first", spark.range(2))
        txn.replace("second", txn.read("first"))
        assert not warehouse.tables and not reopen_warehouse(warehouse).tables
    assert set(reopen_warehouse(warehouse).tables) == {"first", "second"}


def test_stale_writer_is_rejected(spark, warehouse):
    stale = reopen_warehouse(warehouse)
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        stale.replace("numbers", spark.range(2))
    assert reopen_warehouse(warehouse).read("numbers").count() == 1


def test_reopened_warehouse_loads_latest_manifest(warehouse):
    warehouse.create_if_missing("empty", "id bigint")
    for number in range(20):
        warehouse.annotate("empty", number=number)
        assert reopen_warehouse(warehouse).tables["empty"].notes == {"number": number}
    assert warehouse.read("empty").collect() == []


def test_superseded_writes_are_listed_and_retained(spark, warehouse, days):
    warehouse.replace("days", days, MONTHLY_LAYOUT)
    assert warehouse.superseded_folders() == []
    warehouse.replace("days", days.limit(1), MONTHLY_LAYOUT)
    (folder,) = warehouse.superseded_folders()
    assert spark.read.parquet(folder).count() == 900


def test_reading_missing_table_raises_table_not_found(warehouse):
    with pytest.raises(NotBuiltError, match="missing has not been built"):
        warehouse.read("missing")


def test_scratch_warehouse_uses_configured_checkpoint_dir(spark):
    assert Warehouse.scratch(spark, "trial").root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
