"""Tests for large-table code paths, exercised on small tables by lowering the size thresholds."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from staygrid import runtime
from staygrid.incremental.compaction import compact
from staygrid.incremental.tables import refresh_mart, upsert_calendar
from staygrid.models.calendar import (
    DAY_LAYOUT,
    DAY_KEYS,
    calendar_clean,
    calendar_daily,
)
from staygrid.models.market import AS_OF
from staygrid.operators.flags import get_flags
from staygrid.plans.build import Build, BuildStoppedError
from staygrid.plans.lineage import MART
from staygrid.quality import suite
from staygrid.quality.queries import check_daily_grain
from staygrid.sources.csv_inference import load_inferred
from staygrid.sources.csv_load import load_delivery, load_summary
from staygrid.sources.csv_records import read_csv_records
from staygrid.sources.warehouse import DESTINATION, Warehouse
from staygrid.streaming.calendar import LiveCalendar
from tests.comparison import assert_same_rows, sorted_rows, parquet_row_counts
from tests.samples import at, day, raw, tiny_exports
from tests.settings import session_settings
from tests.shuffles import shuffled_columns


def get_max_partition_rows(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 300, raising=False)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(
        "staygrid.sources.warehouse.MAX_BROADCAST_KEY_BYTES", 0, raising=False
    )
    monkeypatch.setattr(
        "staygrid.sources.warehouse.MAX_BROADCAST_KEYS", 0, raising=False
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffles_of(capsys):
    """Return a helper that lists the input columns of each shuffle in a plan that includes the given column."""

    def find_shuffles(df, column: str) -> list[str]:
        df.explain("formatted")
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [columns for columns in shuffle_inputs if f"{column}#" in columns]

    return find_shuffles


@pytest.fixture
def writes(spark, monkeypatch) -> list:
    """Capture the DataFrames written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture
def calendar(spark):
    """Return raw calendar records for 100 listings over 60 days."""
    return spark.range(6_000).selectExpr(
        "id % 100 AS listing_id",
        "date_add(DATE '2022-01-01', int(id div 100)) AS calendar_date",
        "'f' AS available",
        "string(id) AS reservation_id",
        "id AS price",
        "1 AS minimum_nights",
        "9 AS maximum_nights",
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a build and its mart after merging one calendar, one listing and one amenity update."""
    build = Build(
        Warehouse(spark, str(tmp_path_factory.mktemp("refreshed"))),
        tiny_exports(spark),
        AS_OF,
    )
    build.run()
    now = at("2022-07-01")
    refresh_mart(
        build.warehouse,
        raw(
            spark,
            "listing_updates",
            [
                {
                    "update_id": 1,
                    "id": 3,
                    "host_verifications": '["x"]',
                    "exported_at": now,
                }
            ],
        ),
        raw(
            spark,
            "calendar_updates",
            [(1, 1, day("2021-07-13"), "t", "NULL", 170, 1, 7, now, now)],
        ),
        raw(spark, "amenity_updates", [(1, 2, at("2022-07-05"), '["Sauna"]', now)]),
    )
    return build, build.warehouse.read(MART.name)


def test_refreshed_mart_applies_many_replaced_keys_in_one_shuffle_with_packed_flags(
    refreshed, no_broadcasts, shuffles_of
):
    build, expected_df = refreshed
    mart_df = build.warehouse.read(MART.name)
    (shuffle_input,) = shuffles_of(mart_df, "nightly_price")
    assert "lockbox" not in shuffle_input and get_flags(mart_df) == get_flags(
        expected_df
    )
    assert_same_rows(mart_df, expected_df)


def test_large_merges_support_null_keys_duplicate_keys_and_different_key_columns(
    spark, warehouse, no_broadcasts
):
    def make_df(*rows):
        return runtime.local_table(spark, rows, "key int, date date")

    first = day("2022-01-01")
    second = day("2022-01-02")
    warehouse.replace(
        "values", make_df((None, first), (1, first), (1, first), (2, second), (3, None))
    )
    warehouse.merge(
        "values",
        make_df((None, second)),
        [make_df((None, None), (None, None)).select("key")],
        [0],
    )
    warehouse.merge(
        "values", make_df((4, second)), [make_df((4, second)).select("date")], [0]
    )
    assert_same_rows(
        warehouse.read("values"),
        make_df((1, first), (1, first), (3, None), (4, second)),
    )


def test_compaction_after_large_merges_shuffles_once(
    warehouse, calendar, no_broadcasts, writes, shuffles_of
):
    updates_df = calendar.filter("price % 7 = 0")
    warehouse.replace("days", calendar, DAY_LAYOUT)
    warehouse.merge(
        "days",
        updates_df,
        [updates_df.select(*DAY_KEYS)],
        warehouse.tables["days"].partitions,
    )
    compact(warehouse, "days")
    assert (
        len(shuffles_of(writes[-1], "price")) == 1
        and not warehouse.tables["days"].replaced
    )
    assert_same_rows(warehouse.read("days"), calendar)


def test_daily_calendar_partition_size_is_bounded(calendar, small_tasks):
    daily_df = calendar_daily(calendar_clean(calendar))
    assert daily_df.count() == 6_000 and get_max_partition_rows(daily_df) < 600


def test_mart_partition_size_is_bounded(refreshed, calendar, small_tasks):
    build, _ = refreshed
    mart_df = MART.define(
        calendar_daily(calendar_clean(calendar)), *map(build.read, MART.inputs[1:])
    )
    assert mart_df.count() == 6_000 and get_max_partition_rows(mart_df) < 600


def test_large_key_lookup_shuffles_once(
    warehouse, calendar, no_broadcasts, small_tasks, shuffles_of
):
    updates_df = calendar.filter("price % 7 = 0")
    requested_df = calendar.filter("price % 3 > 0")
    warehouse.replace("days", calendar, DAY_LAYOUT)
    months = warehouse.tables["days"].partitions
    warehouse.merge("days", updates_df, [updates_df.select(*DAY_KEYS)], months)
    result_df = warehouse.read_keys(
        "days", requested_df.union(requested_df).select(*DAY_KEYS), months
    )
    assert (
        len(shuffles_of(result_df, "price")) == 1
        and get_max_partition_rows(result_df) < 400
    )
    assert_same_rows(result_df, requested_df)


def test_live_calendar_marks_only_existing_days_as_replaced(
    warehouse, calendar, no_broadcasts
):
    job = LiveCalendar(warehouse)
    job.prepare(warehouse)
    job.apply_once(calendar.filter("price < 3000"), 0)
    job.apply_once(
        calendar.filter("price >= 2990").withColumn("reservation_id", lit("1")), 1
    )
    (keys,) = warehouse.tables[job.table].replaced
    assert (
        sum(parquet_row_counts(f"{warehouse.root}/{keys.folder}").values())
        == warehouse.read(job.alerts).count()
        == 10
    )
    assert sorted_rows(job.result().groupBy("record_count").count()) == [
        (1, 5_990),
        (2, 10),
    ]


def test_duplicate_days_are_counted_in_small_tasks(calendar, small_tasks):
    null_key_df = calendar.limit(2).withColumn("listing_id", lit(None).cast("bigint"))
    duplicates_df = suite.repeated_days(
        calendar.union(calendar.filter("price > 0")).union(null_key_df)
    )
    assert (
        sorted_rows(duplicates_df.groupBy("row_count").count()) == [(2, 5_999)]
        and get_max_partition_rows(duplicates_df) < 400
    )


@pytest.mark.parametrize("model", ["calendar_daily", MART.name])
def test_quality_suite_checks_grain_in_small_tasks(calendar, small_tasks, model):
    (find_violations,) = suite.CHECKS[model].searches.values()
    assert get_max_partition_rows(find_violations(calendar.union(calendar))) < 400


@pytest.fixture
def csv_folder(tmp_path) -> str:
    """Create a delivery of 100 calendar files, each with a header and 20 records."""
    folder = tmp_path / "delivery"
    (folder / "CALENDAR").mkdir(parents=True)
    for listing_id in range(100):
        records = (
            f"{listing_id},2022-01-{day_of_month:02},t,NULL,100,1,9\n"
            for day_of_month in range(1, 21)
        )
        (folder / "CALENDAR" / f"{listing_id}.csv").write_text(
            "A,B,C,D,E,F,G\n" + "".join(records)
        )
    return str(folder)


def test_read_csv_records_partition_size_is_bounded(spark, csv_folder, small_tasks):
    records_df = read_csv_records(spark, csv_folder)
    assert records_df.count() == 2_100 and get_max_partition_rows(records_df) < 250


def test_large_delivery_is_parsed_and_written_in_small_tasks(
    warehouse, csv_folder, small_tasks
):
    load_delivery(warehouse, csv_folder, ["CALENDAR"])
    file_row_counts = parquet_row_counts(warehouse.root).values()
    assert (
        warehouse.read("listing_calendar").count() == 2_000
        and max(file_row_counts) < 250
    )


def test_daily_grain_is_checked_in_small_tasks(spark, calendar, small_tasks, tmp_path):
    calendar.union(calendar).write.parquet(str(tmp_path / "listing_calendar.parquet"))
    duplicates_df = check_daily_grain(spark, str(tmp_path))
    assert sorted_rows(duplicates_df.groupBy("model", "row_count").count()) == [
        ("calendar_clean", 2, 6_000)
    ]
    assert get_max_partition_rows(duplicates_df) < 400


def count_write_tasks(df) -> int:
    return len({re.search(r"/part-(\d+)", file)[1] for file in df.inputFiles()})


@pytest.fixture
def large_build(spark, warehouse, calendar, small_tasks) -> Build:
    return Build(
        warehouse,
        {**tiny_exports(spark), "listing_calendar": calendar},
        AS_OF,
        input_id="first",
    )


def test_large_build_writes_daily_tables_in_many_tasks(large_build):
    large_build.run()
    for stored_df in map(large_build.read, ("calendar_daily", MART.name)):
        assert stored_df.count() == 6_000 and count_write_tasks(stored_df) >= 20


def test_delivery_loaded_by_many_tasks_passes_checks(
    warehouse, csv_folder, small_tasks
):
    load_delivery(warehouse, csv_folder, ["CALENDAR"])
    Build(warehouse, as_of=AS_OF).run_with_checks(["calendar_clean", "calendar_daily"])
    assert (
        sorted_rows(warehouse.read("build_status"), "status", "row_count")
        == [("passed", 2_000)] * 2
    )
    assert count_write_tasks(warehouse.read("listing_calendar")) > 12


def test_resumed_build_sizes_tasks_from_reused_calendar_table(large_build, warehouse):
    with pytest.raises(BuildStoppedError):
        large_build.run(should_stop=lambda table: table == MART.name)
    large_build.run()
    assert [
        warehouse.tables[name].notes["run"] for name in ("calendar_daily", MART.name)
    ] == [1, 2]
    assert count_write_tasks(warehouse.read(MART.name)) >= 20


def test_load_summary_counts_records_across_tasks(warehouse, csv_folder, small_tasks):
    for dataset in ("LISTINGS", "AMENITIES_CHANGELOG"):
        Path(csv_folder, f"{dataset}.csv").write_text("ID\n")
    load_delivery(warehouse, csv_folder)
    assert sorted_rows(load_summary(warehouse)) == [("listing_calendar", None, 2_000)]
    assert count_write_tasks(warehouse.read("listing_calendar")) > 12


def test_upserted_calendar_is_read_in_small_tasks(
    large_build, warehouse, calendar, no_broadcasts
):
    large_build.run(["calendar_daily"])
    version_exprs = ("price AS update_id", "TIMESTAMP_NTZ '2022-01-01' AS updated_at")
    upsert_calendar(
        warehouse, calendar.filter("price % 3 = 0").selectExpr("*", *version_exprs)
    )
    daily_df = warehouse.read("calendar_daily")
    assert sorted_rows(daily_df.selectExpr("count(*)", "count(update_id)")) == [
        (6_000, 2_000)
    ]
    assert get_max_partition_rows(daily_df) < 700


def test_load_inferred_parses_records_in_small_tasks(
    warehouse, csv_folder, small_tasks, writes
):
    load_inferred(warehouse, "loaded", csv_folder)
    assert (
        warehouse.read("loaded").count() == 2_000
        and get_max_partition_rows(writes[0]) < 250
    )


def test_resumed_build_shuffles_clean_and_daily_calendar_once_each(
    large_build, calendar, writes
):
    # Materialize the input first, because Spark prunes known-constant columns from a shuffle.
    large_build.sources = {
        **large_build.sources,
        "listing_calendar": runtime.materialize_as_table(calendar),
    }
    with pytest.raises(BuildStoppedError):
        large_build.run(should_stop=lambda table: table == MART.name)
    large_build.run()
    shuffle_inputs = [
        sorted(columns)
        for df in writes
        for columns in shuffled_columns(df, "nightly_price")
    ]
    assert shuffle_inputs == [
        sorted(large_build.read(name).columns)
        for name in ("calendar_clean", "calendar_daily")
    ]


def test_load_inferred_does_not_sort_fields_or_typed_records(
    warehouse, csv_folder, writes, monkeypatch, capsys
):
    def explain_and_collect(df, *args):
        df.explain()
        return runtime.collect_at_most(df, *args)

    monkeypatch.setattr(
        "staygrid.sources.csv_inference.collect_at_most", explain_and_collect
    )
    Path(csv_folder, "other.csv").write_text("e,a\n1.5,7\n8\n")
    load_inferred(warehouse, "loaded", csv_folder)
    scan_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in scan_stage_plan and "Sort" not in scan_stage_plan
    assert not any(DESTINATION in df.columns for df in writes)
    assert sorted_rows(warehouse.read("loaded").groupBy("E").count()) == [
        (1.5, 1),
        (100.0, 2_000),
    ]
    assert sorted_rows(warehouse.read("loaded_rejects"), "rejected_record") == [("8",)]
