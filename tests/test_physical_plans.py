"""Tests for the physical plans Spark chooses when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from staygrid.analyses import queries
from staygrid.catalog import discover_queries
from staygrid.models.market import AS_OF, Market
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.plans.build import Build
from staygrid.plans.lineage import MART, MODELS
from staygrid.sources.tables import read_exports
from tests.settings import session_settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_share(df) -> float:
    counts = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "name", discover_queries("analyses", "quality", "mining", "prediction")
)
def test_queries_avoid_cross_joins_python_udfs_and_single_partition_windows(
    spark, plan_of, awkward_dir, name
):
    plan = plan_of(discover_queries()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*SinglePartition", plan)


def test_price_change_pushes_down_date_filter_and_prunes_columns(
    spark, plan_of, small_dir
):
    plan = plan_of(queries.price_change_by_neighborhood(spark, small_dir))
    assert (
        "Or(EqualTo(calendar_date,2021-07-12),EqualTo(calendar_date,2022-07-11))"
        in plan
    )
    assert (
        "ReadSchema: struct<listing_id:bigint,calendar_date:date,price:bigint>" in plan
    )
    assert "ReadSchema: struct<id:bigint,neighborhood:string>" in plan


def test_daily_calendar_uses_one_scan_and_one_shuffle(spark, plan_of, small_dir):
    plan = plan_of(Market(spark, small_dir).daily)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Window")) == (
        1,
        1,
        0,
    )


def test_daily_calendar_is_evenly_distributed_across_partitions(spark, medium_dir):
    settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert get_max_partition_share(Market(spark, medium_dir).daily) < 1.5 / 200


def test_not_null_check_reads_derived_models_from_storage(spark, plan_of, small_dir):
    plan = plan_of(discover_queries()["check_not_null"](spark, small_dir))
    assert "Window" not in plan and "collect_set" not in plan
    assert (
        plan.count("listing_calendar.parquet")
        == plan.count("amenities_changelog.parquet")
        == 1
    )


def test_daily_calendar_does_not_limit_reservations_per_day(spark):
    records_df = spark.range(300_000).selectExpr(
        "id div 1000000 AS listing_id",
        "DATE '2022-01-01' AS calendar_date",
        "false AS is_available",
        *(
            f"id AS {name}"
            for name in (
                "reservation_id",
                "nightly_price",
                "minimum_nights",
                "maximum_nights",
            )
        ),
    )
    (daily_row,) = MODELS["calendar_daily"].define(records_df).collect()
    assert daily_row.reservation_ids == list(range(300_000))


def test_mart_shuffles_each_input_once(spark, plan_of, warehouse, small_dir):
    Build(warehouse, read_exports(spark, small_dir), AS_OF).run(
        set(MODELS) - {MART.name}
    )
    plan = plan_of(MART.layout.arrange(MART.define(*map(warehouse.read, MART.inputs))))
    assert plan.count("Exchange") == plan.count("FileScan") == 3


@pytest.mark.parametrize(
    "minute", ["id", "0", "NULL"], ids=["distinct times", "copies", "no times"]
)
def test_amenity_history_distributes_hot_key_across_partitions(spark, minute):
    changes_df = spark.range(20_000, numPartitions=40).selectExpr(
        "id div 1000000 AS listing_id",
        f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int({minute})) AS change_at",
        "array('wifi') AS amenities_list",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            get_max_partition_share(MODELS["amenity_history"].define(changes_df, AS_OF))
            < 0.3
        )


def test_skew_join_with_lookup_splits_hot_key(spark):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = df.groupBy("key").agg(F.max("value").alias("greatest"))
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, settings):
        assert (
            get_max_partition_share(
                df.join(lookup_df, "key").selectExpr("greatest ^ value AS mixed")
            )
            > 0.5
        )
        assert (
            get_max_partition_share(
                df.join(prepare_skew_join_lookup(lookup_df), "key").selectExpr(
                    "greatest ^ value AS mixed"
                )
            )
            < 0.2
        )
