"""Tests for builds, covering hand-computed results, failed quality checks and interrupted runs."""

from __future__ import annotations

import pytest

from staygrid.analyses import prices, revenue, stays
from staygrid.analyses.inputs import flag_mart_nights_with_amenities
from staygrid.operators.flags import get_flags, get_non_flag_columns
from staygrid.plans.build import Build, BuildStoppedError, build_delivery
from staygrid.plans.lineage import MART, MODELS, TABLES, with_downstream, with_upstream
from staygrid.quality.suite import ChecksFailedError
from staygrid.sources.tables import fingerprint
from staygrid.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import at, day, tiny_exports, write_delivery, write_tables

AS_OF = day("2022-07-31")
DOUBLE_BOOKING = (1, day("2021-07-15"), "f", "999", 120, 1, 30)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("tiny")
    return build_delivery(
        spark,
        write_delivery(base_dir / "delivery"),
        str(base_dir / "warehouse"),
        AS_OF,
        checks=True,
    )


def get_run_numbers(warehouse: Warehouse) -> dict[str, int]:
    stored_tables = Warehouse(warehouse.spark, warehouse.root).tables
    return {
        name: stored_tables[name].notes["run"]
        for name in TABLES
        if name in stored_tables
    }


def test_mart_columns(built):
    mart_df = built.read(MART.name)
    assert len(get_non_flag_columns(mart_df)) == 31
    assert " ".join(mart_df.columns[29:]) == (
        "email phone amenities_valid_from amenities_valid_to"
        " air_conditioning cable_tv first_aid_kit lockbox shower_essentials smart_tv"
    )


def test_all_checks_pass_on_valid_data(built):
    assert sorted_rows(built.read("quality_report").groupBy("passed").count()) == [
        (True, 53)
    ]


def test_monthly_revenue_is_sorted_with_nulls_last(built):
    nights_df = flag_mart_nights_with_amenities(
        built.read(MART.name), ["air conditioning"]
    )
    assert revenue.monthly_revenue_by_amenity(
        nights_df, "air conditioning"
    ).collect() == [
        (day("2021-07-01"), False, 50, 200, 25.0),
        (day("2021-07-01"), True, 150, 200, 75.0),
        (day("2021-07-01"), None, 0, 200, 0.0),
        (day("2022-07-01"), False, 130, 200, 65.0),
        (day("2022-07-01"), None, 70, 200, 35.0),
    ]


def test_price_change_excludes_listings_without_neighborhood(built):
    calendar_df = built.read("calendar_daily")
    listings_df = built.read("listing_dimension")
    change_df = prices.price_change_by_neighborhood(
        calendar_df, listings_df, day("2021-07-12"), day("2022-07-11")
    )
    assert change_df.collect() == [("Back Bay", 25.0)]


def test_longest_stay_is_capped_by_first_day_max_nights_and_breaks_ties_by_earliest_start(
    built,
):
    nights_df = flag_mart_nights_with_amenities(
        built.read(MART.name), ["lockbox", "first aid kit"]
    )
    assert stays.longest_possible_stay(nights_df).collect() == [
        (1, day("2021-07-12"), day("2021-07-14"), 3, 2, 2),
        (2, day("2021-07-13"), day("2021-07-13"), 1, None, 1),
    ]


def test_lineage():
    assert with_upstream(MART.name) == set(MODELS)
    assert with_downstream("verifications_wide") == {
        "verifications_wide",
        "listing_dimension",
        MART.name,
    }


def test_colliding_flag_names_are_suffixed_in_mart(spark, warehouse):
    sources = tiny_exports(
        spark,
        listings=[{"id": 9, "host_verifications": '["price", "nightly price"]'}],
        amenities_changelog=[(9, at("2021-01-01"), '["Phone", "Host id"]')],
    )
    Build(warehouse, sources, AS_OF).run()
    columns = {
        (flag.family, flag.label): flag.column
        for flag in get_flags(warehouse.read(MART.name))
    }
    assert {
        ("verification", "phone"): "phone",
        ("verification", "price"): "price_1",
        ("verification", "nightly price"): "nightly_price_1",
        ("amenity", "phone"): "phone_1",
        ("amenity", "host id"): "host_id_1",
    }.items() <= columns.items()


def test_failed_check_skips_downstream_models_and_keeps_their_previous_version(
    spark, warehouse
):
    Build(warehouse, tiny_exports(spark), AS_OF).run()
    with pytest.raises(
        ChecksFailedError, match=r"calendar_daily check_single_reservation \(1\)"
    ):
        Build(
            warehouse, tiny_exports(spark, listing_calendar=[DOUBLE_BOOKING]), AS_OF
        ).run_with_checks()

    assert sorted_rows(warehouse.read("build_status").filter("status != 'passed'")) == [
        ("calendar_daily", "failed", 12, 1),
        (MART.name, "skipped", None, None),
    ]
    assert get_run_numbers(warehouse) == {**dict.fromkeys(TABLES, 2), MART.name: 1}


def test_check_writes_report_without_modifying_models(spark, warehouse):
    sources = tiny_exports(spark, listing_calendar=[DOUBLE_BOOKING])
    calendar_models = with_upstream("calendar_daily")
    Build(warehouse, sources, AS_OF).run(calendar_models)
    reopened = Warehouse(spark, warehouse.root)
    with pytest.raises(ChecksFailedError):
        Build(reopened, sources, AS_OF).check(calendar_models)
    assert (
        reopened.tables["calendar_daily"].folders
        == warehouse.tables["calendar_daily"].folders
    )
    failed_df = reopened.read("quality_report").filter("NOT passed")
    assert sorted_rows(failed_df) == [
        ("calendar_daily", "check_single_reservation", 1, False)
    ]


def test_partial_rebuild_reuses_unselected_tables(spark, warehouse):
    Build(warehouse, tiny_exports(spark), AS_OF).run()
    sources = tiny_exports(
        spark, amenities_changelog=[(3, at("2021-01-01"), '["Sauna"]')]
    )
    Build(Warehouse(spark, warehouse.root), sources, AS_OF).run(
        with_downstream("amenity_history")
    )
    rebuilt = {name for name, run in get_run_numbers(warehouse).items() if run == 2}
    assert rebuilt == {"amenity_history", "amenities_wide", MART.name}
    assert Warehouse(spark, warehouse.root).read(MART.name).filter("sauna").count() == 2


def test_resume_after_write_failure_produces_same_mart(spark, warehouse, built):
    sources = tiny_exports(spark)
    failing_df = (
        sources["listing_calendar"]
        .repartition(2)
        .filter("assert_true(price + spark_partition_id() < 0) IS NULL")
    )
    with pytest.raises(Exception, match="is not true"):
        Build(
            warehouse,
            {**sources, "listing_calendar": failing_df},
            AS_OF,
            input_id="tiny",
        ).run()

    reopened = Warehouse(spark, warehouse.root)
    Build(reopened, sources, AS_OF, input_id="tiny").run()
    assert get_run_numbers(warehouse) == {
        **dict.fromkeys(TABLES, 1),
        "calendar_daily": 2,
        MART.name: 2,
    }
    assert_same_rows(reopened.read(MART.name), built.read(MART.name))


@pytest.mark.parametrize(
    ("as_of", "input_id", "run"),
    [
        (AS_OF, "tiny", 1),
        (day("2022-08-01"), "tiny", 2),
        (AS_OF, "new", 2),
        (AS_OF, None, 2),
    ],
)
def test_table_is_reused_only_for_same_input_id_and_as_of_date(
    spark, warehouse, as_of, input_id, run
):
    with pytest.raises(BuildStoppedError):
        Build(warehouse, tiny_exports(spark), AS_OF, input_id="tiny").run(
            should_stop="amenity_history".__ne__
        )
    Build(warehouse, tiny_exports(spark), as_of, input_id=input_id).run(
        ["amenity_history"]
    )
    assert get_run_numbers(warehouse) == {"amenity_history": run}


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw data", {})
    original_fingerprint = fingerprint(spark, data_dir)
    assert fingerprint(spark, data_dir) == original_fingerprint
    write_tables(tmp_path / "raw data", {"listings": [{"id": 1}]})
    assert fingerprint(spark, data_dir) != original_fingerprint


def test_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="Unknown models: mart"):
        Build(warehouse).run(["mart"])
