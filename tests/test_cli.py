"""End-to-end CLI tests, from CSV ingestion to query results."""

from __future__ import annotations

import pytest

from staygrid.cli import main
from staygrid.runtime import TooManyRowsError
from staygrid.sources.warehouse import Warehouse
from tests.samples import TINY_DELIVERY, at, day, write_delivery, write_tables


@pytest.fixture
def staygrid(spark, tmp_path, capsys):
    """Provide a CLI runner for the test's warehouse that returns stdout and stderr with spaces removed."""

    def run_command(*args: str, status: int = 0) -> str:
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


def test_load_build_query_and_refresh(staygrid, tmp_path):
    assert "|listing_calendar|NULL|13|" in staygrid(
        "load", write_delivery(tmp_path / "delivery"), "--single-line"
    )
    staygrid("build", "--as-of", "2022-07-31", "--strict")

    assert "|2021-07-01|true|200|200|100.0|" in staygrid(
        "monthly-revenue", "--amenity", "lockbox"
    )
    assert "|BackBay|25.0|" in staygrid("price-change")
    assert "|1|2021-07-12|2021-07-14|3|2|2|" in staygrid("longest-stay")
    assert "|9|" in staygrid("sql", "SELECT count(*) FROM amenities_standardized")

    update = (
        1,
        2,
        day("2022-07-11"),
        "t",
        "NULL",
        170,
        1,
        7,
        at("2022-07-01"),
        at("2022-07-01"),
    )
    staygrid(
        "refresh", write_tables(tmp_path / "feeds", {"calendar_updates": [update]})
    )
    assert "|BackBay|75.0|" in staygrid("price-change")
    staygrid("check")

    assert "discardtheupdatesmergedintocalendar_daily" in staygrid("run", status=1)
    assert "calendar_date_month=202207" in staygrid("compact")
    staygrid("publish", "from_the_command_line")
    assert "|170|" in staygrid(
        "sql",
        "SELECT max(nightly_price) FROM from_the_command_line.listings_daily_mart",
    )


def test_max_flags_option_is_enforced(staygrid, small_dir):
    with pytest.raises(TooManyRowsError, match="more than 2 "):
        staygrid(
            "run",
            "--data",
            small_dir,
            "--select",
            "+amenities_wide",
            "--max-flags",
            "2",
        )


def test_failed_checks_exit_nonzero_and_pass_after_quarantine(staygrid, tmp_path):
    staygrid(
        "load",
        write_delivery(
            tmp_path / "delivery", {**TINY_DELIVERY, "LISTINGS": [{"id": 1}]}
        ),
    )
    assert "not_null:host_id(1)" in staygrid(
        "build", "--select", "+listing_dimension", status=1
    )
    assert "|listing_dimension|skipped|" in staygrid(
        "sql", "SELECT * FROM build_status"
    )
    assert "listings_daily_marthasnotbeenbuilt" in staygrid("longest-stay", status=1)

    staygrid("quarantine")
    staygrid("check")
    assert "|no_host|" in staygrid(
        "sql", "SELECT quarantine_reason FROM listings_clean_quarantine"
    )

    staygrid("run", "--select", "+listing_dimension")
    assert "listings_cleannot_null:host_id(1)" in staygrid(
        "check", "--select", "listings_clean", status=1
    )


def test_resume_skips_completed_tables(spark, staygrid, tmp_path, small_dir):
    for _ in range(2):
        staygrid("run", "--data", small_dir, "--select", "+calendar_daily", "--resume")
    assert (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .tables["calendar_daily"]
        .notes["run"]
        == 1
    )


def test_query_command_writes_full_result(spark, tmp_path, small_dir):
    assert (
        main(
            [
                "query",
                "approx_source_profile",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 30


def test_unknown_model_exits_with_usage_error(staygrid):
    with pytest.raises(SystemExit):
        staygrid("run", "--select", "mart+")
