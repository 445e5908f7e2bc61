"""Test CSV files small enough to be parsed whole by the task that reads them. All records, valid or not, are synthetic."""

from __future__ import annotations

import gzip
import random

from staygrid import runtime
from staygrid.sources import csv_records as cutting
from staygrid.sources.csv_load import load_delivery, load_summary
from tests.comparison import sorted_rows
from tests.settings import session_settings


def test_small_files_are_parsed_without_sort_or_shuffle(spark, tmp_path, capsys):
    for index in range(3):
        (tmp_path / f"{index}.csv").write_text(f'ID,NOTE\n{index},"two\nlines"\n')
    records = cutting.read_csv_records(spark, str(tmp_path))
    records.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "Exchange" not in plan
    assert sorted_rows(records.filter("NOT is_header"), "fields") == [
        ([str(n), "two\nlines"],) for n in range(3)
    ]


def test_whole_file_and_line_based_parsing_match_on_random_bytes(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        b"a",
        b"a",
        b",",
        b",",
        b'"',
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        "é".encode(),
        b"\xef\xbb\xbf",
    ]
    for index in range(300):
        content = b"".join(
            rng.choices(tokens + [b"\xe9", b"\x85"] * (index % 2), k=index % 50)
        )
        (tmp_path / f"{index}.csv").write_bytes(content)
        (tmp_path / f"{index}.csv.gz").write_bytes(gzip.compress(content))

    def read_rows(pattern: str) -> list[tuple]:
        exprs = (
            f"transform({name}, text -> hex(text)) AS {name}"
            for name in ("header", "fields")
        )
        records = cutting.read_csv_records(spark, f"{tmp_path}/{pattern}")
        return sorted_rows(
            records.selectExpr(
                "replace(file, '.gz') AS file",
                "is_header",
                "hex(record) AS record",
                *exprs,
            )
        )

    whole_file_rows = read_rows("*.csv")
    assert len(whole_file_rows) > 500 and whole_file_rows == read_rows("*.gz")


def test_only_large_files_are_sorted_in_mixed_size_delivery(
    spark, warehouse, tmp_path, monkeypatch
):
    delivery_dir = tmp_path / "delivery"
    record = "1,2022-01-01,t,NULL,100,1,9\n"
    contents = {
        "CALENDAR_large": record * 100,
        "CALENDAR_small": record,
        "LISTINGS": "",
        "AMENITIES_CHANGELOG": "",
    }
    delivery_dir.mkdir()
    for name, text in contents.items():
        (delivery_dir / f"{name}.csv").write_text(f"HEADER\n{text}short\n")
    sorted_files = set()
    original_parser = cutting._multiline_records

    def parser_spy(lines):
        sorted_files.update(
            file.rpartition("/")[2] for (file,) in sorted_rows(lines, "file")
        )
        return original_parser(lines)

    monkeypatch.setattr(cutting, "_multiline_records", parser_spy)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 500)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        load_delivery(warehouse, str(delivery_dir))
    assert sorted_files == {"CALENDAR_large.csv"}
    assert sorted_rows(load_summary(warehouse)) == [
        ("amenities_changelog", "not 3 fields", 1),
        ("listing_calendar", None, 101),
        ("listing_calendar", "not 7 fields", 2),
        ("listings", "not 20 fields", 1),
    ]
