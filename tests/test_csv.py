"""Tests for CSV loading and schema inference. All malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from staygrid.runtime import local_table
from staygrid.sources import queries
from staygrid.sources.csv_inference import infer_schema, infer_types, load_inferred
from staygrid.sources.csv_load import load_csv, load_delivery
from staygrid.sources.csv_records import read_csv_records
from tests.comparison import sorted_rows, sql_frame
from tests.samples import TINY_DELIVERY, at, day, write_delivery


@pytest.fixture
def load(warehouse, tmp_path):
    """Provide a CSV text loader that returns the accepted rows and each rejected record's reason and raw text."""

    def load_text(text: str, schema: str, multiline: bool = True) -> tuple[list, list]:
        path = tmp_path / "input.csv"
        path.write_bytes(text.encode())
        load_csv(warehouse, "loaded", str(path), StructType.fromDDL(schema), multiline)
        rejects_df = warehouse.read("loaded_rejects")
        assert all(
            file.endswith("input.csv")
            for (file,) in sorted_rows(rejects_df, "rejected_file")
        )
        return sorted_rows(warehouse.read("loaded")), sorted_rows(
            rejects_df, "rejected_reason", "rejected_record"
        )

    return load_text


def test_arbitrary_text_round_trips_with_mixed_line_endings(load):
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "NULL",
        "é",
        "🏠",
    ]
    rows = [
        (
            row_id,
            *(
                "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 3, 9]))) or None
                for _ in range(2)
            ),
        )
        for row_id in range(4000)
    ]
    rows.append((4000, "long " * 400_000, "end"))
    buffer = io.StringIO()
    for row in [("ID", "A", "B"), *rows]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(row)
    assert load(buffer.getvalue(), "id int, a string, b string") == (rows, [])


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_record_is_accepted_or_rejected_with_raw_text(load, line_end, multiline):
    lines = ["", "ID,DATE,NOTE", "1,2022-01-31, x ", "", ",,"]
    lines += ["2,2022-01-31", "3,2022-01-31,x,", " 4,,x", '"5",2022-02-30,"a,b"']
    accepted, rejected = load(
        line_end.join(lines), "id int, date date, note string", multiline
    )
    assert accepted == [(None, None, None), (1, day("2022-01-31"), " x ")]
    assert rejected == [
        ("date is no date", '"5",2022-02-30,"a,b"'),
        ("id is no int", " 4,,x"),
        ("not 3 fields", "2,2022-01-31"),
        ("not 3 fields", "3,2022-01-31,x,"),
    ]


def test_load_delivery_is_idempotent(warehouse, tmp_path):
    delivery_dir = write_delivery(tmp_path / "delivery")
    for _ in range(2):
        load_delivery(warehouse, delivery_dir)
        counts = [
            warehouse.read(name).count()
            for name in ("listings", "listing_calendar", "amenities_changelog")
        ]
        assert counts == [4, 13, 4]


def test_delivery_with_missing_dataset_writes_no_tables(warehouse, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "delivery", {"CALENDAR": TINY_DELIVERY["CALENDAR"]}
    )
    with pytest.raises(AnalysisException, match="LISTINGS"):
        load_delivery(warehouse, delivery_dir)
    assert not warehouse.tables


def test_single_incompatible_value_in_any_file_widens_inferred_type(spark):
    files = [
        (
            "D",
            'flag,count,size,day,time,none,"pr""ice"\r\nT,1,1,2022-01-01,2022-01-01 10:00:00,,5\r\nignored,x\r\n',
        ),
        ("D", "size,day,flag\n9223372036854775808,2022-02-30,false\n\n,,"),
        ("E", "only_header"),
    ]
    inferred_df = infer_types(
        local_table(spark, files, "dataset string, csv_text string"),
        {("D", 'pr"ice'): "string"},
    )
    assert sorted_rows(inferred_df.drop("dataset", "position")) == [
        ("count", "bigint", False, 1, 0),
        ("day", "string", False, 2, 1),
        ("flag", "boolean", False, 2, 1),
        ("none", "string", False, 0, 1),
        ("only_header", "string", False, 0, 0),
        ('pr"ice', "string", True, 1, 0),
        ("size", "double", False, 2, 1),
        ("time", "timestamp", False, 1, 0),
    ]


def test_file_loads_with_its_inferred_schema(spark, load, tmp_path):
    text = "Open?,since,zip\nt,2022-03-13 02:30:00,02134\n"
    (tmp_path / "sample.csv").write_text(text)
    schema = infer_schema(
        read_csv_records(spark, str(tmp_path / "sample.csv")), {"zip": "string"}
    )
    assert load(text, schema.toDDL()) == ([(True, at("2022-03-13 02:30"), "02134")], [])


def test_inferred_load_preserves_all_complete_calendar_records(spark, medium_dir):
    files = pq.read_table(
        f"{medium_dir}/csv_files.parquet", filters=[("dataset", "=", "CALENDAR")]
    )
    records = [
        tuple(record)
        for text in files["csv_text"].to_pylist()
        for record in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if len(record) == 7
    ]

    def format_csv_value(value) -> str:
        return (
            ""
            if value is None
            else "ft"[value] if isinstance(value, bool) else str(value)
        )

    loaded_df = queries.csv_scan_inferred(spark, medium_dir)
    types = sql_frame(
        medium_dir,
        "SELECT column_name, inferred_type FROM {csv_infer_types} WHERE dataset = 'CALENDAR'",
    )
    assert set(loaded_df.dtypes) == set(types.itertuples(index=False))
    assert sorted(
        tuple(map(format_csv_value, row)) for row in loaded_df.collect()
    ) == sorted(records)


def test_quote_in_unquoted_field_does_not_merge_records(load):
    text = 'ID,NOTE\n1,a 5" nail\n2,"two\n\nlines"\n3,x'
    assert load(text, "id int, note string") == (
        [(1, 'a 5" nail'), (2, "two\n\nlines"), (3, "x")],
        [],
    )


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    texts = [
        "PRICE,NIGHTS\n500,2\n",
        "\r\nnights,price\r\n3,600\r\n",
        'PRICE,"A.B, c",NIGHTS\n700,t,4\n',
        "X,x\n1,2\n",
    ]
    (tmp_path / "files").mkdir()
    for i, text in enumerate(texts):
        (tmp_path / "files" / f"{i}.csv").write_bytes(text.encode())
    load_inferred(warehouse, "loaded", str(tmp_path / "files"))
    loaded_rows = sorted_rows(
        warehouse.read("loaded").selectExpr("PRICE", "NIGHTS", "`A.B, c` AS added")
    )
    assert loaded_rows == [(500, 2, None), (600, 3, None), (700, 4, True)]
    assert sorted_rows(warehouse.read("loaded_rejects").drop("rejected_file")) == [
        ("the header repeats a name", "1,2")
    ]


def test_files_with_mixed_headers_load_without_data_loss(spark, medium_dir):
    value_counts = Counter()
    rejected_counts = Counter()
    for file in pq.read_table(f"{medium_dir}/csv_mixed_files.parquet").to_pylist():
        header, *records = [
            *filter(None, csv.reader(io.StringIO(file["csv_text"], newline="")))
        ] or [[]]
        for record in records:
            if len(record) == len(header):
                value_counts.update(
                    (file["dataset"], name.upper())
                    for name, field in zip(header, record)
                    if field
                )
            else:
                rejected_counts[file["dataset"]] += 1
    actual = queries.csv_mixed_header_columns(spark, medium_dir).collect()
    assert (
        Counter(
            {(row.dataset, row.column_name.upper()): row.value_count for row in actual}
        )
        == value_counts
    )
    assert (
        Counter({row.dataset: row.rejected_count for row in actual}) == rejected_counts
    )
