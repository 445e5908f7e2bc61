"""Tests for flag column naming, pivoting and bit packing."""

from __future__ import annotations

import json

import pytest

from staygrid.models.listings import WIDE_TABLE_KEYS
from staygrid.models.queries import flag_column_names
from staygrid.operators import flags
from staygrid.runtime import TooManyRowsError, local_table
from tests.comparison import assert_same_rows, sorted_rows
from tests.samples import write_tables


def build_pivoted_flags(spark, rows):
    long_df = local_table(spark, rows, "id int, label string")
    named_flags = flags.name_flags(
        "tag", flags.discover_labels(long_df, "label"), ["id"]
    )
    return flags.pivot_flags(long_df, ["id"], "label", named_flags)


def test_column_names_are_sanitized_and_unique():
    expected = {
        "Plates, cups & cutlery": "plates_cups_and_cutlery",
        "children’s books/toys": "childrens_books_toys",
        '24" (a) [b] {c}; d:e.\\': "24_a_b_c_de_",
        "Email": "email",
        "email 1": "email_1",
        "email": "email_2",
        "ID": "id_1",
        "": "_1",
        "...": "_2",
        "kapi": "kapi",
        "kapı": "kapı",
    }
    assert {
        flag.label: flag.column
        for flag in flags.name_flags("tag", list(expected), ["id"])
    } == expected


def test_known_flags_keep_their_names():
    known_flags = flags.name_flags("tag", ["wi-fi"])
    assert [
        f.column for f in flags.name_flags("tag", ["wi fi", "wi-fi"], known=known_flags)
    ] == ["wi_fi", "wi_fi_1"]


def test_flags_are_false_for_absent_labels_and_null_when_all_labels_are_null(spark):
    wide_df = build_pivoted_flags(
        spark, [(1, "a"), (1, "a"), (1, None), (2, "b"), (3, None)]
    )
    assert sorted_rows(wide_df) == [(1, True, False), (2, False, True), (3, None, None)]
    assert sorted_rows(
        wide_df.select("id", flags.has_label(wide_df, "tag", "never seen"))
    ) == [(1, False), (2, False), (3, None)]
    assert sorted_rows(flags.collapse_flags(wide_df)) == [
        (1, ["a"], 1, 0),
        (2, ["b"], 1, 0),
        (3, [], 0, 2),
    ]


def test_edge_case_labels_round_trip_through_warehouse(spark, warehouse):
    labels = sorted(
        [
            "a`b",
            "a+b",
            "*",
            "畳",
            "_metadata",
            "line\nbreak",
            "ı",
            "i",
            "µ",
            "μ",
            "${x}",
        ]
    )
    warehouse.replace(
        "wide", build_pivoted_flags(spark, [(1, label) for label in labels])
    )
    assert sorted_rows(flags.collapse_flags(warehouse.read("wide"), by_label=True)) == [
        (1, labels, 0, 0)
    ]


def test_pack_unpack_round_trip_with_many_flags(spark):
    rows = [(key, f"label {i:04}") for key in (1, 2, 3) for i in range(0, 700, key)] + [
        (4, None)
    ]
    wide_df = build_pivoted_flags(spark, rows)
    packed_df = flags.pack_like(wide_df, wide_df)
    assert len(packed_df.columns) == 13
    assert_same_rows(flags.unpack_like(packed_df, wide_df), wide_df)
    assert sorted_rows(wide_df.select("id", flags.count_true(wide_df, "tag"))) == [
        (1, 700),
        (2, 350),
        (3, 234),
        (4, 0),
    ]


def test_exceeding_label_limit_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        flags.discover_labels(
            spark.range(6).selectExpr("string(id) AS label"), "label", limit=5
        )


def test_flag_column_names_handles_more_labels_than_max_flags(spark, tmp_path):
    colliding_labels = [
        "a",
        "A",
        "a 1",
        "a_1_1",
        "a.",
        "",
        ".",
        "_1",
        "valid to",
        "valid to 1",
        "kapi",
        "kapı",
        "İ",
        "R&D",
    ]
    labels = sorted([*colliding_labels, *(f"way {i}" for i in range(flags.MAX_FLAGS))])
    data_dir = write_tables(
        tmp_path,
        {
            "listings": [
                {"id": 1, "host_verifications": json.dumps([x])} for x in labels
            ]
        },
    )
    indexed_flags = enumerate(
        flags.name_flags("verification", labels, WIDE_TABLE_KEYS), 1
    )
    assert sorted_rows(flag_column_names(spark, data_dir)) == [
        (f.family, f.label, i, f.column, 1) for i, f in indexed_flags
    ]
