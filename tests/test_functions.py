"""Unit tests for column functions on hand-picked strings. The malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import json
import sys
import unicodedata

import pytest
from pyspark.errors import PySparkException

from staygrid.functions import parsing
from staygrid.functions.numbers import percentage
from staygrid.functions.text import (
    SPACE_SEPARATORS,
    contains_ignore_case,
    split_location,
    surrogate_key,
    text_literal,
    tidy,
)
from staygrid.models.amenities import amenity_changes_clean
from staygrid.models.calendar import calendar_clean
from staygrid.models.listings import listings_clean
from staygrid.runtime import local_table
from tests.samples import at, day, raw


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_mapping(function, expected: dict) -> None:
        df = local_table(spark, [(text,) for text in expected], "text string")
        assert dict(df.select("text", function("text")).collect()) == expected

    return assert_mapping


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert set(SPACE_SEPARATORS) == {
        character for character in characters if unicodedata.category(character) == "Zs"
    }


def test_tidy_trims_before_collapsing_whitespace(check):
    check(
        tidy,
        {
            "  a   b ": "a b",
            "\xa0a\xa0b\N{IDEOGRAPHIC SPACE}": "a\xa0b",
            "\ta\r\n": " a ",
            "\t\xa0a": " \xa0a",
            "a\x0bb": "a\x0bb",
            "\n": " ",
            " \N{EM SPACE} ": None,
            "": None,
            None: None,
        },
    )


def test_contains_ignore_case_matches_any_case_and_never_returns_null(check):
    check(
        lambda text: contains_ignore_case(text, "Entire"),
        {"ENTIRE HOME": True, "Shared": False, None: False},
    )


def test_split_location_parses_only_known_formats(spark):
    expected = {
        "Boston, MA, US": ("Boston", "MA", "US"),
        ", , x": ("", "", "x"),
        "massachusetts": (None, "Massachusetts", "United States"),
        "Us": (None, None, "United States"),
        "Boston, MA": (None, None, None),
        "a, b, c, d": (None, None, None),
        "a,b,c": (None, None, None),
        None: (None, None, None),
    }
    df = local_table(spark, [(text,) for text in expected], "text string")
    assert {
        row[0]: row[1:] for row in df.select("text", *split_location("text")).collect()
    } == expected


def test_surrogate_key_formats_fractional_seconds_without_trailing_zeros(spark):
    rows = [
        (7, at("2022-03-13 02:30:00")),
        (7, at("2022-01-01 00:00:00.250")),
        (7, None),
    ]
    keys_df = local_table(spark, rows, "id bigint, time timestamp_ntz").select(
        surrogate_key("id", "time")
    )
    hash_inputs = [b"7|2022-03-13 02:30:00", b"7|2022-01-01 00:00:00.25"]
    assert [key for (key,) in keys_df.collect()] == [
        *(hashlib.md5(text).hexdigest() for text in hash_inputs),
        None,
    ]


@pytest.mark.parametrize("text", ["", "it's", "back\\slash", "${variable}", "畳 🏠\n"])
def test_text_literal_round_trip(spark, text):
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_tf_flag_requires_exact_match(check):
    check(
        parsing.tf_flag,
        {"t": True, "f": False, "T": None, " t": None, "true": None, None: None},
    )


def test_whole_number(check):
    invalid = [
        "NULL",
        "null",
        "",
        "1.5",
        "1e3",
        "1 2",
        "12\x0b",
        "\t\xa01",
        "٣",
        "9223372036854775808",
        "-",
        None,
    ]
    valid = {
        "7": 7,
        "0": 0,
        " 007\t": 7,
        "\xa0\t7\xa0": 7,
        "+7": 7,
        "-7": -7,
        "9223372036854775807": 2**63 - 1,
    }
    check(parsing.whole_number, {**dict.fromkeys(invalid), **valid})


def test_dollar_amount(check):
    invalid = [
        "",
        "$",
        "on request",
        "€95,00",
        "1e3",
        "NaN",
        "Infinity",
        "5d",
        "1.2.3",
        "- 5",
        None,
    ]
    valid = {"$1,180.00": 1180.0, " $55.50\t": 55.5, "-$45.00": -45.0, "57": 57.0}
    check(parsing.dollar_amount, {**dict.fromkeys(invalid), **valid})


def test_first_number(check):
    check(
        parsing.first_number,
        {
            "Baths: 2.5 (1 shared)": 2.5,
            "-1 bath": 1.0,
            "3. floor": 3.0,
            "Half-bath": None,
        },
    )


def test_string_list_requires_strict_json(check):
    invalid = [
        "",
        "None",
        "null",
        "['a']",
        '{"a": 1}',
        '["a"',
        '["a",]',
        '["a"] x',
        '["a\nb"]',
        r'["\q"]',
        None,
    ]
    valid = {
        "[]": [],
        ' [ "A" , null,"A" ]\n': ["A", None, "A"],
        r'["É \"x\" \\"]': ['É "x" \\'],
    }
    check(parsing.string_list, {**dict.fromkeys(invalid), **valid})


def test_string_list_parses_very_long_strings(check):
    labels = ["é" * 50_000, *map(str, range(50_000))]
    check(
        parsing.string_list, {json.dumps(labels): labels, json.dumps(labels)[:-1]: None}
    )


def test_label_list_lowercases_before_decoding(check):
    check(
        parsing.label_list,
        {
            '[" Hot \t Water", "CAFÉ", "CAF\\u00C9", NULL]': [
                " hot water",
                "café",
                "cafÉ",
                None,
            ]
        },
    )


def test_detects_non_array_json(check):
    non_array_json = ['{"a": 1}', "null", " 7 ", '"x"']
    other = ["[]", "", "None", "{'a': 1}", "1, 2", "1] x", "NaN", "{} x"]
    check(
        parsing.is_json_but_no_array,
        {**dict.fromkeys(non_array_json, True), **dict.fromkeys(other, False)},
    )


@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        ("int", {"-07": -7, "2147483648": None, " 1": None, "1\n": None, "1.0": None}),
        ("double", {"-1.50": -1.5, "3": 3.0, "1e3": None, "NaN": None}),
        (
            "date",
            {"2020-02-29": day("2020-02-29"), "2021-02-29": None, "2021-2-3": None},
        ),
        (
            "timestamp_ntz",
            {
                "2022-03-13 02:30:00": at("2022-03-13 02:30"),
                "2022-03-13 24:00:00": None,
            },
        ),
    ],
)
def test_parse_typed_field_accepts_only_standard_format(check, type_name, expected):
    check(lambda text: parsing.parse_typed_field(text, type_name), expected)


def test_percentage_rounds_half_away_from_zero(spark):
    rows = [(201, 20_000), (-57, 20_000), (1, 3), (5, 0), (None, 4), (2**62, 2**62)]
    result_df = local_table(spark, rows, "part bigint, whole bigint").select(
        percentage("part", "whole")
    )
    assert [percent for (percent,) in result_df.collect()] == [
        1.01,
        -0.29,
        33.33,
        None,
        None,
        100.0,
    ]


BASE_CALENDAR_ROW = {"listing_id": 1, "calendar_date": day("2022-01-01")}


@pytest.mark.parametrize(
    ("clean", "table", "row"),
    [
        (listings_clean, "listings", {"id": 1, "bathrooms_text": "Half-bath"}),
        (listings_clean, "listings", {"id": 1, "price": "on request"}),
        (listings_clean, "listings", {"id": 1, "host_verifications": "None"}),
        (
            calendar_clean,
            "listing_calendar",
            {**BASE_CALENDAR_ROW, "reservation_id": "null"},
        ),
        (
            amenity_changes_clean,
            "amenities_changelog",
            {"listing_id": 1, "amenities": "None"},
        ),
    ],
)
def test_strict_mode_error_includes_unparseable_value(spark, clean, table, row):
    column, value = list(row.items())[-1]
    assert len(clean(raw(spark, table, [row])).collect()) == 1
    with pytest.raises(
        PySparkException, match=f"Unreadable value in {column}: '{value}'"
    ):
        clean(raw(spark, table, [row]), strict=True).collect()


def test_strict_mode_accepts_intended_nulls_and_dropped_rows(spark):
    records = [
        {**BASE_CALENDAR_ROW, "reservation_id": text} for text in (None, "", " NULL ")
    ] + [{"reservation_id": "N/A"}]
    changes = [
        {"listing_id": 1, "amenities": text} for text in (None, " ", "null", '{"a": 1}')
    ]
    assert (
        len(
            calendar_clean(
                raw(spark, "listing_calendar", records), strict=True
            ).collect()
        )
        == 3
    )
    assert (
        len(
            amenity_changes_clean(
                raw(spark, "amenities_changelog", changes), strict=True
            ).collect()
        )
        == 4
    )
