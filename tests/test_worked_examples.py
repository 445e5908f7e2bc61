"""Test analysis and audit queries on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import datetime as dt

import pytest

from staygrid.catalog import discover_queries
from tests.comparison import sorted_rows
from tests.samples import at, day, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a catalog query on the given raw rows and returns the sorted result."""
    return lambda name, **tables: sorted_rows(
        discover_queries()[name](spark, write_tables(tmp_path, tables))
    )


def make_calendar_row(
    date: str | dt.date, listing_id: int | None = 1, **values
) -> dict:
    return {"listing_id": listing_id, "calendar_date": day(str(date)), **values}


AMENITY_CHANGES = [
    (1, at("2022-01-01"), '["Wifi", "Shampoo"]'),
    (1, at("2022-02-01"), '["Conditioner"]'),
    (1, at("2022-03-01 10:00"), '["Wifi", "Body soap"]'),
    (1, None, '["Sauna"]'),
]


def test_coverage_audit_reports_every_reason_for_missing_amenities(answer):
    changes = [
        (1, at("2022-07-10"), '["Wifi"]'),
        (1, at("2022-07-20 10:00"), "[]"),
        (1, at("2022-07-25"), '["Wifi"]'),
        (2, None, '["Wifi"]'),
    ]
    dates = [
        "07-08",
        "07-09",
        "07-10",
        "07-19",
        "07-20",
        "07-21",
        "07-24",
        "07-31",
        "08-01",
    ]
    nights = [
        *(make_calendar_row(f"2022-{date}") for date in dates),
        make_calendar_row("2022-07-08"),
        make_calendar_row("2022-07-15", 2),
    ]
    assert answer(
        "audit_amenity_coverage", amenities_changelog=changes, listing_calendar=nights
    ) == [
        (1, "after_as_of", 1, day("2022-08-01"), day("2022-08-01")),
        (1, "before_first_change", 2, day("2022-07-08"), day("2022-07-09")),
        (1, "between_periods", 1, day("2022-07-20"), day("2022-07-20")),
        (1, "no_labels", 2, day("2022-07-21"), day("2022-07-24")),
        (2, "no_history", 1, day("2022-07-15"), day("2022-07-15")),
    ]


def test_re_added_amenity_has_two_lifetimes(answer):
    assert answer("amenity_lifetimes", amenities_changelog=AMENITY_CHANGES) == [
        (1, "shower essentials", at("2022-01-01"), at("2022-07-31"), 3, True),
        (1, "wifi", at("2022-01-01"), at("2022-01-31"), 1, False),
        (1, "wifi", at("2022-03-01 10:00"), at("2022-07-31"), 1, True),
    ]


def test_amenity_deltas_ignore_changes_between_synonyms(answer):
    assert answer("amenity_deltas", amenities_changelog=AMENITY_CHANGES) == [
        (1, at("2022-01-01"), "shower essentials", "initial"),
        (1, at("2022-01-01"), "wifi", "initial"),
        (1, at("2022-02-01"), "wifi", "removed"),
        (1, at("2022-03-01 10:00"), "wifi", "added"),
    ]


def test_price_effect_excludes_change_date_and_windows_with_too_few_days(answer):
    def make_rows(listing_id: int, offsets, **values) -> list[dict]:
        return [
            make_calendar_row(
                day("2022-03-01") + dt.timedelta(offset), listing_id, **values
            )
            for offset in offsets
        ]

    nights = [
        *make_rows(1, range(-28, -14), price=100),
        *make_rows(1, range(1, 16), price=120),
        *make_rows(1, range(24, 29), price=160, reservation_id="7"),
        *make_rows(1, [-29, 0, 29], price=9_000),
        *make_rows(1, [-1], price=0),
        *make_rows(2, range(-13, 29), price=50),
    ]
    changes = AMENITY_CHANGES + [(2, *change[1:]) for change in AMENITY_CHANGES]
    actual = answer(
        "amenity_price_effect", amenities_changelog=changes, listing_calendar=nights
    )
    assert actual == [("wifi", 1, 100, 130, 0, 0.25)]


def test_adoption_includes_listings_without_calendar_rows(answer):
    changes = [*AMENITY_CHANGES, (2, at("2022-01-20"), '["Wifi"]')]
    nights = [
        make_calendar_row("2021-12-31"),
        make_calendar_row("2022-01-31"),
        make_calendar_row("2022-03-01"),
    ]
    assert answer(
        "amenity_adoption", amenities_changelog=changes, listing_calendar=nights
    ) == [
        (day("2022-01-31"), "shower essentials", 1, 2, 0.5),
        (day("2022-01-31"), "wifi", 2, 2, 1),
        (day("2022-03-01"), "wifi", 1, 1, 1),
    ]


def test_drift_audit_compares_labels_without_synonym_mapping(answer):
    listings = [
        {"id": 1, "amenities": '["WIFI"]'},
        {"id": 1, "amenities": '["Shampoo"]'},
        {"id": 2, "amenities": "[]"},
    ]
    actual = answer(
        "audit_amenity_drift", listings=listings, amenities_changelog=AMENITY_CHANGES
    )
    assert actual == [(1, "body soap", "changelog"), (1, "shampoo", "export")]


def test_calendar_gaps_are_detected_per_listing(answer):
    nights = [
        make_calendar_row("2022-02-26"),
        make_calendar_row("2022-03-02"),
        make_calendar_row("2022-03-03"),
        make_calendar_row("2022-02-28", 2),
    ]
    assert answer("audit_calendar_gaps", listing_calendar=nights) == [
        (1, day("2022-02-27"), day("2022-03-01"), 3)
    ]


def test_duplicate_calendar_rows_conflict_only_when_values_differ(answer):
    nights = [
        make_calendar_row("2022-01-01", price=price, available="t")
        for price in (80, 80, 95)
    ]
    nights += [
        make_calendar_row("2022-01-02", price=80, reservation_id="1"),
        make_calendar_row("2022-01-02", reservation_id="2"),
    ]
    actual = answer("audit_calendar_conflicts", listing_calendar=nights)
    assert actual == [(1, day("2022-01-01"), 3, 2, 0, 0, 1, 80, 95)]


def test_reference_audit_reports_listing_ids_missing_from_any_table(answer):
    nights = [
        make_calendar_row("2022-01-01", listing_id) for listing_id in (1, 3, 3, None)
    ]
    tables = {
        "listings": [{"id": 1}, {"id": 2}],
        "listing_calendar": nights,
        "amenities_changelog": AMENITY_CHANGES,
    }
    assert answer("audit_listing_references", **tables) == [(2, 1, 0, 0), (3, 0, 2, 0)]


def test_reservation_stays_count_missing_and_double_booked_nights(answer):
    bookings = [("01", "7", 100), ("01", "7", 110), ("03", "7", 90), ("03", "8", None)]
    nights = [
        make_calendar_row(f"2022-01-{date}", reservation_id=reservation_id, price=price)
        for date, reservation_id, price in bookings
    ]
    assert answer("reservation_stays", listing_calendar=nights) == [
        (1, 7, day("2022-01-01"), day("2022-01-03"), 2, 1, 200, 1),
        (1, 8, day("2022-01-03"), day("2022-01-03"), 1, 0, 0, 1),
    ]


def test_unavailable_or_missing_day_ends_availability_window(answer):
    states = [
        ("01", "t", 3),
        ("02", "t", 1),
        ("03", "t", 1),
        ("03", "f", 1),
        ("04", "t", 1),
        ("06", "t", None),
    ]
    nights = [
        make_calendar_row(
            f"2022-01-{date}", available=flag, minimum_nights=min_nights, price=10
        )
        for date, flag, min_nights in states
    ]
    assert answer("availability_windows", listing_calendar=nights) == [
        (1, day("2022-01-01"), day("2022-01-02"), 2, 3, None, 20, True),
        (1, day("2022-01-04"), day("2022-01-04"), 1, 1, None, 10, False),
        (1, day("2022-01-06"), day("2022-01-06"), 1, None, None, 10, False),
    ]


def test_stay_length_limits_come_only_from_check_in_day(answer):
    nights = [
        make_calendar_row(
            f"2022-01-0{date}",
            listing_id,
            available="t",
            price=None if date == 9 else 10,
            minimum_nights=date % 3 * 4,
        )
        for date in range(1, 10)
        for listing_id in (1, 2)
    ]
    listings = [
        {"id": 1, "accommodates": 4},
        {"id": 1, "accommodates": 2},
        {"id": 2, "accommodates": 3},
    ]
    assert answer("bookable_stays", listings=listings, listing_calendar=nights) == [
        (1, day("2022-01-01"), day("2022-01-08"), 70),
        (1, day("2022-01-03"), day("2022-01-10"), None),
    ]


JANUARY = day("2022-01-01")
FEBRUARY = day("2022-02-01")
MARKET_DATA = {
    "listings": [
        {
            "id": 1,
            "host_id": 10,
            "neighborhood": "Quay",
            "host_verifications": '["email"]',
        },
        {
            "id": 2,
            "host_id": 20,
            "neighborhood": "Quay",
            "host_verifications": '["email", "phone"]',
        },
        {"id": 2, "host_id": 21, "neighborhood": "West"},
        {"id": 4, "host_id": 40},
    ],
    "listing_calendar": [
        make_calendar_row("2022-01-10", 1, price=100, reservation_id="1"),
        make_calendar_row("2022-01-11", 1, price=900, available="t"),
        make_calendar_row("2022-02-09", 1, price=200, reservation_id="2"),
        make_calendar_row("2022-01-10", 2, price=300, reservation_id="3"),
        make_calendar_row("2022-01-10", 3, price=100, reservation_id="4"),
    ],
    "amenities_changelog": AMENITY_CHANGES,
}


def test_revenue_share_denominator_includes_days_without_amenities(answer):
    assert answer("monthly_revenue_all_amenities", **MARKET_DATA) == [
        (JANUARY, "shower essentials", 2, 1, 100, 0.2),
        (JANUARY, "wifi", 2, 1, 100, 0.2),
        (FEBRUARY, "shower essentials", 1, 1, 200, 1),
    ]


def test_duplicate_listings_are_ranked_in_alphabetically_first_neighborhood(answer):
    assert answer("top_listings_by_revenue", **MARKET_DATA) == [
        ("Quay", JANUARY, 1, 2, 1, 300, 0.75),
        ("Quay", JANUARY, 2, 1, 1, 100, 0.25),
        ("Quay", FEBRUARY, 1, 1, 1, 200, 1),
    ]


def test_hosts_with_equal_revenue_share_a_rank(answer):
    assert answer("host_portfolios", **MARKET_DATA) == [
        (10, 1, 3, 2, 300, 1, 1),
        (20, 1, 1, 1, 300, 1, 1),
        (40, 1, 0, 0, 0, 3, 1),
    ]


def test_unmatched_listing_has_null_verification_flag(answer):
    assert answer("revenue_by_verification", **MARKET_DATA) == [
        ("email", None, 1, 1, 1, 100),
        ("email", True, 2, 4, 0.75, 600),
        ("phone", None, 1, 1, 1, 100),
        ("phone", False, 1, 3, 2 / 3, 300),
        ("phone", True, 1, 1, 1, 300),
    ]


def test_neighborhood_occupancy_and_month_over_month_change(answer):
    assert answer("occupancy_by_neighborhood", **MARKET_DATA) == [
        (None, JANUARY, 1, 1, 1, 0, 100, 1, 100, None),
        ("Quay", JANUARY, 2, 3, 2, 1, 400, 2 / 3, 200, None),
        ("Quay", FEBRUARY, 1, 1, 1, 0, 200, 1, 200, -200),
    ]


def test_rolling_window_spans_thirty_calendar_days(answer):
    assert answer("rolling_occupancy", **MARKET_DATA)[:3] == [
        (1, day("2022-01-10"), 1, 1, 100, 1),
        (1, day("2022-01-11"), 2, 1, 100, 0.5),
        (1, day("2022-02-09"), 2, 1, 200, 0.5),
    ]


def test_expensive_new_listing_does_not_inflate_price_index(answer):
    nights = [
        make_calendar_row(JANUARY, price=100),
        make_calendar_row(FEBRUARY, price=150),
        make_calendar_row(FEBRUARY, 2, price=5_000),
    ]
    actual = answer("seasonal_price_index", listing_calendar=nights)
    assert actual == [(JANUARY, 1, 100), (FEBRUARY, 2, pytest.approx(150, rel=1e-5))]


def test_price_outliers_differ_from_median_by_more_than_factor_of_five(answer):
    prices = [0, 19, 20, 90, 110, 500, 501, None]
    nights = [
        make_calendar_row(f"2022-01-0{date}", price=price)
        for date, price in enumerate(prices, 1)
    ]
    assert answer("audit_price_outliers", listing_calendar=nights) == [
        (1, day("2022-01-01"), 0, 100, "not_positive"),
        (1, day("2022-01-02"), 19, 100, "low"),
        (1, day("2022-01-07"), 501, 100, "high"),
    ]


def test_null_sentinels_are_not_reported_as_unparseable(answer):
    listings = [
        {"id": 2, "price": ""},
        {"id": 1, "price": "", "host_verifications": "{}"},
        {"price": "free"},
    ]
    nights = [
        make_calendar_row(JANUARY, reservation_id=text)
        for text in (" NULL ", "", "null")
    ]
    assert answer(
        "audit_unreadable_values", listings=listings, listing_calendar=nights
    ) == [
        ("listing_calendar", "reservation_id", "null", 1, 1),
        ("listings", "price", "", 2, 1),
    ]
