"""From the listing export to the listing dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.functions.parsing import (
    RawField,
    dollar_amount,
    first_number,
    is_json_but_no_array,
    string_list,
)
from staygrid.functions.text import contains_ignore_case, split_location, tidy
from staygrid.operators.flags import (
    MAX_FLAGS,
    Flag,
    discover_labels,
    get_flags,
    name_flags,
    pack_flags,
    pivot_flags,
    resolve_flag_collisions,
    unpack_flags,
)
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.sources.layout import Layout

VERIFICATION = "verification"

FREE_TEXT_COLUMNS = (
    "listing_name",
    "host_name",
    "host_location",
    "neighborhood",
    "property_type",
)

# No flag of either wide table may take the name of one of their key columns.
WIDE_TABLE_KEYS = ("listing_id", "valid_from", "valid_to")

BATHROOMS = RawField("bathrooms_text", first_number)
PRICE = RawField("price", dollar_amount)
VERIFICATIONS = RawField("host_verifications", string_list, is_json_but_no_array)

# Which delivery a row came from. Stored tables gain these columns when exports are merged into them.
EXPORT_VERSION_COLUMNS = ("exported_at", "update_id")

LISTING_LAYOUT = Layout.bucketed("listing_id")
DIMENSION_LAYOUT = Layout.bucketed("listing_id", "host_id")


def filter_listings_with_id(listings: DataFrame) -> DataFrame:
    """The raw rows that have an id, which is renamed ``listing_id``."""
    return listings.filter("id IS NOT NULL").withColumnRenamed("id", "listing_id")


def listings_clean(
    listings: DataFrame, strict: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Typed and tidy attributes for every export row that has an id. Repeated rows stay.

    Unreadable values become null, or stop the job with ``strict``. ``carry`` names more columns to keep.
    """
    location = split_location("host_location")
    tidied = filter_listings_with_id(listings).withColumns(
        {name: tidy(name) for name in FREE_TEXT_COLUMNS}
    )
    parsed = tidied.withColumns(
        {
            "host_city": location.city,
            "host_state": location.state,
            "host_country": location.country,
            "is_entire_property": contains_ignore_case("room_type", "entire"),
            "is_private_room": contains_ignore_case("room_type", "private"),
            "bathroom_count": BATHROOMS.read(strict),
            "price": PRICE.read(strict),
            "host_verifications_list": VERIFICATIONS.read(strict),
        }
    )
    return parsed.selectExpr(
        "listing_id",
        "listing_name",
        "host_id",
        "host_name",
        "CAST(host_since AS DATE) AS host_since",
        "host_location",
        "host_city",
        "host_state",
        "host_country",
        "neighborhood AS host_neighborhood",
        "property_type",
        "is_entire_property",
        "is_private_room",
        "accommodates AS accommodates_count",
        "bathroom_count",
        "bedrooms AS bedrooms_count",
        "beds AS beds_count",
        "price",
        "number_of_reviews AS review_count",
        "first_review AS first_review_date",
        "last_review AS last_review_date",
        "review_scores_rating",
        "host_verifications_list",
        *carry,
    )


def verifications_long(listings: DataFrame) -> DataFrame:
    """One row per listing, host and verification method, as written. Null and empty lists give none."""
    method = "explode(array_distinct(host_verifications_list)) AS host_verification"
    return listings.selectExpr("listing_id", "host_id", method).distinct()


def verification_flags(
    verifications: DataFrame, known: Sequence[Flag] = (), max_flags: int = MAX_FLAGS
) -> list[Flag]:
    """The ``known`` flags, followed by one for each other method that occurs."""
    labels = discover_labels(verifications, "host_verification", max_flags)
    return name_flags(VERIFICATION, labels, WIDE_TABLE_KEYS, known)


def verifications_wide(
    verifications: DataFrame,
    flags: Sequence[Flag] | None = None,
    max_flags: int = MAX_FLAGS,
) -> DataFrame:
    """One row per listing with a flag per method.

    Without ``flags``, a job finds the methods first; more than ``max_flags`` are an error.
    """
    flags = (
        verification_flags(verifications, max_flags=max_flags)
        if flags is None
        else flags
    )
    return pivot_flags(verifications, ["listing_id"], "host_verification", flags)


def listing_dimension(listings: DataFrame, verifications: DataFrame) -> DataFrame:
    """Each cleaned listing with its verification flags, which are null if it names no method."""
    attributes = listings.drop("host_verifications_list")
    flags = resolve_flag_collisions(
        get_flags(verifications), [*attributes.columns, *EXPORT_VERSION_COLUMNS]
    )
    joined = attributes.join(
        prepare_skew_join_lookup(pack_flags(verifications, flags)), "listing_id", "left"
    )
    return unpack_flags(joined, [*attributes.columns, *flags])


def listing_neighborhoods(listings: DataFrame) -> DataFrame:
    """One ``host_neighborhood`` for each listing that has any: the least that its rows name."""
    least = expr("min(host_neighborhood) AS host_neighborhood")
    return (
        listings.groupBy("listing_id")
        .agg(least)
        .filter("host_neighborhood IS NOT NULL")
    )
