"""From the amenity changelog to validity periods with a flag per amenity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, explode, expr, isnull, lower

from staygrid.functions.parsing import RawField, is_json_but_no_array, label_list
from staygrid.functions.text import surrogate_key, tidy
from staygrid.models.listings import WIDE_TABLE_KEYS, filter_listings_with_id
from staygrid.operators.flags import (
    MAX_FLAGS,
    Flag,
    discover_labels,
    name_flags,
    pivot_flags,
)
from staygrid.operators.periods import changelog_to_periods, periods_by_day
from staygrid.operators.relabel import Rule, relabel, relabel_set
from staygrid.sources.layout import Layout

AMENITY = "amenity"

# The standard amenities and the wordings that stand for them, in order of priority.
_STREAMING_SERVICES = ("netflix", "hbo", "amazon prime")
STANDARD_RULES = (
    Rule(
        ("smart tv", "cable tv"), all_of=("hdtv", "cable"), any_of=_STREAMING_SERVICES
    ),
    Rule(("smart tv",), all_of=("hdtv",), any_of=_STREAMING_SERVICES),
    Rule(("cable tv",), all_of=("standard cable",)),
    Rule(
        ("shower essentials",),
        any_of=("body soap", "conditioner", "shampoo", "shower gel"),
    ),
    Rule(("cooking basics",), all_of=("baking sheet",)),
    Rule(("coffee maker",), all_of=("coffee machine",)),
)

HISTORY_LAYOUT = Layout.monthly("valid_from", "listing_id", "valid_from")


def _is_missing_list(column: str) -> Column:
    return isnull(tidy(column)) | is_json_but_no_array(lower(tidy(column)))


AMENITIES = RawField("amenities", label_list, _is_missing_list)


def amenity_changes_clean(
    changelog: DataFrame, strict: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Each change of a known listing with its labels as a lower-case list. Repeats and null times stay.

    Unreadable lists become null, or stop the job with ``strict``. ``carry`` names more columns to keep.
    """
    labels = AMENITIES.read(strict).alias("amenities_list")
    return changelog.filter("listing_id IS NOT NULL").select(
        "listing_id", "change_at", labels, *carry
    )


def amenity_history(
    changes: DataFrame, as_of: dt.date | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Each change as a version with a key and a validity period; the last runs until ``as_of``.

    Changes at one time are ordered by their lists and then by the ``carry`` columns, so the result does
    not depend on the order of the input.
    """
    periods = changelog_to_periods(
        changes, ["listing_id"], "change_at", as_of, ["amenities_list", *carry]
    )
    key = surrogate_key("listing_id", "change_at").alias("snapshot_key")
    return periods.select(
        key, "listing_id", "amenities_list", "valid_from", "valid_to", *carry
    )


def amenity_periods(changes: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """A cheaper stand-in for the history where only days matter: it lacks only periods that hold no day."""
    return periods_by_day(
        changes, ["listing_id"], "change_at", as_of, ["amenities_list"]
    )


def amenities_long(history: DataFrame) -> DataFrame:
    """One row per period and distinct label. Null and empty lists give none.

    Two versions can share their bounds only if these are inverted or unknown, so the labels of all other
    versions need no shuffle to be distinct.
    """
    columns = (
        "listing_id",
        "explode(array_distinct(amenities_list)) AS amenity",
        "valid_from",
        "valid_to",
    )
    is_sound = "(valid_from <= valid_to) IS TRUE"
    others = history.filter(f"NOT {is_sound}").selectExpr(*columns).distinct()
    return history.filter(is_sound).selectExpr(*columns).union(others)


def amenities_standardized(
    amenities: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """The same rows under their standard labels. Rows that become equal are not merged."""
    return relabel(amenities, "amenity", rules)


def amenity_flags(
    standardized: DataFrame, known: Sequence[Flag] = (), max_flags: int = MAX_FLAGS
) -> list[Flag]:
    """The ``known`` flags, followed by one for each other amenity that occurs."""
    return name_flags(
        AMENITY,
        discover_labels(standardized, "amenity", max_flags),
        WIDE_TABLE_KEYS,
        known,
    )


def amenities_wide(
    standardized: DataFrame,
    flags: Sequence[Flag] | None = None,
    max_flags: int = MAX_FLAGS,
) -> DataFrame:
    """One row per period with a flag per amenity.

    Without ``flags``, a job finds the amenities first; more than ``max_flags`` are an error.
    """
    flags = amenity_flags(standardized, max_flags=max_flags) if flags is None else flags
    return pivot_flags(standardized, WIDE_TABLE_KEYS, "amenity", flags)


def standardize_label_set(column: str = "amenities_list") -> Column:
    """The distinct standard labels of a list, in byte order; empty for a null list."""
    return relabel_set(column, STANDARD_RULES)


def explode_exported_amenities(listings: DataFrame) -> DataFrame:
    """``listing_id`` and ``amenity`` for every non-null label in the raw listing export, repeats included."""
    labels = explode(array_compact(label_list("amenities")))
    return filter_listings_with_id(listings).select(
        "listing_id", labels.alias("amenity")
    )


def current_amenity_sets(listings: DataFrame) -> DataFrame:
    """``amenities``, the sorted standard labels of all its export rows, for each listing that has any."""
    labels = amenities_standardized(explode_exported_amenities(listings))
    return labels.groupBy("listing_id").agg(
        expr("sort_array(collect_set(amenity)) AS amenities")
    )
