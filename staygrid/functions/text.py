"""Text normalization, surrogate keys and location parsing."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    contains,
    expr,
    get,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    split,
    when,
)

# The Unicode space separators (category Zs).
SPACE_SEPARATORS = " \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Java's \s would also match the vertical tab.
_WHITESPACE_PATTERN = r"[ \t\n\f\r]+"

# Maps lowercase single-part locations to their (state, country).
KNOWN_PLACES = {
    "massachusetts": ("Massachusetts", "United States"),
    "united states": (None, "United States"),
    "us": (None, "United States"),
}


class Location(NamedTuple):
    city: Column
    state: Column
    country: Column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal, which needs no escaping and is unaffected by parser settings."""
    return f"string(X'{text.encode().hex()}')"


def tidy(text: Column | str) -> Column:
    """Trim spaces, collapse consecutive whitespace to one space, and convert empty strings to null.

    Tabs and line breaks are not trimmed, so a leading or trailing tab becomes one space.
    """
    trimmed = btrim(text, lit(SPACE_SEPARATORS))
    return nullif(regexp_replace(trimmed, _WHITESPACE_PATTERN, " "), lit(""))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case. Null input yields false."""
    return coalesce(contains(lower(text), lit(substring.lower())), lit(False))


def split_location(
    text: Column | str,
    known_places: Mapping[str, tuple[str | None, str | None]] = KNOWN_PLACES,
) -> Location:
    """Parse ``city, state, country``, falling back to a lookup of the whole string in ``known_places``.

    Ambiguous input, such as two or four parts, yields null for all three fields.
    """
    parts = split(text, ", ")
    valid_parts = when(array_size(parts) == 3, parts)
    states = [get(valid_parts, 1)]
    countries = [get(valid_parts, 2)]
    for place, (state, country) in known_places.items():
        matches_place = lower(text) == place
        states.append(when(matches_place, state))
        countries.append(when(matches_place, country))
    return Location(get(valid_parts, 0), coalesce(*states), coalesce(*countries))


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the pipe-delimited column values, or null if any of them is null."""
    return md5(
        expr(" || '|' || ".join(f"CAST({quoted(name)} AS STRING)" for name in columns))
    )
