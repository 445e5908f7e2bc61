"""Parse raw text into typed values. Malformed input yields null; ``RawField`` can raise an error instead."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    equal_null,
    expr,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    rlike,
    translate,
    when,
)

from staygrid.functions.text import quoted, tidy

_PADDED_INTEGER = r"\A\p{Zs}*+[ \t\n\f\r]*+([+-]?[0-9]++)[ \t\n\f\r]*+\p{Zs}*+\z"
_PADDED_DECIMAL = r"\A[\s\p{Zs}]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))[\s\p{Zs}]*+\z"
_UNSIGNED_DECIMAL = r"([0-9]+(?:\.[0-9]+)?)"

# Spark's JSON reader ignores anything after the first value, so validate the overall structure with a regex.
# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_ELEMENT = rf'{_JSON_WHITESPACE}(?:"(?:[^"\\]++|\\.)*+"|null){_JSON_WHITESPACE}'
_STRING_ARRAY = rf"\A{_JSON_WHITESPACE}(\[(?:{_JSON_ELEMENT}(?:,{_JSON_ELEMENT})*+|{_JSON_WHITESPACE})\]){_JSON_WHITESPACE}\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted CSV field format for each type. Spark's casts are much more permissive.
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FIELD_FORMATS = {
    "boolean": "(?i:t|f|true|false)",
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def parse_typed_field(column: str, type_name: str) -> Column:
    """Cast a CSV field to the given type, or return null if it does not exactly match that type's format."""
    text = quoted(column)
    if type_name == "string":
        return expr(text)
    is_well_formed = rf"{text} RLIKE r'\A{FIELD_FORMATS[type_name]}\z'"
    return expr(f"CASE WHEN {is_well_formed} THEN try_cast({text} AS {type_name}) END")


def tf_flag(column: str) -> Column:
    """Parse exactly ``t`` as true, exactly ``f`` as false, and anything else as null."""
    return expr(f"CASE {quoted(column)} WHEN 't' THEN true WHEN 'f' THEN false END")


def whole_number(column: str) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding whitespace."""
    # This runs on every calendar record. The two common cases, text that starts with a letter and
    # plain digits, take a fast path that skips the regex, which is several times more expensive.
    text = quoted(column)
    cast_expr = f"try_cast({text} AS BIGINT)"
    is_plain_integer = (
        f"{text} BETWEEN '1' AND '9~' AND CAST({cast_expr} AS STRING) = {text}"
    )
    return (
        when(expr(f"{text} BETWEEN 'A' AND 'z'"), None)
        .when(expr(is_plain_integer), expr(cast_expr))
        .otherwise(_extract_or_null(text, _PADDED_INTEGER).try_cast("bigint"))
    )


def dollar_amount(text: Column | str) -> Column:
    """Parse a signed decimal number, ignoring dollar signs and thousands separators."""
    return _extract_or_null(translate(text, "$,", ""), _PADDED_DECIMAL).cast("double")


def first_number(text: Column | str) -> Column:
    """Extract the first unsigned decimal number from free text, such as 1.5 from ``1.5 shared baths``."""
    return _extract_or_null(text, _UNSIGNED_DECIMAL).cast("double")


def string_list(text: Column | str) -> Column:
    """Parse a strict JSON array of strings and nulls, preserving order and duplicates."""
    return from_json(_extract_or_null(text, _STRING_ARRAY), "array<string>")


def label_list(text: Column | str) -> Column:
    """Parse a JSON array of labels after normalizing whitespace and lowercasing the whole string."""
    return string_list(lower(tidy(text)))


def is_json_but_no_array(text: Column | str) -> Column:
    """Check whether the text is exactly one non-array JSON value."""
    # The sentinel is the second element only if nothing follows the value.
    wrapped = from_json(
        concat(lit("["), text, lit(',"end"]')), "array<string>", _STRICT_JSON
    )
    is_single_value = equal_null(F.slice(wrapped, 2, 2), array(lit("end")))
    return is_single_value & ~rlike(text, lit(rf"\A{_JSON_WHITESPACE}\["))


@dataclass(frozen=True)
class RawField:
    """A raw string column, its parser, and an optional predicate that matches its null placeholders."""

    column: str
    parse: Callable[[str], Column]
    means_null: Callable[[str], Column] | None = None

    def is_unreadable(self) -> Column:
        """Check whether a non-null value fails to parse and is not a null placeholder."""
        parse_failed = isnotnull(self.column) & isnull(self.parse(self.column))
        return (
            parse_failed & ~self.means_null(self.column)
            if self.means_null
            else parse_failed
        )

    def read(self, strict: bool = False) -> Column:
        """Return the parsed value. With ``strict``, a malformed value fails the job and is reported in the error."""
        value = self.parse(self.column)
        if not strict:
            return value
        message = format_string(f"Unreadable value in {self.column}: '%s'", self.column)
        return coalesce(value, when(self.is_unreadable(), raise_error(message)))
