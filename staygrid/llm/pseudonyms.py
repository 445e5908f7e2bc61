"""Format-preserving, keyed pseudonymization of PII.

Card numbers map to valid card numbers, and dates to valid dates. The mapping is a permutation determined only
by the secret, so it is consistent across documents, tasks and runs, has no collisions, and needs no lookup
table to be shuffled or stored.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from functools import partial
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from staygrid.functions.text import quoted
from staygrid.llm.feistel import FeistelPermutation
from staygrid.llm.tables import column
from staygrid.llm.texts import with_text_fields

FIRST_DATE = dt.date(1900, 1, 1)
LAST_DATE = dt.date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_DATE_LAYOUTS = {
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)": "{year}-{month:02}-{day:02}",
    r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})": "{day:02}.{month:02}.{year}",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})": "{month:02}/{day:02}/{year}",
    rf"(?P<day>[1-9]\d?) (?P<month>{'|'.join(_MONTHS)}) (?P<year>\d{{4}})": "{day} {name} {year}",
    rf"(?P<month>{'|'.join(_MONTHS)}) (?P<day>[1-9]\d?), (?P<year>\d{{4}})": "{name} {day}, {year}",
}
_DAY_FIRST_LAYOUT = "{day:02}/{month:02}/{year}"
_OCTETS_BY_LENGTH = (range(10), range(10, 100), range(100, 256))
_ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
# Hex letters use separate alphabets so that a hexadecimal secret remains valid hex.
_SECRET_ALPHABETS = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, characters: Iterable[str]) -> str:
    """Replace the alphanumeric characters of ``value`` with ``characters``, preserving its separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in value
    )


def _permute_digits(number: str, permutation: FeistelPermutation, tweak: str) -> str:
    return "".join(permutation.of_symbols(number, [digits], tweak))


def luhn_check_digit(number: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(number[::-1])
        )
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02}"


def _pseudonymize_card(value: str, permutation: FeistelPermutation) -> str | None:
    number = _strip_separators(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _restore_separators(value, payload + luhn_check_digit(payload))


def _pseudonymize_iban(value: str, permutation: FeistelPermutation) -> str | None:
    country = value[:2]
    account = _strip_separators(value)[4:]
    if iban_check_digits(country, account) != value[2:4]:
        return None
    account = "".join(
        permutation.of_symbols(account, [digits, ascii_uppercase], f"iban {country}")
    )
    return _restore_separators(
        value, country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, permutation: FeistelPermutation) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return (
            "000" < number[:3] < "900"
            and number[:3] != "666"
            and number[3:5] != "00"
            and number[5:] != "0000"
        )

    if not is_valid_ssn(number := _strip_separators(value)):
        return None
    while not is_valid_ssn(
        number := _permute_digits(number, permutation, "social security")
    ):
        pass
    return _restore_separators(value, number)


def _pseudonymize_phone(value: str, permutation: FeistelPermutation) -> str | None:
    number = _strip_separators(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = 1 if value.startswith("+1") else 2 if value.startswith("+") else 0
    return _restore_separators(
        value,
        number[:prefix_len]
        + _permute_digits(number[prefix_len:], permutation, "phone"),
    )


def _pseudonymize_ipv4(value: str, permutation: FeistelPermutation) -> str | None:
    octets = [int(part) for part in value.split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != value:
        return None
    return ".".join(
        map(str, permutation.of_symbols(octets, _OCTETS_BY_LENGTH, "ip address"))
    )


def _pseudonymize_ipv6(value: str, permutation: FeistelPermutation) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return _pseudonymize_secret(value, permutation)


def _permute_date(date: dt.date, permutation: FeistelPermutation) -> dt.date:
    days = permutation.of_number(
        (date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
    )
    return FIRST_DATE + dt.timedelta(days)


def _pseudonymize_date(value: str, permutation: FeistelPermutation) -> str | None:
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in _DATE_LAYOUTS))
    )
    month = (
        int(match["month"])
        if match["month"].isdigit()
        else _MONTHS.index(match["month"]) + 1
    )
    year = int(match["year"])
    day = int(match["day"])
    is_day_first = "/" in value and month > 12
    try:
        date = dt.date(year, day, month) if is_day_first else dt.date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DATE <= date <= LAST_DATE:
        return None
    permuted = _permute_date(date, permutation)
    # A day of 12 or less would be parsed month-first and could collide with another date's pseudonym.
    while is_day_first and permuted.day <= 12:
        permuted = _permute_date(permuted, permutation)
    layout = _DAY_FIRST_LAYOUT if is_day_first else _DATE_LAYOUTS[match.re.pattern]
    return layout.format(
        year=permuted.year,
        month=permuted.month,
        day=permuted.day,
        name=_MONTHS[permuted.month - 1],
    )


def _pseudonymize_email(value: str, permutation: FeistelPermutation) -> str:
    username, domain = value.split("@")
    permuted = permutation.of_symbols(
        username.lower(),
        [digits, ascii_lowercase, _ACCENTED],
        f"email {domain.lower()}",
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(username, permuted)
        )
        + "@"
        + domain
    )


def _pseudonymize_access_key(value: str, permutation: FeistelPermutation) -> str:
    return value[:4] + "".join(
        permutation.of_symbols(
            value[4:], ["234567", "0189", ascii_uppercase], "access key"
        )
    )


def _pseudonymize_secret(value: str, permutation: FeistelPermutation) -> str | None:
    if not any(map(str.isdigit, value)):
        return None
    return "".join(permutation.of_symbols(value, _SECRET_ALPHABETS, "secret"))


# Each function returns the pseudonym, or None if the matched value fails validation.
_PSEUDONYMIZERS = {
    "secret": _pseudonymize_secret,
    "email": _pseudonymize_email,
    "access_key": _pseudonymize_access_key,
    "iban": _pseudonymize_iban,
    "date": _pseudonymize_date,
    "card": _pseudonymize_card,
    "social_security": _pseudonymize_ssn,
    "ip_address": _pseudonymize_ipv4,
    "ipv6_address": _pseudonymize_ipv6,
    "phone": _pseudonymize_phone,
}
_ANY_DATE = re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_LAYOUTS)).replace(" ", "[ ]")
_PII_PATTERN = re.compile(
    rf"""
    (?<![A-Za-z0-9])
    (?: (?i:password|passwd|secret|token|api[_-]?key) ["']? [ ]* [=:] [ ]* ["']? (?P<secret> [\w+/-]{{8,4096}} )
      | (?P<email> [\w{_ACCENTED}] [\w{_ACCENTED}.%+-]{{0,63}}+ @ (?:[A-Za-z0-9-]{{1,63}}\.){{1,8}} [A-Za-z]{{2,24}} )
      | (?P<access_key> A[KS]IA [A-Z0-9]{{16}} ) \b
      | (?P<iban> [A-Z]{{2}} \d\d (?: [A-Z0-9]{{11,30}} | (?:[ ][A-Z0-9]{{4}}){{3,7}} (?:[ ]\d{{1,3}})? ) ) \b
      | (?P<ipv6_address> [\dA-Fa-f]{{4}} (?: ::? [\dA-Fa-f]{{1,4}} ){{1,7}} ) \b
      | (?<!\d[./-])
        (?: (?P<date> {_ANY_DATE} )
          | (?P<card> [2-6]\d{{3}} (?: \d{{9,15}} | (?:[ -]\d{{4}}){{3}} | [ -]\d{{6}}[ -]\d{{4,5}} ) )
          | (?P<social_security> \d{{3}}-\d\d-\d{{4}} )
          | (?P<ip_address> \d{{1,3}} (?:\.\d{{1,3}}){{3}} )
          | (?P<phone> (?:\+1[ .-]?)? (?: \(\d{{3}}\)[ ]? | \d{{3}}[.-] ) \d{{3}}[ .-]\d{{4}}
                     | \+1[ ]?\d{{3}}[ ]?\d{{3}}[ -]?\d{{4}}
                     | \+[2-9]\d (?:[ .-]?\d){{6,11}} )
        ) (?! (?!T\d\d:)[A-Za-z0-9] | [./-]\d )
    )
    """,
    re.ASCII | re.VERBOSE,
)
# Every replaceable value contains a match for this pattern, so other texts can skip the full regex.
_PII_PREFILTER_PATTERN = r"[0-9@]|A[KS]IA"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
)
_RESULT_TYPE = pa.struct([("changed", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def pseudonymize_text(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the (kind, start, length) span of each pseudonym in it."""
    parts = []
    spans = []
    last_end = 0
    offset = 0
    position = 0
    while match := _PII_PATTERN.search(text, position):
        kind = match.lastgroup
        if (pseudonym := _PSEUDONYMIZERS[kind](match[kind], permutation)) is not None:
            parts += [text[last_end : match.start(kind)], pseudonym]
            spans.append((kind, match.start(kind) + offset, len(pseudonym)))
            last_end = match.end(kind)
            offset = offset + len(pseudonym) - len(match[kind])
        # A valid value may start inside a false positive, such as a card number that follows a year.
        position = max(last_end, match.start() + 1)
    return "".join([*parts, text[last_end:]]), spans


def _pseudonymize_batch(texts: pa.Array, permutation: FeistelPermutation) -> pa.Array:
    results = [(None, [])] * len(texts)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
    ).to_pylist():
        results[index] = pseudonymize_text(texts[index].as_py(), permutation)
    return pa.array(results, _RESULT_TYPE)


def pseudonymize(
    documents: DataFrame, secret: str, text_col: str = "text", reverse: bool = False
) -> DataFrame:
    """Pseudonymize PII in ``text_col`` and add a ``pseudonyms`` array of ``kind``, ``start`` and ``length`` spans.

    Covers card numbers and IBANs with valid check digits, valid US social security numbers, phone numbers,
    IP addresses, valid dates from 1900 to 2099, email local parts, cloud access keys, and passwords or tokens
    that contain a digit and follow a keyword such as "password". Separators, card networks, country codes and
    email domains are preserved, and different formats of the same value map to the same pseudonym. Setting
    ``reverse`` restores the original text. Anyone with the secret can do this, so it is not anonymization.

    There are two exceptions. A slash-separated date is parsed day-first only if its first field exceeds 12, and
    its pseudonym may then differ from that of the same date in other formats. A value that starts inside a
    false positive is replaced, but cannot be restored if its pseudonym happens to make that match valid.

    Texts are never truncated. Nulls and texts without PII pass through unchanged, and duplicate rows get the
    same result. An existing ``pseudonyms`` column is overwritten. Empty input returns an empty DataFrame.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    batch_fn = partial(
        _pseudonymize_batch,
        permutation=FeistelPermutation(secret.encode(), -1 if reverse else 1),
    )
    wrapped = documents.select(
        struct("*").alias("row"), column(text_col).cast("string").alias("text")
    )
    schema = (
        "changed string, spans array<struct<kind: string, start: long, length: long>>"
    )
    row = (
        col("row")
        .withField(quoted(text_col), coalesce("changed", "text"))
        .withField("pseudonyms", col("spans"))
    )
    return (
        with_text_fields(wrapped, "text", batch_fn, schema)
        .select(row.alias("row"))
        .select("row.*")
    )
