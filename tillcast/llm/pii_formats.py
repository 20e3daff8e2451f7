"""PII formats: how each is matched, validated, parsed into digits and formatted back to text.

A format parses a value into mixed-radix *digits*. Any other combination of digits within the same
radices must also be a valid value of the same length, so that permutation preserves the format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tillcast.llm.feistel import let

# A match must not start or end inside a word or a dotted number.
VALUE_START = r"(?<![\p{L}\p{N}])(?!(?<=\d\.)\d)"
_VALUE_END = r"(?![\p{L}\p{N}]|(?<=\d)\.\d)"
_ALPHANUMERIC = "[0-9A-Za-z]"
_DIGIT_SCHEMA = "struct<number: long, low: int, high: int>"

# There are 17 x 4297 days from 1900 through 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


class PiiFormat(NamedTuple):
    """A PII regex with functions that convert its matches to and from mixed-radix digits.

    `read` returns a match's digits, or null if the match is invalid. Each digit is a struct of its
    `number` and its `low` and `high` bounds. `write` takes the match and an array of numbers and
    formats them like the match. Formats of the same `kind` share a permutation, so a value maps
    consistently regardless of how it is formatted.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate n + 1 text `segments` with n `replacements` inserted between them."""
    return array_join(
        zip_with(segments, replacements, lambda x, y: concat_ws("", x, y)), ""
    )


def _digit(number: Column, *ranges: Sequence[int]) -> Column:
    """Build a digit struct from the first inclusive range containing `number`, or return null."""

    def match_range(low: int, high: int) -> Column:
        digit = struct(number, lit(low), lit(high)).cast(_DIGIT_SCHEMA)
        return when(number.between(low, high), digit)

    return coalesce(*(match_range(*bounds) for bounds in ranges))


def _null_if_any_null(digits: Column) -> Column:
    return when(forall(digits, lambda digit: digit.isNotNull()), digits)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _read_alphanumerics(text: Column) -> Column:
    """Parse ASCII alphanumerics into digits, with separate letter ranges to preserve case."""
    return transform(
        _extract_matches(text, _ALPHANUMERIC),
        lambda c: _digit(F.ascii(c), b"09", b"AZ", b"az"),
    )


def _write_alphanumerics(text: Column, numbers: Column) -> Column:
    return interleave(
        split(text, _ALPHANUMERIC), transform(numbers, lambda code: F.char(code))
    )


class _MutablePart(NamedTuple):
    """The replaceable part of a match, between the `before` and `after` patterns."""

    before: str = ""
    after: str = ""

    def _group(self, match: Column, number: int) -> Column:
        return regexp_extract(match, f"^({self.before})(.*?)({self.after})$", number)

    def of(self, match: Column) -> Column:
        return self._group(match, 2)

    def read(self, match: Column) -> Column:
        return _read_alphanumerics(self.of(match))

    def write(self, match: Column, numbers: Column) -> Column:
        replacement = _write_alphanumerics(self.of(match), numbers)
        return concat(self._group(match, 1), replacement, self._group(match, 3))


def _plain_format(kind: str, pattern: str, part: _MutablePart) -> PiiFormat:
    return PiiFormat(kind, pattern + _VALUE_END, part.read, part.write)


def _checksum_format(
    kind: str,
    pattern: str,
    part: _MutablePart,
    fix_checksum: Callable[[Column], Column],
) -> PiiFormat:
    """Build a format that uses `fix_checksum` to validate and recompute its check digits."""
    return PiiFormat(
        kind,
        pattern + _VALUE_END,
        lambda match: when(fix_checksum(match) == match, part.read(match)),
        lambda match, numbers: let(part.write(match, numbers), fix_checksum),
    )


def _with_luhn_digit(number: Column) -> Column:
    def to_summand(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(number, length(number) - 1)
    summands = transform(reverse(_extract_matches(payload, r"\d")), to_summand)
    total = aggregate(summands, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)))


def _with_mod_97_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(iban, lit(5)), iban.substr(1, 2), lit("00"))
    check_digits = 98 - aggregate(
        _extract_matches(rotated, _ALPHANUMERIC), lit(0), update_remainder
    )
    return overlay(iban, format_string("%02d", check_digits), 3)


_NATIONAL_NUMBER = _MutablePart(before=r"(?:\+1)?")


def _read_north_american(match: Column) -> Column:
    """Parse a North American phone number into digits.

    Valid area codes and exchanges start with 2 to 9. Those starting with 0 or 1 remain invalid.
    """

    def parse_digit(char: Column, index: Column) -> Column:
        leading_digit = _digit(F.ascii(char), b"01", b"29")
        return when(index.isin(0, 3), leading_digit).otherwise(
            _digit(F.ascii(char), b"09")
        )

    return transform(_extract_matches(_NATIONAL_NUMBER.of(match), r"\d"), parse_digit)


def _read_ipv4(match: Column) -> Column:
    """Parse an IPv4 address, using ranges that preserve each octet's decimal length."""
    octets = split(match, r"\.").cast("array<int>")
    return _null_if_any_null(
        transform(octets, lambda n: _digit(n, (0, 9), (10, 99), (100, 255)))
    )


def _write_ipv4(_: Column, octets: Column) -> Column:
    return array_join(octets.cast("array<string>"), ".")


def _read_social_security(match: Column) -> Column:
    """Parse an SSN, returning null if any part is zero or the area is 666 or above 899."""
    parts = split(match, "-").cast("array<int>")
    area = _digit(parts[0], (1, 665), (667, 899))
    return _null_if_any_null(
        array(area, _digit(parts[1], (1, 99)), _digit(parts[2], (1, 9999)))
    )


def _write_social_security(_: Column, parts: Column) -> Column:
    return format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2])


def _date_format(pattern: str, layout: str) -> PiiFormat:
    high_radix, low_radix = _DAY_RADICES

    def read(match: Column) -> Column:
        year, month, day = (
            match.substr(layout.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        )
        days = datediff(
            concat_ws("-", year, month, day).try_cast("date"), lit(_FIRST_DAY)
        )
        digits = _digit(floor(days / low_radix), (0, high_radix - 1)), _digit(
            days % low_radix, (0, low_radix - 1)
        )
        return _null_if_any_null(array(*digits))

    def write(_: Column, numbers: Column) -> Column:
        days = (numbers[0] * low_radix + numbers[1]).cast("int")
        iso_date = date_add(lit(_FIRST_DAY), days).cast("string")
        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        return regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template)

    # Allow a time component immediately after the date.
    return PiiFormat("date", rf"{pattern}(?:(?=T\d)|{_VALUE_END})", read, write)


_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
)
_CARD = r"[1-9](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})"
_IBAN = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})"
)
_SPACED_NORTH_AMERICAN_PHONE = r"\+1 (?:\(\d{3}\)|\d{3}) \d{3}[ -]\d{4}"
_INTERNATIONAL_PHONE = r"\+[2-9](?:[ .()-]{0,2}\d){7,14}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""
_SECRET = r"(?=[\w+/-]{0,255}\d)[\w+/-]{7,255}[0-9A-Za-z]"

FORMATS = (
    _plain_format("email", _EMAIL, _MutablePart(after=r"\.[^.]+")),
    _checksum_format(
        "card", _CARD, _MutablePart(before=".", after="."), _with_luhn_digit
    ),
    _checksum_format("iban", _IBAN, _MutablePart(before="...."), _with_mod_97_digits),
    PiiFormat(
        "phone",
        f"(?:{_NORTH_AMERICAN_PHONE}|{_SPACED_NORTH_AMERICAN_PHONE}){_VALUE_END}",
        _read_north_american,
        _NATIONAL_NUMBER.write,
    ),
    _plain_format(
        "phone", _INTERNATIONAL_PHONE, _MutablePart(before=r"\+(?:\d{1,3}(?=\D)|\d\d)")
    ),
    PiiFormat(
        "ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}{_VALUE_END}", _read_ipv4, _write_ipv4
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}" + _VALUE_END,
        _read_social_security,
        _write_social_security,
    ),
    _date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    _date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
    _date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    _plain_format("credential", "A[KS]IA[A-Z0-9]{16}", _MutablePart(before="....")),
    _plain_format(
        "credential", _SECRET_NAME + _SECRET, _MutablePart(before=_SECRET_NAME)
    ),
)
# Every match of the formats above contains this pattern, so texts without it can be skipped.
PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
