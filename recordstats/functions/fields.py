"""Expressions that cut raw records into fields by separator or position."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed zero-padded integer field: one optional '+', then an optional
# sign, then ASCII digits ('+0022', '00078', '+-012', '-9999').
# '\z' is the very end: '$' would also match before a final line terminator.
SIGNED_INT_PATTERN = r"^[+]?[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_trailing(value: Column | str, sep: str) -> Column:
    """``value`` without any run of ``sep`` at its end."""
    if len(sep) == 1:
        return F.rtrim(_col(value), F.lit(sep))
    return F.regexp_replace(_col(value), f"(?:{re.escape(sep)})+$", "")


def has_fields(value: Column | str, count: int, sep: str = ",") -> Column:
    """True when splitting ``value`` at every ``sep`` (no quoting) leaves at
    least ``count`` fields once trailing empty fields are dropped, as with
    Java's ``String.split``; an empty line has one field.

    Equivalently, the line without its trailing separators holds at least
    ``count - 1`` separators. The test works on UTF-8 bytes and builds no
    array of fields.
    """
    value = _col(value)
    if count <= 1:
        return value.isNotNull()
    trimmed = trim_trailing(value, sep)
    return F.octet_length(F.substring_index(trimmed, sep, count - 1)) < F.octet_length(trimmed)


def delimited_fields(value: Column | str, sep: str = ",") -> Column:
    """Fields of a delimited line, split at every ``sep`` (taken literally,
    no quoting) after dropping trailing empty fields, as Java's
    ``String.split`` gives them; an empty line has one empty field."""
    return F.split(trim_trailing(value, sep), re.escape(sep))


def fixed_width_slice(value: Column | str, start: int, end: int) -> Column:
    """Characters ``[start, end)`` (0-based, code points) of ``value``."""
    return F.substring(_col(value), start + 1, end - start)


def signed_int_value(raw: Column | str) -> Column:
    """Integer value of a field matching ``SIGNED_INT_PATTERN``.

    One leading '+' is skipped before parsing, so '+-012' is -12 and '++012'
    is 12. Other input gives NULL rather than an error.
    """
    raw = _col(raw)
    unsigned = F.when(raw.startswith("+"), raw.substr(F.lit(2), F.length(raw))).otherwise(raw)
    return unsigned.try_cast("int")


def whole_number(raw: Column | str, digits: int, signed: bool = False) -> Column:
    """Value of a field of one to ``digits`` ASCII digits, after a '-' if ``signed``; NULL for any other field."""
    raw = _col(raw)
    return F.when(raw.rlike(rf"^{'-?' if signed else ''}[0-9]{{1,{digits}}}\z"), raw.try_cast("int"))


def calendar_day(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of three fields of ASCII digits, leading zeros allowed; NULL unless it is a real one from 1900 on."""
    parts = [F.when(_col(part).rlike(r"^[0-9]+\z"), _col(part).try_cast("int")) for part in (year, month, day)]
    real = parts[0].between(1900, 9999)
    return F.when(real, F.try_to_date(F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]), "yyyy-M-d"))


def clock_minutes(raw: Column | str) -> Column:
    """Minutes since midnight of an hhmm field without leading zeros; 2400 is the end of the day. NULL for any other field."""
    clock = whole_number(raw, 4)
    return F.when((clock <= 2400) & (clock % 100 < 60), F.floor(clock / 100) * 60 + clock % 100)
