"""Weather-observation operators: decoding, the missing sentinel and the
quality filter.

Temperatures are tenths of a degree Celsius, kept unscaled. Only positive
9999 means missing; -9999 is an ordinary reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.functions.fields import SIGNED_INT_PATTERN, signed_int_value
from recordstats.operators.parse import fixed_width_quarantine, parse_fixed_width

# 0-based [start, end) character ranges of a fixed-width surface observation
# line, and the fewest characters a readable line may have.
WEATHER_FIELDS = {
    "station": (4, 15),
    "date": (15, 23),
    "year": (15, 19),
    "month": (19, 21),
    "time": (23, 27),
    "temp_raw": (87, 92),
    "quality": (92, 93),
}
WEATHER_MIN_LENGTH = 93
WEATHER_PATTERNS = {"temp_raw": SIGNED_INT_PATTERN}
WEATHER_REASONS = {"temp_raw": "bad_temperature"}

# Value meaning "no reading", and the quality codes of trusted readings.
MISSING_TEMPERATURE = 9999
GOOD_QUALITY_CODES = "01459"


def parse_weather(
    lines: DataFrame,
    fields: Sequence[str] = ("month", "temp_raw", "quality"),
    keep: Sequence[str] = ("line_id",),
    strict: bool = False,
) -> DataFrame:
    """Raw fields of every well-formed weather line: at least 93 characters
    and a temperature field that is an optional '+', an optional sign and
    ASCII digits. ``temp_raw`` is always checked, requested or not."""
    chosen = {name: WEATHER_FIELDS[name] for name in dict.fromkeys([*fields, "temp_raw"])}
    parsed = parse_fixed_width(
        lines,
        chosen,
        min_length=WEATHER_MIN_LENGTH,
        patterns=WEATHER_PATTERNS,
        keep=keep,
        strict=strict,
    )
    if "temp_raw" not in fields:
        parsed = parsed.drop("temp_raw")
    return parsed


def weather_quarantine(lines: DataFrame) -> DataFrame:
    """Weather lines that cannot be read: ``line_id, source, reason, value``
    with reason 'short' or 'bad_temperature'."""
    return fixed_width_quarantine(
        lines,
        WEATHER_MIN_LENGTH,
        {"temp_raw": WEATHER_FIELDS["temp_raw"]},
        WEATHER_PATTERNS,
        WEATHER_REASONS,
    )


def decode_signed_int(df: DataFrame, col: str = "temp_raw", out: str = "temp") -> DataFrame:
    """Adds ``out``, the integer value of the signed, zero-padded ``col``."""
    return df.withColumn(out, signed_int_value(F.col(col)))


def drop_missing(df: DataFrame, col: str = "temp", sentinel: int = MISSING_TEMPERATURE) -> DataFrame:
    """Drops rows whose ``col`` equals the missing-value ``sentinel``."""
    return df.where(F.col(col) != sentinel)


def filter_quality(df: DataFrame, col: str = "quality", codes: str = GOOD_QUALITY_CODES) -> DataFrame:
    """Keeps rows whose quality code is exactly one of the characters of
    ``codes``."""
    return df.where(F.col(col).isin(*codes))


def valid_readings(
    lines: DataFrame,
    fields: Sequence[str] = ("month",),
    keep: Sequence[str] = ("line_id",),
    strict: bool = False,
) -> DataFrame:
    """Decoded, non-missing, good-quality readings: the requested ``fields``
    and ``temp``."""
    parsed = parse_weather(lines, fields=[*fields, "temp_raw", "quality"], keep=keep, strict=strict)
    readings = filter_quality(drop_missing(decode_signed_int(parsed)))
    return readings.select(*[c for c in keep if c in readings.columns], *fields, "temp")
