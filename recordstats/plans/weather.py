"""Jobs over raw fixed-width weather lines: monthly extremes, means and
quantiles, per-station and per-year maxima, reading counts and validation.

A reading is valid when its line is well-formed, its temperature is not the
missing sentinel 9999 and its quality code is one of 0, 1, 4, 5 or 9. Months
are the raw two-character field, pooled over all years and stations;
temperatures stay in tenths of a degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.operators.aggregates import count_by_key, max_by_key, min_by_key, top_k, value_order, with_position
from recordstats.operators.lookups import BROADCAST_ROW_LIMIT, lookup_join
from recordstats.operators.parse import fixed_width_problem
from recordstats.operators.sketches import approx_quantiles
from recordstats.session import checkpointed
from recordstats.operators.weather import (
    GOOD_QUALITY_CODES,
    MISSING_TEMPERATURE,
    WEATHER_FIELDS,
    WEATHER_MIN_LENGTH,
    WEATHER_PATTERNS,
    WEATHER_REASONS,
    decode_signed_int,
    drop_missing,
    parse_weather,
    valid_readings,
)


def monthly_max_temperature(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(month, max_temp)``: the highest valid reading of each month."""
    return max_by_key(valid_readings(lines, keep=(), strict=strict), "month", "temp", out="max_temp")


def monthly_min_temperature(lines: DataFrame) -> DataFrame:
    """``(month, min_temp)``: the lowest valid reading of each month."""
    return min_by_key(valid_readings(lines, keep=()), "month", "temp", out="min_temp")


def monthly_mean_temperature(lines: DataFrame) -> DataFrame:
    """``(month, readings, mean_temp)``: count and unrounded mean of the
    valid readings of each month."""
    return valid_readings(lines, keep=()).groupBy("month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp")
    )


def monthly_max_temperature_by_year(lines: DataFrame) -> DataFrame:
    """``(year, month, max_temp)`` per raw year and month field."""
    return max_by_key(valid_readings(lines, fields=("year", "month"), keep=()), ["year", "month"], "temp", out="max_temp")


def monthly_max_temperature_by_station(lines: DataFrame) -> DataFrame:
    """``(station, month, max_temp)``; the station is the raw USAF and WBAN
    ids together."""
    return max_by_key(
        valid_readings(lines, fields=("station", "month"), keep=()), ["station", "month"], "temp", out="max_temp"
    )


def max_temperature_per_quality(lines: DataFrame) -> DataFrame:
    """``(quality, max_temp)``: highest non-missing reading per quality code,
    all codes included."""
    parsed = drop_missing(decode_signed_int(parse_weather(lines, keep=())))
    return max_by_key(parsed, "quality", "temp", out="max_temp")


def _classified(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    parsed = decode_signed_int(parse_weather(lines, fields=(*fields, "temp_raw", "quality"), keep=()))
    missing = F.col("temp") == MISSING_TEMPERATURE
    good = F.col("quality").isin(*GOOD_QUALITY_CODES)
    return parsed.select(*fields, "quality", missing.alias("missing"), (~missing & ~good).alias("rejected"))


def monthly_reading_counts(lines: DataFrame) -> DataFrame:
    """``(month, readings, missing, rejected, valid)`` over well-formed
    lines; readings = missing + rejected + valid."""
    c = _classified(lines, ("month",))
    return c.groupBy("month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("missing").alias("missing"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(~F.col("missing") & ~F.col("rejected")).alias("valid"),
    )


def station_reading_counts(lines: DataFrame) -> DataFrame:
    """``(station, readings, missing, rejected, valid)`` per raw station id:
    finds stations whose reports are mostly unusable."""
    c = _classified(lines, ("station",))
    return c.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("missing").alias("missing"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(~F.col("missing") & ~F.col("rejected")).alias("valid"),
    )


def top_stations_by_valid_readings(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the most valid readings, ties by station id:
    ``(station, n, position)``."""
    return top_k(count_by_key(valid_readings(lines, fields=("station",), keep=()), "station"), "station", "n", k)


def monthly_mean_temperature_by_station(lines: DataFrame) -> DataFrame:
    """``(station, month, readings, mean_temp)``: a station climatology of
    valid readings, pooled over years."""
    return valid_readings(lines, fields=("station", "month"), keep=()).groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp")
    )


def reading_counts_by_quality(lines: DataFrame) -> DataFrame:
    """``(quality, readings, missing)`` per quality character."""
    c = _classified(lines, ())
    return c.groupBy("quality").agg(F.count(F.lit(1)).alias("readings"), F.count_if("missing").alias("missing"))


def hottest_months(lines: DataFrame) -> DataFrame:
    """Months by highest valid reading, hottest first, ties by month:
    ``(month, max_temp, position)``; nothing is cut."""
    ranked = with_position(monthly_max_temperature(lines), value_order("month", "max_temp"))
    return ranked.withColumn("position", F.col("position").cast("int"))


def monthly_max_temperature_records(lines: DataFrame) -> DataFrame:
    """The valid readings that equal their month's maximum, ties and repeats
    kept: ``(line_id, month, max_temp, station, date)``.

    The per-month maxima are a small aggregate: they are computed once,
    stored, size-checked and broadcast, and the readings are joined to them
    on ``(month, temp)`` where they are, so no month's readings are ever
    shuffled to one task.
    """
    readings = valid_readings(lines, fields=("month", "station", "date"), keep=("line_id",))
    maxima = checkpointed(max_by_key(readings, "month", "temp", out="max_temp"))
    joined = lookup_join(readings, maxima, ["month", "temp"], ["month", "max_temp"], ["max_temp"], "inner", BROADCAST_ROW_LIMIT)
    return joined.select("line_id", "month", "max_temp", "station", "date")


def station_max_temperature_named(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station, max_temp, name, country)`` with the station list's name
    and country (NULL when unmatched)."""
    maxima = max_by_key(valid_readings(lines, fields=("station",), keep=()), "station", "temp", out="max_temp")
    return lookup_join(maxima, stations, "station", "station", ["name", "country"])


def monthly_temperature_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(month, readings, p10, p50, p90)``: exact count and approximate
    percentiles of the valid readings of each month."""
    return approx_quantiles(
        valid_readings(lines, keep=()),
        ["month"],
        "temp",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        accuracy=accuracy,
        count="readings",
    )


def weather_line_validation(lines: DataFrame) -> DataFrame:
    """``(source, lines, short, bad_temperature, well_formed)`` per source."""
    reason = fixed_width_problem(
        F.col("value"), WEATHER_MIN_LENGTH, {"temp_raw": WEATHER_FIELDS["temp_raw"]}, WEATHER_PATTERNS, WEATHER_REASONS
    )
    return lines.select("source", reason.alias("reason")).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "short").alias("short"),
        F.count_if(F.col("reason") == "bad_temperature").alias("bad_temperature"),
        F.count_if(F.col("reason").isNull()).alias("well_formed"),
    )
