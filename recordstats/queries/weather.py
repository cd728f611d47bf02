"""Weather-line queries over ``folder/weather_lines.parquet`` (and
``folder/stations.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordstats.operators.weather import (
    decode_signed_int as decode_rows,
)
from recordstats.operators.weather import (
    drop_missing as drop_missing_rows,
)
from recordstats.operators.weather import (
    filter_quality as quality_rows,
)
from recordstats.operators.weather import parse_weather, weather_quarantine
from recordstats.plans import weather
from recordstats.sources.lines import read_line_table, read_lookup


def weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, "weather_lines")


# DuckDB SQL stating the results. A readable line has at least 93 characters and a temperature
# field [87, 92) that is an optional '+', an optional sign and ASCII digits.
READINGS_CTE = r"""readings AS (
  SELECT line_id, substr(value, 5, 11) AS station, substr(value, 16, 8) AS date, substr(value, 16, 4) AS year,
         substr(value, 20, 2) AS month, substr(value, 88, 5) AS temp_raw, substr(value, 93, 1) AS quality,
         TRY_CAST(CASE WHEN starts_with(substr(value, 88, 5), '+') THEN substr(value, 89, 4)
                       ELSE substr(value, 88, 5) END AS INTEGER) AS temp
  FROM weather_lines
  WHERE length(value) >= 93 AND regexp_full_match(substr(value, 88, 5), '\+?[+-]?[0-9]+')
)"""
VALID_CTE = "valid AS (SELECT * FROM readings WHERE temp <> 9999 AND quality IN ('0', '1', '4', '5', '9'))"
MONTHLY_MAX_CTE = "monthly AS (SELECT month, max(temp) AS max_temp FROM valid GROUP BY month)"


def parse_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, month, temp_raw, quality)`` of readable lines."""
    return parse_weather(weather_lines(spark, folder).select("line_id", "value"))


PARSE_FIXED_WIDTH_SQL = f"WITH {READINGS_CTE} SELECT line_id, month, temp_raw, quality FROM readings"


def decode_signed_int(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, month, temp_raw, quality, temp)``; nothing is filtered."""
    return decode_rows(parse_weather(weather_lines(spark, folder).select("line_id", "value")))


DECODE_SIGNED_INT_SQL = f"WITH {READINGS_CTE} SELECT line_id, month, temp_raw, quality, temp FROM readings"


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, month, quality, temp)`` of readings that are not 9999."""
    parsed = decode_rows(parse_weather(weather_lines(spark, folder).select("line_id", "value")))
    return drop_missing_rows(parsed).select("line_id", "month", "quality", "temp")


DROP_MISSING_SQL = f"WITH {READINGS_CTE} SELECT line_id, month, quality, temp FROM readings WHERE temp <> 9999"


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, month, quality, temp)`` of readings with a good quality
    code; the sentinel is kept."""
    parsed = decode_rows(parse_weather(weather_lines(spark, folder).select("line_id", "value")))
    return quality_rows(parsed).select("line_id", "month", "quality", "temp")


FILTER_QUALITY_SQL = (
    f"WITH {READINGS_CTE} SELECT line_id, month, quality, temp FROM readings WHERE quality IN ('0', '1', '4', '5', '9')"
)


def max_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """``(quality, max_temp)``: highest non-missing reading per quality code."""
    return weather.max_temperature_per_quality(weather_lines(spark, folder))


MAX_BY_KEY_SQL = f"WITH {READINGS_CTE} SELECT quality, max(temp) AS max_temp FROM readings WHERE temp <> 9999 GROUP BY quality"


def monthly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, max_temp)``."""
    return weather.monthly_max_temperature(weather_lines(spark, folder))


MONTHLY_MAX_TEMPERATURE_SQL = f"WITH {READINGS_CTE}, {VALID_CTE} SELECT month, max(temp) AS max_temp FROM valid GROUP BY month"


def monthly_min_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, min_temp)``."""
    return weather.monthly_min_temperature(weather_lines(spark, folder))


MONTHLY_MIN_TEMPERATURE_SQL = f"WITH {READINGS_CTE}, {VALID_CTE} SELECT month, min(temp) AS min_temp FROM valid GROUP BY month"


def monthly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, readings, mean_temp)``."""
    return weather.monthly_mean_temperature(weather_lines(spark, folder))


MONTHLY_MEAN_TEMPERATURE_SQL = (
    f"WITH {READINGS_CTE}, {VALID_CTE} SELECT month, count(*) AS readings, avg(temp) AS mean_temp FROM valid GROUP BY month"
)


def monthly_max_temperature_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, month, max_temp)``."""
    return weather.monthly_max_temperature_by_year(weather_lines(spark, folder))


MONTHLY_MAX_TEMPERATURE_BY_YEAR_SQL = (
    f"WITH {READINGS_CTE}, {VALID_CTE} SELECT year, month, max(temp) AS max_temp FROM valid GROUP BY year, month"
)


def monthly_max_temperature_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station, month, max_temp)``."""
    return weather.monthly_max_temperature_by_station(weather_lines(spark, folder))


MONTHLY_MAX_TEMPERATURE_BY_STATION_SQL = (
    f"WITH {READINGS_CTE}, {VALID_CTE} SELECT station, month, max(temp) AS max_temp FROM valid GROUP BY station, month"
)


def monthly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, readings, missing, rejected, valid)``."""
    return weather.monthly_reading_counts(weather_lines(spark, folder))


MONTHLY_READING_COUNTS_SQL = f"""WITH {READINGS_CTE}
SELECT month, count(*) AS readings,
       count(*) FILTER (WHERE temp = 9999) AS missing,
       count(*) FILTER (WHERE temp <> 9999 AND quality NOT IN ('0', '1', '4', '5', '9')) AS rejected,
       count(*) FILTER (WHERE temp <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS valid
FROM readings GROUP BY month"""


def station_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(station, readings, missing, rejected, valid)`` per station."""
    return weather.station_reading_counts(weather_lines(spark, folder))


STATION_READING_COUNTS_SQL = f"""WITH {READINGS_CTE}
SELECT station, count(*) AS readings,
       count(*) FILTER (WHERE temp = 9999) AS missing,
       count(*) FILTER (WHERE temp <> 9999 AND quality NOT IN ('0', '1', '4', '5', '9')) AS rejected,
       count(*) FILTER (WHERE temp <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS valid
FROM readings GROUP BY station"""


def top_stations_by_valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """``(station, n, position)`` of the five stations with most valid readings."""
    return weather.top_stations_by_valid_readings(weather_lines(spark, folder), k=5)


TOP_STATIONS_BY_VALID_READINGS_SQL = f"""WITH {READINGS_CTE}, {VALID_CTE},
per_station AS (SELECT station, count(*) AS n FROM valid GROUP BY station)
SELECT station, n, CAST(row_number() OVER (ORDER BY n DESC, station) AS INTEGER) AS position
FROM per_station ORDER BY n DESC, station LIMIT 5"""


def monthly_mean_temperature_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """``(station, month, readings, mean_temp)``."""
    return weather.monthly_mean_temperature_by_station(weather_lines(spark, folder))


MONTHLY_MEAN_TEMPERATURE_BY_STATION_SQL = f"""WITH {READINGS_CTE}, {VALID_CTE}
SELECT station, month, count(*) AS readings, avg(temp) AS mean_temp FROM valid GROUP BY station, month"""


def reading_counts_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``(quality, readings, missing)``."""
    return weather.reading_counts_by_quality(weather_lines(spark, folder))


READING_COUNTS_BY_QUALITY_SQL = f"""WITH {READINGS_CTE}
SELECT quality, count(*) AS readings, count(*) FILTER (WHERE temp = 9999) AS missing FROM readings GROUP BY quality"""


def hottest_months(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, max_temp, position)``, hottest first."""
    return weather.hottest_months(weather_lines(spark, folder))


HOTTEST_MONTHS_SQL = f"""WITH {READINGS_CTE}, {VALID_CTE}, {MONTHLY_MAX_CTE}
SELECT month, max_temp, CAST(row_number() OVER (ORDER BY max_temp DESC, month) AS INTEGER) AS position FROM monthly"""


def monthly_max_temperature_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, month, max_temp, station, date)`` of the record readings."""
    return weather.monthly_max_temperature_records(weather_lines(spark, folder))


MONTHLY_MAX_TEMPERATURE_RECORDS_SQL = f"""WITH {READINGS_CTE}, {VALID_CTE}, {MONTHLY_MAX_CTE}
SELECT v.line_id, v.month, m.max_temp, v.station, v.date
FROM valid v JOIN monthly m ON v.month = m.month AND v.temp = m.max_temp"""


def station_max_temperature_named(spark: SparkSession, folder: str) -> DataFrame:
    """``(station, max_temp, name, country)``."""
    return weather.station_max_temperature_named(weather_lines(spark, folder), read_lookup(spark, folder, "stations"))


STATION_MAX_TEMPERATURE_NAMED_SQL = f"""WITH {READINGS_CTE}, {VALID_CTE},
per_station AS (SELECT station, max(temp) AS max_temp FROM valid GROUP BY station)
SELECT p.station, p.max_temp, s.name, s.country FROM per_station p LEFT JOIN stations s ON s.station = p.station"""


def weather_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, lines, short, bad_temperature, well_formed)`` per source."""
    return weather.weather_line_validation(weather_lines(spark, folder))


WEATHER_LINE_VALIDATION_SQL = r"""SELECT source, count(*) AS lines,
  count(*) FILTER (WHERE length(value) < 93) AS short,
  count(*) FILTER (WHERE length(value) >= 93 AND NOT regexp_full_match(substr(value, 88, 5), '\+?[+-]?[0-9]+'))
    AS bad_temperature,
  count(*) FILTER (WHERE length(value) >= 93 AND regexp_full_match(substr(value, 88, 5), '\+?[+-]?[0-9]+'))
    AS well_formed
FROM weather_lines GROUP BY source"""


def weather_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, source, reason, value)`` of unreadable weather lines."""
    return weather_quarantine(weather_lines(spark, folder))


WEATHER_LINE_QUARANTINE_SQL = r"""SELECT line_id, source,
  CASE WHEN length(value) < 93 THEN 'short' ELSE 'bad_temperature' END AS reason, value
FROM weather_lines
WHERE length(value) < 93 OR NOT regexp_full_match(substr(value, 88, 5), '\+?[+-]?[0-9]+')"""


def monthly_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``(month, readings, p10, p50, p90)`` with approximate percentiles."""
    return weather.monthly_temperature_quantiles(weather_lines(spark, folder))
