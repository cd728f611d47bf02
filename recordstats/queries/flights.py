"""Flight-line queries over ``folder/flight_lines.parquet`` (and
``folder/airports.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordstats.operators.aggregates import value_order, with_position
from recordstats.operators.flights import airport_movements as movement_rows
from recordstats.operators.flights import arrivals as arrival_rows
from recordstats.operators.flights import departures as departure_rows
from recordstats.operators.flights import flight_quarantine, parse_flights
from recordstats.plans import flights
from recordstats.sources.lines import read_line_table, read_lookup


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, "flight_lines")


# DuckDB SQL stating the results. Fields: split at every comma with no quoting after dropping
# trailing empty fields; a readable line has at least 24 fields.
FLIGHTS_CTE = r"""flights AS (
  SELECT line_id, f[1] AS year, f[17] AS origin, f[18] AS dest, f[22] AS cancelled, f[24] AS diverted
  FROM (SELECT line_id, string_split(rtrim(value, ','), ',') AS f FROM flight_lines)
  WHERE len(f) >= 24
)"""
MOVEMENTS_CTE = r"""movements AS (
  SELECT line_id, year, 'departure' AS kind, origin AS airport FROM flights WHERE cancelled = '0'
  UNION ALL
  SELECT line_id, year, 'arrival' AS kind, dest AS airport FROM flights WHERE diverted = '0'
)"""
TRAFFIC_CTE = "traffic AS (SELECT airport, count(*) AS n FROM movements GROUP BY airport)"


def parse_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, origin, dest, cancelled, diverted)`` of readable lines."""
    return parse_flights(flight_lines(spark, folder).select("line_id", "value"))


PARSE_DELIMITED_SQL = f"WITH {FLIGHTS_CTE} SELECT line_id, origin, dest, cancelled, diverted FROM flights"


def departures(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, airport)`` of flights not cancelled."""
    return departure_rows(parse_flights(flight_lines(spark, folder).select("line_id", "value")))


DEPARTURES_SQL = f"WITH {FLIGHTS_CTE} SELECT line_id, origin AS airport FROM flights WHERE cancelled = '0'"


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, airport)`` of flights not diverted."""
    return arrival_rows(parse_flights(flight_lines(spark, folder).select("line_id", "value")))


ARRIVALS_SQL = f"WITH {FLIGHTS_CTE} SELECT line_id, dest AS airport FROM flights WHERE diverted = '0'"


def airport_movements(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, kind, airport)``: departures and arrivals in one pass."""
    return movement_rows(parse_flights(flight_lines(spark, folder).select("line_id", "value")))


AIRPORT_MOVEMENTS_SQL = f"WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE} SELECT line_id, kind, airport FROM movements"


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)``: departures plus arrivals."""
    return flights.airport_traffic(flight_lines(spark, folder))


AIRPORT_TRAFFIC_SQL = f"WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE} SELECT airport, count(*) AS n FROM movements GROUP BY airport"


def top_airports(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n, position)`` of the five busiest airports."""
    return flights.top_airports(flight_lines(spark, folder), k=5)


TOP_AIRPORTS_SQL = f"""WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE}, {TRAFFIC_CTE}
SELECT airport, n, CAST(row_number() OVER (ORDER BY n DESC, airport) AS INTEGER) AS position
FROM traffic ORDER BY n DESC, airport LIMIT 5"""


def sort_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Airport traffic with its 1-based place by n descending, then code:
    ``(airport, n, position)``; nothing is cut."""
    return with_position(flights.airport_traffic(flight_lines(spark, folder)), value_order("airport", "n"))


SORT_BY_VALUE_SQL = f"""WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE}, {TRAFFIC_CTE}
SELECT airport, n, row_number() OVER (ORDER BY n DESC, airport) AS position FROM traffic"""


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """``(origin, n)``: readable lines per raw origin field."""
    return flights.well_formed_per_origin(flight_lines(spark, folder))


COUNT_BY_KEY_SQL = f"WITH {FLIGHTS_CTE} SELECT origin, count(*) AS n FROM flights GROUP BY origin"


def departures_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)`` of departures."""
    return flights.departures_per_airport(flight_lines(spark, folder))


DEPARTURES_PER_AIRPORT_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT origin AS airport, count(*) AS n FROM flights WHERE cancelled = '0' GROUP BY origin"
)


def arrivals_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)`` of arrivals."""
    return flights.arrivals_per_airport(flight_lines(spark, folder))


ARRIVALS_PER_AIRPORT_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT dest AS airport, count(*) AS n FROM flights WHERE diverted = '0' GROUP BY dest"
)


def top_departure_airports(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n, position)`` of the five airports with most departures."""
    return flights.top_departure_airports(flight_lines(spark, folder), k=5)


TOP_DEPARTURE_AIRPORTS_SQL = f"""WITH {FLIGHTS_CTE},
d AS (SELECT origin AS airport, count(*) AS n FROM flights WHERE cancelled = '0' GROUP BY origin)
SELECT airport, n, CAST(row_number() OVER (ORDER BY n DESC, airport) AS INTEGER) AS position
FROM d ORDER BY n DESC, airport LIMIT 5"""


def airport_traffic_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, airport, n)``."""
    return flights.airport_traffic_by_year(flight_lines(spark, folder))


AIRPORT_TRAFFIC_BY_YEAR_SQL = (
    f"WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE} SELECT year, airport, count(*) AS n FROM movements GROUP BY year, airport"
)


def daily_airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """``(flight_date, airport, n)`` over all dated flight lines."""
    return flights.daily_airport_traffic(flight_lines(spark, folder))


DAILY_AIRPORT_TRAFFIC_SQL = r"""WITH f AS (
  SELECT string_split(rtrim(value, ','), ',') AS f FROM flight_lines),
flights AS (
  SELECT try_strptime(f[1] || '-' || f[2] || '-' || f[3], '%Y-%m-%d')::DATE AS flight_date,
         f[17] AS origin, f[18] AS dest, f[22] AS cancelled, f[24] AS diverted
  FROM f WHERE len(f) >= 24),
movements AS (
  SELECT flight_date, origin AS airport FROM flights WHERE cancelled = '0' AND flight_date IS NOT NULL
  UNION ALL
  SELECT flight_date, dest FROM flights WHERE diverted = '0' AND flight_date IS NOT NULL)
SELECT flight_date, airport, count(*) AS n FROM movements GROUP BY flight_date, airport"""


def top_airports_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, airport, n, position)``: five busiest airports per year."""
    return flights.top_airports_by_year(flight_lines(spark, folder), k=5)


TOP_AIRPORTS_BY_YEAR_SQL = f"""WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE},
per_year AS (SELECT year, airport, count(*) AS n FROM movements GROUP BY year, airport),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, airport) AS INTEGER) AS position
           FROM per_year)
SELECT year, airport, n, position FROM ranked WHERE position <= 5"""


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(origin, dest, n)`` of departed flights."""
    return flights.route_counts(flight_lines(spark, folder))


ROUTE_COUNTS_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT origin, dest, count(*) AS n FROM flights WHERE cancelled = '0' GROUP BY origin, dest"
)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """``(origin, dest, n, position)`` of the five busiest routes."""
    return flights.top_routes(flight_lines(spark, folder), k=5)


TOP_ROUTES_SQL = f"""WITH {FLIGHTS_CTE},
r AS (SELECT origin, dest, count(*) AS n FROM flights WHERE cancelled = '0' GROUP BY origin, dest)
SELECT origin, dest, n, CAST(row_number() OVER (ORDER BY n DESC, origin, dest) AS INTEGER) AS position
FROM r ORDER BY n DESC, origin, dest LIMIT 5"""


def cancelled_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)`` of cancellations."""
    return flights.cancelled_per_origin(flight_lines(spark, folder))


CANCELLED_PER_ORIGIN_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT origin AS airport, count(*) AS n FROM flights WHERE cancelled = '1' GROUP BY origin"
)


def diverted_per_dest(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)`` of diversions."""
    return flights.diverted_per_dest(flight_lines(spark, folder))


DIVERTED_PER_DEST_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT dest AS airport, count(*) AS n FROM flights WHERE diverted = '1' GROUP BY dest"
)


def airport_traffic_named(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n, name, city, state)``."""
    return flights.airport_traffic_named(flight_lines(spark, folder), read_lookup(spark, folder, "airports"))


AIRPORT_TRAFFIC_NAMED_SQL = f"""WITH {FLIGHTS_CTE}, {MOVEMENTS_CTE}, {TRAFFIC_CTE}
SELECT t.airport, t.n, a.name, a.city, a.state FROM traffic t LEFT JOIN airports a ON a.iata = t.airport"""


def route_traffic_named(spark: SparkSession, folder: str) -> DataFrame:
    """``(origin, dest, n, origin_name, dest_name)``."""
    return flights.route_traffic_named(flight_lines(spark, folder), read_lookup(spark, folder, "airports"))


ROUTE_TRAFFIC_NAMED_SQL = f"""WITH {FLIGHTS_CTE},
r AS (SELECT origin, dest, count(*) AS n FROM flights WHERE cancelled = '0' GROUP BY origin, dest)
SELECT r.origin, r.dest, r.n, o.name AS origin_name, d.name AS dest_name
FROM r LEFT JOIN airports o ON o.iata = r.origin LEFT JOIN airports d ON d.iata = r.dest"""


def airport_traffic_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, n)`` over distinct line values."""
    return flights.airport_traffic_distinct_lines(flight_lines(spark, folder))


AIRPORT_TRAFFIC_DISTINCT_LINES_SQL = r"""WITH f AS (
  SELECT string_split(rtrim(value, ','), ',') AS f FROM (SELECT DISTINCT value FROM flight_lines)),
flights AS (SELECT f[17] AS origin, f[18] AS dest, f[22] AS cancelled, f[24] AS diverted FROM f WHERE len(f) >= 24),
movements AS (SELECT origin AS airport FROM flights WHERE cancelled = '0'
              UNION ALL SELECT dest FROM flights WHERE diverted = '0')
SELECT airport, count(*) AS n FROM movements GROUP BY airport"""


def flight_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, lines, empty, short, well_formed)`` per source file."""
    return flights.flight_line_validation(flight_lines(spark, folder))


FLIGHT_LINE_VALIDATION_SQL = r"""SELECT source, count(*) AS lines,
  count(*) FILTER (WHERE value = '') AS empty,
  count(*) FILTER (WHERE value <> '' AND len(string_split(rtrim(value, ','), ',')) < 24) AS short,
  count(*) FILTER (WHERE len(string_split(rtrim(value, ','), ',')) >= 24) AS well_formed
FROM flight_lines GROUP BY source"""


def flight_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, source, reason, value)`` of unreadable flight lines."""
    return flight_quarantine(flight_lines(spark, folder))


FLIGHT_LINE_QUARANTINE_SQL = r"""SELECT line_id, source, CASE WHEN value = '' THEN 'empty' ELSE 'short' END AS reason, value
FROM flight_lines WHERE len(string_split(rtrim(value, ','), ',')) < 24"""


def approx_distinct_routes_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """``(airport, dests)``: estimated distinct destinations per origin."""
    return flights.approx_distinct_routes_per_airport(flight_lines(spark, folder))


def monthly_carrier_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly punctuality report of every carrier."""
    return flights.monthly_carrier_punctuality(flight_lines(spark, folder))


MONTHLY_CARRIER_PUNCTUALITY_SQL = """
WITH parts AS (SELECT string_split(rtrim(value, ','), ',') AS f FROM flight_lines),
flights AS (
    SELECT f[1] AS year, f[2] AS month, f[9] AS carrier, f[22] = '1' AS cancelled, f[24] AS diverted,
        CASE WHEN f[22] = '0' AND f[24] = '0' AND regexp_full_match(f[15], '-?[0-9]{1,4}') THEN CAST(f[15] AS INTEGER) END AS delay
    FROM parts WHERE len(f) >= 24 AND f[22] IN ('0', '1')
)
SELECT year, month, carrier, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled,
    count(*) FILTER (NOT cancelled AND diverted = '1') AS diverted, count(delay) AS arrived,
    count(*) FILTER (delay < 15) AS on_time, avg(delay) AS mean_arr_delay
FROM flights GROUP BY year, month, carrier
"""
