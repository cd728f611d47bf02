"""Jobs over raw on-time flight lines: airport traffic, rankings, routes,
cancellations, diversions and line validation.

Every job takes a DataFrame of lines with a ``value`` column (and
``line_id``/``source`` where needed). Lines with fewer than 24
comma-separated fields count nowhere; ``strict=True`` fails the job on them
instead, as a fail-fast batch run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.operators.aggregates import count_by_key, top_k, top_k_per_group
from recordstats.operators.flights import (
    DATE_FIELDS,
    FLIGHT_MIN_FIELDS,
    YEAR_FIELD,
    airport_movements,
    arrivals,
    departures,
    flight_day,
    parse_flights,
)
from recordstats.operators.lookups import lookup_join
from recordstats.operators.parse import delimited_problem
from recordstats.operators.sketches import approx_distinct


def movements(lines: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``airport`` row per departure or arrival, read in one pass."""
    return airport_movements(parse_flights(lines, keep=keep, strict=strict), keep=keep, with_kind=False)


def airport_traffic(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(airport, n)``: departures plus arrivals per airport code."""
    return count_by_key(movements(lines, strict), "airport")


def top_airports(lines: DataFrame, k: int = 5, strict: bool = False) -> DataFrame:
    """The ``k`` busiest airports, ties by code: ``(airport, n, position)``."""
    return top_k(airport_traffic(lines, strict), "airport", "n", k)


def departures_per_airport(lines: DataFrame) -> DataFrame:
    """``(airport, n)``: flights not cancelled, per origin."""
    return count_by_key(departures(parse_flights(lines, keep=()), keep=()), "airport")


def arrivals_per_airport(lines: DataFrame) -> DataFrame:
    """``(airport, n)``: flights not diverted, per destination."""
    return count_by_key(arrivals(parse_flights(lines, keep=()), keep=()), "airport")


def top_departure_airports(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` airports with the most departures: ``(airport, n, position)``."""
    return top_k(departures_per_airport(lines), "airport", "n", k)


def airport_traffic_by_year(lines: DataFrame) -> DataFrame:
    """``(year, airport, n)``: movements per airport for each raw year field."""
    flights = parse_flights(lines, keep=(), extra_fields={"year": YEAR_FIELD})
    return count_by_key(airport_movements(flights, keep=("year",), with_kind=False), ["year", "airport"])


def daily_airport_traffic(lines: DataFrame) -> DataFrame:
    """``(flight_date, airport, n)``: movements per flight day and airport
    over every line whose year, month and day form a date; nothing is
    dropped for lateness."""
    flights = parse_flights(lines, keep=(), extra_fields=DATE_FIELDS)
    dated = flights.withColumn("flight_date", flight_day(flights)).where(F.col("flight_date").isNotNull())
    moves = airport_movements(dated, keep=("flight_date",), with_kind=False)
    return count_by_key(moves, ["flight_date", "airport"])


def top_airports_by_year(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest airports of each year: ``(year, airport, n, position)``."""
    return top_k_per_group(airport_traffic_by_year(lines), "year", "airport", "n", k)


def route_counts(lines: DataFrame) -> DataFrame:
    """``(origin, dest, n)``: departed flights per ordered airport pair."""
    flights = parse_flights(lines, keep=())
    return count_by_key(flights.where(F.col("cancelled") == "0"), ["origin", "dest"])


def top_routes(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest routes: ``(origin, dest, n, position)``."""
    return top_k(route_counts(lines), ["origin", "dest"], "n", k)


def cancelled_per_origin(lines: DataFrame) -> DataFrame:
    """``(airport, n)``: flights whose cancelled flag is exactly '1'."""
    flights = parse_flights(lines, keep=())
    return count_by_key(flights.where(F.col("cancelled") == "1").select(F.col("origin").alias("airport")), "airport")


def diverted_per_dest(lines: DataFrame) -> DataFrame:
    """``(airport, n)``: flights whose diverted flag is exactly '1', per
    scheduled destination."""
    flights = parse_flights(lines, keep=())
    return count_by_key(flights.where(F.col("diverted") == "1").select(F.col("dest").alias("airport")), "airport")


def airport_traffic_named(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport traffic with the ``name``, ``city`` and ``state`` of the
    matching airport-list row (NULL when none matches)."""
    traffic = airport_traffic(lines)
    return lookup_join(traffic, airports, "airport", "iata", ["name", "city", "state"])


def route_traffic_named(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """``(origin, dest, n, origin_name, dest_name)``: departed flights per
    route with both airports' names (NULL when not in the list)."""
    names = airports.select("iata", "name")
    routes = route_counts(lines)
    with_origin = lookup_join(routes, names.withColumnRenamed("name", "origin_name"), "origin", "iata", ["origin_name"])
    return lookup_join(with_origin, names.withColumnRenamed("name", "dest_name"), "dest", "iata", ["dest_name"])


def airport_traffic_distinct_lines(lines: DataFrame) -> DataFrame:
    """``(airport, n)`` over distinct line values, so repeated lines count
    once."""
    return airport_traffic(lines.select("value").distinct())


def well_formed_per_origin(lines: DataFrame) -> DataFrame:
    """``(origin, n)``: well-formed lines per raw origin field, whatever the
    flags say."""
    return count_by_key(parse_flights(lines, keep=()), "origin")


def approx_distinct_routes_per_airport(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """``(airport, dests)``: estimated distinct destinations per origin over
    departed flights."""
    flights = parse_flights(lines, keep=()).where(F.col("cancelled") == "0")
    return approx_distinct(flights.select(F.col("origin").alias("airport"), "dest"), "dest", group=["airport"], out="dests", lg_config_k=lg_config_k)


def flight_line_validation(lines: DataFrame) -> DataFrame:
    """``(source, lines, empty, short, well_formed)`` per source file."""
    reason = delimited_problem(F.col("value"), ",", FLIGHT_MIN_FIELDS)
    return lines.select("source", reason.alias("reason")).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "empty").alias("empty"),
        F.count_if(F.col("reason") == "short").alias("short"),
        F.count_if(F.col("reason").isNull()).alias("well_formed"),
    )


def monthly_carrier_punctuality(lines: DataFrame, late_minutes: int = 15) -> DataFrame:
    """``(year, month, carrier, flights, cancelled, diverted, arrived, on_time, mean_arr_delay)``.

    Flights are readable lines whose cancelled flag is exactly '0' or '1'.
    ``arrived`` counts those neither cancelled nor diverted that tell their
    arrival delay; ``on_time`` those of them less than ``late_minutes`` late.
    """
    fields = {"year": 0, "month": 1, "carrier": 8, "arr_delay": 14}
    flights = parse_flights(lines, keep=(), extra_fields=fields).where(F.col("cancelled").isin("0", "1"))
    flown = F.col("cancelled") == "0"
    readable = F.col("arr_delay").rlike(r"^-?[0-9]{1,4}\z")
    delay = F.when(flown & (F.col("diverted") == "0") & readable, F.col("arr_delay").try_cast("int"))
    return flights.withColumn("delay", delay).groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(~flown).alias("cancelled"),
        F.count_if(flown & (F.col("diverted") == "1")).alias("diverted"),
        F.count("delay").alias("arrived"),
        F.count_if(F.col("delay") < late_minutes).alias("on_time"),
        F.avg("delay").alias("mean_arr_delay"),
    )
