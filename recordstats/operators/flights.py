"""Flight-record operators: departures, arrivals and the movement unpivot.

A departure is a flight whose cancelled flag is exactly the string '0'; an
arrival is one whose diverted flag is exactly '0'. The two tests are
independent, so a cancelled flight that was not diverted still arrives, and
a flight with origin equal to destination may count twice at one airport.
Flags are compared as raw strings: '0.0', '00' or ' 0' are not '0'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordstats.functions.fields import calendar_day, clock_minutes, whole_number
from recordstats.operators.parse import delimited_quarantine, parse_delimited

# 0-based positions of the fields the traffic jobs read in a comma-separated
# on-time flight line, and the fewest fields a readable line may have.
FLIGHT_FIELDS = {"origin": 16, "dest": 17, "cancelled": 21, "diverted": 23}
FLIGHT_MIN_FIELDS = 24
YEAR_FIELD = 0
DAY_MINUTES = 24 * 60
DATE_FIELDS = {"year": 0, "month": 1, "day": 2}


def flight_day(flights: DataFrame) -> Column:
    """The flight date from the year, month and day fields (NULL when they
    do not form a calendar date, as in header lines)."""
    return F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-M-d")


def parse_flights(
    lines: DataFrame,
    keep: Sequence[str] = ("line_id",),
    extra_fields: dict[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """``origin``, ``dest``, ``cancelled`` and ``diverted`` of every
    well-formed flight line (at least 24 fields once trailing empty fields
    are dropped), plus any ``extra_fields``."""
    fields = dict(FLIGHT_FIELDS)
    fields.update(extra_fields or {})
    return parse_delimited(lines, fields, sep=",", min_fields=FLIGHT_MIN_FIELDS, keep=keep, strict=strict)


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row for each group of rows with equal ``digest`` and fields, with the smallest ``line_id``.

    Lines are told apart by a digest of their text, so that the raw lines are not shuffled.
    """
    return flights.groupBy([c for c in flights.columns if c != "line_id"]).agg(F.min("line_id").alias("line_id")).drop("digest")


TIMETABLE_FIELDS = {
    **DATE_FIELDS, "departs": 5, "arrives": 7, "carrier": 8, "tail_num": 10, "arr_delay": 14, "dep_delay": 15,
}


def with_local_times(flights: DataFrame) -> DataFrame:
    """Parsed flights with their ``flight_date``, and ``departs`` and ``arrives`` in minutes since 1970 on local clocks.

    Reads the raw ``year``, ``month``, ``day``, ``departs`` and ``arrives``; flights that lack any of them are dropped. An
    arrival clock earlier than the departure clock means the next day.
    """
    read = {"flight_date": calendar_day("year", "month", "day"), "departs": clock_minutes("departs"), "arrives": clock_minutes("arrives")}
    timed = flights.withColumns(read).dropna(subset=list(read)).drop(*DATE_FIELDS)
    midnight = F.unix_date("flight_date").cast("bigint") * DAY_MINUTES
    next_day = F.when(F.col("arrives") < F.col("departs"), DAY_MINUTES).otherwise(0)
    return timed.withColumns({"departs": midnight + F.col("departs"), "arrives": midnight + F.col("arrives") + next_day})


def digested(lines: DataFrame) -> DataFrame:
    """``line_id``, ``value`` and a ``digest`` that tells different lines apart."""
    return lines.select("line_id", "value", F.sha2("value", 256).alias("digest"))


def flown_timetable(lines: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted and tell all their times, repeated lines once.

    ``line_id, flight_date, carrier, tail_num, origin, dest``; the scheduled ``departs`` and ``arrives`` of
    ``with_local_times``; and ``dep_delay`` and ``arr_delay`` in minutes.
    """
    parsed = parse_flights(digested(lines), keep=("line_id", "digest"), extra_fields=TIMETABLE_FIELDS).where("cancelled = '0' and diverted = '0'")
    delays = {name: whole_number(name, 4, signed=True) for name in ("dep_delay", "arr_delay")}
    return distinct_flights(with_local_times(parsed).withColumns(delays).dropna(subset=list(delays)).drop("cancelled", "diverted"))


def flight_quarantine(lines: DataFrame) -> DataFrame:
    """Flight lines too short to read: ``line_id, source, reason, value``."""
    return delimited_quarantine(lines, FLIGHT_MIN_FIELDS, sep=",")


def dated_after_arrival(lines: DataFrame) -> DataFrame:
    """Flight lines whose flight date is more than a day past their
    ``received_at``, which no real flight can have: ``line_id, source, reason, value``."""
    parsed = parse_flights(lines, keep=("line_id", "source", "received_at", "value"), extra_fields=DATE_FIELDS)
    return parsed.where(is_after_arrival(flight_day(parsed))).select(
        "line_id", "source", F.lit("date_after_arrival").alias("reason"), "value"
    )


def is_after_arrival(day: Column) -> Column:
    """True if ``day`` is more than a day past ``received_at``; the day
    between leaves room for time zones."""
    return day > F.date_add(F.to_date("received_at"), 1)


def departures(flights: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Origin airport of each flight whose cancelled flag is exactly '0'."""
    cols = [c for c in keep if c in flights.columns]
    return flights.where(F.col("cancelled") == "0").select(*cols, F.col("origin").alias("airport"))


def arrivals(flights: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Destination airport of each flight whose diverted flag is exactly '0'."""
    cols = [c for c in keep if c in flights.columns]
    return flights.where(F.col("diverted") == "0").select(*cols, F.col("dest").alias("airport"))


def airport_movements(flights: DataFrame, keep: Sequence[str] = ("line_id",), with_kind: bool = True) -> DataFrame:
    """Zero, one or two movements per flight in a single pass: a
    'departure' at the origin and an 'arrival' at the destination.

    Equal to ``departures`` UNION ALL ``arrivals`` but reads the input once.
    """
    cols = [c for c in keep if c in flights.columns]
    dep = F.col("cancelled") == "0"
    arr = F.col("diverted") == "0"
    if with_kind:
        moves = F.array(
            F.when(dep, F.struct(F.lit("departure").alias("kind"), F.col("origin").alias("airport"))),
            F.when(arr, F.struct(F.lit("arrival").alias("kind"), F.col("dest").alias("airport"))),
        )
        return (
            flights.select(*cols, F.explode(moves).alias("_m"))
            .where(F.col("_m").isNotNull())
            .select(*cols, "_m.kind", "_m.airport")
        )
    moves = F.array(F.when(dep, F.col("origin")), F.when(arr, F.col("dest")))
    return flights.select(*cols, F.explode(moves).alias("airport")).where(F.col("airport").isNotNull())
