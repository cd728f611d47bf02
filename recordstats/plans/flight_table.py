"""The flight table: raw flight lines as typed rows, repeated lines once, stored by date for further analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.functions.fields import calendar_day, delimited_fields, whole_number
from recordstats.operators.flights import DATE_FIELDS, FLIGHT_MIN_FIELDS, distinct_flights, parse_flights
from recordstats.operators.parse import delimited_problem
from recordstats.plans.runs import set_aside
from recordstats.sources.sinks import write_table

TEXT_FIELDS = {"carrier": 8, "flight_num": 9, "tail_num": 10}
NUMBER_FIELDS = {"arr_delay": 14, "dep_delay": 15, "distance": 18}
COLUMNS = [
    "line_id", "flight_date", "carrier", "flight_num", "tail_num", "origin", "dest", "arr_delay", "dep_delay", "distance", "cancelled", "diverted",
]


def _flags_are_exact() -> Column:
    return F.col("cancelled").isin("0", "1") & F.col("diverted").isin("0", "1")


def clean_flights(lines: DataFrame) -> DataFrame:
    """Every usable flight line once, typed: the columns of ``COLUMNS``.

    A line is usable if it has 24 fields, a real date from 1900 on, and both flags are exactly '0' or '1'. Of equal lines
    the one with the smallest ``line_id`` is kept. Delays and distances that are no whole numbers are NULL.
    """
    digested = lines.select("line_id", "value", F.sha2("value", 256).alias("digest"))
    parsed = parse_flights(digested, keep=("line_id", "digest"), extra_fields={**DATE_FIELDS, **TEXT_FIELDS, **NUMBER_FIELDS})
    typed = parsed.where(_flags_are_exact()).select(
        "line_id", "digest", calendar_day("year", "month", "day").alias("flight_date"), *TEXT_FIELDS, "origin", "dest",
        *(whole_number(name, 9, signed=True).alias(name) for name in NUMBER_FIELDS),
        (F.col("cancelled") == "1").alias("cancelled"), (F.col("diverted") == "1").alias("diverted"),
    )
    return distinct_flights(typed.where("flight_date is not null")).select(*COLUMNS)


def unusable_flights(lines: DataFrame) -> DataFrame:
    """``(line_id, source, reason, value)`` of the lines that ``clean_flights`` leaves out: 'empty', 'short', 'bad_date' or
    'bad_flag'. Repeated lines are no error and not listed."""
    fields = F.when(delimited_problem(F.col("value"), ",", FLIGHT_MIN_FIELDS).isNull(), delimited_fields("value"))
    split = lines.select("line_id", "source", "value", F.explode(F.array(fields)).alias("f"))
    at = {name: F.get("f", F.lit(place)) for name, place in {**DATE_FIELDS, "cancelled": 21, "diverted": 23}.items()}
    reason = (
        F.when(F.col("f").isNull(), delimited_problem(F.col("value"), ",", FLIGHT_MIN_FIELDS))
        .when(calendar_day(at["year"], at["month"], at["day"]).isNull(), "bad_date")
        .when(~(at["cancelled"].isin("0", "1") & at["diverted"].isin("0", "1")), "bad_flag")
    )
    return split.select("line_id", "source", reason.alias("reason"), "value").where("reason is not null")


def write_flight_table(lines: DataFrame, path: str, quarantine_path: str) -> str:
    """Store the flight table in the new folder ``path``, a subfolder for each month, and the unusable lines in ``quarantine_path``.

    Both folders appear only once they are whole, the table last. A stopped run can be repeated: the lines that it had already set
    aside for this table are taken as they are. An existing table is refused, and so is any other folder for the unusable lines. Within a month the rows are sorted by date, so a span of dates reads the folders
    of its months and skips the row groups of other days.
    """
    set_aside(lines.sparkSession, unusable_flights(lines), path, quarantine_path)
    rows = clean_flights(lines).withColumn("flight_month", F.date_format("flight_date", "yyyy-MM"))
    ordered = rows.repartitionByRange("flight_date", "line_id").sortWithinPartitions("flight_date", "line_id")
    return write_table(ordered, path, partition_by=["flight_month"])


def read_flight_table(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The flights of a stored table, those from ``first`` to ``last`` only if given; no other month is read."""
    table = spark.read.option("inferSchema", "false").parquet(path)
    month = F.col("flight_month").cast("string")
    if first is not None:
        table = table.where((month >= f"{first:%Y-%m}") & (F.col("flight_date") >= F.lit(first)))
    if last is not None:
        table = table.where((month <= f"{last:%Y-%m}") & (F.col("flight_date") <= F.lit(last)))
    return table.select(*COLUMNS)
