"""File-to-file runs of the five core jobs and of the two quarantines.

Each run reads line-oriented input (text files by default, or a Parquet line
table), computes the job and writes ``key<TAB>value`` text lines into a new
output folder, committed atomically (see ``recordstats.sources.sinks``).
Flight and weather runs set unreadable lines aside in ``quarantine_path``
when given; with ``strict=True`` they instead fail on the first unreadable
line and write nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.operators.flights import flight_quarantine
from recordstats.operators.weather import weather_quarantine
from recordstats.plans import flights, text, weather
from recordstats.sources.files import FileSystem
from recordstats.sources.lines import scan_text
from recordstats.sources.sinks import refuse_existing, write_key_values, write_table


def read_input(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Lines with ``line_id``, ``source`` and ``value``.

    For text files ``line_id`` is unique within the run only; a Parquet line
    table keeps its own ids.
    """
    if fmt == "text":
        return scan_text(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError("fmt must be 'text' or 'parquet'")


def set_aside(spark: SparkSession, unreadable: DataFrame, output_path: str, quarantine_path: str | None) -> None:
    """Writes the unreadable lines of a run that will write ``output_path``.

    An existing output folder is refused before anything is written. The
    quarantine names the output it belongs to, so a run that was stopped
    between the two can be repeated: its lines are already there. Any
    other existing folder is refused.
    """
    refuse_existing(spark, output_path)
    if quarantine_path is None:
        return
    fs = FileSystem(spark, quarantine_path)
    owner = f"_of-{hashlib.sha256(fs.qualify(output_path).encode()).hexdigest()[:16]}"
    if owner in fs.list_names(quarantine_path):
        return
    write_table(unreadable, quarantine_path)
    fs.mkdirs(f"{quarantine_path.rstrip('/')}/{owner}")


def run_flight_quarantine(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> str:
    """Only the unreadable flight lines, with the reason, as a Parquet table."""
    return write_table(flight_quarantine(read_input(spark, input_path, fmt)), output_path)


def run_weather_quarantine(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text") -> str:
    """Only the unreadable weather lines, with the reason, as a Parquet table."""
    return write_table(weather_quarantine(read_input(spark, input_path, fmt)), output_path)


def run_word_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "text", single_file: bool = False) -> str:
    """``word<TAB>n`` lines ascending by word."""
    result = text.word_count(read_input(spark, input_path, fmt))
    return write_key_values(result, output_path, "word", "n", single_file=single_file)


def run_palindrome_count(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "text", single_file: bool = False
) -> str:
    """``word<TAB>n`` lines of palindromic tokens ascending by word."""
    result = text.palindrome_count(read_input(spark, input_path, fmt))
    return write_key_values(result, output_path, "word", "n", single_file=single_file)


def run_airport_traffic(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    fmt: str = "text",
    single_file: bool = False,
) -> str:
    """``airport<TAB>n`` lines ascending by airport."""
    lines = read_input(spark, input_path, fmt)
    set_aside(spark, flight_quarantine(lines), output_path, None if strict else quarantine_path)
    result = flights.airport_traffic(lines, strict=strict)
    return write_key_values(result, output_path, "airport", "n", single_file=single_file)


def run_top_airports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 5,
    quarantine_path: str | None = None,
    strict: bool = False,
    fmt: str = "text",
) -> str:
    """``airport<TAB>n`` lines of the ``k`` busiest airports, busiest first,
    in one file."""
    lines = read_input(spark, input_path, fmt)
    set_aside(spark, flight_quarantine(lines), output_path, None if strict else quarantine_path)
    result = flights.top_airports(lines, k=k, strict=strict)
    return write_key_values(result, output_path, "airport", "n", order_by=["position"], single_file=True)


def run_monthly_max_temperature(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    fmt: str = "text",
    single_file: bool = False,
) -> str:
    """``month<TAB>max_temp`` lines ascending by month."""
    lines = read_input(spark, input_path, fmt)
    set_aside(spark, weather_quarantine(lines), output_path, None if strict else quarantine_path)
    result = weather.monthly_max_temperature(lines, strict=strict)
    return write_key_values(result, output_path, "month", "max_temp", single_file=single_file)


RUNS = {
    "word_count": run_word_count,
    "palindrome_count": run_palindrome_count,
    "airport_traffic": run_airport_traffic,
    "top_airports": run_top_airports,
    "monthly_max_temperature": run_monthly_max_temperature,
    "flight_quarantine": run_flight_quarantine,
    "weather_quarantine": run_weather_quarantine,
}
