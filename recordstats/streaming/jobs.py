"""Streaming jobs: the batch plans applied to unbounded line streams.

Each ``*_updates`` function turns a streaming DataFrame of lines into a
streaming aggregation; ``start_*`` functions attach the exactly-once sinks
and return the running ``StreamingQuery`` objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordstats.operators.aggregates import value_order
from recordstats.operators.flights import (
    DATE_FIELDS, airport_movements, dated_after_arrival, flight_day, flight_quarantine, is_after_arrival, parse_flights
)
from recordstats.operators.weather import weather_quarantine
from recordstats.plans import flights, text, weather
from recordstats.streaming.sinks import changelog_writer, publisher


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running ``(word, n)``."""
    return text.word_count(lines)


def palindrome_count_updates(lines: DataFrame) -> DataFrame:
    """Running ``(word, n)`` of palindromic tokens."""
    return text.palindrome_count(lines)


def airport_traffic_updates(lines: DataFrame) -> DataFrame:
    """Running ``(airport, n)``; unreadable lines count nowhere."""
    return flights.airport_traffic(lines)


def monthly_max_updates(lines: DataFrame) -> DataFrame:
    """Running ``(month, max_temp)``."""
    return weather.monthly_max_temperature(lines)


def top_airports_updates(lines: DataFrame, k: int = 5) -> DataFrame:
    """The current ``k`` busiest airports (complete output mode only)."""
    return flights.airport_traffic(lines).orderBy(*value_order("airport", "n")).limit(k)


def top_words_updates(lines: DataFrame, k: int = 20) -> DataFrame:
    """The current ``k`` commonest tokens (complete output mode only)."""
    return text.word_count(lines).orderBy(*value_order("word", "n")).limit(k)


def line_copies_updates(lines: DataFrame) -> DataFrame:
    """Running ``(value, copies, first_received_at, first_line_id)`` per
    distinct line; the first arrival is the smallest ``received_at``, ties by
    ``line_id``."""
    first = F.min(F.struct("received_at", "line_id")).alias("_first")
    agg = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), first)
    return agg.select(
        "value", "copies", F.col("_first.received_at").alias("first_received_at"), F.col("_first.line_id").alias("first_line_id")
    )


def hourly_word_count_updates(lines: DataFrame) -> DataFrame:
    """Running ``(window_start, word, n)`` per hour of arrival. No watermark:
    late lines still update their (already published) hour."""
    tokens = text.words(lines, keep=("received_at",))
    agg = tokens.groupBy(F.window("received_at", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), "word", "n")


def daily_airport_traffic_updates(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """``(flight_date, airport, n)`` per flight day, emitted once the day is
    closed: when the newest flight date seen is ``lateness`` past its end.
    Lines for a closed day are dropped. A line dated after its own arrival
    can't move the watermark: it is left out here and
    ``start_wrong_dates_quarantine`` keeps it."""
    parsed = parse_flights(lines, keep=("received_at",), extra_fields=DATE_FIELDS)
    # The flight day as a date, and its UTC midnight as the event time, so
    # day boundaries do not depend on the session time zone.
    day = flight_day(parsed)
    dated = parsed.where(day.isNotNull() & ~F.coalesce(is_after_arrival(day), F.lit(False))).withColumn(
        "flight_ts", F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
    )
    exploded = airport_movements(dated, keep=("flight_ts",), with_kind=False)
    agg = (
        exploded.withWatermark("flight_ts", lateness)
        .groupBy(F.window("flight_ts", "1 day").alias("d"), "airport")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    start_day = (F.unix_seconds(F.col("d.start")) / 86400).cast("int")
    return agg.select(F.date_from_unix_date(start_day).alias("flight_date"), "airport", "n")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_changelog(
    updates: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None, name: str | None = None,
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Runs a streaming aggregation in update mode, committing each batch's
    changed rows under ``output_path``. With ``keys``, the log is compacted at a
    fixed interval, so reads stay short however long the stream runs."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.foreachBatch(changelog_writer(output_path, keys)), trigger).start()


def start_published(
    updates: DataFrame,
    output_path: str,
    checkpoint_path: str,
    order: Sequence[F.Column],
    position: str = "position",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Runs a small sorted aggregation in complete mode, publishing the
    whole result (with its ``position``) after every batch."""
    writer = updates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
    return _trigger(writer.foreachBatch(publisher(output_path, order, position)), trigger).start()


def start_appended(updates: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends rows (closed windows, set-aside lines) to Parquet files under
    ``output_path`` with Spark's exactly-once file sink."""
    writer = updates.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, trigger).start(output_path)


def start_flight_quarantine(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Sets unreadable flight lines aside without stopping the stream."""
    return start_appended(flight_quarantine(lines), output_path, checkpoint_path, trigger)


def start_wrong_dates_quarantine(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Sets flight lines that are dated after their own arrival aside."""
    return start_appended(dated_after_arrival(lines), output_path, checkpoint_path, trigger)


def start_weather_quarantine(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Sets unreadable weather lines aside without stopping the stream."""
    return start_appended(weather_quarantine(lines), output_path, checkpoint_path, trigger)
