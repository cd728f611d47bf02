"""Streaming queries over a folder of line tables: the table's Parquet file
is read as a stream until everything available is processed, then the
committed output is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordstats.operators.aggregates import value_order
from recordstats.queries.flights import AIRPORT_TRAFFIC_SQL, TOP_AIRPORTS_SQL
from recordstats.queries.text import PALINDROME_COUNT_SQL, TOKENS_CTE, WORD_COUNT_SQL
from recordstats.queries.weather import MONTHLY_MAX_TEMPERATURE_SQL
from recordstats.session import new_scratch_path
from recordstats.sources.files import FileSystem
from recordstats.sources.lines import line_stream, table_path
from recordstats.streaming import jobs
from recordstats.streaming.sinks import read_latest, read_published

WORD_N = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
AIRPORT_N = T.StructType([T.StructField("airport", T.StringType()), T.StructField("n", T.LongType())])
MONTH_MAX = T.StructType([T.StructField("month", T.StringType()), T.StructField("max_temp", T.IntegerType())])
TOP_AIRPORTS = T.StructType(
    [T.StructField("airport", T.StringType()), T.StructField("n", T.LongType()), T.StructField("position", T.IntegerType())]
)
TOP_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("position", T.IntegerType())]
)
COPIES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("copies", T.LongType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("first_line_id", T.LongType()),
    ]
)
HOURLY = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)
DAILY = T.StructType(
    [T.StructField("flight_date", T.DateType()), T.StructField("airport", T.StringType()), T.StructField("n", T.LongType())]
)


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of a line table as a stream, be it a folder of part files or a single file."""
    path = table_path(folder, table)
    if FileSystem(spark, path).is_folder(path):
        return line_stream(spark, path)
    return line_stream(spark, folder, name_glob=f"{table}.parquet")


def _run_changelog(spark: SparkSession, updates: DataFrame, label: str, keys: list[str], schema: T.StructType, extra=()) -> DataFrame:
    base = new_scratch_path(spark, label)
    queries = [jobs.start_changelog(updates, f"{base}/totals", f"{base}/checkpoint", keys=keys)]
    for start, lines in extra:
        queries.append(start(lines, f"{base}/quarantine", f"{base}/quarantine-checkpoint"))
    for q in queries:
        q.awaitTermination()
    return read_latest(spark, f"{base}/totals", keys, schema)


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals over streamed text lines."""
    lines = _stream(spark, folder, "text_lines")
    return _run_changelog(spark, jobs.word_count_updates(lines), "word-count-stream", ["word"], WORD_N)


WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL


def palindrome_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running palindromic-token totals over streamed text lines."""
    lines = _stream(spark, folder, "text_lines")
    return _run_changelog(spark, jobs.palindrome_count_updates(lines), "palindrome-stream", ["word"], WORD_N)


PALINDROME_COUNT_STREAM_SQL = PALINDROME_COUNT_SQL


def airport_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running airport traffic over streamed flight lines; unreadable lines
    are set aside by a second query without stopping the stream."""
    lines = _stream(spark, folder, "flight_lines")
    return _run_changelog(
        spark,
        jobs.airport_traffic_updates(lines),
        "airport-traffic-stream",
        ["airport"],
        AIRPORT_N,
        extra=[(jobs.start_flight_quarantine, lines)],
    )


AIRPORT_TRAFFIC_STREAM_SQL = AIRPORT_TRAFFIC_SQL


def monthly_max_temperature_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly maxima over streamed weather lines."""
    lines = _stream(spark, folder, "weather_lines")
    return _run_changelog(
        spark,
        jobs.monthly_max_updates(lines),
        "monthly-max-stream",
        ["month"],
        MONTH_MAX,
        extra=[(jobs.start_weather_quarantine, lines)],
    )


MONTHLY_MAX_TEMPERATURE_STREAM_SQL = MONTHLY_MAX_TEMPERATURE_SQL


def top_airports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest airports, republished after every batch."""
    lines = _stream(spark, folder, "flight_lines")
    base = new_scratch_path(spark, "top-airports-stream")
    q = jobs.start_published(
        jobs.top_airports_updates(lines, k=5), f"{base}/top", f"{base}/checkpoint", value_order("airport", "n")
    )
    q.awaitTermination()
    return read_published(spark, f"{base}/top", TOP_AIRPORTS)


TOP_AIRPORTS_STREAM_SQL = TOP_AIRPORTS_SQL


def top_words_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty commonest tokens, republished after every batch."""
    lines = _stream(spark, folder, "text_lines")
    base = new_scratch_path(spark, "top-words-stream")
    q = jobs.start_published(jobs.top_words_updates(lines, k=20), f"{base}/top", f"{base}/checkpoint", value_order("word", "n"))
    q.awaitTermination()
    return read_published(spark, f"{base}/top", TOP_WORDS)


TOP_WORDS_STREAM_SQL = f"""WITH {TOKENS_CTE}, totals AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position
FROM totals ORDER BY n DESC, word LIMIT 20"""


def flight_line_copies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flight line once with its copies and first arrival."""
    lines = _stream(spark, folder, "flight_lines")
    return _run_changelog(spark, jobs.line_copies_updates(lines), "line-copies-stream", ["value"], COPIES)


FLIGHT_LINE_COPIES_STREAM_SQL = """SELECT value, count(*) AS copies, timezone('UTC', min(received_at)) AS first_received_at,
       arg_min(line_id, (received_at, line_id)) AS first_line_id
FROM flight_lines GROUP BY value"""


def weather_line_copies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct weather line once with its copies and first arrival."""
    lines = _stream(spark, folder, "weather_lines")
    return _run_changelog(spark, jobs.line_copies_updates(lines), "weather-copies-stream", ["value"], COPIES)


WEATHER_LINE_COPIES_STREAM_SQL = """SELECT value, count(*) AS copies, timezone('UTC', min(received_at)) AS first_received_at,
       arg_min(line_id, (received_at, line_id)) AS first_line_id
FROM weather_lines GROUP BY value"""


def hourly_word_counts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals per hour of arrival over streamed text lines."""
    lines = _stream(spark, folder, "text_lines")
    return _run_changelog(spark, jobs.hourly_word_count_updates(lines), "hourly-words", ["window_start", "word"], HOURLY)


HOURLY_WORD_COUNTS_BY_ARRIVAL_SQL = r"""WITH tokens AS (
  SELECT received_at, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT timezone('UTC', date_trunc('hour', received_at)) AS window_start, word, count(*) AS n
FROM tokens GROUP BY 1, 2"""


def daily_airport_traffic_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight day and airport, movements of the days closed by the
    watermark (two days of lateness allowed). Lines dated after their arrival
    are set aside."""
    lines = _stream(spark, folder, "flight_lines")
    base = new_scratch_path(spark, "daily-traffic")
    queries = [
        jobs.start_appended(jobs.daily_airport_traffic_updates(lines), f"{base}/days", f"{base}/checkpoint"),
        jobs.start_wrong_dates_quarantine(lines, f"{base}/quarantine", f"{base}/quarantine-checkpoint"),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(DAILY).parquet(f"{base}/days")
