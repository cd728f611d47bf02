"""Batch-folding queries: the lines received before a cutoff form the kept
totals, the rest arrive as one batch that is folded in (twice, to show that a
rerun changes nothing). The result equals the plain job over all lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.plans import merges
from recordstats.queries.flights import AIRPORT_TRAFFIC_SQL, flight_lines
from recordstats.queries.text import WORD_COUNT_SQL, text_lines
from recordstats.queries.weather import MONTHLY_MAX_TEMPERATURE_SQL, weather_lines
from recordstats.session import new_scratch_path

TEXT_CUTOFF = datetime(2020, 1, 1, tzinfo=timezone.utc)
FLIGHT_CUTOFF = datetime(2017, 1, 1, tzinfo=timezone.utc)
WEATHER_CUTOFF = datetime(2010, 1, 1, tzinfo=timezone.utc)


def _before(cutoff: datetime) -> Column:
    return F.col("received_at") < F.lit(cutoff)


def _batch_id(cutoff: datetime) -> str:
    return "from-" + cutoff.strftime("%Y%m%dT%H%M%S")


def word_count_merge(spark: SparkSession, folder: str, cutoff: datetime = TEXT_CUTOFF) -> DataFrame:
    """``(word, n)`` after folding the lines received from ``cutoff`` on
    into the totals of the earlier ones."""
    lines = text_lines(spark, folder)
    table = merges.word_totals_table(spark, new_scratch_path(spark, "word-totals"))
    merges.fold_word_counts(table, lines.where(_before(cutoff)), "initial")
    batch = lines.where(~_before(cutoff))
    merges.fold_word_counts(table, batch, _batch_id(cutoff))
    merges.fold_word_counts(table, batch, _batch_id(cutoff))
    return table.read()


WORD_COUNT_MERGE_SQL = WORD_COUNT_SQL


def airport_traffic_merge(spark: SparkSession, folder: str, cutoff: datetime = FLIGHT_CUTOFF) -> DataFrame:
    """``(airport, n)`` after folding the flight lines received from
    ``cutoff`` on into the earlier totals; unreadable batch lines are set
    aside beside the table."""
    lines = flight_lines(spark, folder)
    base = new_scratch_path(spark, "airport-totals")
    table = merges.airport_totals_table(spark, f"{base}/totals")
    merges.fold_airport_traffic(table, lines.where(_before(cutoff)), "initial", f"{base}/quarantine")
    batch = lines.where(~_before(cutoff))
    merges.fold_airport_traffic(table, batch, _batch_id(cutoff), f"{base}/quarantine")
    merges.fold_airport_traffic(table, batch, _batch_id(cutoff), f"{base}/quarantine")
    return table.read()


AIRPORT_TRAFFIC_MERGE_SQL = AIRPORT_TRAFFIC_SQL


def monthly_max_temperature_merge(spark: SparkSession, folder: str, cutoff: datetime = WEATHER_CUTOFF) -> DataFrame:
    """``(month, max_temp)`` after folding the weather lines received from
    ``cutoff`` on into the earlier maxima."""
    lines = weather_lines(spark, folder)
    base = new_scratch_path(spark, "monthly-max")
    table = merges.monthly_max_table(spark, f"{base}/totals")
    merges.fold_monthly_max(table, lines.where(_before(cutoff)), "initial", f"{base}/quarantine")
    batch = lines.where(~_before(cutoff))
    merges.fold_monthly_max(table, batch, _batch_id(cutoff), f"{base}/quarantine")
    merges.fold_monthly_max(table, batch, _batch_id(cutoff), f"{base}/quarantine")
    return table.read()


MONTHLY_MAX_TEMPERATURE_MERGE_SQL = MONTHLY_MAX_TEMPERATURE_SQL
