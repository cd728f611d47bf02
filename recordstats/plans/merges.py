"""Folding newly arrived batches of lines into kept totals tables.

Each fold aggregates the batch first (one row per key), then applies it to a
``TotalsTable`` as one atomic snapshot. A batch id that is already in the
table is skipped, so a rerun after a stop does not count anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordstats.operators.flights import flight_quarantine
from recordstats.operators.weather import weather_quarantine
from recordstats.plans import flights, text, weather
from recordstats.sources.files import FileSystem
from recordstats.sources.sinks import write_table
from recordstats.sources.totals import TotalsTable


def word_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    """Totals ``n`` per ``word``, summed."""
    return TotalsTable(spark, path, ["word"], "n", combine="sum")


def airport_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    """Totals ``n`` per ``airport``, summed."""
    return TotalsTable(spark, path, ["airport"], "n", combine="sum")


def monthly_max_table(spark: SparkSession, path: str) -> TotalsTable:
    """Maxima ``max_temp`` per ``month``, combined by taking the larger."""
    return TotalsTable(spark, path, ["month"], "max_temp", combine="max")


def _set_aside(rejected: DataFrame, quarantine_path: str | None, batch_id: str) -> None:
    if quarantine_path is None:
        return
    target = f"{quarantine_path.rstrip('/')}/batch={batch_id}"
    if not FileSystem(rejected.sparkSession, target).exists(target):
        write_table(rejected, target)


def fold_word_counts(table: TotalsTable, batch: DataFrame, batch_id: str) -> bool:
    """Adds the word counts of the ``batch`` lines to ``table``."""
    return table.apply(text.word_count(batch), batch_id)


def fold_airport_traffic(
    table: TotalsTable, batch: DataFrame, batch_id: str, quarantine_path: str | None = None
) -> bool:
    """Adds the airport movements of the ``batch`` flight lines to ``table``;
    unreadable lines go to ``quarantine_path/batch=<id>`` when given."""
    if batch_id in table.applied_batches():
        return False
    _set_aside(flight_quarantine(batch), quarantine_path, batch_id)
    return table.apply(flights.airport_traffic(batch), batch_id)


def fold_monthly_max(table: TotalsTable, batch: DataFrame, batch_id: str, quarantine_path: str | None = None) -> bool:
    """Raises each month's kept maximum to the ``batch`` maximum where that
    is larger; unreadable lines go to ``quarantine_path/batch=<id>``."""
    if batch_id in table.applied_batches():
        return False
    _set_aside(weather_quarantine(batch), quarantine_path, batch_id)
    return table.apply(weather.monthly_max_temperature(batch), batch_id)
