"""Totals tables: atomic snapshots, idempotent batches, cutoff independence."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from recordstats.plans import flights, merges, text, weather
from recordstats.queries import merges as merge_queries
from recordstats.sources.lines import read_line_table
from recordstats.sources.totals import TotalsTable
from tests.conftest import lines_df


def test_apply_twice_counts_once(spark, tmp_path):
    table = merges.word_totals_table(spark, str(tmp_path / "t"))
    a = lines_df(spark, ["a b", "b"])
    b = lines_df(spark, ["b c"])
    assert merges.fold_word_counts(table, a, "one")
    assert merges.fold_word_counts(table, b, "two")
    assert not merges.fold_word_counts(table, b, "two")
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 3), ("c", 1)]
    assert table.applied_batches() == {"one", "two"}


def test_half_written_snapshot_is_ignored(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path / "t"), ["k"], "v", combine="max")
    table.apply(spark.createDataFrame([("x", 1)], "k string, v int"), "b1")
    # A staging folder as a stopped writer would leave it behind.
    (tmp_path / "t" / "_staging-leftover").mkdir()
    table.apply(spark.createDataFrame([("x", 5), ("y", 2)], "k string, v int"), "b2")
    assert sorted(map(tuple, table.read().collect())) == [("x", 5), ("y", 2)]


def test_merge_result_does_not_depend_on_cutoff(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for cutoff in [datetime(2019, 6, 1, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)]:
        got = sorted(merge_queries.word_count_merge(spark, folder, cutoff).collect())
        assert got == sorted(text.word_count(read_line_table(spark, folder, "text_lines")).collect())
    got = sorted(merge_queries.airport_traffic_merge(spark, folder, datetime(2016, 1, 1, tzinfo=timezone.utc)).collect())
    assert got == sorted(flights.airport_traffic(read_line_table(spark, folder, "flight_lines")).collect())
    got = sorted(merge_queries.monthly_max_temperature_merge(spark, folder, datetime(2005, 1, 1, tzinfo=timezone.utc)).collect())
    assert got == sorted(weather.monthly_max_temperature(read_line_table(spark, folder, "weather_lines")).collect())


def test_batch_quarantine_written_once(spark, tmp_path):
    table = merges.airport_totals_table(spark, str(tmp_path / "t"))
    batch = lines_df(spark, ["", "a,b"])
    assert merges.fold_airport_traffic(table, batch.where(F.lit(False)), "b0", str(tmp_path / "q"))
    assert merges.fold_airport_traffic(table, batch, "b1", str(tmp_path / "q"))
    assert not merges.fold_airport_traffic(table, batch, "b1", str(tmp_path / "q"))
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q" / "batch=b1")).collect()) == ["empty", "short"]


def test_totals_table_rejects_bad_arguments(spark, tmp_path):
    import pytest

    with pytest.raises(ValueError):
        TotalsTable(spark, str(tmp_path / "t"), ["k"], "v", combine="avg")
    table = TotalsTable(spark, str(tmp_path / "t"), ["k"], "v")
    with pytest.raises(ValueError):
        table.apply(spark.createDataFrame([("x", 1)], "k string, v bigint"), "../escape")
    assert table.read() is None


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    from recordstats.session import new_scratch_path, shared_scratch

    root = shared_scratch(spark)
    a, b = new_scratch_path(spark, "x"), new_scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
