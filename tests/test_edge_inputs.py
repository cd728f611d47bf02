"""Inputs that are rare in real files: flat vocabularies, empty values, line terminators, wrong dates, stopped runs."""

import datetime as dt

import pytest

from recordstats.__main__ import main
from recordstats.operators.aggregates import count_by_key
from recordstats.operators.flights import dated_after_arrival
from recordstats.operators.sketches import approx_distinct, approx_top_items
from recordstats.plans import flights, runs, weather
from recordstats.sources.sinks import write_key_values
from recordstats.sources.totals import TotalsTable
from recordstats.streaming import jobs
from tests.conftest import lines_df


@pytest.mark.parametrize("distinct, copies", [(200_000, 1), (50_000, 8), (7, 3)])
def test_top_items_of_a_flat_vocabulary(spark, distinct, copies):
    words = spark.range(distinct * copies).selectExpr(f"concat('w', id % {distinct}) as word")
    found = approx_top_items(words, "word", k=20).collect()
    assert len(found) == min(20, distinct) and {r.n for r in found} == {copies}


def test_heavy_words_stay_among_many_rare_ones(spark):
    words = spark.range(205_000).selectExpr("if(id < 5000, concat('heavy', id % 5), concat('w', id)) as word")
    found = approx_top_items(words, "word", k=20).collect()
    assert len(found) == 20 and [r.n for r in found[:5]] == [1000] * 5


def test_the_empty_string_is_a_distinct_value(spark):
    df = spark.createDataFrame([("A", ""), ("B", "x"), ("B", ""), ("C", None)], "k string, v string")
    found = {r.k: round(r.distinct) for r in approx_distinct(df, "v", group=["k"]).collect()}
    assert found == {"A": 1, "B": 2, "C": 0}


def _weather_line(temperature, month="07"):
    # Made up: only the fields that the jobs read are filled in.
    return f"{'0' * 15}2001{month}01".ljust(87, "0") + temperature + "1"


@pytest.mark.parametrize("end", ["\r", "\u0085", " "])
def test_temperatures_that_end_in_a_line_terminator_are_unreadable(spark, end):
    lines = lines_df(spark, [_weather_line("+0100"), _weather_line("+012" + end)])
    assert [tuple(r) for r in weather.monthly_max_temperature(lines).collect()] == [("07", 100)]
    assert [r.reason for r in runs.weather_quarantine(lines).collect()] == ["bad_temperature"]
    counts = weather.monthly_reading_counts(lines).first()
    assert counts.readings == counts.missing + counts.rejected + counts.valid == 1


def _flight_line(origin, dest, day=(2016, 1, 1)):
    fields = ["0"] * 29
    fields[:3], fields[16], fields[17] = map(str, day), origin, dest
    return ",".join([*fields[:28], "x"])


def test_departures_plus_arrivals_equal_traffic(spark):
    lines = lines_df(spark, [_flight_line("AAA", "BBB"), _flight_line("", "AAA"), "", "a,b", _flight_line("BBB", "BBB")])
    parts = [count_by_key(f(flights.parse_flights(lines)), "airport") for f in (flights.departures, flights.arrivals)]
    total = parts[0].unionByName(parts[1]).groupBy("airport").sum("n").collect()
    assert sorted(map(tuple, total)) == sorted(map(tuple, flights.airport_traffic(lines).collect()))


def test_a_refused_run_writes_nothing_and_a_stopped_one_can_be_repeated(spark, tmp_path):
    source, out, bad = tmp_path / "in.txt", tmp_path / "out", tmp_path / "bad"
    source.write_text(_flight_line("AAA", "BBB") + "\nshort,line\n")
    out.mkdir()
    with pytest.raises(FileExistsError):
        runs.run_airport_traffic(spark, str(source), str(out), quarantine_path=str(bad))
    assert not bad.exists()
    other = tmp_path / "other"
    runs.set_aside(spark, runs.flight_quarantine(runs.read_input(spark, str(source))), str(other), str(bad))  # then it stops
    runs.run_airport_traffic(spark, str(source), str(other), quarantine_path=str(bad))
    assert [r.value for r in spark.read.parquet(str(bad)).collect()] == ["short,line"] and other.exists()
    with pytest.raises(FileExistsError):
        runs.run_airport_traffic(spark, str(source), str(tmp_path / "third"), quarantine_path=str(bad))
    only = runs.run_flight_quarantine(spark, str(source), str(tmp_path / "only"))
    assert spark.read.parquet(only).count() == 1


def test_one_file_is_sorted_by_the_task_that_writes_it(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "recordstats.sources.sinks.write_table",
        lambda df, path, fmt: plans.append(df._jdf.queryExecution().optimizedPlan().toString()),
    )
    write_key_values(spark.range(9).selectExpr("cast(id as string) k", "id v").repartition(4), str(tmp_path / "x"), "k", "v", single_file=True)
    assert "false" in plans[0].split("Sort", 1)[1].split("\n")[0] and "Repartition 1, true" in plans[0]


def test_a_batch_stays_applied_when_old_snapshots_go(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path / "t"), ["k"], "n")
    for i in range(3):
        assert table.apply(spark.createDataFrame([("a", 1)], "k string, n bigint"), f"b{i}")
    old = sorted((tmp_path / "t").glob("snapshot-*"))[0]
    old.rename(tmp_path / "gone")
    assert not table.apply(spark.createDataFrame([("a", 1)], "k string, n bigint"), "b0")
    assert [tuple(r) for r in table.read().collect()] == [("a", 3)]


def test_a_wrong_date_does_not_close_the_following_days(spark, tmp_path):
    when = lambda day: dt.datetime(2016, 1, day, 20, tzinfo=dt.timezone.utc)
    days = [(1, (2016, 1, 1)), (1, (2106, 1, 1)), (3, (2016, 1, 3)), (4, (2016, 1, 4)), (9, (2016, 1, 9)), (20, (2016, 1, 20))]
    schema = "line_id bigint, source string, received_at timestamp, value string"
    for i, (arrived, day) in enumerate(days):
        row = [(i, "f", when(arrived), _flight_line("AAA", "BBB", day))]
        spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stored = spark.read.parquet(str(tmp_path / "in"))
    assert [r.line_id for r in dated_after_arrival(stored).collect()] == [1]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    jobs.start_appended(jobs.daily_airport_traffic_updates(stream), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    closed = {r.flight_date.day for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert {1, 3, 4, 9} <= closed


@pytest.mark.parametrize("options", [["word_count", "--strict"], ["palindrome_count", "--quarantine", "q"], ["top_airports", "--single-file"]])
def test_options_without_effect_are_refused(options):
    with pytest.raises(SystemExit):
        main([options[0], "in", "out", *options[1:]])
