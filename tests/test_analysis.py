"""The jobs that join by time or place, iterate or learn, against plain versions on small inputs. All lines are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordstats.operators.nearest import nearest
from recordstats.plans import climate, flight_table, search
from tests.conftest import lines_df

FLIGHT = "{y},{m},{d},1,NA,{dep},NA,{arr},{carrier},7,{tail},NA,NA,NA,{arr_delay},{dep_delay},{o},{t},100,NA,NA,{cancelled},,{diverted}"
DEFAULTS = {
    "y": 2017, "m": 5, "d": 3, "dep": 900, "arr": 1000, "carrier": "AA", "tail": "N1", "arr_delay": 0, "dep_delay": 0, "o": "AAA", "t": "BBB",
    "cancelled": 0, "diverted": 0,
}


def flight(**fields):
    return FLIGHT.format(**DEFAULTS | fields)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------ search index


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    texts = [("a", "the cat  sat"), ("a", "the the"), ("b", "the dog"), ("b", ""), ("c", "the end  "), ("c", "   "), ("a", "the cat  sat")]
    lines = spark.createDataFrame([(i, source, value) for i, (source, value) in enumerate(texts)], "line_id bigint, source string, value string")
    return search.write_index(lines, f"{tmp_path_factory.mktemp('index')}/words", buckets=8)


def test_index_has_lines_and_weights(spark, index):
    found = {(r.word, r.source): (r.n, r.line_ids, round(r.weight, 9)) for r in spark.read.parquet(index).collect()}
    assert found["the", "a"] == (4, [0, 1, 6], 0)
    assert found["cat", "a"] == (2, [0, 6], round(2 * math.log(3), 9))
    assert found["", "a"] == (2, [0, 6], round(2 * math.log(1.5), 9))
    assert found["", "b"] == (1, [3], round(math.log(1.5), 9))
    assert len(found) == 9


def test_lookup_reads_only_the_folders_of_its_words(spark, index):
    all_files = set(spark.read.parquet(index).inputFiles())
    found = search.look_up(spark, index, ["dog"], buckets=8)
    assert [(r.word, r.source) for r in found.collect()] == [("dog", "b")]
    read = {r[0] for r in spark.read.parquet(index).where(f"bucket = {bucket_of(spark, 'dog')}").select(F.input_file_name()).collect()}
    assert read and len(read) < len(all_files)
    assert "PartitionFilters: [bucket" in plan(found).replace("isnotnull(bucket#", "bucket").replace("PartitionFilters: [(bucket", "PartitionFilters: [bucket")
    assert "PushedFilters: [" in plan(found) and "EqualTo(word,dog)" in plan(found)


def bucket_of(spark, word):
    return spark.range(1).select(search._bucket(F.lit(word), 8)).first()[0]


def test_search_ranks_documents(spark, index):
    assert [(r.source, r.words) for r in search.search(spark, index, ["the", "cat", "dog"], k=2, buckets=8).collect()] == [("a", 2), ("b", 2)]
    assert search.look_up(spark, index, [], buckets=8).count() == 0


# ------------------------------------------------------------ flight table


BAD_LINES = {
    "": "empty", "a,b": "short", flight(d=31, m=2): "bad_date", flight(y=1899): "bad_date", flight(cancelled="0.0"): "bad_flag",
    flight(diverted=" 0"): "bad_flag", flight(y="Year", m="Month", d="DayofMonth"): "bad_date",
}


def test_flight_table_keeps_usable_lines_once(spark, tmp_path):
    good = [flight(), flight(), flight(m="005", d=4, arr_delay="NA", dep_delay=-12), flight(m=6, cancelled=1, o="", t="")]
    lines = lines_df(spark, [*good, *BAD_LINES])
    path = flight_table.write_flight_table(lines, f"{tmp_path}/table", f"{tmp_path}/bad")
    rows = sorted(flight_table.read_flight_table(spark, path).collect())
    assert [(r.line_id, r.flight_date, r.arr_delay, r.dep_delay, r.cancelled) for r in rows] == [
        (0, dt.date(2017, 5, 3), 0, 0, False), (2, dt.date(2017, 5, 4), None, -12, False), (3, dt.date(2017, 6, 3), 0, 0, True),
    ]
    assert {r.value: r.reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == BAD_LINES
    june = flight_table.read_flight_table(spark, path, dt.date(2017, 6, 1), dt.date(2017, 6, 30))
    assert [r.line_id for r in june.collect()] == [3]
    assert len({r[0] for r in june.select(F.input_file_name()).collect()}) == 1 and "flight_month" in plan(june).split("PartitionFilters")[1]


def test_flight_table_run_can_be_repeated(spark, tmp_path):
    lines = lines_df(spark, [flight(), "short"])
    broken = lines.withColumn("value", F.when(F.col("line_id") == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped"):
        flight_table.write_flight_table(broken, f"{tmp_path}/table", f"{tmp_path}/bad")
    assert not (tmp_path / "table").exists()
    flight_table.write_flight_table(lines, f"{tmp_path}/table", f"{tmp_path}/bad")
    with pytest.raises(FileExistsError):
        flight_table.write_flight_table(lines, f"{tmp_path}/table", f"{tmp_path}/bad")
    assert flight_table.read_flight_table(spark, f"{tmp_path}/table").count() == 1


# ------------------------------------------------------------ route network


# ------------------------------------------------------------ delay forecasts


# ------------------------------------------------------------ climate


def reading(station, time, temp, quality="1"):
    return f"0000{station:>11}{time}" + "x" * 60 + f"{temp:+05d}{quality}"


def test_trend_ignores_seasons_and_constants(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=40 * i) for i in range(180)]
    season = lambda day: 150 * math.cos(day.month / 2)
    rows = [("S1", day, round(season(day) + 0.01 * (day - days[0]).days)) for day in days]
    lines = [reading(s, f"{day:%Y%m%d}1200", t) for s, day, t in rows] + [reading("S2", "200001011200", 5), reading("S2", "200001011300", 9)]
    raised = [reading(s, f"{day:%Y%m%d}1200", t + 70) for s, day, t in rows]
    found = {r.station.strip(): (r.readings, r.trend) for r in climate.station_temperature_trend(lines_df(spark, lines)).collect()}
    assert set(found) == {"S1"} and found["S1"][0] == 180 and found["S1"][1] == pytest.approx(3.6525, abs=0.2)
    assert climate.station_temperature_trend(lines_df(spark, raised)).first().trend == found["S1"][1]


def test_nearest_matches_all_pairs(spark):
    draw = random.Random(6)
    somewhere = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    places = {f"p{i}": somewhere() for i in range(60)} | {"pole": (90.0, 10.0), "line": (0.0, 180.0), "same": (10.0, 10.0)}
    others = {f"s{i}": (draw.uniform(20, 40), draw.uniform(0, 30)) for i in range(60)} | {"t2": (10.0, 10.0), "t1": (10.0, 10.0), "z": (0.0, -179.9)}

    def apart(a, b):
        (a, l), (b, m) = (map(math.radians, p) for p in (a, b))
        return math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((l - m) / 2) ** 2

    expected = {p: min(others, key=lambda o: (round(apart(at, others[o]), 15), o)) for p, at in places.items()}
    table = lambda rows, key: spark.createDataFrame([(k, *p) for k, p in rows.items()] + [("none", None, 1.0)], f"{key} string, lat double, lon double")
    assert dict(nearest(table(places, "place"), table(others, "other_place"), "place", "other_place").collect()) == expected


def test_weather_before_a_flight(spark):
    airports = spark.createDataFrame([("AAA", 10.0, 10.0), ("BBB", None, None)], "iata string, lat double, lon double")
    stations = spark.createDataFrame([("00000000002", 10.0, 11.0), ("00000000001", 50.0, 50.0)], "station string, lat double, lon double")
    weather = [
        reading("00000000002", "201705022359", 10), reading("00000000002", "201705022359", 11), reading("00000000002", "201705030000", 12),
        reading("00000000002", "201705022400", 13), reading("00000000002", "201705022300", 14), reading("00000000001", "201705022300", 15),
        reading("00000000002", "201704010000", 16), reading("00000000002", "201705010000", 9999),
    ]
    lines = lines_df(spark, [flight(), flight(o="BBB"), flight(o="CCC"), flight(d=1, cancelled=1), flight(m=1), "short"])
    found = climate.flight_weather(lines, airports, lines_df(spark, weather), stations)
    assert sorted((r.line_id, r.station, r.observed_at, r.temp) for r in found.select("line_id", "station", F.col("observed_at").cast("string").alias("observed_at"), "temp").collect()) == [
        (0, "00000000002", "2017-05-02 23:59:00", 11), (1, None, None, None), (2, None, None, None),
        (3, "00000000002", "2017-04-01 00:00:00", 16), (4, "00000000002", None, None),
    ]
