"""Worked examples for the five core jobs, including row order, ties and the
lines a fail-fast run must refuse. Every flight and weather row here is made
up for the tests."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordstats.plans import flights, text, weather
from tests.conftest import lines_df

TEXT_ROWS = ["the level the", "Level noon noon,", " a  b ", "", "   ", "x\tx 121 été 😀"]

FLIGHT_TEMPLATE = "2008,1,3,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,{0},{1},NA,NA,NA,{2},NA,{3}"
FLIGHT_ROWS = [
    ["Origin", "Dest", "Cancelled", "Diverted"],
    ["ATL", "ORD", "0", "0"],
    ["ATL", "DFW", "0", "0"],
    ["ORD", "ATL", "0", "0"],
    ["SFO", "LAX", "1", "0"],
    ["DEN", "SEA", "0", "1"],
    ["JFK", "BOS", "1", "1"],
    ["PHX", "PHX", "0", "0"],
    ["MIA", "MIA", "0.0", " 0"],
    ["", "IAH", "0", "1"],
    ['"A,B"', "CLT", "0", "0"],
]
WEATHER_TEMPLATE = "{0:x>19}{1:x<68}{2}{3}"
WEATHER_ROWS = [
    ["1949", "01", "+0022", "1"],
    ["1950", "01", "+0111", "5"],
    ["1950", "01", "+9999", "9"],
    ["1950", "01", "+0500", "2"],
    ["1950", "02", "-0011", "0"],
    ["1950", "02", "-0150", "1"],
    ["1950", "03", "+9999", "1"],
    ["1950", "04", "-9999", "1"],
    ["1950", "05", "00078", "9"],
    ["1950", "06", "09999", "1"],
    ["1950", "07", "+-012", "4"],
    ["1950", "13", "+0001", "1"],
]


def flight_line(row):
    return FLIGHT_TEMPLATE.format(*row)


def weather_line(row):
    return WEATHER_TEMPLATE.format(*row)


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_word_count_golden(spark):
    got = ordered(text.word_count(lines_df(spark, TEXT_ROWS)), "word")
    assert got == [
        ("", 3), ("121", 1), ("Level", 1), ("a", 1), ("b", 1), ("level", 1), ("noon", 1),
        ("noon,", 1), ("the", 2), ("x\tx", 1), ("été", 1), ("😀", 1),
    ]


def test_palindrome_count_golden(spark):
    got = ordered(text.palindrome_count(lines_df(spark, TEXT_ROWS)), "word")
    assert got == [("", 3), ("121", 1), ("a", 1), ("b", 1), ("level", 1), ("noon", 1), ("x\tx", 1), ("été", 1)]


def test_airport_traffic_golden(spark):
    lines = lines_df(spark, [flight_line(r) for r in FLIGHT_ROWS])
    got = ordered(flights.airport_traffic(lines), "airport")
    assert got == [("", 1), ("ATL", 3), ("DEN", 1), ("DFW", 1), ("LAX", 1), ("ORD", 2), ("PHX", 2)]


def test_top_airports_ties_by_code(spark):
    lines = lines_df(spark, [flight_line(r) for r in FLIGHT_ROWS])
    got = ordered(flights.top_airports(lines), "position")
    assert got == [("ATL", 3, 1), ("ORD", 2, 2), ("PHX", 2, 3), ("", 1, 4), ("DEN", 1, 5)]


def test_monthly_max_temperature_golden(spark):
    lines = lines_df(spark, [weather_line(r) for r in WEATHER_ROWS])
    got = ordered(weather.monthly_max_temperature(lines), "month")
    assert got == [("01", 111), ("02", -11), ("04", -9999), ("05", 78), ("07", -12), ("13", 1)]


@pytest.mark.parametrize("bad", ["", "a,b,c", flight_line(["ATL", "ORD", "0", ""])])
def test_flight_strict_mode_fails_on_malformed(spark, bad):
    lines = lines_df(spark, [flight_line(r) for r in FLIGHT_ROWS[1:3]] + [bad])
    with pytest.raises(PySparkException, match="malformed delimited line 2"):
        flights.airport_traffic(lines, strict=True).collect()
    lenient = {r.airport: r.n for r in flights.airport_traffic(lines).collect()}
    assert lenient == {"ATL": 2, "ORD": 1, "DFW": 1}


@pytest.mark.parametrize(
    "bad",
    ["", weather_line(["1950", "01", "+0022", ""]), weather_line(["1950", "01", "+ABCD", "2"]), weather_line(["1950", "01", " 0123", "1"])],
)
def test_weather_strict_mode_fails_on_malformed(spark, bad):
    lines = lines_df(spark, [weather_line(WEATHER_ROWS[1]), bad])
    with pytest.raises(PySparkException, match="malformed fixed-width line 1"):
        weather.monthly_max_temperature(lines, strict=True).collect()
    assert [tuple(r) for r in weather.monthly_max_temperature(lines).collect()] == [("01", 111)]


def test_strict_mode_accepts_clean_input(spark):
    lines = lines_df(spark, [flight_line(r) for r in FLIGHT_ROWS])
    assert flights.airport_traffic(lines, strict=True).count() == 7


def test_quarantine_reasons(spark):
    from recordstats.operators.flights import flight_quarantine
    from recordstats.operators.weather import weather_quarantine

    fl = lines_df(spark, ["", "a,b,c", flight_line(FLIGHT_ROWS[1]), ",,,,,,,,,,,,,,,,,,,,,,,,,"])
    assert ordered(flight_quarantine(fl).select("line_id", "reason"), "line_id") == [(0, "empty"), (1, "short"), (3, "short")]
    wl = lines_df(spark, ["", "short line", weather_line(["1950", "01", "+ABCD", "2"]), weather_line(WEATHER_ROWS[0])])
    assert ordered(weather_quarantine(wl).select("line_id", "reason"), "line_id") == [
        (0, "short"), (1, "short"), (2, "bad_temperature"),
    ]


def test_decode_signed_int_examples(spark):
    from recordstats.functions.fields import signed_int_value

    df = spark.createDataFrame([(s,) for s in ["+0022", "00078", "+-012", "-0150", "+9999", "++012", "-9999"]], "raw string")
    got = [r[0] for r in df.select(signed_int_value(F.col("raw"))).collect()]
    assert got == [22, 78, -12, -150, 9999, 12, -9999]
