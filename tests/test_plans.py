"""Plan shape: one scan per job, map-side partial aggregation, column pruning,
no Python evaluation, bounded top-k."""

import re

import pytest

from recordstats.queries import flights, text, weather


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize(
    "query",
    [text.word_count, text.palindrome_count, flights.airport_traffic, flights.top_airports, weather.monthly_max_temperature],
)
def test_core_jobs_scan_once_and_combine_map_side(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.001")
    text_plan = formatted(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text_plan, flags=re.M)) == 1
    assert "partial_" in text_plan
    assert "ReadSchema: struct<value:string>" in text_plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text_plan


def test_top_k_is_take_ordered(spark, data_root):
    df = flights.top_airports(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "TakeOrderedAndProject" in formatted(df)


def test_per_group_top_k_limits_before_shuffle(spark, data_root):
    df = text.top_words_by_source(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in formatted(df)


@pytest.mark.parametrize("query", [flights.airport_traffic, flights.route_counts, flights.parse_delimited])
def test_flight_lines_are_split_once(spark, data_root, query):
    assert formatted(query(spark, f"{data_root}/sf0.001")).count("split(") == 1


def test_weather_and_validation_plans_do_not_split(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert "split(" not in formatted(flights.flight_line_validation(spark, folder))
    assert "split(" not in formatted(weather.monthly_max_temperature(spark, folder))
