"""Operator parameters and behaviour under skew, on small rows built here."""

import random

from pyspark.sql import functions as F

from recordstats.operators.aggregates import count_by_key, top_k, top_k_per_group, value_order, with_position
from recordstats.operators.lookups import lookup_join
from recordstats.operators.parse import delimited_quarantine, parse_delimited, parse_fixed_width
from tests.conftest import lines_df


def test_count_by_key_with_weight(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1), ("c", None)], "k string, w bigint")
    assert sorted(map(tuple, count_by_key(df, "k", weight="w").collect())) == [("a", 5), ("b", 1), ("c", None)]
    assert sorted(map(tuple, count_by_key(df, "k").collect())) == [("a", 2), ("b", 1), ("c", 1)]


def test_parse_delimited_other_separators(spark):
    lines = lines_df(spark, ["x|y|z||", "x|y", "a::b::c::::", "", None])
    got = parse_delimited(lines.limit(2), {"second": 1, "third": 2}, sep="|").collect()
    assert [(r.second, r.third) for r in got] == [("y", "z")]
    multi = parse_delimited(lines.where(F.col("line_id") == 2), {"first": 0, "third": 2}, sep="::").collect()
    assert [(r.first, r.third) for r in multi] == [("a", "c")]
    bad = delimited_quarantine(lines, 3, sep="|").orderBy("line_id").collect()
    assert [(r.line_id, r.reason) for r in bad] == [(1, "short"), (2, "short"), (3, "empty"), (4, "empty")]


def test_parse_fixed_width_patterns(spark):
    lines = lines_df(spark, ["ab12cd", "ab1xcd", "ab12", "zz99yy"])
    fields = {"code": (0, 2), "num": (2, 4), "tail": (4, 6)}
    got = parse_fixed_width(lines, fields, patterns={"num": "^[0-9]+$"}).orderBy("line_id").collect()
    assert [(r.code, r.num, r.tail) for r in got] == [("ab", "12", "cd"), ("zz", "99", "yy")]


def test_with_position_consecutive_across_partitions(spark):
    rng = random.Random(7)
    keys = [f"k{rng.randrange(10**9):09d}" for _ in range(5000)]
    rows = [(k, rng.randrange(50)) for k in set(keys)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(9)
    got = with_position(df, value_order("k", "v"), partitions=6).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))


def test_top_k_with_hot_group(spark):
    # One group holds a third of the rows; the result must still be exact.
    rows = [("hot", f"w{i % 997}", 1) for i in range(30000)] + [(f"g{i % 300}", f"w{i % 13}", 1) for i in range(60000)]
    df = spark.createDataFrame(rows, "g string, w string, one int").repartition(8)
    counts = count_by_key(df, ["g", "w"])
    got = top_k_per_group(counts, "g", "w", "n", k=3).where(F.col("g") == "hot").orderBy("position").collect()
    assert [(r.w, r.n, r.position) for r in got] == [("w0", 31, 1), ("w1", 31, 2), ("w10", 31, 3)]
    plan = top_k_per_group(counts, "g", "w", "n", k=3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    best = top_k(counts, ["g", "w"], "n", k=2).orderBy("position").collect()
    assert [(r.g, r.w, r.n, r.position) for r in best] == [("hot", "w0", 31, 1), ("hot", "w1", 31, 2)]


def test_lookup_join_without_broadcast_keeps_unmatched(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2), ("b", 3)], "code string, n bigint")
    lookup = spark.createDataFrame([("A", "Alpha "), ("B", None)], "iata string, name string")
    for limit in (0, 10):
        got = sorted(map(tuple, lookup_join(left, lookup, "code", "iata", ["name"], max_broadcast_rows=limit).collect()))
        assert got == [("A", 1, "Alpha "), ("B", 2, None), ("b", 3, None)]
