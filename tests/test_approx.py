"""Sketch-based queries stay within their stated error bounds."""

import pytest

from recordstats.plans import flights, text
from recordstats.queries import flights as flight_queries
from recordstats.queries import text as text_queries
from recordstats.queries import weather as weather_queries
from recordstats.sources.lines import read_line_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_words_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = text_queries.word_count(spark, folder).count()
    for parts in (1, 7):
        lines = read_line_table(spark, folder, "text_lines").repartition(parts)
        est = text.approx_distinct_words(lines).first().distinct_words
        assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = {r.word: r.n for r in text_queries.word_count(spark, folder).collect()}
    total = sum(counts.values())
    e = 0.001 * total
    t20 = sorted(counts.values(), reverse=True)[19]
    got = {r.word: r.n for r in text_queries.approx_top_words(spark, folder).collect()}
    assert len(got) == min(20, len(counts))
    for w, n in got.items():
        assert abs(n - counts[w]) <= e
        assert counts[w] >= t20 - 2 * e
    for w, n in counts.items():
        if n > t20 + 2 * e:
            assert w in got


def test_monthly_quantiles_rank_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = read_line_table(spark, folder, "weather_lines")
    from recordstats.operators.weather import valid_readings

    temps = {}
    for r in valid_readings(lines, keep=()).collect():
        temps.setdefault(r.month, []).append(r.temp)
    rows = weather_queries.monthly_temperature_quantiles(spark, folder).collect()
    assert {r.month for r in rows} == set(temps)
    for r in rows:
        values = sorted(temps[r.month])
        c = len(values)
        assert r.readings == c
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * c) for k in ranks) <= 0.01 * c + 1


def test_approx_distinct_routes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {}
    for r in flight_queries.route_counts(spark, folder).collect():
        exact[r.origin] = exact.get(r.origin, 0) + 1
    got = {r.airport: r.dests for r in flights.approx_distinct_routes_per_airport(read_line_table(spark, folder, "flight_lines")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
