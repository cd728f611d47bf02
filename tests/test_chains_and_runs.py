"""The jobs that follow aircraft, journeys, hot days and word pairs, against plain versions on small inputs. All lines are made up for the tests."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import pytest

from recordstats.plans import climate
from recordstats.plans.text import word_pairs
from tests.conftest import lines_df
from tests.test_analysis import flight, reading

EPOCH = dt.datetime(1970, 1, 1)
UNUSABLE = [flight(dep=2401), flight(arr=1060), flight(dep=-5), flight(m=13), flight(dep="NA"), "short", ""]


def minute(fields, clock):
    at = fields[clock] // 100 * 60 + fields[clock] % 100
    next_day = clock == "arr" and fields["arr"] < fields["dep"]
    return (dt.datetime(2018, 1, fields["d"]) - EPOCH).days * 1440 + at + 1440 * next_day


def timetable(seed, count, airports="ABCDE", days=(1, 2, 3)):
    draw = random.Random(seed)
    clock = lambda: draw.choice([0, 1, 59, 100, 2359, 2400, draw.randrange(24) * 100 + draw.randrange(60)])
    return [dict(
        y=2018, m=1, d=draw.choice(days), dep=clock(), arr=clock(), o=draw.choice(airports), t=draw.choice(airports), carrier=f"C{i}",
        dep_delay=draw.randrange(-9, 300), arr_delay=draw.randrange(-9, 900), tail=draw.choice(["N1", "N2", "N3", "NA", ""]),
        cancelled=0, diverted=0,
    ) for i in range(count)]


def minutes_of(rows, column):
    """Timestamps read as minutes since 1970, whatever the time zone of the machine."""
    return rows.withColumn(column, (rows[column].cast("long") / 60).cast("long"))


# ------------------------------------------------------------ aircraft, busy hours, journeys


def soonest(flights, start, ready):
    """Earliest arrivals by trying all flights until nothing changes."""
    known, before = {}, None
    while known != before:
        before = dict(known)
        for f in flights:
            boards = ready if f["o"] == start else known.get(f["o"], math.inf) + 30
            if f["t"] != start and minute(f, "dep") >= boards:
                known[f["t"]] = min(known.get(f["t"], math.inf), minute(f, "arr"))
    return known


# ------------------------------------------------------------ stations


def test_heat_waves_match_a_walk_over_the_days(spark):
    draw = random.Random(6)
    highs = {}
    for station, length in (("S1", 400), ("S2", 60), ("S3", 1)):
        warm = 0
        for i in range(length):
            warm = 0.8 * warm + draw.gauss(0, 40)
            if draw.random() < 0.95:  # some days have no reading
                highs[station, dt.date(2003, 12, 1) + dt.timedelta(days=i)] = round(warm / 5) * 5
    lines = [reading(s, f"{day:%Y%m%d}{hour}00", high - cooler) for (s, day), high in highs.items() for hour, cooler in ((12, 0), (18, 30))]
    lines += [reading("S1", "200312010000", 9999), reading("S1", "200402300000", 900), reading("S1", "200312020000", 900, "2"), "short"]
    expected = set()
    for station in {s for s, _ in highs}:
        own = {day: high for (s, day), high in highs.items() if s == station}
        limit = min(h for h in own.values() if sum(other <= h for other in own.values()) * 10 >= 9 * len(own))
        hot = {day for day, high in own.items() if high > limit}
        assert len(hot) * 10 <= len(own)
        for day in hot:
            if day - dt.timedelta(days=1) not in hot:
                run = [day]
                while run[-1] + dt.timedelta(days=1) in hot:
                    run.append(run[-1] + dt.timedelta(days=1))
                if len(run) > 1:
                    expected.add((station, day, len(run), max(own[d] for d in run)))
    assert len(expected) > 3
    found = climate.heat_waves(lines_df(spark, lines * 2)).collect()
    assert len(found) == len(expected) and {(r.station.strip(), *r[1:]) for r in found} == expected


def test_suspect_readings_match_plain_medians(spark):
    draw = random.Random(7)
    rows = [("S1", draw.choice(["01", "07"]), round(draw.gauss(50, 30))) for _ in range(301)]
    rows += [("S2", "01", 100)] * 9 + [("S2", "01", 150), ("S2", "01", 151)] + [("S3", "01", 0)] * 8 + [("S3", "01", 900)]
    rows += [("S1", "01", -9999), ("S1", "07", 700), ("S1", "07", 700)]

    def suspects(raised):
        lines = [reading(s, f"2001{m}011200", t + raised * (s == "S1")) for s, m, t in rows] + [reading("S1", "200101010000", 9999)] * 50
        return {r.line_id: (r.station.strip(), r.month, r.temp, r.usual, r.spread) for r in climate.suspect_temperatures(lines_df(spark, lines)).collect()}

    expected = {}
    for i, (station, month, temp) in enumerate(rows):
        pooled = [t for s, m, t in rows if (s, m) == (station, month)]
        usual = statistics.median(pooled)
        spread = max(10, statistics.median(abs(t - usual) for t in pooled))
        if len(pooled) >= 10 and abs(temp - usual) > 5 * spread:
            expected[i] = (station, month, temp, usual, spread)
    assert {temp for _, _, temp, _, _ in expected.values()} >= {-9999, 700, 151} and not any(r[2] == 150 for r in expected.values())
    assert suspects(0) == expected
    assert suspects(20).keys() == expected.keys()


# ------------------------------------------------------------ word pairs


def test_word_pairs_match_the_plain_formula(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(["new  york", "the", "a", "cat", "York", "new", "und", "é"]) for _ in range(draw.randrange(12))) for _ in range(200)]
    texts += ["", " ", "alone", "  once only ", "tab\tstays here"]
    pairs = Counter(p for t in texts for words in [[w for w in t.split(" ") if w]] for p in zip(words, words[1:]))
    total, a, b = sum(pairs.values()), Counter(), Counter()
    for (first, second), n in pairs.items():
        a[first] += n
        b[second] += n
    expected = {}
    for (x, y), n in pairs.items():
        cells = [(n, a[x] * b[y]), (a[x] - n, a[x] * (total - b[y])), (b[y] - n, (total - a[x]) * b[y]), (total - a[x] - b[y] + n, (total - a[x]) * (total - b[y]))]
        score = 2 * sum(seen * math.log(seen * total / product) for seen, product in cells if seen)
        if n * total > a[x] * b[y] and score >= 10.83:
            expected[x, y] = (n, score)
    assert ("new", "york") in expected and ("once", "only") in expected
    found = {(r.first, r.second): (r.n, r.score) for r in word_pairs(lines_df(spark, texts)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[p] == pytest.approx(e, rel=1e-9) for p, e in expected.items())
    doubled = {(r.first, r.second): (r.n, r.score) for r in word_pairs(lines_df(spark, texts * 2)).collect()}
    assert all(doubled[p] == pytest.approx((2 * n, 2 * score), rel=1e-9) for p, (n, score) in expected.items())


def test_word_pairs_of_texts_without_any(spark):
    assert word_pairs(lines_df(spark, ["", "one"])).count() == 0
