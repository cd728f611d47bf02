"""Generated inputs (made up by hypothesis) checked against brute-force
definitions of the rules."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordstats.operators.flights import airport_movements, arrivals, departures, parse_flights
from recordstats.operators.text import filter_palindromes, tokenize
from recordstats.plans import flights, text, weather
from tests.conftest import lines_df


def java_split(line, sep):
    """String.split with a literal separator: trailing empty strings removed."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_mirror(token):
    """The mirror test on UTF-16 code units, as a char-by-char loop does it."""
    data = token.encode("utf-16-le")
    units = [data[i : i + 2] for i in range(0, len(data), 2)]
    return units == units[::-1]


ALPHABET = st.sampled_from(["a", "b", " ", " ", "\t", "A", "é", "😀", ",", "0", " ", "�"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)
FAST = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(LINES)
def test_tokens_and_palindromes_match_java_rules(spark, values):
    lines = lines_df(spark, values)
    expected_tokens = Counter(t for v in values for t in java_split(v, " "))
    got = {r.word: r.n for r in text.word_count(lines).collect()}
    assert got == dict(expected_tokens)
    expected_pal = {w: n for w, n in expected_tokens.items() if utf16_mirror(w)}
    assert {r.word: r.n for r in text.palindrome_count(lines).collect()} == expected_pal
    rows = tokenize(lines).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append((r.position, r.word))
    for i, v in enumerate(values):
        assert [w for _, w in sorted(by_line.get(i, []))] == (java_split(v, " ") if v.rstrip(" ") or v == "" else [])
    assert filter_palindromes(tokenize(lines)).count() == sum(expected_pal.values())


FIELD = st.sampled_from(["", "0", "1", "00", "0.0", "ATL", "ORD", "a,b", '"x"', " 0"])


@FAST
@given(st.lists(st.lists(FIELD, min_size=0, max_size=30), min_size=1, max_size=20))
def test_flight_movements_match_java_split(spark, rows):
    values = [",".join(r) for r in rows]
    lines = lines_df(spark, values)
    expected = Counter()
    for v in values:
        f = java_split(v, ",")
        if len(f) < 24:
            continue
        if f[21] == "0":
            expected[f[16]] += 1
        if f[23] == "0":
            expected[f[17]] += 1
    got = {r.airport: r.n for r in flights.airport_traffic(lines).collect()}
    assert got == dict(expected)
    parsed = parse_flights(lines)
    unpivot = airport_movements(parsed)
    assert unpivot.where(F.col("kind") == "departure").count() == departures(parsed).count()
    assert unpivot.where(F.col("kind") == "arrival").count() == arrivals(parsed).count()


def test_results_ignore_partitioning(spark, data_root):
    from recordstats.sources.lines import read_line_table

    lines = read_line_table(spark, f"{data_root}/sf0.001", "text_lines")
    one = sorted(text.word_count(lines.coalesce(1)).collect())
    many = sorted(text.word_count(lines.repartition(13)).collect())
    assert one == many


def test_top_is_prefix_of_sorted_traffic(spark, data_root):
    from recordstats.sources.lines import read_line_table

    lines = read_line_table(spark, f"{data_root}/sf0.01", "flight_lines")
    traffic = sorted(((r.airport, r.n) for r in flights.airport_traffic(lines).collect()), key=lambda r: (-r[1], r[0].encode()))
    top = [(r.airport, r.n) for r in flights.top_airports(lines).orderBy("position").collect()]
    assert top == traffic[:5]


def java_temperature(line):
    """The temperature of a weather line as a char-indexed Java parser reads
    it: skip one '+' at 87, parse [87 or 88, 92) as a signed decimal int, or
    None when the line is too short or the number does not parse."""
    if len(line) < 93:
        return None
    raw = line[88:92] if line[87] == "+" else line[87:92]
    if not re.fullmatch(r"[+-]?[0-9]+", raw):
        return None
    return int(raw)


TEMP_CHARS = st.sampled_from(list("+-0123456789 A9"))
WEATHER_ROW = st.tuples(
    st.sampled_from(["01", "02", "12", "1x", " 3"]),
    st.text(alphabet=TEMP_CHARS, min_size=5, max_size=5),
    st.sampled_from(list("0123456789AM")),
    st.sampled_from([93, 93, 120, 92, 0]),
)


@FAST
@given(st.lists(WEATHER_ROW, min_size=1, max_size=30))
def test_monthly_max_matches_java_parser(spark, rows):
    values = []
    for month, temp, quality, length in rows:
        line = ("x" * 19 + month + "x" * 66 + temp + quality).ljust(length, "r")[: max(length, 0)]
        values.append(line)
    expected = {}
    for v in values:
        t = java_temperature(v)
        if t is None or t == 9999 or v[92] not in "01459":
            continue
        m = v[19:21]
        expected[m] = max(expected.get(m, t), t)
    got = {r.month: r.max_temp for r in weather.monthly_max_temperature(lines_df(spark, values)).collect()}
    assert got == expected


GROUPED = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "g1", "g2", ""]), st.sampled_from(["a", "b", "c", "d", "B", "é", ""])),
    min_size=1,
    max_size=60,
)


@FAST
@given(GROUPED, st.integers(min_value=1, max_value=4))
def test_top_k_per_group_matches_sorting(spark, rows, k):
    from recordstats.operators.aggregates import count_by_key, top_k_per_group

    counts = Counter(rows)
    expected = []
    for g in sorted({g for g, _ in rows}):
        ranked = sorted(((w, n) for (gg, w), n in counts.items() if gg == g), key=lambda r: (-r[1], r[0].encode()))
        expected += [(g, w, n, i + 1) for i, (w, n) in enumerate(ranked[:k])]
    df = spark.createDataFrame(rows, "g string, w string")
    got = top_k_per_group(count_by_key(df, ["g", "w"]), "g", "w", "n", k=k).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
