"""Streaming jobs: many micro-batches, restarts from a checkpoint, late data.
The flight lines here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordstats.plans import flights, text
from recordstats.queries import streams
from recordstats.sources.lines import LINE_SCHEMA, line_stream
from recordstats.streaming import jobs
from recordstats.streaming.sinks import read_latest, read_published
from tests.conftest import duck, lines_df, normalize

FLIGHT = "{y},{m},{d},4,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,{o},{t},NA,NA,NA,{c},NA,{v}"


def _drop_files(spark, folder, batches, first=0):
    for i, values in enumerate(batches, start=first):
        lines_df(spark, values, start_id=1000 * i).coalesce(1).write.parquet(f"{folder}/part-batch-{i:03d}")


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_stream_over_batches_and_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    batches = [["a b a", ""], ["b  c", "   "], ["a"]]
    _drop_files(spark, src, batches[:2])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = line_stream(spark, src + "/*", max_files_per_trigger=1)
    jobs.start_changelog(jobs.word_count_updates(stream), out, ckpt).awaitTermination()
    _drop_files(spark, src, [batches[2]], first=2)
    stream = line_stream(spark, src + "/*", max_files_per_trigger=1)
    jobs.start_changelog(jobs.word_count_updates(stream), out, ckpt).awaitTermination()
    schema = spark.createDataFrame([], "word string, n bigint").schema
    got = _as_dict(read_latest(spark, out, ["word"], schema), "word", "n")
    everything = lines_df(spark, [v for b in batches for v in b])
    assert got == _as_dict(text.word_count(everything), "word", "n")


def test_top_airports_stream_publishes_current_top(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [
        [FLIGHT.format(y=2016, m=1, d=1, o="ATL", t="ORD", c="0", v="0")] * 3,
        [FLIGHT.format(y=2016, m=1, d=2, o="SEA", t="SEA", c="0", v="0")] * 2 + ["short"],
    ]
    _drop_files(spark, src, rows)
    stream = line_stream(spark, src + "/*", max_files_per_trigger=1)
    order = [F.col("n").desc(), F.col("airport").asc()]
    jobs.start_published(jobs.top_airports_updates(stream, 5), str(tmp_path / "top"), str(tmp_path / "ck"), order).awaitTermination()
    schema = spark.createDataFrame([], "airport string, n bigint, position int").schema
    got = sorted(map(tuple, read_published(spark, str(tmp_path / "top"), schema).collect()), key=lambda r: r[2])
    assert got == [("SEA", 4, 1), ("ATL", 3, 2), ("ORD", 3, 3)]


def test_watermark_drops_lines_for_closed_days(spark, tmp_path):
    src = str(tmp_path / "src")
    on_time = [FLIGHT.format(y=2016, m=1, d=1, o="ATL", t="ORD", c="0", v="1")]
    later = [FLIGHT.format(y=2016, m=1, d=10, o="SEA", t="BOS", c="0", v="1")]
    too_late = [FLIGHT.format(y=2016, m=1, d=1, o="ATL", t="ORD", c="0", v="1")]
    closing = [FLIGHT.format(y=2016, m=2, d=1, o="SEA", t="BOS", c="0", v="1")]
    # Spark drops a line only once the watermark of an earlier batch has
    # passed it, so the late line arrives two batches after the day closed.
    _drop_files(spark, src, [on_time, later, closing, too_late])
    stream = line_stream(spark, src + "/*", max_files_per_trigger=1)
    out = str(tmp_path / "days")
    jobs.start_appended(jobs.daily_airport_traffic_updates(stream, "2 days"), out, str(tmp_path / "ck")).awaitTermination()
    got = sorted((str(r.flight_date), r.airport, r.n) for r in spark.read.parquet(out).collect())
    assert got == [("2016-01-01", "ATL", 1), ("2016-01-10", "SEA", 1)]


def test_line_copies_first_arrival(spark, tmp_path):
    src = str(tmp_path / "src")
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(5, "s", base + dt.timedelta(hours=2), "x"), (9, "s", base, "x"), (3, "s", base, "x"), (4, "s", base, "y")]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(src + "/p0")
    stream = line_stream(spark, src + "/*")
    out = str(tmp_path / "copies")
    jobs.start_changelog(jobs.line_copies_updates(stream), out, str(tmp_path / "ck")).awaitTermination()
    schema = spark.createDataFrame([], "value string, copies bigint, first_received_at timestamp, first_line_id bigint").schema
    got = {r.value: (r.copies, r.first_line_id) for r in read_latest(spark, out, ["value"], schema).collect()}
    assert got == {"x": (3, 3), "y": (1, 4)}


def test_stream_traffic_equals_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    lines = [FLIGHT.format(y=2016, m=1, d=1, o="ATL", t="ORD", c="0", v="0"), "", FLIGHT.format(y=2016, m=1, d=1, o="X", t="Y", c="1", v="0")]
    _drop_files(spark, src, [lines[:2], lines[2:]])
    stream = line_stream(spark, src + "/*", max_files_per_trigger=1)
    out = str(tmp_path / "t")
    jobs.start_changelog(jobs.airport_traffic_updates(stream), out, str(tmp_path / "ck")).awaitTermination()
    q = jobs.start_flight_quarantine(stream, str(tmp_path / "q"), str(tmp_path / "qck"))
    q.awaitTermination()
    schema = spark.createDataFrame([], "airport string, n bigint").schema
    assert _as_dict(read_latest(spark, out, ["airport"], schema), "airport", "n") == _as_dict(
        flights.airport_traffic(lines_df(spark, lines)), "airport", "n"
    )
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["empty"]


def test_watermarked_days_never_exceed_batch_days(spark, data_root):
    from recordstats.queries import flights as flight_queries
    from recordstats.queries import streams

    folder = f"{data_root}/sf0.01"
    full = {(r.flight_date, r.airport): r.n for r in flight_queries.daily_airport_traffic(spark, folder).collect()}
    streamed = streams.daily_airport_traffic_watermarked(spark, folder).collect()
    assert streamed
    for r in streamed:
        assert r.n <= full[(r.flight_date, r.airport)]


def test_daily_stream_sets_wrong_dates_aside(spark, tmp_path, monkeypatch):
    from recordstats.queries import streams

    days = [FLIGHT.format(y=y, m=1, d=1, o="AAA", t="BBB", c=0, v=0) for y in (2019, 2099)]
    lines = lines_df(spark, days)
    monkeypatch.setattr(streams, "_stream", lambda spark, folder, table: line_stream(spark, f"{folder}/*"))
    monkeypatch.setattr(streams, "new_scratch_path", lambda spark, label: f"{tmp_path}/scratch")
    lines.coalesce(1).write.parquet(f"{tmp_path}/src/part-batch-000")
    streams.daily_airport_traffic_watermarked(spark, f"{tmp_path}/src")
    assert [r.value for r in spark.read.parquet(f"{tmp_path}/scratch/quarantine").collect()] == days[1:]


def test_replayed_batch_is_not_committed_twice(spark, tmp_path):
    from recordstats.streaming.sinks import changelog_writer, commit_batch

    out = str(tmp_path / "log")
    first = spark.createDataFrame([("a", 1)], "word string, n bigint")
    changelog_writer(out)(first, 7)
    replay = spark.createDataFrame([("a", 99)], "word string, n bigint")
    assert not commit_batch(replay, out, 7)
    schema = first.schema
    assert [tuple(r) for r in read_latest(spark, out, ["word"], schema).collect()] == [("a", 1)]
    assert commit_batch(spark.createDataFrame([("a", 2)], "word string, n bigint"), out, 8)
    assert [tuple(r) for r in read_latest(spark, out, ["word"], schema).collect()] == [("a", 2)]


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    from recordstats.streaming.sinks import commit_batch, compact_changelog

    out = str(tmp_path / "log")
    schema = spark.createDataFrame([], "word string, n bigint").schema
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 4)]]
    for epoch, rows in enumerate(batches[:3]):
        commit_batch(spark.createDataFrame(rows, schema), out, epoch)
    assert compact_changelog(spark, out, ["word"], schema) == 2
    assert compact_changelog(spark, out, ["word"], schema) is None
    assert sorted(map(tuple, read_latest(spark, out, ["word"], schema).collect())) == [("a", 2), ("b", 1), ("c", 5)]
    commit_batch(spark.createDataFrame(batches[3], schema), out, 3)
    assert sorted(map(tuple, read_latest(spark, out, ["word"], schema).collect())) == [("a", 2), ("b", 4), ("c", 5)]
    assert compact_changelog(spark, out, ["word"], schema) == 3
    assert sorted(map(tuple, read_latest(spark, out, ["word"], schema).collect())) == [("a", 2), ("b", 4), ("c", 5)]


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    """The line tables, each as a folder of several part files."""
    folder = tmp_path_factory.mktemp("tables")
    for table in ("text_lines", "flight_lines", "weather_lines"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


STREAMS = [
    "word_count_stream", "palindrome_count_stream", "airport_traffic_stream", "top_airports_stream", "monthly_max_temperature_stream",
    "flight_line_copies_stream", "weather_line_copies_stream", "hourly_word_counts_by_arrival", "top_words_stream",
]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_of_part_files(spark, part_files, data_root, name):
    expected = duck(f"{data_root}/sf0.001").execute(getattr(streams, f"{name.upper()}_SQL")).fetchall()
    assert normalize(getattr(streams, name)(spark, part_files).collect()) == normalize(expected)


def test_daily_traffic_reads_a_table_of_part_files(spark, part_files):
    assert streams.daily_airport_traffic_watermarked(spark, part_files).count() > 0
