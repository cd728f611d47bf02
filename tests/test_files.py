"""Text scanning and key-value output, byte for byte, and file-to-file runs."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from recordstats.plans import runs
from recordstats.sources.lines import scan_text
from recordstats.sources.sinks import write_key_values


def _read_parts(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return b"".join(open(os.path.join(folder, n), "rb").read() for n in names)


def test_scan_text_line_endings_bom_gzip_hidden_and_bad_utf8(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_bytes(b"\xef\xbb\xbfone\r\ntwo\rthree\nfour")
    with gzip.open(src / "b.txt.gz", "wb") as f:
        f.write(b"zipped line\n")
    (src / "_ignored.txt").write_bytes(b"skip me\n")
    (src / ".hidden.txt").write_bytes(b"skip me too\n")
    # Deliberately corrupted UTF-8, made up for the test.
    (src / "c.txt").write_bytes(b"bad \xff byte\n\n  \n")
    got = sorted(r.value for r in scan_text(spark, str(src)).collect())
    assert got == sorted(["one", "two", "three", "four", "zipped line", "bad � byte", "", "  "])


def test_scan_text_accepts_file_and_glob(spark, tmp_path):
    (tmp_path / "x1.txt").write_text("a\nb\n")
    (tmp_path / "x2.txt").write_text("c\n")
    assert scan_text(spark, str(tmp_path / "x1.txt")).count() == 2
    assert scan_text(spark, str(tmp_path / "x*.txt")).count() == 3


def test_write_key_values_bytes_order_and_refusal(spark, tmp_path):
    # Keys hold a tab, a quote and the empty string on purpose; none may be escaped.
    rows = [("b", 2), ("", 3), ('say "hi"', 1), ("a\tb", 4), ("B", 5), ("é", 6)]
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(3)
    out = str(tmp_path / "out")
    write_key_values(df, out, "word", "n")
    expected = b"".join(f"{k}\t{v}\n".encode() for k, v in sorted(rows, key=lambda r: r[0].encode()))
    assert _read_parts(out) == expected
    before = sorted(os.listdir(out))
    with pytest.raises(FileExistsError):
        write_key_values(df, out, "word", "n")
    assert sorted(os.listdir(out)) == before


def test_write_key_values_single_file(spark, tmp_path):
    df = spark.range(1000).select(F.format_string("k%04d", "id").alias("k"), F.col("id").alias("v")).repartition(7)
    out = str(tmp_path / "single")
    write_key_values(df, out, "k", "v", single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    lines = _read_parts(out).decode().splitlines()
    assert lines == [f"k{i:04d}\t{i}" for i in range(1000)]


def test_runs_file_to_file(spark, tmp_path):
    src = tmp_path / "text"
    src.mkdir()
    (src / "doc.txt").write_text("the level the\n a  b \n\n   \n")
    out = str(tmp_path / "wc")
    runs.run_word_count(spark, str(src), out)
    assert _read_parts(out) == b"\t3\na\t1\nb\t1\nlevel\t1\nthe\t2\n"
    out2 = str(tmp_path / "pal")
    runs.run_palindrome_count(spark, str(src), out2, single_file=True)
    assert _read_parts(out2) == b"\t3\na\t1\nb\t1\nlevel\t1\n"


def test_flight_run_quarantine_and_strict(spark, tmp_path):
    # Flight lines made up for the test.
    template = "2008,1,3,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,{0},{1},NA,NA,NA,{2},NA,{3}"
    good = [template.format("ATL", "ORD", "0", "0"), template.format("ORD", "ATL", "0", "1")]
    src = tmp_path / "flights"
    src.mkdir()
    (src / "f.csv").write_text("\n".join(good + ["a,b,c"]) + "\n")
    out, quarantine = str(tmp_path / "traffic"), str(tmp_path / "bad")
    runs.run_airport_traffic(spark, str(src), out, quarantine_path=quarantine)
    assert _read_parts(out) == b"ATL\t1\nORD\t2\n"
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.reason, r.value) for r in bad] == [("short", "a,b,c")]
    strict_out = str(tmp_path / "strict")
    with pytest.raises(Exception):
        runs.run_airport_traffic(spark, str(src), strict_out, strict=True)
    assert not os.path.exists(strict_out)
    top = str(tmp_path / "top")
    runs.run_top_airports(spark, str(src), top)
    assert _read_parts(top) == b"ORD\t2\nATL\t1\n"


def test_weather_run(spark, tmp_path):
    line = "{0:x>19}{1:x<68}{2}{3}"
    src = tmp_path / "obs"
    src.mkdir()
    rows = [("1950", "01", "+0111", "5"), ("1950", "02", "-0011", "0"), ("1950", "01", "+0500", "2")]
    (src / "w.txt").write_text("\n".join(line.format(*r) for r in rows) + "\n")
    out = str(tmp_path / "mm")
    runs.run_monthly_max_temperature(spark, str(src), out, quarantine_path=str(tmp_path / "q"))
    assert _read_parts(out) == b"01\t111\n02\t-11\n"


def test_command_line_and_parquet_input(spark, tmp_path):
    from recordstats.__main__ import main
    from tests.conftest import lines_df

    table = str(tmp_path / "lines.parquet")
    lines_df(spark, ["b a", "a", ""]).write.parquet(table)
    out = str(tmp_path / "cli-out")
    assert main(["word_count", table, out, "--format", "parquet", "--single-file"]) == 0
    assert _read_parts(out) == b"\t1\na\t2\nb\t1\n"
    with pytest.raises(FileExistsError):
        main(["word_count", table, out, "--format", "parquet"])
