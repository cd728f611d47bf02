import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LINE_TABLES = ["text_lines", "flight_lines", "weather_lines", "airports", "stations"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="recordstats-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalize(rows):
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def lines_df(spark, values, start_id=0, source="test/file-0.txt"):
    """A line table of the given raw values, one row each."""
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start_id + i, source, base + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source string, received_at timestamp, value string")
