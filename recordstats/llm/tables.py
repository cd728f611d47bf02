"""Small helpers on whole tables that several operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.session import checkpointed

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: A small table is broadcast only up to this many rows; a larger one is joined by a shuffle.
BROADCAST_ROWS = 100_000

ROW = "_row"
#: A row number holds the place in the file in this many low bits, and the number of the file above them.
PLACE_BITS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without_white_space(text: Column) -> Column:
    """``text`` (null: empty) without its ASCII white space."""
    return reduce(lambda c, w: F.replace(c, F.lit(w), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if a count shows that it is small. It should be cheap to read again."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def _is_parquet_scan(table: DataFrame) -> bool:
    """Whether ``table`` is read from Parquet files as it is, so that each row has one place in one file."""
    if table._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return False
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number in ``_row``, for tables whose ids may repeat.

    A row keeps its number however often the result is read. Rows of Parquet files are numbered by their
    file and their place in it, because the splits of the files change with the executors that are
    alive. Any other table is stored once together with its numbers.
    """
    if not _is_parquet_scan(docs):
        return checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()))
    paths = docs.select(F.col("_metadata.file_path").alias("_file")).agg(F.sort_array(F.collect_set("_file")).alias("_files"))
    files = checkpointed(paths.select(F.posexplode("_files").alias("_number", "_file")))
    placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    row = F.shiftleft(F.col("_number").cast("long"), PLACE_BITS) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").withColumn(ROW, row).drop("_file", "_number", "_place")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a ``numbered`` table whose number is not in ``dropped``, without the number."""
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)
