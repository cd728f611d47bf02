"""Line-oriented inputs.

A line table holds one row per physical line: ``line_id`` (unique),
``source`` (the file it came from), ``received_at`` (arrival instant) and
``value`` (the raw line). Jobs read only the columns they need, so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The line table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lookup list (such as ``airports`` or ``stations``) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files as ``(source, value)`` rows.

    ``path`` may be a file, a folder or a glob. Lines end at LF, CR or CRLF
    and the terminator is not kept; a leading UTF-8 byte-order mark is
    skipped; ``.gz`` files are decompressed; names starting with ``_`` or
    ``.`` are ignored; invalid UTF-8 becomes U+FFFD. ``source`` is the file
    each line came from. Plain files are split across tasks; a ``.gz`` file
    cannot be split, so gzip inputs should be many moderate files.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("source"),
        F.make_valid_utf8("value").alias("value"),
    )


def line_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded stream of line-table rows from Parquet files arriving in
    ``folder``; ``name_glob`` restricts it to matching file names."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if name_glob is not None:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
