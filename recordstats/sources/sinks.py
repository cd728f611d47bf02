"""Writers that commit a whole output folder at once.

Spark writes into a hidden staging folder beside the target; only when the
job has finished is the folder renamed to the target name. A run that stops
half way leaves the target absent (the staging folder stays hidden), so the
run can simply be repeated. An existing target is refused and left as it is.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.sources.files import FileSystem


def _staging_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}.staging-{uuid.uuid4().hex}")


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raises ``FileExistsError`` if ``path`` exists."""
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(f"output folder already exists: {path}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to the new folder ``path`` in format ``fmt``, with a subfolder
    for each value of the ``partition_by`` columns.

    Raises ``FileExistsError`` if ``path`` exists. Returns the committed path.
    """
    fs = FileSystem(df.sparkSession, path)
    refuse_existing(df.sparkSession, path)
    staging = _staging_path(path)
    df.write.format(fmt).partitionBy(*partition_by).save(staging)
    if fs.exists(path) or not fs.rename(staging, path):
        raise FileExistsError(f"output folder appeared while writing: {path}")
    return path


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines: no header, quoting or escaping; the value
    in plain decimal."""
    return df.select(F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string")).alias("value"))


def write_key_values(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    order_by: Sequence[str | Column] | None = None,
    single_file: bool = False,
) -> str:
    """Write one ``key<TAB>value`` line per row of ``df`` into the new folder
    ``path``.

    Lines are ordered by ``order_by`` (default: the key, ascending by UTF-8
    bytes). Across part files the order holds by file name, since the sort
    range-partitions the rows. With ``single_file`` one task sorts all rows
    and writes one file.
    """
    ordering = list(order_by) if order_by is not None else [F.col(key).asc()]
    ordered = df.repartition(1).sortWithinPartitions(*ordering) if single_file else df.orderBy(*ordering)
    return write_table(key_value_lines(ordered, key, value), path, fmt="text")
