"""Exactly-once outputs for streaming queries, committed per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordstats.sources.files import FileSystem
from recordstats.sources.sinks import write_table

EPOCH = "epoch"


def _epoch_folder(path: str, epoch_id: int) -> str:
    return f"{path.rstrip('/')}/{EPOCH}={epoch_id:012d}"


def commit_batch(batch: DataFrame, path: str, epoch_id: int) -> bool:
    """Writes ``batch`` as the folder of micro-batch ``epoch_id`` unless it
    is already committed (a replay after restart). Returns True if written."""
    target = _epoch_folder(path, epoch_id)
    if FileSystem(batch.sparkSession, target).exists(target):
        return False
    write_table(batch, target)
    return True


def changelog_writer(path: str, keys: Sequence[str] = (), compact_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits each micro-batch's changed
    rows under ``path`` and, given their ``keys``, compacts the log after every
    ``compact_every`` batches."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        commit_batch(batch, path, epoch_id)
        if keys and (epoch_id + 1) % compact_every == 0:
            compact_changelog(batch.sparkSession, path, keys, batch.schema)

    return write


BASE = "base"


def _committed(spark: SparkSession, path: str, prefix: str) -> list[int]:
    names = FileSystem(spark, path).list_names(path)
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{prefix}="))


def _read_log(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, upto: int | None) -> DataFrame:
    root = path.rstrip("/")
    values = [c for c in schema.fieldNames() if c not in keys]
    bases = [b for b in _committed(spark, root, BASE) if upto is None or b <= upto]
    since = bases[-1] if bases else -1
    epochs = [e for e in _committed(spark, root, EPOCH) if e > since and (upto is None or e <= upto)]
    if not bases and not epochs:
        return spark.createDataFrame([], schema)
    base = None
    if bases:
        base = spark.read.schema(schema).parquet(f"{root}/{BASE}={since:012d}")
        if not epochs:
            return base
        base = base.withColumn(EPOCH, F.lit(since))
    folders = [_epoch_folder(root, e) for e in epochs]
    log = spark.read.option("basePath", root).parquet(*folders).select(*keys, *values, F.col(EPOCH).cast("long"))
    if base is not None:
        log = base.select(*keys, *values, F.col(EPOCH).cast("long")).unionByName(log)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key across all committed changelog batches.

    Reads the newest compacted base (see ``compact_changelog``) and only the
    batches committed after it. ``schema`` describes the rows (keys and
    values), used when nothing has been committed yet.
    """
    return _read_log(spark, path, keys, schema, None)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> int | None:
    """Folds the committed batches into one base folder holding the newest
    row of each key, so later reads skip the folded batches. Returns the
    last batch id the base covers, or None when there is nothing new to
    fold. It may run while the stream runs; batch folders stay in place, and
    how long to keep them is up to the operator."""
    epochs = _committed(spark, path, EPOCH)
    bases = _committed(spark, path, BASE)
    if not epochs or (bases and bases[-1] >= epochs[-1]):
        return None
    upto = epochs[-1]
    target = f"{path.rstrip('/')}/{BASE}={upto:012d}"
    write_table(_read_log(spark, path, keys, schema, upto), target)
    return upto


def publisher(path: str, order: Sequence[F.Column] | None = None, position: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each micro-batch's complete
    (small) result as a new committed folder, replacing the previous one for
    readers of ``read_published``. With ``position``, adds the 1-based place
    in ``order``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = batch
        if position is not None:
            out = batch.withColumn(position, F.row_number().over(Window.orderBy(*order)))
        commit_batch(out, path, epoch_id)

    return write


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The most recently published result under ``path``."""
    names = sorted(n for n in FileSystem(spark, path).list_names(path) if n.startswith(f"{EPOCH}="))
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{names[-1]}")
