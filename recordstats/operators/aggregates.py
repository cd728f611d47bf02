"""Aggregations, orderings and top-k selections.

Aggregates are plain ``groupBy`` aggregations, so Spark combines rows map-side
before the shuffle: a hot key costs one partial row per task, not one shuffled
row per input row. Orderings compare strings by UTF-8 bytes (Spark's binary
collation), which is code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordstats.session import shared_scratch


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def count_by_key(df: DataFrame, key: str | Sequence[str], weight: str | None = None, out: str = "n") -> DataFrame:
    """Rows per key as a 64-bit count, or the sum of ``weight`` per key."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*_cols(key)).agg(measure.alias(out))


def max_by_key(df: DataFrame, key: str | Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Largest ``col`` per key; a key with no rows has no row."""
    return df.groupBy(*_cols(key)).agg(F.max(col).alias(out or f"max_{col}"))


def min_by_key(df: DataFrame, key: str | Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Smallest ``col`` per key."""
    return df.groupBy(*_cols(key)).agg(F.min(col).alias(out or f"min_{col}"))


def value_order(key: str | Sequence[str], value: str) -> list[Column]:
    """Value descending, then the key columns ascending: a total order when
    the key is unique."""
    return [F.col(value).desc(), *[F.col(k).asc() for k in _cols(key)]]


def top_k(df: DataFrame, key: str | Sequence[str], value: str, k: int = 5, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows by value descending, ties by key ascending, over
    the whole input (all rows if fewer). With ``position``, adds the 1-based
    place.

    Each task keeps only its own best ``k`` rows before the final merge, so
    no task ever holds more than ``k`` rows per input partition.
    """
    order = value_order(key, value)
    best = df.orderBy(*order).limit(k)
    if position is None:
        return best
    # At most k rows remain, so a single ordered window is cheap here.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    key: str | Sequence[str],
    value: str,
    k: int = 5,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by value descending, ties by key
    ascending, with their 1-based ``position``.

    The ``row_number() <= k`` filter lets Spark keep only the best ``k`` rows
    per group within each task before shuffling by group, so a huge group
    costs at most ``k`` rows per task in the exchange.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*value_order(key, value))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds the 1-based place of every row in ``order``, which must be a
    total order (include a unique key).

    The rows are range-partitioned and sorted, so no task holds more than
    one range. Each row gets its index within its range; one small table of
    per-range row counts (one row per partition) gives every range its
    starting offset. The sorted rows are checkpointed to the shared scratch
    folder first, so both uses see the same partitions.
    """
    spark = df.sparkSession
    shared_scratch(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    row_id = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", row_id).checkpoint(eager=True)
    local = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(position, F.col("_start") + local + 1).drop("_part", "_row", "_start")
