"""Approximate aggregates with bounded memory: distinct counts, heavy
hitters and quantiles. All are mergeable sketches, so Spark builds one per
task and merges them after the shuffle; no group is ever gathered in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash buckets that each name one candidate for the most frequent values.
SPREAD = 1024


def approx_distinct(df: DataFrame, col: str, group: Sequence[str] = (), out: str = "distinct", lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct values of ``col`` (per ``group`` if
    given) as a double, from an HLL sketch with ``2 ** lg_config_k``
    buckets.

    Small sets are kept as exact coupon lists, so low counts are (almost)
    exact; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_config_k)`` (0.4% at the default), whatever the
    partitioning, since sketches merge without loss. The empty string is a
    value like any other; the sketch itself would skip it, so a sign is put
    before every value. NULL does not count.
    """
    marked = F.concat(F.lit("="), F.col(col).cast("string"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)).cast("double").alias(out)
    if group:
        return df.groupBy(*group).agg(estimate)
    return df.agg(estimate)


def approx_top_items(df: DataFrame, col: str, k: int = 20, max_items_tracked: int = 10000, count: str = "n") -> DataFrame:
    """The (almost) ``k`` most frequent values of ``col`` with their counts,
    always ``k`` rows if there are as many distinct values.

    A frequent-items sketch that tracks at most ``max_items_tracked`` values
    finds every value more frequent than a small fraction (about 3.5 /
    ``max_items_tracked``) of the rows. Where values are too evenly spread for
    it, the smallest value of each of ``SPREAD`` hash buckets fills the places
    left. These few candidates are then counted, so memory stays
    bounded however many distinct values there are.
    """
    sketch = F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_items_tracked)})").alias("_top")
    frequent = df.agg(sketch).select(F.inline("_top")).select(F.col("item").alias(col))
    bucket = F.pmod(F.xxhash64(col), F.lit(SPREAD)).alias("_bucket")
    spread = df.groupBy(bucket).agg(F.min(col).alias(col)).select(col)
    candidates = F.broadcast(frequent.unionByName(spread).distinct())  # at most k + SPREAD rows
    counted = df.join(candidates, col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias(count))
    return counted.orderBy(F.desc(count), col).limit(k)


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    col: str,
    probabilities: dict[str, float],
    accuracy: int = 10000,
    count: str | None = None,
) -> DataFrame:
    """Approximate percentiles of ``col`` per ``group``; each output is a
    value of the data whose rank is within about ``1 / accuracy`` of the
    requested fraction of the group's rows."""
    names = list(probabilities)
    probs = F.array(*[F.lit(float(probabilities[n])) for n in names])
    aggs = [F.percentile_approx(col, probs, accuracy).alias("_q")]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    out = df.groupBy(*group).agg(*aggs)
    cols = [*group] + ([count] if count else []) + [F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    return out.select(*cols)
