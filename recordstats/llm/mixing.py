"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordstats.llm.tables import broadcast_if_small
from recordstats.session import checkpointed

#: Ranks are first summed in this many steps per source; only the step that holds the cut is looked at row by row.
STEPS = 1 << 16
#: What a word is: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """How many words a text has (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, mean_size, target) from the (source, size) of each document.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes. A target stops at ``most`` times its source's
    size, and the excess goes to the others by weight until none is above.
    In order of size per weight the sources that stop come first, so running
    sums give the final level at once.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.nullif("size", F.lit(0))).alias("mean_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = each.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - stopped) / open_weight
    levels = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", "mean_size", target.alias("target"))


def _pareto_rank(id_col: Column, size: Column, part: Column, mean_size: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, as a place between 0 and 1 that keeps the order.

    The odds of inclusion are those of ``part``, divided by the square root of the size in mean sizes. (A root is the same on
    every machine to the last bit, which other powers are not.)
    """
    uniform = (F.xxhash64(F.lit(seed), id_col).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    length = F.sqrt(F.try_divide(F.greatest(size, F.lit(1)), mean_size))
    rank = F.try_divide(uniform * (1 - part), (1 - uniform) * part) * length  # null where nothing is left to chance
    return rank / (1 + rank)


def mixing_plan(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """One row per source that says which of its documents the mix takes, and how often.

    ``sizes`` has ``id``, ``source`` and ``size``, and should be cheap to read
    again. A source's documents are due target / source_size copies. The whole ones are certain; for the
    part that remains, documents are ranked by random odds over inclusion odds
    and taken in this order as long as the source's target allows. The gap that
    is left is closed by the one later document that fits it best.

    The odds of inclusion fall with the square root of a document's size: one of four times
    the words has half the odds. So a few long documents don't use up the
    words of a source, and the mix holds more different texts.
    """
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = checkpointed(
        targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole"))
        .withColumn("due", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    of_source = F.col("t.source").eqNullSafe(F.col("s.source"))
    ranked = (
        sizes.where("size > 0").alias("s").join(broadcast_if_small(targets.where("part > 0")).alias("t"), of_source)
        .select("t.source", "size", "due", _pareto_rank(F.col("s.id"), F.col("size"), F.col("part"), F.col("mean_size"), seed).alias("rank"))
        .withColumn("step", F.floor(F.col("rank") * STEPS))
    )
    by_step = Window.partitionBy("source").orderBy("step")
    steps = ranked.groupBy("source", "due", "step").agg(F.sum("size").alias("words"))
    cut_step = (
        steps.withColumn("upto", F.sum("words").over(by_step))
        .where("upto - words < due and due <= upto")
        .select("source", "step", (F.col("due") - F.col("upto") + F.col("words")).alias("left"))
    )
    same_step = F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.step") == F.col("c.step"))
    by_rank = Window.partitionBy("source").orderBy("rank")
    cuts = checkpointed(
        ranked.alias("r").join(broadcast_if_small(checkpointed(cut_step)).alias("c"), same_step)
        .groupBy("c.source", "c.step", "left", "rank").agg(F.sum("size").alias("words"))
        .withColumn("fits", F.sum("words").over(by_rank) <= F.col("left"))
        .groupBy("source", "step", "left")
        .agg(F.max(F.when(F.col("fits"), F.col("rank"))).alias("last"), F.sum(F.when(F.col("fits"), F.col("words"))).alias("used"))
        .select("source", F.coalesce("last", F.col("step") / STEPS - 1e-12).alias("cut"),
                (F.col("left") - F.coalesce("used", F.lit(0))).alias("gap"))
    )
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (
        ranked.alias("r").join(broadcast_if_small(cuts).alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
        .where((F.col("rank") > F.col("cut")) & (off < F.col("gap")))
        .groupBy("c.source").agg(F.min(F.struct(off, "rank")).getField("rank").alias("closing"))
    )
    planned = targets.alias("t").join(cuts.alias("s"), of_source, "left").select("t.*", F.coalesce("cut", F.lit(-1.0)).alias("cut"))
    return checkpointed(planned.alias("t").join(closing.alias("s"), of_source, "left").select("t.*", "closing"))


def with_copies(
    docs: DataFrame, plan: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", mix_col: str = "mix", seed: int = 7
) -> DataFrame:
    """``docs`` and the struct ``mix_col``: source_size and target of the source, and ``copies``, how often the row is taken.

    ``plan`` and ``seed`` are those of ``mixing_plan``, and ``size`` is the size it was given for a row. The choice depends on a row's
    id, size and source alone, so reruns agree and repeated rows stand or fall together. Null ids and sources are
    values like any other. Other columns pass through; one named ``mix_col`` is replaced.
    """
    small = broadcast_if_small(plan.select(F.struct(*plan.columns).alias("_plan")))
    named = {c: F.col(f"_plan.{c}") for c in plan.columns}
    rank = _pareto_rank(F.col(id_col).cast("long"), size, named["part"], named["mean_size"], seed)
    sampled = (named["part"] > 0) & ((rank <= named["cut"]) | (rank == named["closing"]))
    mix = F.struct(named["source_size"], named["target"], (named["whole"] + F.when(sampled, 1).otherwise(0)).cast("int").alias("copies"))
    return docs.join(small, F.col(source_col).eqNullSafe(named["source"]), "left").withColumn(mix_col, mix).drop("_plan")
