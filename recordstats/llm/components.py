"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.session import checkpointed


#: Nodes with more than one in so many of all links are hubs. There can't be more hubs than this.
HUBS = 10_000


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """(a, low, n) for each ``a`` of ``links``: the smallest of its neighbours and itself, and its number of links."""
    return links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).select("a", F.least("a", "low").alias("low"), "n")


def _with_lowest(links: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """The ``total`` rows (a, b) of ``links`` with the ``low`` of their ``a``.

    The links of a hub stay where they are, and its row is sent to all tasks; only those of other nodes are
    shuffled. So a node with very many links is never gathered in one task.
    """
    is_hub = F.col("n") * HUBS > total
    hubs = F.broadcast(lowest.where(is_hub).drop("n"))
    if total < HUBS:  # then every node is one
        return links.join(hubs, "a")
    others = links.join(hubs, "a", "left_anti").join(lowest.where(~is_hub).drop("n"), "a")
    return links.join(hubs, "a").unionByName(others)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it; ``total`` is the number of links."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_lowest(both, _lowest_neighbour(both), 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them; ``total`` is the number of links."""
    lowest = _lowest_neighbour(links)
    moved = _with_lowest(links, lowest, total).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links``.

    ``links`` has two columns of one ordered type; direction, repeats, loops and
    rows with a null do not matter. ``component`` is the smallest node that can
    be reached. Alternating large-star and small-star steps keep at most one
    row per link and shorten every path until each component is a star, after
    a number of steps that grows with the logarithm of its size. Every step is
    stored in the shared checkpoint folder, so a lost executor repeats one step only.
    """
    one, two = links.columns[:2]
    links = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), (F.col(one) != F.col(two)).alias("apart"))
    links = checkpointed(links.where("apart").select("a", "b").distinct())
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.select(print_of).first()
    while before[0][0]:
        for star in (_large_star, _small_star):  # the first one keeps the number of links
            links = checkpointed(star(links, before[0][0]))
        after = links.select(print_of).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
