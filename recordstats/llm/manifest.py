"""A hash tree over a dataset, with a witness for every row: what is needed to check that row against the root alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from recordstats.session import checkpointed

#: Nodes that are hashed together.
WIDTH = 16
#: Levels that a task builds over one block of nodes, and the nodes of such a block.
LEVELS = 3
BLOCK = WIDTH**LEVELS
#: A table of witnesses is broadcast up to this many rows, which take at most some 100 MB; a larger one is joined by a shuffle.
FEW = 10_000

SIDES = "array<struct<before string, after string>>"


def digest(value: str) -> str:
    """Lowercase hex SHA-256."""
    return hashlib.sha256(value.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The digest of a row: of each value its bytes in UTF-8, counted, or ``-`` for a null. Numbers are written as decimals."""
    told = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


class OpenTree:
    """An append-only tree whose first nodes come in runs of ``WIDTH``.

    The witness of a run is held open: whenever a subtree around it is
    complete, the digests beside the run's own branch are added. ``witnesses`` has, for each run, the digests
    before and after it, level by level.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[dict[str, str]]] = []
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, node: str, runs: Iterable[int] = (), level: int = 0) -> None:
        """Add a node; ``runs`` are those below it."""
        self.open[level].append((node, list(runs)))
        if len(self.open[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        nodes, self.open[level] = self.open[level], []
        if level + 1 == len(self.open):
            self.open.append([])
        digests = [node for node, _ in nodes]
        for at, (_, runs) in enumerate(nodes):
            sides = {"before": "".join(digests[:at]), "after": "".join(digests[at + 1 :])}
            for run in runs:
                self.witnesses[run].append(sides)
        below = [run for _, runs in nodes for run in runs]
        if level == 0:
            below = [len(self.witnesses)]
            self.witnesses.append([])
        self.append(digest("".join(digests)), below, level + 1)

    def close(self, levels: int | None = None) -> str:
        """Complete what is open, up to a node of ``levels`` or (None) until one node is left, and return that node."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, each one's number from 0 in ``order`` among those with the same ``tree``.

    Sampled splitters deal the nodes into sorted ranges, so that a tree with most of the nodes is spread
    over many tasks. The numbers go on from one range to the next by a table with one row per range.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    schema = StructType(list(ranged.schema)).add("part", IntegerType()).add("place", LongType()).add("first", BooleanType())

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last, seen = TaskContext.get().partitionId(), None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = batch.column("tree")
            first = trees[0].as_py() if first is None else first
            runs = pc.run_end_encode(trees)
            ends = runs.run_ends.to_numpy()
            starts = np.concatenate(([0], ends[:-1]))
            already = np.zeros(len(ends), np.int64)
            already[0] = seen if runs.values[0].as_py() == last else 0
            place = np.arange(batch.num_rows) - np.repeat(starts - already, ends - starts)
            last, seen = runs.values[-1].as_py(), int(place[-1]) + 1
            columns = [*batch.columns, pa.repeat(pa.scalar(part, pa.int32()), batch.num_rows), pa.array(place), pc.equal(trees, first)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    numbered = checkpointed(ranged.mapInArrow(number, schema))
    counts = numbered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.first("first").alias("first"))
    so_far = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.withColumn("before", so_far).where("first and before > 0").select("part", "first", "before")
    placed = numbered.join(F.broadcast(before), ["part", "first"], "left")
    return placed.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "first", "before")


def _grown(nodes: DataFrame) -> DataFrame:
    """One row per run of nodes: ``tree``, ``run``, its ``members`` as they were in ``nodes``, whether they were hashed
    together (``joined``: not so a lone node), ``above``, the witness up to the block's root, and that ``root``."""
    block = (F.col("place") / BLOCK).cast("bigint")
    dealt = nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in nodes.schema)
    schema = f"tree string, run bigint, members array<struct<{fields}>>, joined boolean, above {SIDES}, root string"

    def grow(table: pa.Table) -> pa.RecordBatch:
        """The runs of one or more whole blocks."""
        rows = table.combine_chunks().to_batches()[0]
        trees, places = rows.column("tree"), rows.column("place").to_numpy()
        number = trees.dictionary_encode().indices.to_numpy()
        new_block = np.concatenate(([True], (number[1:] != number[:-1]) | (places[1:] // BLOCK != places[:-1] // BLOCK)))
        starts = np.flatnonzero(new_block | (places % WIDTH == 0))
        digests = rows.column("digest").to_pylist()
        above, roots, joined = [], [], []
        blocks = np.append(np.flatnonzero(new_block), len(digests))
        for start, end in zip(blocks[:-1], blocks[1:]):
            tree = OpenTree()
            for node in digests[start:end]:
                tree.append(node)
            alone = places[start] == 0 and end - start == 1
            root = tree.close(LEVELS if places[start] >= BLOCK else None)
            witnesses = [[]] if alone else tree.witnesses
            above += witnesses
            roots += [root] * len(witnesses)
            joined += [not alone] * len(witnesses)
        members = pa.ListArray.from_arrays(pa.array(np.append(starts, len(digests)), pa.int32()), rows.to_struct_array())
        sides = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.RecordBatch.from_arrays(
            [trees.take(pa.array(starts)), pa.array(places[starts] // WIDTH), members, pa.array(joined), pa.array(above, sides), pa.array(roots)],
            ["tree", "run", "members", "joined", "above", "root"],
        )

    def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            same = pc.and_(pc.equal(held["tree"], held["tree"][-1]), pc.equal(pc.divide(held["place"], BLOCK), held["place"][-1].as_py() // BLOCK))
            whole = held.num_rows - pc.sum(same).as_py() if held.num_rows else 0
            if whole:
                yield grow(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield grow(held)

    return checkpointed(dealt.mapInArrow(blocks_of, schema))


def _forest(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every tree, tier by tier, and (tree, digest) of the trees' roots. The root of a block is a node of the next tier."""
    tiers = []
    while True:
        tiers.append(_grown(nodes))
        first = tiers[-1].where(F.col("run") % (BLOCK // WIDTH) == 0)
        nodes = first.select("tree", (F.col("run") / (BLOCK // WIDTH)).cast("bigint").alias("place"), F.col("root").alias("digest"))
        if nodes.where("place > 0").isEmpty():
            return tiers, nodes.select("tree", "digest")


def _members(runs: DataFrame) -> DataFrame:
    """One row per node of ``runs``: its columns, and its ``witness``, which starts with the other nodes of its run."""
    digests = F.col("members.digest")
    own = F.struct(
        F.array_join(F.slice(digests, 1, F.col("at")), "").alias("before"),
        F.array_join(F.slice(digests, F.col("at") + 2, WIDTH), "").alias("after"),
    )
    kept = [c for c in runs.columns if c not in ("tree", "run", "members", "joined", "above", "root")]
    each = runs.select("*", F.posexplode("members").alias("at", "node"))
    return each.select("node.*", *kept, F.when(F.col("joined"), F.concat(F.array(own), "above")).otherwise(F.col("above")).alias("witness"))


def _extended(tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """Every node of the first tier with its witness up to what ``top`` (tree, witness and other columns) leads to.

    The witnesses are handed down tier by tier, so that one of them is joined with
    at most the runs of a block, however large a tree is.
    """
    above = top.withColumn("place", F.lit(0).cast("bigint"))
    for runs in reversed(tiers):
        upper = above.drop("digest").withColumnsRenamed({"witness": "_upper", "place": "_block"})
        upper = F.broadcast(upper) if upper.limit(FEW + 1).count() <= FEW else upper
        keyed = runs.withColumn("_block", (F.col("run") / (BLOCK // WIDTH)).cast("bigint"))
        joined = keyed.join(upper, ["tree", "_block"]).withColumn("above", F.concat("above", "_upper")).drop("_upper", "_block")
        above = _members(joined)
    return above


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the digests of its witness."""
    return F.aggregate(witness, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def dataset_manifest(leaves: DataFrame, tree_col: str = "source", order_col: str = "doc_id", digest_col: str = "leaf") -> DataFrame:
    """The rows of ``leaves`` with the roots of a hash tree over all of them and a witness for each.

    The rows with one value of ``tree_col`` (null is a value too) form a tree, in ascending order of ``order_col``, nulls first, then of
    their digests. ``WIDTH`` neighbours at a time are hashed together until one node is left; a lone leaf stays as
    it is. The roots of these trees, in byte order of ``tree_col``, nulls first, form a tree in the same way.

    Returns the columns of ``leaves`` and ``subroot``, ``root`` and ``witness``, an array of the digests (before, after) to hash a
    node with, from the leaf up to the root; ``folded`` does so. Repeated rows are leaves of their own. An empty
    table gives an empty result. Columns named ``tree``, ``place``, ``digest``, ``row``, ``subroot``, ``root`` or ``witness`` are reserved.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col)), F.lit(""))
    row = F.struct(*leaves.columns)
    nodes = checkpointed(leaves.select(tree.alias("tree"), F.col(digest_col).alias("digest"), F.col(order_col).alias("_order"), row.alias("row")))
    tiers, subroots = _forest(_placed(nodes, ["_order", "digest"]).drop("_order"))
    named = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    top_tiers, roots = _forest(_placed(named, ["name"]))
    whole = roots.select("tree", F.col("digest").alias("root"), F.array().cast(SIDES).alias("witness"))
    trees = _extended(top_tiers, whole.withColumnRenamed("root", "whole"))
    top = trees.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "whole", "witness")
    return _extended(tiers, top).select("row.*", "subroot", F.col("whole").alias("root"), "witness")
