"""Near-duplicate vectors by an exact range join: pivots deal vectors into cells that are joined on their own."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordstats.llm.components import connected_components
from recordstats.llm.tables import broadcast_if_small
from recordstats.session import checkpointed

#: Vectors at home in one block of a cell. A task holds one block and a batch of vectors that may match it.
BLOCK = 2048
#: Pivots of one group and of all groups. They travel with the job, so their number is bounded; where
#: more rows than these can divide share a group, its cells have several blocks.
GROUP_PIVOTS, ALL_PIVOTS = 64, 4096
#: Slack for rounding in the distances that decide where a vector is sent. The join itself has none.
SLACK = 1e-6

DEALT = "group bigint, cell int, block int, visitor boolean, node bigint, copies bigint, vector array<double>"
ARROW_DEALT = pa.schema([
    ("group", pa.int64()), ("cell", pa.int32()), ("block", pa.int32()), ("visitor", pa.bool_()), ("node", pa.int64()),
    ("copies", pa.int64()), ("vector", pa.list_(pa.float64())),
])
FOUND = pa.schema([("node", pa.int64()), ("linked", pa.int64()), ("links", pa.int64())])


def _matrix(column: pa.Array) -> np.ndarray:
    """The unit vectors of a list column whose lists are equally long."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_in_reach(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of every unit vector, and which cells may hold vectors within ``radius`` of it.

    By the triangle inequality a cell is out of reach if its pivot is further than the
    nearest one by more than twice the radius, and also if the plane half-way between both pivots is further than the radius.
    """
    far = np.sqrt(np.maximum(0, 2 - 2 * vectors @ pivots.T))
    home = far.argmin(axis=1)
    nearest = far[np.arange(len(far)), home][:, None]
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    reached = (far - nearest <= 2 * radius + SLACK) & (far**2 - nearest**2 <= 2 * between * radius + SLACK)
    return home, reached


def _spanning_links(match: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the matches connect, at most one per row and column."""
    some_rows, some_columns = match.any(axis=1), match.any(axis=0)
    match, rows, columns = match[np.ix_(some_rows, some_columns)], rows[some_rows], columns[some_columns]
    if not match.size:
        return
    top, low = np.iinfo(np.int64).max, rows
    while True:
        across = np.where(match, low[:, None], top).min(axis=0)
        across = np.minimum(across, columns)
        lower = np.minimum(low, np.where(match, across[None, :], top).min(axis=1))
        if (lower == low).all():
            break
        low = lower
    yield from zip(rows.tolist(), low.tolist())
    yield from zip(columns.tolist(), across.tolist())


def _groups_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each group (the first column) in pieces of at most ``BLOCK`` rows."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            groups = part.column(0).to_numpy()
            for group in np.unique(groups):
                yield int(group), part.take(pa.array(np.flatnonzero(groups == group)))


def shares(home: np.ndarray, reached: np.ndarray, nodes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where vectors go, as (row, cell, block, visitor): each into one block of its home cell, and as a visitor into every block of
    all cells in reach. ``blocks`` is the number of blocks of each cell."""
    own = (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % blocks[home].astype(np.uint64)
    sent, cell = np.nonzero(reached)
    times = blocks[cell]
    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    row = np.concatenate([np.arange(len(home)), np.repeat(sent, times)])
    return row, np.concatenate([home, np.repeat(cell, times)]), np.concatenate([own.astype(int), block]), np.arange(len(row)) >= len(home)


def dealt_to_cells(points: DataFrame, radius: float) -> DataFrame:
    """``points`` (group, node, copies, vector) in the cells and blocks where they are compared, as ``DEALT`` rows.

    The vectors of each cell are counted first, and it gets as many blocks as its own number needs. So a block stays
    near ``BLOCK`` vectors even if one cell holds a whole group.
    """
    sizes = points.groupBy("group").agg(F.count("*").alias("size"))
    total = points.count()
    pivots_due = F.least(F.lit(GROUP_PIVOTS), F.floor(F.col("size") / BLOCK), F.floor(F.col("size") * ALL_PIVOTS / max(total, 1)))
    large = checkpointed(
        sizes.where(F.col("size") > BLOCK).withColumn("pivots", F.greatest(F.lit(1), pivots_due))
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("long"))
    )
    by_chance = Window.partitionBy("group").orderBy(F.xxhash64("node"), "node")
    divided = points.join(broadcast_if_small(large.where("pivots > 1")), "group")
    drawn = divided.withColumn("turn", F.row_number().over(by_chance)).where(f"turn <= {GROUP_PIVOTS} and turn <= pivots")
    pivots: dict[int, list] = {}
    for group, vector in drawn.select("group", "vector").collect():  # at most ALL_PIVOTS
        pivots.setdefault(group, []).append(vector)
    pivots = {group: np.array(v) / np.linalg.norm(v, axis=1, keepdims=True) for group, v in pivots.items()}

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, some in _groups_of(batches):
            cells, counts = np.unique(cells_in_reach(_matrix(some.column(1)), pivots[group], radius)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(cells), pa.int64()), pa.array(cells), pa.array(counts)], ["group", "cell", "n"])

    blocks = {group: np.ones(len(v), int) for group, v in pivots.items()}
    if pivots:
        counted = divided.select("group", "vector").mapInArrow(count_cells, "group bigint, cell bigint, n bigint")
        for group, cell, n in counted.groupBy("group", "cell").agg(F.sum("n")).collect():  # at most ALL_PIVOTS
            blocks[group][cell] = -(-n // BLOCK)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, some in _groups_of(batches):
            home, reached, parts = np.zeros(len(some), int), np.ones((len(some), 1), bool), some.column(4).to_numpy()[:1]
            if group in pivots:
                home, reached = cells_in_reach(_matrix(some.column(3)), pivots[group], radius)
                parts = blocks[group]
            row, cell, block, visitor = shares(home, reached, some.column(1).to_numpy(), parts)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([
                some.column(0).take(row), pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array(visitor),
                *(some.column(i).take(row) for i in (1, 2, 3)),
            ], schema=ARROW_DEALT)

    parts = F.coalesce("blocks", F.lit(1).cast("long"))
    return points.join(broadcast_if_small(large), "group", "left").select("group", "node", "copies", "vector", parts).mapInArrow(deal, DEALT)


def _join_cells(batches: Iterable[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Hold the vectors at home in a block against those sent there, batch by batch."""
    key, home = None, []
    nodes = vectors = links = None

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes), pa.array(links)], schema=FOUND)

    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
        start = 0
        for (*block, visitor), same in groupby(keys):
            part = batch.slice(start, len(list(same)))
            start += len(part)
            if block != key:
                if links is not None:
                    yield counted()
                key, home, links = block, [], None
            if not visitor:
                home.append(part)
                continue
            if links is None:
                if not home:
                    continue
                nodes = np.concatenate([h.column(4).to_numpy() for h in home])
                vectors = np.concatenate([_matrix(h.column(6)) for h in home])
                links = np.concatenate([h.column(5).to_numpy() for h in home]) - 1
            for at in range(0, len(part), BLOCK):
                visitors = part.slice(at, BLOCK)
                others, copies = visitors.column(4).to_numpy(), visitors.column(5).to_numpy()
                match = vectors @ _matrix(visitors.column(6)).T >= least_cosine
                match &= nodes[:, None] != others[None, :]
                links = links + match @ copies
                if found := [(a, b, 0) for a, b in _spanning_links(match, nodes, others) if a != b]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=FOUND)
    if links is not None:
        yield counted()


def near_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least_cosine: float = 0.98
) -> DataFrame:
    """Vectors with a cosine of at least ``least_cosine``, compared where their labels are equal.

    Returns one row per row of ``table``: ``id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to, its own included). A vector that is null,
    zero, or has null or non-finite components links with nothing, nor does one with a null label or null id; vectors of
    different lengths never link. Equal vectors are put together first and count as
    often as they occur. Rows that share an id are one point of the graph. No pair is missed and none is
    below the limit; every vector is at home in one cell, where all that can match it are sent.
    """
    radius = math.sqrt(2 - 2 * least_cosine)
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    rows = checkpointed(rows.withColumn("usable", usable))
    points = checkpointed(
        rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .withColumn("group", F.xxhash64("label", F.size("vector")))
    )

    dealt = dealt_to_cells(points, radius)
    key = ["group", "cell", "block"]
    ordered = dealt.repartition(*key).sortWithinPartitions(*key, "visitor")
    found = checkpointed(ordered.mapInArrow(lambda batches: _join_cells(batches, least_cosine), "node bigint, linked bigint, links bigint"))

    links = found.where("node = linked").groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = connected_components(found.where("node != linked").select("node", "linked"))
    named = (
        points.join(links, "node").join(joined.withColumnRenamed("component", "lowest"), "node", "left")
        .select("label", "vector", "n_links", F.coalesce("lowest", "node").alias("lowest"), F.lit(True).alias("usable"))
    )
    return rows.join(named, ["label", "vector", "usable"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("lowest", "id").alias("component_id")
    )
