"""Exact duplicates by sorting contents: equal texts end up next to each other."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.llm.tables import ROW, broadcast_if_small, numbered, without_rows, without_white_space
from recordstats.session import checkpointed

#: Splitters compare this many leading characters and a hash, so that the sample the driver gets stays small.
SPLITTER_CHARS = 32

OUT = f"id bigint, {ROW} bigint, keep bigint, chars bigint, size bigint, digest binary, part int, head boolean, edge boolean"
ARROW_OUT = pa.schema([
    ("id", pa.int64()), (ROW, pa.int64()), ("keep", pa.int64()), ("chars", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()),
    ("part", pa.int32()), ("head", pa.bool_()), ("edge", pa.bool_()),
])
ROWS_OUT = 10_000


def _runs(rows: Iterable[tuple]) -> Iterator[tuple[bytes, int, list[tuple[int, int]]]]:
    """(digest, characters of the first row, its id and row number and those after it) of each run of neighbours with equal content."""
    for content, run in groupby(rows, key=lambda row: row[1]):
        _, _, chars, *first = next(run)
        yield hashlib.sha256(content).digest(), chars, [tuple(first), *(row[3:] for row in run)]


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a sorted partition. Runs that may go on in the partition before or after are marked ``edge``."""
    part, out = TaskContext.get().partitionId(), []
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def told(runs: list, edge: bool) -> None:
        for digest, chars, ids in runs:
            out.extend((i, row, ids[0][0], chars, len(ids), digest, part, not at, edge) for at, (i, row) in enumerate(ids))

    def batch() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(ARROW_OUT)
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_OUT)], schema=ARROW_OUT)
        out.clear()
        return made

    held, first = None, True
    for _, same_key in groupby(rows, key=lambda row: row[0]):
        if held is not None:
            told(held, first)
            first = False
            if len(out) >= ROWS_OUT:
                yield batch()
        held = list(_runs(same_key))
    if held is not None:
        told(held, True)
    yield batch()


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are equal once ASCII white space is deleted, and which one of each group stays.

    Sampled splitters deal the contents into ranges, each range is sorted (on
    disk if it is large), and every text is compared in full with its
    neighbour. Ids take part in the order, so a text with very many copies is
    spread over several ranges; the few runs that touch the end of a range,
    two per range, are then put together.

    Returns one row per row of ``docs``: ``id``; ``_row``, the row number if ``docs`` is ``numbered``; ``keep_id``, the id of the
    row that stays: of equal texts the one with the most characters, then the
    smallest id; ``group_size``; ``kept``, true for exactly one row of a group
    even where ids repeat; and ``text_sha256`` of the content without white space.
    A null text counts as empty. A null id comes after all others. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("chars"),
        without_white_space(F.col(text_col)).alias("content"),
        (F.col(ROW) if ROW in docs.columns else F.lit(None)).cast("long").alias(ROW),
    ).select("id", ROW, "chars", "content", F.substring("content", 1, SPLITTER_CHARS).alias("start"), F.xxhash64("content").alias("mark"))
    by_key = ["start", "mark"]
    by_rank = [F.desc("chars"), F.asc_nulls_last("id")]
    ranges = rows.repartitionByRange(*by_key, *by_rank).sortWithinPartitions(*by_key, "content", *by_rank)
    runs = ranges.select("mark", F.col("content").cast("binary"), "chars", "id", ROW).mapInArrow(_compare_neighbours, OUT)
    runs = checkpointed(runs)

    split = (
        runs.where("edge and head")
        .groupBy("digest")
        .agg(
            F.min(F.struct(-F.col("chars"), F.col("keep").isNull(), "keep", "part")).alias("best"),
            F.sum("size").alias("total"),
        )
        .select("digest", F.col("best.keep").alias("best_keep"), F.col("best.part").alias("best_part"), "total")
        .withColumn("edge", F.lit(True))
    )
    whole = F.col("total").isNull()
    return runs.join(broadcast_if_small(split), ["digest", "edge"], "left").select(
        "id",
        ROW,
        F.when(whole, F.col("keep")).otherwise(F.col("best_keep")).alias("keep_id"),
        F.when(whole, F.col("size")).otherwise(F.col("total")).alias("group_size"),
        (F.col("head") & (whole | (F.col("part") == F.col("best_part")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``equal_texts`` keeps."""
    rows = numbered(docs)
    return without_rows(rows, equal_texts(rows, id_col, text_col).where("not kept"))
