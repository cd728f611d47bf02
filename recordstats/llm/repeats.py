"""Repeated passages: every long byte string that occurs twice anywhere, by building a suffix order column by column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.llm.tables import ROW, numbered
from recordstats.session import checkpointed

#: Length of the strings whose hash picks an anchor in each window; a power of two.
CORE = 64
#: Different contexts of one anchor that a task orders together; more are dealt into pairs of parts.
GROUP = 100_000
#: Contexts that a task gathers from small groups before it orders them at once.
GATHERED = 20_000

ANCHORS = f"{ROW} bigint, core bigint, context bigint, at int, before int, after int"


def core_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``CORE`` bytes in a row, built by doubling the length."""
    hashes, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < CORE:
        hashes = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        length *= 2
    return hashes


def anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(core hash, place, first window, last window) of the anchors of a text of at least ``window`` bytes.

    The anchor of a window is the core in it with the smallest hash, the
    leftmost of equals. So it depends on the window's bytes alone, and equal windows have it at the same place.
    """
    hashes = core_hashes(data)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = window - CORE + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - window + 1
    least = np.minimum(from_here[:windows], to_here[width - 1 : width - 1 + windows])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return hashes[place].view(np.int64), place, first, np.append(first[1:], windows) - 1


def _common_prefixes(texts: list[bytes]) -> np.ndarray:
    """How many bytes each text has in common with the one before it."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    wide = np.zeros((len(texts), int(lengths.max()) + 1), np.uint8)
    for row, text in zip(wide, texts):
        row[: len(text)] = np.frombuffer(text, np.uint8)
    differ = wide[1:] != wide[:-1]
    differ[:, -1] = True
    return np.concatenate(([0], np.minimum(differ.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))))


def repeated_windows(groups: np.ndarray, lefts: list[bytes], rights: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, how far before its anchor the first and the last window start that another one of its group has too (-1: none).

    A context is the text on both sides of an anchor; ``rights`` are sorted
    within each group. Each round inserts one more symbol per context, to the left: a stable sort by the
    new symbols, which are a column of the Burrows-Wheeler transform, gives the order of the longer suffixes,
    and the common prefixes of neighbours follow from those of the round before. Contexts
    that no longer agree with a neighbour back from the anchor leave.
    """
    first, last = np.full(len(lefts), -1), np.full(len(lefts), -1)
    common = _common_prefixes(rights)
    common[np.flatnonzero(groups[1:] != groups[:-1]) + 1] = 0
    left_lengths = np.fromiter(map(len, lefts), np.int64, len(lefts))
    symbols = np.zeros((int(left_lengths.max()) + 1, len(lefts)), np.uint8)
    for i, left in enumerate(lefts):
        symbols[: len(left), i] = np.frombuffer(left, np.uint8)[::-1]
    order = np.arange(len(lefts))
    for inserted in range(len(symbols)):
        best = np.maximum(common, np.append(common[1:], 0))
        hit = order[best >= window]
        first[hit] = inserted
        last[hit] = np.where(last[hit] < 0, inserted, last[hit])
        stays = np.flatnonzero((best >= CORE + inserted) & (left_lengths[order] > inserted))
        if len(stays) < 2:
            break
        by_symbol = np.argsort(symbols[inserted, order[stays]], kind="stable")
        place = stays[by_symbol]
        new = symbols[inserted, order[place]]
        same = np.concatenate(([False], new[1:] == new[:-1]))
        # the common prefix with the new neighbour: the least of all between the two in the old order
        agree = np.cumsum(common < CORE + inserted)
        after = np.flatnonzero(same)
        after = after[agree[place[after - 1]] == agree[place[after]]]
        after = after[np.argsort(-place[after - 1], kind="stable")]
        ranges = np.stack((place[after - 1] + 1, place[after] + 1), axis=1).ravel()
        kept = np.zeros(len(place), np.int64)
        if len(after):
            kept[after] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        order, common = order[place], np.where(kept > CORE + inserted, kept, 0)
    return first, last


def _find_anchors(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(6)]
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer() if text.is_valid else b""
                if len(data := memoryview(data)) < window:
                    continue
                core, place, first, last = anchors(np.frombuffer(data, np.uint8), window)
                before, after = place - first, last + window - place
                context = [xxhash.xxh3_64_intdigest(data[a : b + window], c) for a, b, c in zip(first.tolist(), last.tolist(), before.tolist())]
                made = (np.full(len(core), row), core, np.array(context, np.uint64).view(np.int64), place, before, after)
                for column, values in zip(found, made):
                    column.append(values)
            kinds = [pa.int64()] * 3 + [pa.int32()] * 3
            columns = [pa.array(np.concatenate(c) if c else [], pa.int64()).cast(k) for c, k in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ANCHORS.split(", ")])

    return run


def _cut_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes on both sides of the wanted anchors of each text."""
    for batch in batches:
        cut = []
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            data = text.as_py()
            cut += [(w["core"], w["part"], w["context"], data[w["at"] - w["before"] : w["at"]], data[w["at"] : w["at"] + w["after"]]) for w in wanted]
        kinds = [pa.int64()] * 3 + [pa.binary()] * 2
        columns = zip(*cut) if cut else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["core", "part", "context", "left", "right"])


def _order_contexts(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def ordered(rows: list[tuple]) -> pa.RecordBatch:
            cores, parts, contexts, lefts, rights = zip(*rows)
            change = [a != b for a, b in zip(zip(cores[1:], parts[1:]), zip(cores, parts))]
            first, last = repeated_windows(np.cumsum([0, *change]), lefts, rights, window)
            hit = np.flatnonzero(first >= 0)
            columns = (np.array(cores)[hit], np.array(contexts)[hit], -first[hit], window - last[hit])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["core", "context", "start", "end"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(held) >= GATHERED and row[:2] != held[-1][:2]:
                    yield ordered(held)
                    held = []
                held.append(row)
        if held:
            yield ordered(held)

    return run


def _merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """The maximal runs that a list of intervals covers."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
            data, at, parts = text.as_py(), 0, []
            runs = _merged([f["start"] for f in found or ()], [f["end"] for f in found or ()])
            for start, end in runs:
                parts.append(data[at:start])
                at = end
            spans.append([{"start": start, "end": end} for start, end in runs])
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_kind), pa.array(kept, pa.binary())], ["id", "spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns one row per row of ``docs``: ``id``; ``spans``, the removed runs as (start, end) in UTF-8 bytes; and ``kept``, the
    bytes that remain. All occurrences go, the first one too; strings never cross texts,
    may overlap, and are judged on the input. A null text counts as empty, and texts shorter than the window stay whole.

    Equal windows share an anchor, so each anchor's surroundings can be judged apart. Where they are equal as a whole, a
    count of their hashes settles it; only at the ends of repeats, where they differ, are the bytes put in suffix order.
    """
    if window < 2 * CORE:
        raise ValueError(f"window has to be at least {2 * CORE} bytes")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = numbered(docs).select(ROW, F.col(id_col).cast("long").alias("id"), text.alias("text"))
    found = checkpointed(rows.select(ROW, "text").mapInArrow(_find_anchors(window), ANCHORS))

    key = ["core", "context"]
    counts = found.groupBy(*key).agg(F.count("*").alias("n"))
    open_cores = checkpointed(
        counts.groupBy("core").agg(F.count("*").alias("contexts"), F.min("n").alias("least"))
        .where("contexts > 1 and least = 1").select("core", F.ceil(F.col("contexts") / GROUP).cast("long").alias("parts"))
    )
    # one anchor for each different context; a group of too many goes to every pair of its parts
    one = F.min(F.struct(ROW, "at", "before", "after")).alias("one")
    own, other = F.pmod("context", "parts"), F.col("other")
    wanted = (
        found.join(open_cores, "core").groupBy(*key, "parts").agg(one)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("part", F.least(own, other) * F.col("parts") + F.greatest(own, other))
        .groupBy(F.col(f"one.{ROW}").alias(ROW))
        .agg(F.collect_list(F.struct("core", "part", "context", "one.at", "one.before", "one.after")).alias("wanted"))
    )
    cut = "core bigint, part bigint, context bigint, left binary, right binary"
    contexts = rows.join(wanted, ROW).select("text", "wanted").mapInArrow(_cut_contexts, cut)
    suffixes = contexts.repartition("core", "part").sortWithinPartitions("core", "part", "right")
    at_ends = suffixes.mapInArrow(_order_contexts(window), "core bigint, context bigint, start bigint, end bigint")
    at_ends = checkpointed(at_ends.groupBy(*key).agg(F.min("start").alias("start"), F.max("end").alias("end")))

    whole = counts.where("n > 1").select(*key, F.lit(True).alias("whole"))
    partly = at_ends.withColumn("whole", F.lit(False))
    judged = whole.unionByName(partly, allowMissingColumns=True).groupBy(*key).agg(
        F.max("whole").alias("whole"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    start = F.col("at") + F.when(F.col("whole"), -F.col("before")).otherwise(F.col("start"))
    end = F.col("at") + F.when(F.col("whole"), F.col("after")).otherwise(F.col("end"))
    spans = found.join(judged, key).groupBy(ROW).agg(F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("found"))
    return rows.join(spans, ROW, "left").select("id", "text", "found").mapInArrow(
        _remove, "id bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    )
