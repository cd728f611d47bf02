"""Near duplicates by SimHash: fingerprints a few bits apart meet at a variant between them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordstats.llm.components import connected_components
from recordstats.llm.tables import ROW, numbered, without_rows
from recordstats.session import checkpointed

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Shingles hashed and counted at a time, so that a very long text needs no more memory than this many.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are what ASCII white space separates. A bit
    is set if it is set in over half of the shingles' XXH64 hashes. A text with
    fewer words than a shingle is one shingle; a null or blank one gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _variants(print_col: Column, bits: int) -> Column:
    """All fingerprints that differ from ``print_col`` in at most ``bits`` bits."""
    masks = [sum(1 << b for b in flipped) for n in range(bits + 1) for flipped in combinations(range(BITS), n)]
    return F.array(*(print_col.bitwiseXOR(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m)) for m in masks))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(low, high): links that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct fingerprints in ``print``. Each emits all variants
    within half the radius; two fingerprints within the radius share one.
    Those that share a variant are all within the radius of each other, and
    there are at most as many as a ball has points, so each is linked to the
    smallest of them alone: no pair is lost to the components.
    """
    if max_bits % 2:
        raise ValueError("max_bits has to be even, so that the ball has half the radius")
    balls = prints.select("print", F.explode(_variants(F.col("print"), max_bits // 2)).alias("variant"))
    met = balls.select(F.min("print").over(Window.partitionBy("variant")).alias("low"), F.col("print").alias("high"))
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    return met.where((F.col("low") != F.col("high")) & (apart <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``id``; ``fingerprint``, 16 lowercase
    hex digits; ``component_id``, the smallest id that can be reached. Copies
    share a fingerprint and are put together before anything is compared, so
    a text with very many copies costs as much as one. Null and blank texts have
    fingerprint 0 and link like any other. Rows with a null id are
    compared too, but their id names no component unless nothing else is in it.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = checkpointed(texts.mapInArrow(hashed, "id bigint, print bigint"))
    prints = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    linked = connected_components(fingerprint_links(prints, max_bits))
    grouped = checkpointed(prints.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    ))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("print", "component_id")
    return rows.join(named, "print").select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the first row of each group of near duplicates. Ids play no part."""
    rows = numbered(docs)
    groups = near_duplicates(rows, ROW, text_col, shingle_words, max_bits)
    return without_rows(rows, groups.where("id != component_id").select(F.col("id").alias(ROW)))
