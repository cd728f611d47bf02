"""A search index over text lines: for each word, the documents and lines that hold it, stored so that one word
can be read alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.operators.text import tokenize
from recordstats.session import checkpointed
from recordstats.sources.sinks import write_table

#: Folders that the words of an index are dealt into.
BUCKETS = 64


def postings(lines: DataFrame) -> DataFrame:
    """``(word, source, n, line_ids, weight)``: one row per word and document that holds it.

    ``n`` is the number of occurrences, ``line_ids`` are the lines that hold the word, each once. ``weight`` is n times the
    logarithm of how many times rarer than the documents those with the word are, so a word of every document weighs nothing.

    Occurrences are counted per line first. A word that is in every line is gathered per document only.
    """
    per_line = tokenize(lines, keep=("line_id", "source"), with_position=False).groupBy("word", "source", "line_id").agg(F.count("*").alias("n"))
    held = checkpointed(per_line.groupBy("word", "source").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_id")).alias("line_ids")))
    sources = lines.select("source").distinct().count()
    per_word = held.groupBy("word").agg(F.count("*").alias("sources"))
    rarity = F.ln(F.lit(float(sources)) / F.col("sources"))
    return held.join(per_word, "word").select("word", "source", "n", "line_ids", (F.col("n") * rarity).alias("weight"))


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_index(lines: DataFrame, path: str, buckets: int = BUCKETS) -> str:
    """Store the postings of ``lines`` in the new folder ``path``, which appears once the index is whole.

    Words are dealt into ``buckets`` folders and sorted within their files. The postings of a
    word with very many documents are spread over several files of its folder.
    """
    dealt = postings(lines).withColumn("bucket", _bucket(F.col("word"), buckets))
    ordered = dealt.repartitionByRange("bucket", "word", "source").sortWithinPartitions("bucket", "word", "source")
    return write_table(ordered, path, partition_by=["bucket"])


def look_up(spark: SparkSession, path: str, words: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """The stored postings of ``words``. Only the folders of these words are read, and in them only the row groups that can hold one."""
    index = spark.read.parquet(path)
    places = spark.range(1).select(*(_bucket(F.lit(word), buckets) for word in words)).first() if words else ()
    return index.where(F.col("bucket").isin(*places) & F.col("word").isin(*words)).drop("bucket")


def search(spark: SparkSession, path: str, words: Sequence[str], k: int = 10, buckets: int = BUCKETS) -> DataFrame:
    """``(source, words, weight)``: the ``k`` documents in which ``words`` weigh most, heaviest first, ties by source."""
    found = look_up(spark, path, words, buckets).groupBy("source").agg(F.count("*").alias("words"), F.sum("weight").alias("weight"))
    return found.orderBy(F.desc("weight"), "source").limit(k)
