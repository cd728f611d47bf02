"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, folder) that works on all rows its predecessor kept; ``folder``
holds the tables of labels. All but the last return rows with the columns of ``docs``. An empty table stays
empty. Columns whose names start with an underscore are reserved for the stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.llm.ball_hash import drop_near_duplicates
from recordstats.llm.content_sort import drop_equal_texts
from recordstats.llm.mixing import mixing_plan, with_copies, word_count
from recordstats.llm.packing import pack_texts
from recordstats.llm.quality_rules import drop_poor_texts
from recordstats.llm.queries import END_ID, GOOD
from recordstats.llm.tables import read_table
from recordstats.session import checkpointed, new_scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality the rules learned from the labels find good; all of them if the labels teach nothing."""
    return drop_poor_texts(docs, read_table(spark, folder, "labels"), GOOD, keep_unjudged=True)


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return drop_equal_texts(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles are linked by steps of at most 2 bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of the sources at 3:1:2 takes them; some repeat, some are left out."""
    size = word_count(F.col("text"))
    sizes = checkpointed(docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")))
    mixed = with_copies(docs, mixing_plan(sizes), size, mix_col="_mix")
    return mixed.withColumn("_mix", F.explode(F.array_repeat(F.lit(True), F.col("_mix.copies")))).drop("_mix")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 4096, one row per piece of a document."""
    pieces = pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equals),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. What a stage returns is stored in the shared
    scratch folder before the next one reads it, so a lost executor never sets the run back by more than a stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
