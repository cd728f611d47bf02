"""One query per operator, with its production settings, over a folder of Parquet tables."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.llm import (
    ball_hash, content_sort, disclosure, licenses, manifest, metric_join, mixing, packing, phrases, quality_rules, repeats,
    site_templates,
)
from recordstats.llm.tables import read_table
from recordstats.session import checkpointed


#: Documents that score less are rejected.
GOOD = 0.7
#: The id that ends a document in a training sequence.
END_ID = 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how likely its quality is good, from rules learned on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    statistics = quality_rules.text_statistics(F.col("text"))
    stats = checkpointed(docs.select("doc_id", *(column.alias(name) for name, column in statistics.items())))
    ensemble = quality_rules.learn_quality(stats, read_table(spark, folder, "labels"))
    scored = stats.select("doc_id", quality_rules.held_out(F.col("doc_id")).alias("held_out"), ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of at most 4096, one row per piece."""
    docs = read_table(spark, folder, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_texts(docs, tokenizer, END_ID)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all texts equal to it without white space."""
    groups = content_sort.equal_texts(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies it belongs to."""
    return ball_hash.near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words a mix of sources at 3:1:2 takes, repeats counted."""
    docs = read_table(spark, folder, "documents")
    sizes = checkpointed(docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes), F.col("size"), id_col="id")
    taken = F.col("size") * F.col("mix.copies")
    return mixed.select(F.col("id").alias("doc_id"), "size", "mix.source_size", "mix.target", taken.alias("taken"), "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every web page, the text of its article."""
    texts = site_templates.extract_text(read_table(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, where it holds identifiers or terms that give one away."""
    found = disclosure.sanitise(read_table(spark, folder, "documents"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    identifiers = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        F.col("id").alias("doc_id"), number("email"), number("ip"), number("card"), number("phone"),
        F.sha2(told(identifiers), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding, how many others are nearly equal, and the group they form."""
    found = metric_join.near_vectors(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, what is left without the strings of 400 bytes that occur elsewhere too. A character that was cut shows as U+FFFD."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


#: One row in so many is tampered with to test the manifest.
TAMPERED = 5


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its leaf in the hash tree of the whole table and whether it can still be verified after some texts were lower-cased."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    leaf = manifest.row_digest(*fields, F.col("text"))
    found = F.when(chosen, manifest.row_digest(*fields, lowered))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found"))
    siblings = F.transform("witness", lambda side: F.concat(side["before"], side["after"]))
    known = manifest.dataset_manifest(leaves)
    led_to = manifest.folded(F.coalesce("found", "leaf"), F.col("witness"))
    checked = known.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), led_to.alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the licenses it states and how plainly it does so."""
    found = licenses.license_statements(read_table(spark, folder, "documents"))
    phrases_found = F.filter("found", lambda hit: hit["always"])
    starts = F.transform(phrases_found, lambda hit: hit["start"].cast("long"))

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda hit: hit["label"]))), ",")

    plainness = F.coalesce(F.array_max(F.transform("found", lambda hit: hit["priority"])), F.lit(0)) / F.lit(licenses.PLAINEST)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases_found).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases_found).alias("base_labels"), labels(F.col("found")).alias("labels"), plainness.alias("score"),
    )


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """For every language, the 2000 phrases of two or three words that hold together best."""
    return phrases.collocations(read_table(spark, folder, "documents"))
