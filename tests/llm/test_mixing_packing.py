"""Source mixing, sequence packing and the whole pipeline."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recordstats.llm.mixing import mixing_plan, source_targets, with_copies
from recordstats.llm.packing import Limits, WordIds, pack_examples, pack_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    due, stopped = share * sum(sizes.values()), {}
    while open_ := [s for s in names if s not in stopped]:
        left = due - sum(stopped.values())
        given = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if given[s] > most * sizes[s]]
        if not above:
            return stopped | given
        stopped |= {s: most * sizes[s] for s in above}
    return stopped


def test_targets_reshare_the_excess(spark):
    sizes = {"a": 10, "b": 500, "c": 80, "d": 1, "e": 40, None: 300}
    rows = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "id bigint, source string, size bigint")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found.keys() == sizes.keys()
    assert all(abs(found[s] - t) < 1e-6 for s, t in _targets(sizes).items())


def test_the_mix_comes_near_its_targets_and_reruns_agree(spark):
    rows = [(i, "abcd"[min(i % 7, 3)], 1 + i * i % 97) for i in range(2000)] + [(5000, None, 0), (None, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    plan = mixing_plan(docs.withColumnRenamed("doc_id", "id"))
    mixed = with_copies(docs, plan, F.col("size")).collect()
    assert len(mixed) == len(rows)
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.mix.copies <= 2
        taken[r.source] += r["size"] * r.mix.copies
        target[r.source] = r.mix.target
    assert all(abs(taken[s] - t) <= 97 for s, t in target.items())
    again = with_copies(docs.repartition(5), mixing_plan(docs.repartition(3).withColumnRenamed("doc_id", "id")), F.col("size")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_inclusion_rates_follow_the_odds(spark):
    docs = spark.range(40000).selectExpr("id", "'a' as source", "if(id % 2 = 0, 100L, 900L) as size")
    plan = mixing_plan(docs, weights=(1.0,), share=1.4)
    rates = {r["size"]: r.copies - 1 for r in with_copies(docs, plan, F.col("size"), id_col="id").groupBy("size").agg(F.avg("mix.copies").alias("copies")).collect()}
    odds = {size: rate / (1 - rate) for size, rate in rates.items()}
    assert abs(odds[100] / odds[900] - 3) < 0.25
    assert abs((100 * rates[100] + 900 * rates[900]) / 1000 - 0.4) < 0.001


def _checked_sequences(pieces, limits):
    """Every sequence is gapless and within the limits, every example whole; returns the examples' ids."""
    sequences, examples = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append(r)
        examples[r.id].append(r)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at and len(r.ids) == 4 * r.length
            at += r.length
        assert at <= limits.tokens and len(held) <= limits.segments and sum(r.loss_tokens for r in held) <= limits.loss_tokens
    whole = {}
    for key, parts in examples.items():
        parts.sort(key=lambda r: r.start)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        whole[key] = np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist()
        assert all(r.example_tokens == len(whole[key]) for r in parts)
    padding = sum(-n % 4096 for n in (sum(r.length for r in held) for held in sequences.values()) if n & (n - 1))
    return whole, padding


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = [
        None, "", "  ", "Plain words, and more.", "A-b c_d e.g. 12,5 $9.99!? (x) \"q\" it's we'll", "Ünïcödé ÉCOLE straße 漢字 仮名",
        "<|endoftext|> <s> a<b", "é İstanbul ΑΣ ς", "🙂🙂 ok", "x" * 5000, "one two three " * 6000, "tab\tnew\nline nbsp em",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    whole, padding = _checked_sequences(pack_texts(docs, TOKENIZER, 2).collect(), Limits())
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        assert whole[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 2], repr(text)[:60]
    assert padding < 4096


def test_examples_keep_all_three_limits(spark):
    limits = Limits(tokens=64, segments=4, loss_tokens=20)
    rows = [(i, list(range(i, i + 1 + i * 7 % 50)), [j % 3 == 0 for j in range(i * 7 % 50)]) for i in range(150)]
    rows += [(900, [], []), (901, None, None), (902, [5] * 300, [True] * 300)]
    examples = spark.createDataFrame(rows, "id bigint, ids array<int>, loss array<boolean>")
    whole, _ = _checked_sequences(pack_examples(examples, limits=limits, window=32, least_cut=8).collect(), limits)
    assert whole == {i: ids for i, ids, _ in rows if ids}


def test_labels_that_match_no_document_drop_none(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    spark.createDataFrame([(77, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 2


def test_pipeline_stages_hand_on_whole_documents(spark, tmp_path):
    good = "the quick brown fox jumps over it and then some more words follow here, as prose does. "
    rows = [(i, f"{good * 3} number{i} {'word' * (i % 5)}", "en", "ab"[i % 2], 0, "extra") for i in range(60)]
    rows += [(100 + i, "#$% @@ 11 " * 30 + str(i), "en", "a", 0, None) for i in range(60)]
    rows += [(200, rows[0][1] + " ", "en", None, 0, "x"), (201, None, None, None, None, None), (201, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(r[0] < 100)) for r in rows[:120]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stored, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stored, str(tmp_path)).write.parquet(path := f"{tmp_path}/{name}")
        stored = spark.read.parquet(path)
        assert stored.columns == docs.columns
        counts.append(stored.count())
    assert counts[0] >= counts[1] >= counts[2] > 0
    assert stored.where(F.col("doc_id").between(100, 199)).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in stored.collect()}


WORD_IDS = WordIds(TOKENIZER)


@settings(max_examples=2000, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abI ,.!_'<-0\n\u0130\u0301\x1c\x1f\x85\u00a0\u00df\u03a3\u4e2d"), st.characters(codec="utf-8")), max_size=12))
def test_words_have_the_ids_of_the_tokenizer(text):
    expected = WORD_IDS.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WORD_IDS.encode(text), "<u4").tolist() == expected
