"""Phrases, license statements and the hash tree against brute force on small tables. All texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordstats.llm.licenses import KEYWORDS, PHRASES, RULES, license_statements
from recordstats.llm.manifest import dataset_manifest, folded, row_digest
from recordstats.llm.phrases import Occurrences, _blocks, collocations
from recordstats.session import shared_scratch

DOCS = "doc_id bigint, source string, lang string, text string, phrase string, row string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def best_phrases(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i : i + k]) for k in (1, 2, 3) for i in range(len(piece) - k + 1))
    found = set()
    for lang, f in counts.items():
        around = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for inner in (p[:2], p[1:]):
                    around[inner] = max(around[inner], a)
        kept = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (around[p] and 100 * around[p] >= 50 * a):
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)}
    return found


def test_phrases_match_counting_everything(spark):
    draw = random.Random(5)
    words = ["new", "York", "city", "of", "the", "é", "a\x00b", "x", "İt", " "]
    texts = [" ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n", "\t", "  "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", ",", "\n", "new york " * 30_000] + ["same words here"] * 40
    rows = [(i, "s", draw.choice(["en", "de", None, "und"]), t, "p", "r") for i, t in enumerate(texts)]
    found = {tuple(r) for r in collocations(spark.createDataFrame(rows, DOCS), most=50).collect()}
    assert found == best_phrases([(r[2], r[3]) for r in rows], 10, 50)


def test_phrase_mining_takes_little_memory_for_many_texts_at_once():
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(5000)]
    texts = ["short"] * 3000 + [" ".join(draw.choices(words, k=2000)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.repeat("en", len(texts)), pa.array(texts)], ["lang", "text"])
    tracemalloc.start()
    try:
        found = sum(len(Occurrences(lang, block).places) for lang, block in _blocks([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 3000 + 1000 * 2000
    assert most < 2 * batch.nbytes


def test_phrase_mining_stores_counts_but_no_copy_of_the_texts(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(50)]
    rows = [(i, "s", "en", " ".join(draw.choices(words, k=200)), "p", "r") for i in range(2000)]
    scratch = Path(shared_scratch(spark).removeprefix("file:"))
    before = set(scratch.rglob("*"))
    assert collocations(spark.createDataFrame(rows, DOCS)).count() == 2000
    stored = sum(f.stat().st_size for f in scratch.rglob("*") if f not in before and f.is_file())
    assert 0 < stored < sum(len(r[3]) for r in rows) / 10


@pytest.mark.parametrize("operator", [
    collocations, license_statements, lambda docs: dataset_manifest(docs.select("doc_id", "source", row_digest(F.col("text")).alias("leaf")))
])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_rules_are_many_and_have_their_keyword():
    assert len(RULES) > 300 and len({(r.pattern, r.label) for r in RULES}) == len(RULES)
    assert all(re.match(r"[a-z0-9]+(?=[ (]|$)", r.pattern) for r in RULES)
    assert all(k == k.lower() for k in KEYWORDS)


def test_always_reported_phrases_match_brute_force(spark):
    draw = random.Random(2)
    parts = ["Under the MIT License", "apache-license; VERSION 2", "cc by", "nc", "CC BY-NC 4.0", "the", "under", "é", "license", "ſ", "\x7f"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(300)]
    texts += [None, "", " .", "cc by nc " * 20_000, "cc by nc"]
    rows = [(i % 200, "s", "en", t, "p", "r") for i, t in enumerate(texts)]
    found = Counter()
    for r in license_statements(spark.createDataFrame(rows, DOCS)).collect():
        found[r.id, r.n_words, tuple(sorted((h.start, h.end, h.label) for h in r.found if h.always))] += 1
    expected = Counter()
    for i, _, _, text, _, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hits = [(at, at + len(p.split()), k) for p, k in PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        expected[i, len(words), tuple(sorted(hits))] += 1
    assert found == expected


@pytest.mark.parametrize("text, labels", [
    ("GNU Lesser General Public License v2.1", ["lgpl-2"]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3"]),
    ("Licensed under the terms of the Mozilla Public License, v. 2.0.", ["mpl-2"]),
    ("licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa", "cc-by-nc"]),
    ("The license of a driver was taken under the bridge by a mit student", []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit-text"]),
])
def test_inner_statements_are_dropped(spark, text, labels):
    row = license_statements(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [h.label for h in row.found] == labels


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and, for each, the other nodes of its run on every level."""
    proofs, at = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16
            proofs[i] += "".join(nodes[run * 16 : place] + nodes[place + 1 : run * 16 + 16])
            at[i] = run
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_every_row_leads_to_the_root(spark):
    sizes = {None: 1, "": 16, "b": 17, "é": 5000, "a": 2, **{f"s{i}": 1 for i in range(20)}}
    rows = [(None if i % 50 == 7 else i // 2, source, "en", f"text {i % 11}", "p", "r") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS).repartition(9)
    leaves = docs.select("doc_id", "source", "phrase", "row", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    siblings = F.array_join(F.transform("witness", lambda w: F.concat(w["before"], w["after"])), "")
    known = dataset_manifest(leaves)
    assert known.columns == [*leaves.columns, "subroot", "root", "witness"]
    found = known.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof"), folded(F.col("leaf"), F.col("witness")).alias("led_to")).collect()
    trees = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = [(i is not None, i or 0, digest("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, t)))) for i, s, _, t, _, _ in rows if s == source]
        own = sorted(own)
        trees.append((own, *tree([leaf for *_, leaf in own])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    expected = Counter((i if real else None, leaf, sub, root, p + top, root) for (own, sub, proofs), top in zip(trees, tops) for (real, i, leaf), p in zip(own, proofs))
    assert Counter(map(tuple, found)) == expected


def test_a_changed_row_leads_elsewhere(spark):
    leaves = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    wrong = folded(F.sha2(F.lit("tampered"), 256), F.col("witness"))
    assert dataset_manifest(leaves).where(wrong == F.col("root")).count() == 0
