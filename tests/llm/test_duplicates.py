"""Exact, near and passage duplicates and vector groups against brute force on small tables."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from recordstats.llm import components, metric_join
from recordstats.llm.ball_hash import drop_near_duplicates, fingerprint_links, near_duplicates, simhash
from recordstats.llm.components import connected_components
from recordstats.llm.content_sort import drop_equal_texts, equal_texts
from recordstats.llm.metric_join import near_vectors
from recordstats.llm.repeats import remove_repeats
from recordstats.llm.tables import numbered

DOCS = "doc_id bigint, text string, id string, _row int"


def _components(nodes, links):
    """The smallest node each one is linked to, by merging sets."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return lowest


def _texts():
    """Made up: nulls, blanks, copies in many spacings, one text with very many copies and a very long one."""
    texts = [None, "", " \n\t", "a b", "ab", " a\x0bb ", "a b", "é b", "long " * 40_000, "A b"]
    return [(i, t, "x", 0) for i, t in enumerate(texts + ["copy of one"] * 300 + [f"text {i}" for i in range(50)])]


def test_equal_texts_match_grouping_by_content(spark):
    rows = _texts()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, g in groups.items() for _, i in g
    }
    docs = spark.createDataFrame(rows, DOCS).drop("_row").repartition(7)
    found = equal_texts(docs).select("id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_repeated_ids_and_null_ids_keep_one_row(spark, tmp_path):
    rows = [(1, "a", "x", 0), (1, "a", "x", 0), (None, "a ", "x", 0), (None, None, "x", 0)]
    spark.createDataFrame(rows, DOCS).drop("_row").coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = [r.text for r in drop_equal_texts(docs).collect()]
    assert len(kept) == 2 and set(kept) == {"a ", None}
    assert drop_equal_texts(docs).columns == docs.columns


@pytest.mark.parametrize("find", [equal_texts, near_duplicates, remove_repeats])
def test_empty_table_gives_empty_result(spark, find):
    assert find(spark.createDataFrame([], DOCS).drop("_row")).count() == 0


def test_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_simhash_counts_repeats_and_short_texts():
    import xxhash

    assert simhash(None) == simhash(" \t") == 0
    assert simhash("One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    words = "a b c a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash(" ".join(words)) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_links_reach_all_pairs_within_the_radius(spark):
    draw = random.Random(3)
    prints = {0, (1 << 63) | 1}
    for _ in range(40):
        one = draw.getrandbits(64)
        prints |= {one, one ^ 1 << draw.randrange(64), one ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)}
        prints.add(one ^ 7)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print bigint"))
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links.collect())
    found = dict(connected_components(links).collect())
    assert {p: found.get(p, p) for p in signed} == _components(signed, pairs)


def test_near_duplicates_name_the_smallest_id(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, text), (4, text.upper()), (5, text + " end"), (7, None), (8, " "), (6, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    prints = {i: simhash(t) for i, t in rows}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    found = {r.id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], low) for i, low in _components(prints, close).items()}
    docs.write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    assert drop_near_duplicates(stored).count() == len({c for _, c in found.values()})


@pytest.mark.parametrize("hubs", [components.HUBS, 10])
def test_components_of_a_long_path_and_a_hub(spark, monkeypatch, hubs):
    monkeypatch.setattr(components, "HUBS", hubs)  # with 10, the hub is joined apart from the path
    path = [(i, i + 1) for i in range(200)]
    hub = [(1000, i) for i in range(1001, 1300)]
    links = [*path, *hub, (5000, 5000), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + draw.normal(size=8) * 0.12).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(20)]
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [math.inf] * 8, [], [1.0, 2.0]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:420]}
    label = {i: k for i, _, k in rows}
    close = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    lowest = _components([r[0] for r in rows], close)
    degree = {i: 0 for i in lowest}
    for a, b in close:
        degree[a] += 1
        degree[b] += 1
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert {tuple(r) for r in found.collect()} == {(i, degree[i], lowest[i]) for i in lowest}


def test_vectors_are_dealt_to_every_cell_in_reach():
    from recordstats.llm.metric_join import cells_in_reach

    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(60, 6))[draw.integers(0, 60, 600)] + draw.normal(size=(600, 6)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    home, reached = cells_in_reach(vectors, vectors[:12], math.sqrt(2 - 2 * 0.98))
    for a, b in zip(*np.nonzero(vectors @ vectors.T >= 0.98)):
        assert reached[a, home[b]]


def test_a_crowded_cell_is_split_into_blocks(spark, monkeypatch):
    """Nearly all vectors lie around one point, so one cell holds them; small blocks stand in for a large table."""
    monkeypatch.setattr(metric_join, "BLOCK", 32)
    draw = np.random.default_rng(9)
    vectors = np.concatenate([draw.normal(size=6) + draw.normal(size=(500, 6)) * 0.08, draw.normal(size=(140, 6))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points = spark.createDataFrame([(1, i, 1, v.tolist()) for i, v in enumerate(unit)], "group bigint, node bigint, copies bigint, vector array<double>")
    dealt = metric_join.dealt_to_cells(points, math.sqrt(2 - 2 * 0.98)).where("not visitor").groupBy("cell", "block").count().collect()
    assert sum(r["count"] for r in dealt) == 640 and max(r["count"] for r in dealt) < 64 and len({r.cell for r in dealt}) > 5
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    close = unit @ unit.T >= 0.98
    lowest = _components(range(640), [(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(close))) if a < b])
    assert {tuple(r) for r in near_vectors(table).collect()} == {(i, int(close[i].sum()) - 1, lowest[i]) for i in range(640)}


def test_removed_bytes_match_brute_force(spark):
    window, draw = 130, random.Random(11)
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared = [letters(n) for n in (120, 128, 140, 300, 500)]
    texts = [None, "", "short", "z" * 400, shared[3] + "x" + shared[3]]
    texts += [letters(draw.randrange(200)) + draw.choice(shared) + letters(draw.randrange(200)) for _ in range(60)]
    texts += [texts[9]] * 5
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for at in range(len(d) - window + 1):
            seen.setdefault(d[at : at + window], []).append((i, at))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at : at + window] = True
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2), window=window)
    rows = {r.id: r for r in found.collect()}
    for i, d in enumerate(data):
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(d, gone[i]) if not g)
        assert sum(s.end - s.start for s in rows[i].spans) == gone[i].sum()
        assert len(rows[i].spans) == np.count_nonzero(np.diff(np.concatenate(([0], gone[i]))) == 1)


@pytest.mark.parametrize("derived", [False, True])
def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path, derived):
    spark.range(4000).repartition(5).write.option("parquet.block.size", 2048).parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    rows = numbered(docs.where("id >= 0") if derived else docs)
    split, found = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(split)
    try:
        for size in ("1g", "2k"):
            spark.conf.set(split, size)
            found.append({r.id: r._row for r in rows.select("*").collect()})
    finally:
        spark.conf.set(split, before)
    assert found[0] == found[1] and len(set(found[0].values())) == 4000
