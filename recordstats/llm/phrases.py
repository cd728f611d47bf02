"""Phrases that recur more often than their parts explain, by relational mining: the occurrences of a length are
joined with their neighbours, counted, and only frequent ones are grown to the next length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordstats.session import checkpointed

#: What ends a piece; no phrase reaches over it.
PIECE_END = r"[.,;:!?\n\x0b\x0c\r]"
#: The language of texts without one.
NO_LANG = "und"
#: Places in the bitmap of frequent phrases that every task gets: 16 MB, whatever the input.
BITMAP_PLACES = 1 << 27
#: Bits by which a hash is turned for each further word, so that the order of the words counts.
TURN = 7
#: Bytes of text that a task takes at a time. Their occurrences take many times as much memory.
BLOCK = 2 << 20
#: Hashes and phrases are counted in this many groups. A task sends all that it has of a group as one row.
GROUPS = 1 << 10
#: Phrases that share a word are looked up in this many parts.
PARTS = 8

#: The score of a cut, in millionths; the product of two counts passes 64 bits.
WIDE = "cast({} as decimal(14, 0))"
SCORE = f"1000000 * {WIDE.format('a')} * {WIDE.format('a')} div ({WIDE.format('l{0}')} * {WIDE.format('r{0}')})"


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """(language, texts) of the rows of one language, at most ``BLOCK`` bytes or one row at a time."""
    for batch in batches:
        for lang in batch.column(0).unique():
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = taken = 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(ends, taken + BLOCK, "right")))
                yield lang.as_py(), texts.slice(start, end - start)
                start, taken = end, ends[end - 1]


def single_words(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, with a line feed where a piece or a text ends. A-Z are lower-cased."""
    cut = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_END, " \n ")
    words = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise(cut, "\n", " "), "\t", " "), " ").flatten()
    return words.filter(pc.not_equal(words, ""))


class Frequent:
    """The frequent phrases of one length as a bitmap of their hashes. It may take a rare phrase for a frequent one, never the reverse."""

    def __init__(self, marks: DataFrame) -> None:
        place = F.pmod("mark", F.lit(BITMAP_PLACES)) + 1
        parts = marks.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
        bits = {number: bitmap for number, bitmap in parts.collect()}
        empty = bytes(4096)
        whole = b"".join(bytes(bits.get(number + 1, empty)) for number in range(BITMAP_PLACES >> 15))
        self.bitmap = marks.sparkSession.sparkContext.broadcast(whole)

    def has(self, marks: np.ndarray) -> np.ndarray:
        place = (marks & np.uint64(BITMAP_PLACES - 1)).astype(np.int64)
        bits = np.frombuffer(self.bitmap.value, np.uint8)
        return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


class Occurrences:
    """The relation of all phrases of one length in some texts: the place of the first word, an id for equal phrases, and a hash.

    It lies in the order of the places. The hash of a phrase follows from those of its words.
    """

    def __init__(self, lang: str, texts: pa.Array) -> None:
        coded = single_words(texts).dictionary_encode()
        self.length, self.words, self.codes = 1, coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.word_marks = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words.cast(pa.binary()).to_pylist()), np.uint64)
        self.places = np.flatnonzero(self.codes != pc.index(self.words, "\n").as_py())
        self.ids = self.codes[self.places]
        self.marks = self.word_marks[self.ids]

    def keep(self, frequent: Frequent) -> None:
        kept = frequent.has(self.marks)
        self.places, self.ids, self.marks = self.places[kept], self.ids[kept], self.marks[kept]

    def grow(self) -> None:
        """Merge join with itself, a word later: a longer phrase needs both phrases in it that are a word shorter."""
        left = np.flatnonzero(self.places[1:] == self.places[:-1] + 1)
        ids = self.ids if self.length == 1 else np.unique(self.ids, return_inverse=True)[1]
        self.places = self.places[left]
        last = self.codes[self.places + self.length]
        self.ids = ids[left] * len(self.words) + last
        marks = self.marks[left]
        self.marks = (marks << np.uint64(TURN) | marks >> np.uint64(64 - TURN)) ^ self.word_marks[last]
        self.length += 1

    def counted(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(phrase, number, hash) of all different phrases."""
        _, first, times = np.unique(self.ids, return_index=True, return_counts=True)
        words = (self.words.take(pa.array(self.codes[self.places[first] + k])) for k in range(self.length))
        return pc.binary_join_element_wise(*words, " "), times, self.marks[first]


def _grown(lang: str, texts: pa.Array, known: list[Frequent]) -> Occurrences:
    """The phrases that are a word longer than the longest ``known`` ones and hold only frequent phrases."""
    found = Occurrences(lang, texts)
    for frequent in known:
        found.keep(frequent)
        found.grow()
    return found


def _starts(groups: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The different values of sorted ``groups``, and where the list of each starts."""
    values, starts = np.unique(groups, return_index=True)
    return values, pa.array(np.append(starts, len(groups)), pa.int32())


def _possible(texts: DataFrame, known: list[Frequent], least: int) -> Frequent:
    """Which phrases, a word longer than the ``known`` ones, can occur ``least`` times: those whose hash does."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            marks = np.sort(_grown(lang, block, known).marks & np.uint64((GROUPS << 32) - 1))
            # more than ``least`` of a kind tell nothing new
            marks = marks[np.append(np.ones(min(least, len(marks)), bool), marks[least:] != marks[:-least])]
            groups, starts = _starts((marks >> np.uint64(32)).astype(np.int32))
            lists = pa.ListArray.from_arrays(starts, pa.array(marks.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(groups), lists], ["part", "marks"])

    sent = texts.mapInArrow(hashes, "part int, marks array<int>").repartition("part")
    marks = sent.select("part", F.explode("marks").alias("mark")).groupBy("part", "mark").agg(F.count("*").alias("n"))
    return Frequent(marks.where(F.col("n") >= least))


def _counted(texts: DataFrame, known: list[Frequent], possible: Frequent | None) -> DataFrame:
    """(lang, phrase, n) of the phrases that are a word longer than the ``known`` ones, only ``possible`` ones if given."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            found = _grown(lang, block, known)
            if possible is not None:
                found.keep(possible)
            phrases, times, marks = found.counted()
            groups = (marks >> np.uint64(32)).astype(np.int32) & (GROUPS - 1)
            order = np.argsort(groups, kind="stable")
            groups, starts = _starts(groups[order])
            lines = pc.binary_join(pa.ListArray.from_arrays(starts, phrases.take(pa.array(order))), "\t")
            numbers = pa.ListArray.from_arrays(starts, pa.array(times[order].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(lines)), pa.array(groups), lines, numbers], ["lang", "part", "phrases", "numbers"])

    sent = texts.mapInArrow(count, "lang string, part int, phrases string, numbers array<bigint>").repartition("lang", "part")
    each = F.explode(F.arrays_zip(F.split("phrases", "\t").alias("phrase"), F.col("numbers").alias("n"))).alias("each")
    rows = sent.select("lang", "part", each).select("lang", "part", "each.phrase", "each.n")
    return rows.groupBy("lang", "part", "phrase").agg(F.sum("n").alias("n")).drop("part")


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> list[DataFrame]:
    """For each length from 1 to ``longest``, (lang, phrase, n) of the phrases of so many words that occur ``least`` times.

    The rarer single words of a language share one row without a phrase. A phrase can only be
    frequent if both phrases that are a word shorter are, so all others are taken out before the join. The
    joined phrases are first counted by a hash, which takes few bytes; those that can be frequent are counted by their words.
    The occurrences are made from the texts each time, as they would take more room than the texts.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(NO_LANG))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    phrase = F.when(F.col("n") >= least, F.col("phrase")).alias("phrase")
    counts = [checkpointed(_counted(texts, [], None).groupBy("lang", phrase).agg(F.sum("n").alias("n")))]
    known = [Frequent(counts[0].where("phrase is not null").select(F.xxhash64("lang", "phrase").alias("mark")))]
    while len(counts) < longest:
        possible = _possible(texts, known, least)
        counts.append(checkpointed(_counted(texts, known, possible).where(F.col("n") >= least)))
        known.append(possible)
    return counts


def _looked_up(phrases: DataFrame, counts: DataFrame, part: Column, words: int, out: str) -> DataFrame:
    """``phrases`` with the count of ``part`` in ``out``. A single word that very many phrases share is spread over ``PARTS``."""
    parts = PARTS if words == 1 else 1
    spread = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    known = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(out), spread.alias("_spread"))
    keyed = phrases.withColumns({"_part": part, "_spread": F.pmod(F.hash("phrase"), F.lit(parts))})
    return keyed.join(known, ["lang", "_part", "_spread"]).drop("_part", "_spread")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, cover_percent: int = 50, most: int | None = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, per language.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and these into words at spaces and tabs. A phrase that occurs ``a``
    times is cut where its parts, with ``l`` and ``r`` occurrences, explain it best: its ``score`` is the
    smallest a * a / (l * r) of all cuts, in millionths, rounded down. Phrases inside a longer one that has at least
    ``cover_percent`` of their occurrences are left out. Returns the ``most`` best of each language (None: all): ``lang``, ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    A null text counts as empty, a null language as ``und``; repeated rows count each time, and ties go to the phrase that occurs more
    often, then to the first in byte order. An empty table gives an empty result. Other columns are not read.
    """
    counts = frequent_phrases(docs, longest, least, text_col, lang_col)
    totals = counts[0].groupBy("lang").agg(F.sum("n").alias("n"))
    counts[0] = counts[0].where("phrase is not null")
    found = None
    for length in range(2, longest + 1):
        phrases = counts[length - 1].withColumnRenamed("n", "a")
        for longer in range(length + 1, longest + 1):
            inner = F.array(*(_words("phrase", at, length) for at in range(longer - length + 1)))
            around = counts[longer - 1].select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
            covered = F.coalesce(F.col("around") * 100 >= F.col("a") * cover_percent, F.lit(False))
            phrases = phrases.join(around, ["lang", "phrase"], "left").where(~covered).drop("around")
        for cut in range(1, length):
            phrases = _looked_up(phrases, counts[cut - 1], F.substring_index("phrase", " ", cut), cut, f"l{cut}")
            phrases = _looked_up(phrases, counts[length - cut - 1], F.substring_index("phrase", " ", cut - length), length - cut, f"r{cut}")
        cuts = [F.struct(F.expr(SCORE.format(k)).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, length)]
        phrases = phrases.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut"))
        found = phrases if found is None else found.unionByName(phrases)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _words(phrase: str, at: int, number: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), at + 1, number), " ")
