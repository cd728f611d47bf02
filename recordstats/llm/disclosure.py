"""Removing personal data: identifiers by their form, and terms that give identifiers away by co-occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordstats.llm.ball_hash import simhash
from recordstats.llm.tables import ROW, broadcast_if_small, numbered
from recordstats.session import checkpointed


class Span(NamedTuple):
    """What was found, from ``start`` to before ``end``, in code points."""

    kind: str
    start: int
    end: int


#: A group that matches marks a hit; otherwise the run is skipped as a whole, so that long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: What counts as a term: a run of letters and digits.
TERM = re.compile(r"[^\W_]+")
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
KINDS = ("email", "ip", "card", "phone", "term")

#: Terms up to this many places from an identifier are held to occur with it.
REACH = 10
#: Texts whose fingerprints differ in at most so many of 64 bits are near copies; they share about five in six shingles.
NEAR_BITS = 12
#: The fingerprints of one pair are compared in this many parts first, so that no task holds those of a very common pair.
PARTS = 1024


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Emails, IP addresses, card numbers and phone numbers, by kind and then place. Kinds may overlap."""
    found = []
    if "@" in text:
        found += [Span("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        parts = ((m, m[0].split(".")) for m in IP.finditer(text) if m[1])
        found += [Span("ip", *m.span()) for m, p in parts if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in p)]
        cards = ((m, _digits(m[0])) for m in CARD.finditer(text))
        found += [Span("card", *m.span()) for m, d in cards if 13 <= len(d) <= 19 and passes_luhn(d)]
        if "+" in text:
            found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def terms_around(text: str, span: Span) -> set[str]:
    """The terms near an identifier."""
    wide = 40 * REACH
    before = [t.lower() for t in TERM.findall(text[max(0, span.start - wide) : span.start])][-REACH:]
    after = [t.lower() for t in TERM.findall(text[span.end : span.end + wide])][:REACH]
    return {t for t in (*before, *after) if not t.isdigit()}


def _name(text: str, span: Span) -> str:
    """The identifier itself, the same however it is written."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _with_terms(text: str, spans: list[Span], terms: set[str]) -> list[Span]:
    """``spans`` and every place of ``terms`` outside them."""
    taken = bytearray(len(text) + 1)
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    places = (m.span() for m in TERM.finditer(text) if m[0].lower() in terms)
    return spans + [Span("term", start, end) for start, end in places if not any(taken[start:end])]


def generalised(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; of overlapping spans, the one that starts first names it."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _terms(text: Column) -> Column:
    """A text's different terms, one row each."""
    return F.explode(F.array_distinct(F.split(F.lower(text), BETWEEN_TERMS)))


def _different(prints: Column, most: int) -> Column:
    """Up to ``most`` of the fingerprints, none a near copy of another."""

    def add(kept: Column, one: Column) -> Column:
        known = F.exists(kept, lambda other: F.bit_count(other.bitwiseXOR(one)) <= NEAR_BITS)
        return F.when((F.size(kept) >= most) | known, kept).otherwise(F.concat(kept, F.array(one)))

    return F.aggregate(prints, F.array().cast("array<bigint>"), add)


def revealing_terms(rows: DataFrame, threshold: float = 0.9, least_texts: int = 3) -> DataFrame:
    """(term): the terms that give an identifier away, by counts over all texts.

    ``rows`` has ``_row`` and ``text``. A term reveals an identifier if their pointwise mutual
    information is at least ``threshold`` of the identifier's information content, which
    knowing the identifier itself would give. They have to occur together in ``least_texts`` different texts, be it in the
    same words each time, as in a signature; copies and near copies of one text are no evidence.
    """

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                text = text.as_py() or ""
                if spans := identifiers(text):
                    mark = simhash(text)
                    mark -= (mark >> 63) << 64
                    pairs = {(_name(text, span), term) for span in spans for term in (*terms_around(text, span), "")}
                    found += ((*pair, mark) for pair in pairs)
            columns = zip(*found) if found else [[]] * 3
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["entity", "term", "print"])

    # the empty term stands for the identifier alone
    pairs = rows.select("text").mapInArrow(near, "entity string, term string, print bigint")
    by_print = pairs.groupBy("entity", "term", "print").agg(F.count("*").alias("n"))
    in_parts = by_print.groupBy("entity", "term", F.pmod("print", F.lit(PARTS)).alias("part")).agg(
        F.sum("n").alias("n"), _different(F.collect_list("print"), least_texts).alias("prints")
    )
    texts = F.size(_different(F.flatten(F.collect_list("prints")), least_texts))
    together = checkpointed(in_parts.groupBy("entity", "term").agg(F.sum("n").alias("both"), texts.alias("texts")))
    alone = together.where("term = ''").select("entity", F.col("both").alias("n_entity"))
    likely = checkpointed(together.where(f"term != '' and texts >= {int(least_texts)}").join(alone, "entity"))
    candidates = broadcast_if_small(checkpointed(likely.select("term").distinct()))
    # counted before the join, so that a term that occurs everywhere is joined once; a semi-join would be moved below the count
    counted = rows.select(_terms(F.col("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n_term = counted.join(candidates, "term")
    total = F.lit(float(rows.count()))
    information = F.ln(F.col("both") * total / (F.col("n_entity") * F.greatest("n_term", "both")))
    content = F.ln(total / F.least("n_entity", total))
    return likely.join(n_term, "term").where((content > 0) & (information >= threshold * content)).select("term").distinct()


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text and replace it by its kind.

    Returns one row per row of ``docs``: ``id``; ``spans``, an array of (kind, start, end) by kind (email, ip, card,
    phone, term) and place; and ``text`` with the spans generalised. Terms that reveal an
    identifier are taken out wherever they occur, also where the identifier itself is absent. A null text counts as
    empty. Repeated rows are cleaned alike.
    """
    rows = numbered(docs).select(ROW, F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    revealing = broadcast_if_small(checkpointed(revealing_terms(rows)))
    hits = rows.select(ROW, _terms(F.col("text")).alias("term")).join(revealing, "term", "left_semi")
    by_row = checkpointed(hits.groupBy(ROW).agg(F.collect_set("term").alias("terms")))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans, texts = [], []
            for text, terms in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                found = identifiers(text)
                found = _with_terms(text, found, set(terms)) if terms else found
                spans.append([span._asdict() for span in found])
                texts.append(generalised(text, found) if found else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(texts, pa.string())], ["id", "spans", "text"])

    known = rows.join(broadcast_if_small(by_row), ROW, "left").select("id", "text", "terms")
    return known.mapInArrow(clean, "id bigint, spans array<struct<kind string, start bigint, end bigint>>, text string")
