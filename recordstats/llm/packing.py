"""Packing tokenized examples into training sequences by vector bin packing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from struct import pack
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.llm.tables import WHITE_SPACE

OUT = "id bigint, start bigint, length bigint, ids binary, loss_tokens bigint, example_tokens bigint, sequence_id bigint, offset bigint"
ARROW_OUT = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in OUT.split(", ")])
#: A demand that fits nowhere.
NEVER = 1e18
#: Words whose ids a task remembers; beyond that it starts anew.
WORDS_KEPT = 1_000_000
#: What may follow a word's last letter or digit and is then always encoded on its own.
TRAILING = ",.;:!?*$#%&|"
#: Signs side by side, which may be one token, and marks that join the letter before them.
SIGNS = bytes(ord("a") if chr(b).isalnum() or chr(b) in WHITE_SPACE else ord("!") for b in range(256))
TOGETHER, MARKS = re.compile(r"[^\w\s][^\w\s]"), re.compile("[\u0300-\u036f]")


class Limits(NamedTuple):
    """What one sequence may hold: tokens, segments (pieces of examples) and tokens that bear loss."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A run of an example's ids. ``loss`` marks those that bear loss."""

    id: int | None
    start: int
    ids: np.ndarray
    loss: np.ndarray
    example_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[:at], loss=self.loss[:at]),
            self._replace(start=self.start + at, ids=self.ids[at:], loss=self.loss[at:]),
        )

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(np.count_nonzero(self.loss))

    def fitting(self, room: np.ndarray) -> int:
        """How many of its first ids fit into ``room``."""
        tokens = min(len(self.ids), int(room[0]))
        bearing = np.flatnonzero(self.loss[:tokens])
        return int(bearing[room[2]]) if len(bearing) > room[2] else tokens


def _cut_to_limits(examples: Iterable[Piece], limits: Limits) -> Iterator[Piece]:
    """Examples that exceed a whole sequence, cut into pieces that do not."""
    for piece in examples:
        while (at := piece.fitting(np.array(limits))) < len(piece.ids):
            first, piece = piece.cut(at)
            yield first
        yield piece


def fill_sequences(examples: Iterable[Piece], limits: Limits, window: int, least_cut: int) -> Iterator[list[Piece]]:
    """Sequences of pieces within ``limits``.

    Of up to ``window`` waiting pieces, the one that fits and whose demands have the
    largest dot product with the room left, both in shares of the limits, comes
    next. So a piece is preferred where it uses what is plentiful. If nothing fits and
    at least ``least_cut`` tokens are free, a waiting piece is cut to fill them.
    """
    coming = _cut_to_limits(examples, limits)
    waiting: list[Piece | None] = [None] * window
    demand = np.full((3, window), NEVER)

    def put(slot: int, piece: Piece | None) -> None:
        waiting[slot] = piece
        demand[:, slot] = piece.demand() if piece else NEVER

    for slot in range(window):
        put(slot, next(coming, None))
    scale = np.array(limits, float) ** 2
    while any(piece is not None for piece in waiting):
        room, held = np.array(limits), []
        while room[0] and room[1]:
            fits = (demand[0] <= room[0]) & (demand[1] <= room[1]) & (demand[2] <= room[2])
            slot = int(np.argmax(np.where(fits, (room / scale) @ demand, -1.0)))
            if fits[slot]:
                piece, after = waiting[slot], next(coming, None)
            else:
                slot = next((i for i, piece in enumerate(waiting) if piece is not None), None)
                if slot is None or room[0] < least_cut or not (at := waiting[slot].fitting(room)):
                    break
                piece, after = waiting[slot].cut(at)
            held.append(piece)
            room -= piece.demand()
            put(slot, after)
        yield held


def _by_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The same ids in sequences whose lengths are powers of two, the longest first."""
    left = sum(len(piece.ids) for piece in pieces)
    pieces = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        held = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            held.append(piece)
            room -= len(piece.ids)
        yield held
        left -= size


def _packed(examples: Iterable[Piece], limits: Limits, window: int, least_cut: int) -> Iterator[pa.RecordBatch]:
    number, rows = TaskContext.get().partitionId() << 40, []
    for filled in fill_sequences(examples, limits, window, least_cut):
        spare = limits.tokens - sum(len(piece.ids) for piece in filled)
        for sequence in [filled] if spare < least_cut else _by_powers_of_two(filled):
            offset = 0
            for piece in sequence:
                size, _, bearing = piece.demand()
                rows.append((piece.id, piece.start, size, piece.ids.tobytes(), bearing, piece.example_tokens, number, offset))
                offset += size
            number += 1
        if len(rows) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_OUT)], schema=ARROW_OUT)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_OUT)], schema=ARROW_OUT)


#: A capital whose lower case ends in a mark, and controls that are white space to Python but signs to the tokenizer.
APART = re.compile("[\u0130\x1c-\x1f]")


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(hidden)) for b in range(256))


class WordIds(dict):
    """The ids of each word as little-endian unsigned 32-bit numbers, encoded when it is first asked for.

    For byte-level tokenizers that lower-case, drop white space, never join
    letters with anything else, and number their merges in order. The vocabulary then serves as byte
    ranks, with a space for the end of a word, which encode letters fastest; all other words go through the tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        end, byte_of = self.tokenizer.model.end_of_word_suffix, {letter: byte for byte, letter in enumerate(_byte_letters())}
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix(end)) + b" " * token.endswith(end): number
            for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items()
        }
        self.letters = Encoding("letters", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self[word] = self._encode_word(word)
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha():
            numbers = self.letters.encode_ordinary(word.lower().decode() + " ")
            return pack(f"<{len(numbers)}I", *numbers)
        text = word.decode()
        stem = text.rstrip(TRAILING)
        if len(stem) < len(text) and stem[-1:].lower().isalnum() and "<" not in text:
            return self[stem.encode()] + self[text[len(stem) :].encode()]
        lower = normalize("NFC", text).lower()
        if lower.isalpha() and max(lower) < "\u0370":  # beyond Latin, letters have more than one way to lower case
            numbers = self.letters.encode_ordinary(lower + " ")
        else:
            numbers = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(numbers)}I", *numbers)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        data = text.encode()
        if text.isascii():
            plain = b"!!" not in data.translate(SIGNS) and b"<" not in data
        else:
            plain = not ("_" in text or "<" in text or APART.search(text) or TOGETHER.search(text) or MARKS.search(text))
        if plain:  # full stops and commas are tokens of their own, and ASCII letters can be lower-cased at once
            data = data.lower().replace(b",", b" , ").replace(b".", b" . ")
        return b"".join(map(self.__getitem__, data.split()))


def pack_texts(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    limits: Limits = Limits(), window: int = 1024, least_cut: int = 32,
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them; every token bears loss.

    Each task packs the documents it reads, so nothing is shuffled and a lost
    executor repeats its own tasks only. Returns one row per piece: ``id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``loss_tokens``, ``example_tokens`` (ids of its whole document), ``sequence_id`` and
    ``offset`` there. Every id is in exactly one piece. A sequence that
    would need ``least_cut`` or more tokens of padding is cut into sequences whose lengths are powers of
    two. A null or blank text is the end id alone; repeated rows are packed as often as they occur.
    ``tokenizer_file`` has to be readable on the executors, and its tokenizer has to drop white space.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_file), pack("<I", end_id)

        def examples() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(words.encode(text.as_py() or "") + end, "<u4")
                    yield Piece(doc_id, 0, ids, np.ones(len(ids), bool), len(ids))

        return _packed(examples(), limits, window, least_cut)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, OUT)


def pack_examples(
    examples: DataFrame, id_col: str = "id", ids_col: str = "ids", loss_col: str = "loss",
    limits: Limits = Limits(), window: int = 1024, least_cut: int = 32,
) -> DataFrame:
    """Pack examples that are token ids already, such as formatted instructions.

    ``ids_col`` is an array of numbers and ``loss_col`` one of booleans that marks the ids that bear loss;
    missing marks count as false. Rows without ids are left out. The result is that of ``pack_texts``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for example_id, ids, marks in zip(*(column.to_pylist() for column in batch.columns)):
                    if ids:
                        loss = np.zeros(len(ids), bool)
                        loss[: len(marks or [])] = [bool(m) for m in marks or []][: len(ids)]
                        yield Piece(example_id, 0, np.array(ids, "<u4"), loss, len(ids))

        return _packed(pieces(), limits, window, least_cut)

    ids = F.col(ids_col).cast("array<bigint>")
    return examples.select(F.col(id_col).cast("long"), ids, F.col(loss_col)).mapInArrow(run, OUT)
