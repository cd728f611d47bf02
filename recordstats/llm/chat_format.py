"""Chat formatting on token level: segments are encoded on their own and joined by reserved ids."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tiktoken import Encoding

#: How the rank files of the byte-level vocabularies split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Reserved ids come right after the vocabulary, in this order, and are written as these strings.
TURN, TEXT, END = range(3)
WRITTEN = ("<s>", "\n", "</s>")
#: Strings that steer this or another common template. Inside a text they are escaped.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BREAK = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))

FORMATTED = "conv_id bigint, turn bigint, ids array<int>, loss array<boolean>, formatted string"
READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """``text`` with one more backslash after the first character of every control string.

    Strings that look escaped already get one more as well, so ``unescape`` gives back any text.
    """
    return BREAK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return BREAK.sub(lambda m: m[0][:-1] if len(m[0]) > 1 else m[0], text)


def load_encoding(ranks_file: str) -> Encoding:
    """The byte-level encoding of a rank file. It has no special tokens, so no text can make a reserved id."""
    from tiktoken import Encoding

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def assemble(encoding: Encoding, role: str, text: str, bears_loss: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one turn: role and text encoded separately, with reserved ids around them.

    The mask is the prefix sum of +1 at the text's first id and -1 behind the end mark, which is learned too.
    """
    first = encoding.max_token_value + 1
    role_ids, text_ids = (encoding.encode_ordinary(escape(part)) for part in (role, text))
    ids = np.array([first + TURN, *role_ids, first + TEXT, *text_ids, first + END], np.int32)
    steps = np.zeros(len(ids) + 1, np.int8)
    if bears_loss:
        steps[len(role_ids) + 2] = 1
        steps[-1] = -1
    return ids, steps.cumsum()[:-1].astype(bool)


def split_turn(encoding: Encoding, ids: np.ndarray) -> tuple[str, str]:
    """Role and text of a turn, read from its ids."""
    first = encoding.max_token_value + 1
    middle = int(np.argmax(ids == first + TEXT))
    return tuple(unescape(encoding.decode(part.tolist(), errors="strict")) for part in (ids[1:middle], ids[middle + 1 : -1]))


def format_turns(turns: DataFrame, ranks_file: str, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Token ids, loss mask and written form of every row of a table of conversation turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. A conversation is
    its turns one after another, so even one with very many is never put together in one row. Null roles and
    texts count as empty. Repeated rows are formatted as often as they occur. ``ranks_file`` has to be readable on the executors.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            ids, loss, written = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                made, mask = assemble(encoding, role or "", text or "", role in loss_roles)
                ids.append(made), loss.append(mask)
                written.append(f"{WRITTEN[TURN]}{escape(role or '')}{WRITTEN[TEXT]}{escape(text or '')}{WRITTEN[END]}")
            arrays = [pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_())), pa.array(written, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], ["conv_id", "turn", "ids", "loss", "formatted"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(run, FORMATTED)


def read_conversations(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """What the token ids of every conversation say, as counts and digests, to hold against its source.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of every turn; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; and ``formatted_chars``. Turns are read in
    order, equal turn numbers in order of their written form, one at a time: a long conversation needs no more memory than a short one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        first = encoding.max_token_value + 1
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), batch.column(4).to_pylist()))
        read = []
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            count = loss_chars = chars = 0
            said, learned = hashlib.sha256(), hashlib.sha256()
            for _, ids, loss, written in turns:
                ids, loss = (x.values.to_numpy(zero_copy_only=False) for x in (ids, loss))
                role, text = split_turn(encoding, ids)
                said.update(f"{role}\n{text}\n".encode())
                under = unescape(encoding.decode(ids[loss & (ids < first)].tolist(), errors="strict"))
                learned.update(under.encode())
                count, loss_chars, chars = count + 1, loss_chars + len(under), chars + len(written)
            read.append((conv_id, count, said.hexdigest(), loss_chars, learned.hexdigest(), chars))
            if len(read) >= 10_000:
                yield _table(read)
                read = []
        yield _table(read)

    def _table(read: list[tuple]) -> pa.RecordBatch:
        columns = zip(*read) if read else [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in READ.split(", ")])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, READ)
