"""Row generators and filters over free-text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.functions.text import is_palindrome, line_tokens


def tokenize(
    lines: DataFrame,
    col: str = "value",
    keep: Sequence[str] = ("line_id",),
    out: str = "word",
    with_position: bool = True,
) -> DataFrame:
    """One row per space-separated token of ``col``.

    Keeps the ``keep`` columns of the line and, with ``with_position``, the
    0-based index of the token in its line as ``position``. Empty tokens are
    rows like any other; a NULL or all-space line gives no rows.
    """
    keep = [c for c in keep if c in lines.columns]
    tokens = line_tokens(F.col(col))
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("position", out))
    return lines.select(*keep, F.explode(tokens).alias(out))


def filter_palindromes(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Rows whose token reads the same backwards (see ``is_palindrome``)."""
    return tokens.where(is_palindrome(F.col(col)))
