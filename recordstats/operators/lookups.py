"""Joins of results with lookup lists (airports, stations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup list that is copied to every task instead of shuffled; a
# worldwide airport or station list has tens of thousands of rows.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most
    ``max_rows + 1`` of them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str],
    columns: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """``df`` with ``columns`` of the ``lookup`` row whose keys equal
    ``df``'s exactly; unmatched rows keep NULLs with ``how='left'``.

    Spark picks the join by the size of the lookup side. Where it can't know
    that size, such as for a stored aggregate, ``max_broadcast_rows`` asks for a
    count first and a broadcast if it holds. Lookup keys are expected to be unique.
    """
    left_keys = [left_on] if isinstance(left_on, str) else list(left_on)
    right_keys = [right_on] if isinstance(right_on, str) else list(right_on)
    renamed = [F.col(r).alias(f"_k{i}") for i, r in enumerate(right_keys)]
    side = lookup.select(*renamed, *columns)
    if max_broadcast_rows is not None and fits_broadcast(side, max_broadcast_rows):
        side = F.broadcast(side)
    cond = [df[l] == side[f"_k{i}"] for i, l in enumerate(left_keys)]
    joined = df.join(side, cond, how)
    return joined.drop(*[f"_k{i}" for i in range(len(right_keys))])
