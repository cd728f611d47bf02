"""Parsers that turn raw lines into typed rows by separator or position.

Well-formed lines become rows; malformed ones are set aside with a reason by
the matching ``*_quarantine`` function, so a job can run past them. With
``strict=True`` the parser instead fails the Spark job on the first malformed
line. Every parsed column carries the guard, so the check cannot be pruned
or skipped by a filter that runs first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordstats.functions.fields import delimited_fields, fixed_width_slice, has_fields


def _guarded(ok: Column, field: Column, line_id: Column, what: str) -> Column:
    message = F.concat(F.lit(f"malformed {what} line "), F.coalesce(line_id.cast("string"), F.lit("?")))
    return F.when(ok, field).otherwise(F.raise_error(message))


def _keep(lines: DataFrame, keep: Sequence[str]) -> list[str]:
    return [c for c in keep if c in lines.columns]


def _line_id(lines: DataFrame) -> Column:
    return F.col("line_id") if "line_id" in lines.columns else F.lit(None).cast("bigint")


def _quarantine(lines: DataFrame, reason: Column, col: str, keep: Sequence[str]) -> DataFrame:
    cols = _keep(lines, keep)
    return (
        lines.select(*cols, reason.alias("reason"), F.col(col).alias("_raw"))
        .where(F.col("reason").isNotNull())
        .withColumnRenamed("_raw", col)
    )


# ---------------------------------------------------------------- delimited


def delimited_problem(value: Column, sep: str, min_fields: int) -> Column:
    """'empty' for an empty (or NULL) line, 'short' for fewer than
    ``min_fields`` fields, NULL for a well-formed line."""
    return (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~has_fields(value, min_fields, sep), F.lit("short"))
        .otherwise(F.lit(None).cast("string"))
    )


def parse_delimited(
    lines: DataFrame,
    fields: Mapping[str, int],
    sep: str = ",",
    min_fields: int | None = None,
    col: str = "value",
    keep: Sequence[str] = ("line_id",),
    strict: bool = False,
) -> DataFrame:
    """Fields of delimited lines by 0-based position, as raw strings.

    The line is split at every ``sep`` with no quoting and trailing empty
    fields are dropped. A line needs ``min_fields`` fields (default: one more
    than the highest requested index); shorter ones give no row, or fail the
    job with ``strict``.
    """
    need = min_fields if min_fields is not None else max(fields.values()) + 1
    cols = _keep(lines, keep)
    # Each line is split once: the one-element explode is a generator, which
    # Catalyst does not inline into the filter below, as it would a plain
    # projection (splitting every line twice).
    split = lines.select(
        *cols, _line_id(lines).alias("_lid"), F.explode(F.array(delimited_fields(F.col(col), sep))).alias("_fields")
    )
    ok = F.size("_fields") >= need
    cut = {n: F.get(F.col("_fields"), i) for n, i in fields.items()}
    if strict:
        guarded = [_guarded(ok, c, F.col("_lid"), "delimited").alias(n) for n, c in cut.items()]
        return split.select(*cols, *guarded)
    return split.where(ok).select(*cols, *[c.alias(n) for n, c in cut.items()])


def delimited_quarantine(
    lines: DataFrame,
    min_fields: int,
    sep: str = ",",
    col: str = "value",
    keep: Sequence[str] = ("line_id", "source"),
) -> DataFrame:
    """The lines ``parse_delimited`` rejects, with ``reason`` 'empty' or
    'short' and the raw line unchanged."""
    return _quarantine(lines, delimited_problem(F.col(col), sep, min_fields), col, keep)


# ---------------------------------------------------------------- fixed width


def fixed_width_problem(
    value: Column,
    min_length: int,
    fields: Mapping[str, tuple[int, int]],
    patterns: Mapping[str, str] | None,
    reasons: Mapping[str, str] | None = None,
) -> Column:
    """'short' for a line under ``min_length`` characters (NULL included),
    else the reason of the first field missing its pattern (default
    'bad_<field>'), else NULL."""
    problem = F.when(value.isNull() | (F.length(value) < min_length), F.lit("short"))
    for name, pattern in (patterns or {}).items():
        start, end = fields[name]
        reason = (reasons or {}).get(name, f"bad_{name}")
        problem = problem.when(~fixed_width_slice(value, start, end).rlike(pattern), F.lit(reason))
    return problem.otherwise(F.lit(None).cast("string"))


def parse_fixed_width(
    lines: DataFrame,
    fields: Mapping[str, tuple[int, int]],
    min_length: int | None = None,
    patterns: Mapping[str, str] | None = None,
    col: str = "value",
    keep: Sequence[str] = ("line_id",),
    strict: bool = False,
) -> DataFrame:
    """Fields of fixed-width lines by 0-based ``[start, end)`` character
    ranges, as raw strings.

    A line needs ``min_length`` characters (default: the largest end) and
    each field named in ``patterns`` must match its regular expression;
    other lines give no row, or fail the job with ``strict``.
    """
    need = min_length if min_length is not None else max(end for _, end in fields.values())
    value = F.col(col)
    ok = F.length(value) >= need
    for name, pattern in (patterns or {}).items():
        start, end = fields[name]
        ok = ok & fixed_width_slice(value, start, end).rlike(pattern)
    cut = {n: fixed_width_slice(value, s, e) for n, (s, e) in fields.items()}
    if strict:
        lid = _line_id(lines)
        return lines.select(*_keep(lines, keep), *[_guarded(ok, c, lid, "fixed-width").alias(n) for n, c in cut.items()])
    return lines.where(ok).select(*_keep(lines, keep), *[c.alias(n) for n, c in cut.items()])


def fixed_width_quarantine(
    lines: DataFrame,
    min_length: int,
    fields: Mapping[str, tuple[int, int]],
    patterns: Mapping[str, str] | None = None,
    reasons: Mapping[str, str] | None = None,
    col: str = "value",
    keep: Sequence[str] = ("line_id", "source"),
) -> DataFrame:
    """The lines ``parse_fixed_width`` rejects, with a ``reason`` and the raw
    line unchanged."""
    problem = fixed_width_problem(F.col(col), min_length, fields, patterns, reasons)
    return _quarantine(lines, problem, col, keep)
