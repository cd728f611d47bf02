"""Jobs over free-text lines: token and palindrome frequencies and their
per-document and profile variants.

Every job takes a DataFrame of lines with a ``value`` column (and
``source``, ``line_id`` where the job needs them) and returns a lazy
DataFrame. Tokens are the U+0020-separated tokens of ``line_tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.functions.text import is_palindrome, line_tokens
from recordstats.operators.aggregates import count_by_key, top_k, top_k_per_group
from recordstats.operators.sketches import approx_distinct, approx_top_items
from recordstats.operators.text import filter_palindromes, tokenize
from recordstats.session import checkpointed


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token, keeping only the ``keep`` columns."""
    return tokenize(lines, keep=keep, with_position=False)


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every distinct token, 64-bit."""
    return count_by_key(words(lines), "word")


def palindrome_count(lines: DataFrame) -> DataFrame:
    """``(word, n)`` for the tokens that read the same backwards."""
    return count_by_key(filter_palindromes(words(lines)), "word")


def top_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest tokens, ties by word: ``(word, n, position)``."""
    return top_k(word_count(lines), "word", "n", k)


def top_palindromes(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest palindromic tokens: ``(word, n, position)``."""
    return top_k(palindrome_count(lines), "word", "n", k)


def word_count_by_source(lines: DataFrame) -> DataFrame:
    """``(source, word, n)``: token frequencies per source document."""
    return count_by_key(words(lines, keep=("source",)), ["source", "word"])


def palindrome_count_by_source(lines: DataFrame) -> DataFrame:
    """``(source, word, n)`` for palindromic tokens."""
    return count_by_key(filter_palindromes(words(lines, keep=("source",))), ["source", "word"])


def top_words_by_source(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest tokens of each source, ties by word:
    ``(source, word, n, position)``."""
    return top_k_per_group(word_count_by_source(lines), "source", "word", "n", k)


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``(word, sources)``: the number of distinct sources holding a word.

    Distinct (source, word) pairs are formed first, shuffled by the pair, so
    a very common word is spread over many tasks before the final count."""
    pairs = words(lines, keep=("source",)).select("word", "source").distinct()
    return count_by_key(pairs, "word", out="sources")


def word_count_distinct_lines(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over the distinct line values, so repeated lines count
    once."""
    return word_count(lines.select("value").distinct())


def _marked_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token, and one row with a NULL word for a line without
    tokens; ``line`` is 1 on exactly one row of every line, ``empty_line`` and
    ``space_line`` mark that row for empty and all-space lines."""
    value = F.col("value")
    flagged = lines.select(
        *keep,
        (value == "").alias("_empty"),
        ((value != "") & (F.rtrim(value, F.lit(" ")) == "")).alias("_space"),
        line_tokens(value).alias("_tokens"),
    )
    exploded = flagged.select(*keep, "_empty", "_space", F.posexplode_outer("_tokens").alias("_pos", "word"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return exploded.select(
        *keep,
        "word",
        first.cast("bigint").alias("line"),
        (first & F.col("_empty")).cast("bigint").alias("empty_line"),
        (first & F.col("_space")).cast("bigint").alias("space_line"),
    )


def source_token_counts(lines: DataFrame) -> DataFrame:
    """``(source, lines, tokens, distinct_words)`` per source document.

    One pass: rows are combined per (source, word) first, so a document with
    a huge vocabulary is spread over many tasks, then summed per source."""
    per_word = _marked_tokens(lines, keep=("source",)).groupBy("source", "word").agg(
        F.count("word").alias("n"), F.sum("line").alias("lines")
    )
    return per_word.groupBy("source").agg(
        F.sum("lines").alias("lines"),
        F.sum("n").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


SUMMARY_COLUMNS = ["lines", "empty_lines", "space_lines", "tokens", "empty_tokens", "distinct_words", "palindromic_tokens"]


def corpus_summary(lines: DataFrame) -> DataFrame:
    """One row: lines, empty lines, all-space lines, tokens, empty tokens,
    distinct words and palindromic tokens.

    One pass over the lines: tokens and per-line markers are combined per
    word, then the per-word rows are summed into the single result row.
    """
    per_word = _marked_tokens(lines).groupBy("word").agg(
        F.count("word").alias("n"),
        F.sum("line").alias("lines"),
        F.sum("empty_line").alias("empty_lines"),
        F.sum("space_line").alias("space_lines"),
    )
    zero = F.lit(0).cast("bigint")
    word = F.col("word")
    result = per_word.agg(
        F.sum("lines").alias("lines"),
        F.sum("empty_lines").alias("empty_lines"),
        F.sum("space_lines").alias("space_lines"),
        F.sum("n").alias("tokens"),
        F.sum(F.when(word == "", F.col("n")).otherwise(0)).alias("empty_tokens"),
        F.count(word).alias("distinct_words"),
        F.sum(F.when(is_palindrome(word), F.col("n")).otherwise(0)).alias("palindromic_tokens"),
    )
    return result.select(*[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row, ``distinct_words``: a sketch estimate of the number
    of distinct tokens."""
    return approx_distinct(words(lines), "word", out="distinct_words", lg_config_k=lg_config_k)


def approx_top_words(lines: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent tokens with estimated counts, from a sketch of
    bounded size: ``(word, n)``."""
    return approx_top_items(words(lines), "word", k=k, max_items_tracked=max_items_tracked)


def word_pairs(lines: DataFrame, least_score: float = 10.83) -> DataFrame:
    """``(first, second, n, score)``: neighbouring words that occur together more often than chance explains.

    Runs of spaces count as one, so the empty tokens of the counting jobs play no part. ``score`` is the log-likelihood
    ratio of the pair's two-by-two table against independent words; chance exceeds 10.83 once in a thousand pairs.

    Pairs are counted and stored once. Their words' totals are sums of these counts, so a common word brings
    one row for each of its neighbours to the joins, not one for each occurrence.
    """
    # behind a generator the words are split once, not for each of their uses
    split = lines.select(F.explode(F.array(F.filter(F.split("value", " "), lambda word: word != ""))).alias("words"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = split.select(F.inline(F.arrays_zip(starts.alias("first"), F.slice("words", 2, F.size("words")).alias("second"))).alias("first", "second"))
    counted = checkpointed(count_by_key(pairs, ["first", "second"]))
    total = float(counted.agg(F.sum("n")).first()[0] or 0)
    firsts = counted.groupBy("first").agg(F.sum("n").alias("a"))
    seconds = counted.groupBy("second").agg(F.sum("n").alias("b"))

    n, a, b = (F.col(c).cast("double") for c in "nab")
    # all four cells are equally far from what independent words would give
    above = n - a * b / total
    cells = [(n, a * b, above), (a - n, a * (total - b), -above), (b - n, (total - a) * b, -above), (total - a - b + n, (total - a) * (total - b), above)]
    terms = [F.when(seen > 0, seen * F.log1p(off * total / product)).otherwise(0.0) for seen, product, off in cells]
    scored = counted.join(firsts, "first").join(seconds, "second").where(above > 0).withColumn("score", 2 * sum(terms[1:], terms[0]))
    return scored.where(F.col("score") >= least_score).select("first", "second", "n", "score")
