"""Text-line queries over ``folder/text_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.operators.aggregates import with_position
from recordstats.operators.text import filter_palindromes as palindrome_rows
from recordstats.operators.text import tokenize as token_rows
from recordstats.plans import text
from recordstats.session import new_scratch_path
from recordstats.sources.lines import read_line_table
from recordstats.sources.sinks import write_key_values as write_pairs


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, "text_lines")


# DuckDB SQL stating the results. Tokens: trailing U+0020 stripped, a non-empty all-space line
# has none, otherwise split at every U+0020 (an empty line is one empty token).
TOKENS_CTE = r"""tokens AS (
  SELECT line_id, source, unnest(range(len(t))) AS position, unnest(t) AS word
  FROM (SELECT line_id, source, string_split(rtrim(value, ' '), ' ') AS t
        FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> '')
)"""
PALINDROMES_CTE = r"""palindromes AS (
  SELECT * FROM tokens
  WHERE string_split(word, '') = list_reverse(string_split(word, ''))
    AND NOT regexp_matches(word, '[\x{10000}-\x{10FFFF}]')
)"""
WORD_TOTALS_CTE = "word_totals AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)"


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text line unchanged: ``(line_id, value)``."""
    return text_lines(spark, folder).select("line_id", "value")


SCAN_TEXT_SQL = "SELECT line_id, value FROM text_lines"


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: ``(line_id, position, word)``."""
    return token_rows(text_lines(spark, folder).select("line_id", "value"))


TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT line_id, CAST(position AS INTEGER) AS position, word FROM tokens"


def filter_palindromes(spark: SparkSession, folder: str) -> DataFrame:
    """Palindromic tokens with their place: ``(line_id, position, word)``."""
    return palindrome_rows(token_rows(text_lines(spark, folder).select("line_id", "value")))


FILTER_PALINDROMES_SQL = (
    f"WITH {TOKENS_CTE}, {PALINDROMES_CTE} SELECT line_id, CAST(position AS INTEGER) AS position, word FROM palindromes"
)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over all text lines."""
    return text.word_count(text_lines(spark, folder))


WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM tokens GROUP BY word"


def palindrome_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` of palindromic tokens."""
    return text.palindrome_count(text_lines(spark, folder))


PALINDROME_COUNT_SQL = f"WITH {TOKENS_CTE}, {PALINDROMES_CTE} SELECT word, count(*) AS n FROM palindromes GROUP BY word"


def write_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals written as ``word<TAB>n`` text files into a new folder of
    the shared scratch space, then read back as ``value`` lines."""
    out = new_scratch_path(spark, "word-count-text")
    write_pairs(text.word_count(text_lines(spark, folder)), out, "word", "n")
    return spark.read.text(out)


WRITE_KEY_VALUES_SQL = f"WITH {TOKENS_CTE} SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS value FROM tokens GROUP BY word"


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals with their 1-based place by word: ``(word, n, position)``."""
    return with_position(text.word_count(text_lines(spark, folder)), [F.col("word").asc()])


SORT_BY_KEY_SQL = f"""WITH {TOKENS_CTE}, {WORD_TOTALS_CTE}
SELECT word, n, row_number() OVER (ORDER BY word) AS position FROM word_totals"""


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest words: ``(word, n, position)``."""
    return text.top_words(text_lines(spark, folder), k=5)


TOP_K_SQL = f"""WITH {TOKENS_CTE}, {WORD_TOTALS_CTE}
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position
FROM word_totals ORDER BY n DESC, word LIMIT 5"""


def top_palindromes(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest palindromic tokens: ``(word, n, position)``."""
    return text.top_palindromes(text_lines(spark, folder), k=5)


TOP_PALINDROMES_SQL = f"""WITH {TOKENS_CTE}, {PALINDROMES_CTE},
totals AS (SELECT word, count(*) AS n FROM palindromes GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position
FROM totals ORDER BY n DESC, word LIMIT 5"""


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, n)``."""
    return text.word_count_by_source(text_lines(spark, folder))


WORD_COUNT_BY_SOURCE_SQL = f"WITH {TOKENS_CTE} SELECT source, word, count(*) AS n FROM tokens GROUP BY source, word"


def palindrome_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, word, n)`` of palindromic tokens."""
    return text.palindrome_count_by_source(text_lines(spark, folder))


PALINDROME_COUNT_BY_SOURCE_SQL = (
    f"WITH {TOKENS_CTE}, {PALINDROMES_CTE} SELECT source, word, count(*) AS n FROM palindromes GROUP BY source, word"
)


def top_words_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest words of each source: ``(source, word, n, position)``."""
    return text.top_words_by_source(text_lines(spark, folder), k=5)


TOP_WORDS_BY_SOURCE_SQL = f"""WITH {TOKENS_CTE},
per_source AS (SELECT source, word, count(*) AS n FROM tokens GROUP BY source, word),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS INTEGER) AS position
           FROM per_source)
SELECT source, word, n, position FROM ranked WHERE position <= 5"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, sources)``: distinct sources holding each word."""
    return text.word_document_frequency(text_lines(spark, folder))


WORD_DOCUMENT_FREQUENCY_SQL = f"WITH {TOKENS_CTE} SELECT word, count(DISTINCT source) AS sources FROM tokens GROUP BY word"


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size profile of the text lines."""
    return text.corpus_summary(text_lines(spark, folder))


CORPUS_SUMMARY_SQL = f"""WITH {TOKENS_CTE}, {PALINDROMES_CTE},
line_stats AS (
  SELECT count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
         count(*) FILTER (WHERE value <> '' AND rtrim(value, ' ') = '') AS space_lines
  FROM text_lines),
token_stats AS (
  SELECT count(*) AS tokens, count(*) FILTER (WHERE word = '') AS empty_tokens,
         count(DISTINCT word) AS distinct_words FROM tokens)
SELECT lines, empty_lines, space_lines, tokens, empty_tokens, distinct_words,
       (SELECT count(*) FROM palindromes) AS palindromic_tokens
FROM line_stats, token_stats"""


def word_count_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over distinct line values."""
    return text.word_count_distinct_lines(text_lines(spark, folder))


WORD_COUNT_DISTINCT_LINES_SQL = r"""WITH lines AS (SELECT DISTINCT value FROM text_lines),
tokens AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM lines WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT word, count(*) AS n FROM tokens GROUP BY word"""


def source_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, lines, tokens, distinct_words)`` per source."""
    return text.source_token_counts(text_lines(spark, folder))


SOURCE_TOKEN_COUNTS_SQL = f"""WITH {TOKENS_CTE},
line_stats AS (SELECT source, count(*) AS lines FROM text_lines GROUP BY source),
token_stats AS (SELECT source, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM tokens GROUP BY source)
SELECT l.source, l.lines, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_words, 0) AS distinct_words
FROM line_stats l LEFT JOIN token_stats t ON l.source = t.source"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row, ``distinct_words``: estimated number of distinct tokens."""
    return text.approx_distinct_words(text_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent tokens with estimated counts: ``(word, n)``."""
    return text.approx_top_words(text_lines(spark, folder), k=20)
