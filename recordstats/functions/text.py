"""Token and palindrome expressions for free-text lines.

Tokens follow Java's ``String.split(" ")``: only U+0020 separates, trailing
separators are dropped, leading and doubled ones give empty tokens, an empty
line is one empty token and a non-empty line of only spaces has no tokens.
Case, tabs, punctuation and every other character stay inside the token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "

# Any code point above U+FFFF (stored as a surrogate pair in UTF-16).
SUPPLEMENTARY_CHAR = "[\\x{10000}-\\x{10FFFF}]"


def line_tokens(value: Column | str) -> Column:
    """``array<string>`` of the space-separated tokens of ``value``.

    A NULL line gives NULL, which ``explode`` turns into no rows.
    """
    value = F.col(value) if isinstance(value, str) else value
    stripped = F.rtrim(value, F.lit(SPACE))
    return F.when((value != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, SPACE)
    )


def is_palindrome(word: Column | str) -> Column:
    """True when ``word`` equals its code-point reverse and has no character
    above U+FFFF.

    Comparing UTF-16 units mirror-wise, a supplementary character can never
    match itself (its high surrogate would face a low one), so such tokens
    are excluded. The test is case-sensitive; the empty token and single
    characters pass.
    """
    word = F.col(word) if isinstance(word, str) else word
    return (word == F.reverse(word)) & ~word.rlike(SUPPLEMENTARY_CHAR)
