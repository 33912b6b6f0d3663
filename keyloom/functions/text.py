"""Column expressions for line-oriented text.

Every expression here is a built-in Spark function, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators for whitespace tokenizing: space, tab, LF, CR and form feed.
# A no-break space (U+00A0) is not a separator and stays inside tokens.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, as a CRLF line end leaves it."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def whitespace_tokens(c: Column | str) -> Column:
    """Array of maximal runs of non-whitespace characters; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def split_all(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping all empty fields."""
    return F.split(_col(c), re.escape(sep), -1)


def split_pieces(c: Column | str, sep: str) -> Column:
    """Split at every single literal separator, dropping trailing empty pieces.

    Leading and inner empty pieces are kept, an empty string gives one empty
    piece and a string made only of separators gives none.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, "(?:" + re.escape(sep) + r")+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def before_first(c: Column | str, sep: str) -> Column:
    """Text before the first separator; NULL when the separator is absent."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring_index(c, sep, 1))


def after_first(c: Column | str, sep: str) -> Column:
    """Text after the first separator (possibly empty); NULL when it is absent."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(2147483647)))


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the Java regular expression matches the whole string.

    ``rlike`` alone finds a match anywhere; anchoring with ``\\A`` and ``\\z``
    requires the pattern to cover the full text. Plain ``$`` is avoided because
    it also matches before a final line terminator.
    """
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")
