"""Counting operators: rows, groups and tokens.

All of them aggregate with a map-side partial step, so a hot key costs one
partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import split_pieces, strip_cr, whitespace_tokens


def count_rows(df: DataFrame, name: str = "lines") -> DataFrame:
    """One row with the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def whitespace_token_rows(lines: DataFrame, keep: tuple[str, ...] = (), col: str = "line",
                          with_position: bool = False) -> DataFrame:
    """One row per whitespace token of each line (trailing CR removed first)."""
    toks = whitespace_tokens(strip_cr(F.col(col)))
    if with_position:
        return lines.select(*keep, F.posexplode(toks).alias("_p", "token")).select(
            *keep, (F.col("_p") + 1).cast("int").alias("position"), "token")
    return lines.select(*keep, F.explode(toks).alias("token"))


def piece_rows(lines: DataFrame, sep: str, keep: tuple[str, ...] = (), col: str = "line",
               with_position: bool = False, strip: bool = True) -> DataFrame:
    """One row per piece between single separators, trailing empty pieces dropped."""
    src = strip_cr(F.col(col)) if strip else F.col(col)
    pieces = split_pieces(src, sep)
    if with_position:
        return lines.select(*keep, F.posexplode(pieces).alias("_p", "token")).select(
            *keep, (F.col("_p") + 1).cast("int").alias("position"), "token")
    return lines.select(*keep, F.explode(pieces).alias("token"))


def token_count(tokens: DataFrame, token: str = "token") -> DataFrame:
    """(token, count) over token rows."""
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias("count"))
