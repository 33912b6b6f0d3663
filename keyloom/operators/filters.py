"""Row filters: full-match regular expressions, keyed sampling and chained stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.hashing import keep_with_probability
from keyloom.functions.text import full_match


def regex_filter(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` the Java regular expression matches in full."""
    return df.where(full_match(F.col(col), pattern))


def sample_rows(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the seed with the row's identity columns, so the same
    seed keeps the same rows at any parallelism and on any retry.
    """
    return df.where(keep_with_probability(fraction, seed, *[F.col(c) for c in identity]))


def chain(df: DataFrame, *stages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply filter stages in order; narrow stages fuse into one pass."""
    for stage in stages:
        df = df.transform(stage)
    return df


def below(col: str, bound: int) -> Callable[[DataFrame], DataFrame]:
    """A stage keeping rows with ``col < bound``."""
    def stage(df: DataFrame) -> DataFrame:
        return df.where(F.col(col) < F.lit(bound))
    return stage
