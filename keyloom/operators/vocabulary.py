"""Vocabulary tables: distinct tokens with stable, gapless term ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.ranking import global_rank



def number_tokens(tokens: DataFrame, start: int = 0) -> DataFrame:
    """Distinct tokens numbered ``start + 1, start + 2, ...`` in binary code point order."""
    distinct = tokens.select("token").distinct()
    ranked = global_rank(distinct, ["token"], "term_id")
    return ranked.select("token", (F.col("term_id") + F.lit(start)).alias("term_id"))


def annotate(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach each occurrence's term_id; adaptive execution splits a hot token's partition."""
    return occurrences.join(vocab.select("token", "term_id"), "token")


def write_vocabulary(vocab: DataFrame, path: str, overwrite: bool = False) -> None:
    vocab.select("token", "term_id").write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def merge_tokens(spark: SparkSession, path: str, tokens: DataFrame) -> tuple[int, int]:
    """Upsert tokens into the vocabulary table at ``path`` in place.

    Tokens already present keep their term_id; new tokens get ``n + rank``
    among the new tokens in code point order and are appended as new files,
    so existing files are never rewritten. Running again with the same tokens
    appends nothing. Returns (size before, size after).
    """
    current = spark.read.parquet(path)
    n = current.agg(F.max("term_id")).first()[0] or 0
    new = tokens.select("token").distinct().join(current.select("token"), "token", "left_anti")
    numbered = number_tokens(new, start=n)
    added = numbered.count()
    if added:
        numbered.select("token", "term_id").write.mode("append").parquet(path)
    return n, n + added
