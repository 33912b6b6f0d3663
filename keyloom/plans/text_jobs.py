"""Jobs over free text held as one row per line (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parse import to_int32
from keyloom.functions.text import strip_cr
from keyloom.operators import counting, ranking
from keyloom.plans.common import lines, publish
from keyloom.session import materialize
from keyloom.sources import sinks

TEXT = "text_lines"


def line_count(spark: SparkSession, tables_dir: str, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Number of lines, blank and repeated lines included; written as ``COUNT(*)<TAB>n``."""
    result = counting.count_rows(lines(spark, tables_dir, TEXT, ["line_id"]), "lines")
    return publish(result, out, overwrite, lambda df, p, o: sinks.write_text(
        df.select(F.concat_ws("\t", F.lit("COUNT(*)"), F.col("lines").cast("string")).alias("value")), p, o))


def _whitespace_tokens(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return counting.whitespace_token_rows(lines(spark, tables_dir, TEXT, ["line", *keep]), keep=tuple(keep))


def word_count_whitespace(spark: SparkSession, tables_dir: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Occurrences of each whitespace-separated token."""
    return publish(counting.token_count(_whitespace_tokens(spark, tables_dir)), out, overwrite)


def word_count_space_split(spark: SparkSession, tables_dir: str, out: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Occurrences of each piece between single spaces, the empty piece included."""
    pieces = counting.piece_rows(lines(spark, tables_dir, TEXT, ["line"]), " ")
    return publish(counting.token_count(pieces), out, overwrite)


def distinct_tokens(spark: SparkSession, tables_dir: str, out: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Each distinct whitespace token once (lines themselves are not deduplicated)."""
    return publish(_whitespace_tokens(spark, tables_dir).distinct(), out, overwrite)


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace token occurrence with its 1-based position in the line."""
    src = lines(spark, tables_dir, TEXT, ["line_id", "line"])
    return counting.whitespace_token_rows(src, keep=("line_id",), with_position=True)


def tokenize_separator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece between single spaces with its 1-based position."""
    src = lines(spark, tables_dir, TEXT, ["line_id", "line"])
    return counting.piece_rows(src, " ", keep=("line_id",), with_position=True)


def sort_by_key(spark: SparkSession, tables_dir: str, out: str | None = None,
                overwrite: bool = False) -> DataFrame:
    """Word counts numbered in one total ascending (binary) order of token.

    When written, the output is globally sorted so that reading the part files
    in name order gives position order.
    """
    counts = counting.token_count(_whitespace_tokens(spark, tables_dir))
    ranked = ranking.global_rank(counts, ["token"], "position").select("position", "token", "count")
    return publish(ranked, out, overwrite, lambda df, p, o: sinks.write_tsv(df.orderBy("position"), p, o))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens; equal counts go to the smaller token."""
    counts = counting.token_count(_whitespace_tokens(spark, tables_dir))
    top = ranking.top_k(counts, [F.col("count").desc(), F.col("token").asc()], k, "rank")
    return top.select(F.col("rank").cast("int"), "token", "count")


def approx_distinct_tokens(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (relative error ``rsd``)."""
    toks = _whitespace_tokens(spark, tables_dir)
    return toks.agg(F.approx_count_distinct("token", rsd).cast("double").alias("estimate"))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all token occurrences.

    Counts are exact: per-token counting with map-side combining is cheap, and
    an exact count is within any allowed error. The total is one scalar.
    """
    counts = materialize(counting.token_count(_whitespace_tokens(spark, tables_dir)), "token-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(support * total)).select(
        "token", F.col("count").alias("estimated_count"))


def positional_token_count(spark: SparkSession, tables_dir: str, side_table: str = "city_lines",
                           out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Tokens of each text line paired with the side line at the same line number.

    The side file is small and fixed, so it is shipped whole to every task; the
    pairing happens per line before tokens are exploded, and the count is a
    partial-then-final aggregate on (token, side_line).
    """
    text = lines(spark, tables_dir, TEXT, ["line_no", "line"])
    side = lines(spark, tables_dir, side_table, ["line_no", "line"]).select(
        "line_no", strip_cr(F.col("line")).alias("side_line"))
    paired = text.join(F.broadcast(side), "line_no", "left")
    toks = counting.whitespace_token_rows(paired, keep=("side_line",))
    result = toks.groupBy("token", "side_line").agg(F.count(F.lit(1)).alias("count"))
    return publish(result, out, overwrite)


def integer_rank(spark: SparkSession, tables_dir: str, out: str | None = None,
                 overwrite: bool = False) -> DataFrame:
    """Distinct 32-bit integers of whitespace-separated lines, ranked ascending.

    Invalid tokens are set aside with their line_id and token.
    """
    toks = counting.whitespace_token_rows(lines(spark, tables_dir, "int_lines", ["line_id", "line"]),
                                          keep=("line_id",)).withColumn("value", to_int32(F.col("token")))
    values = toks.where(F.col("value").isNotNull()).select("value").distinct()
    ranked = ranking.global_rank(values, ["value"], "rank").select("rank", "value")
    invalid = toks.where(F.col("value").isNull()).select("line_id", "token")
    return publish(ranked, out, overwrite, lambda df, p, o: sinks.write_tsv(df.orderBy("rank"), p, o),
                   malformed=invalid)
