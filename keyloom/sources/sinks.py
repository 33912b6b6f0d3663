"""Writers for job results.

Every writer refuses to replace existing output unless asked to, and every
value is written whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text written for a SQL NULL inside delimited output.
NULL_TEXT = "\\N"


def write_mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def as_text_fields(df: DataFrame) -> list:
    """Each column as text; NULL becomes ``\\N`` so no field goes missing."""
    return [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in df.columns]


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` line per row: the columns joined by ``sep``."""
    return df.select(F.concat_ws(sep, *as_text_fields(df)).alias("value"))


def write_text(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a single string column as text lines."""
    lines.write.mode(write_mode(overwrite)).text(path)


def write_tsv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write rows as tab-separated text lines."""
    write_text(delimited_lines(df, "\t"), path, overwrite)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a result or quarantine table as Parquet."""
    df.write.mode(write_mode(overwrite)).parquet(path)


def write_routed(df: DataFrame, bucket: str, path: str, overwrite: bool = False) -> None:
    """Write rows into one output folder per bucket value (``bucket=<n>``).

    Every task writes its own rows of each bucket, so a bucket that holds most of
    the result is written by all tasks.
    """
    rest = df.drop(bucket)
    lines = df.select(F.concat_ws("\t", *as_text_fields(rest)).alias("value"), bucket)
    lines.write.mode(write_mode(overwrite)).partitionBy(bucket).text(path)
