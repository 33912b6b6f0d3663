"""Loading the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``, pruned to ``columns``.

    Selecting the columns here lets the Parquet scan read only those.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
