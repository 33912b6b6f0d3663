"""Helpers shared by the job plans: loading inputs and writing outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import require_free
from keyloom.sources import sinks
from keyloom.sources.tables import read_table

LINE_COLUMNS = ["line_id", "file", "line"]


def lines(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A line table (``line_id, file, line_no, line``) pruned to ``columns``."""
    return read_table(spark, tables_dir, name, columns or LINE_COLUMNS)


def quarantine_path(out: str) -> str:
    return out.rstrip("/") + "_malformed"


def publish(result: DataFrame, out: str | None, overwrite: bool,
            writer: Callable[[DataFrame, str, bool], None] = sinks.write_tsv,
            malformed: DataFrame | None = None) -> DataFrame:
    """Write the result (and set-aside lines) when an output folder is given.

    Returns the result DataFrame either way, so the same plan serves both a
    scheduled run and an interactive query.
    """
    if out is not None:
        require_free(result.sparkSession, overwrite, out, *([quarantine_path(out)] if malformed is not None else []))
        if malformed is not None:
            sinks.write_table(malformed, quarantine_path(out), overwrite)
        writer(result, out, overwrite)
    return result
