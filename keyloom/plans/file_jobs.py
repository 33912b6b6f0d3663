"""Jobs that write and read key/value files and text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import scratch_path
from keyloom.sources import seqfile, sorted_file
from keyloom.sources.tables import read_table

KV = "kv_records"


def sequence_file_write(spark: SparkSession, tables_dir: str, path: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Write every key/value record to a SequenceFile and return the records read back."""
    path = path or scratch_path(spark, "seqfile")
    kv = read_table(spark, tables_dir, KV, ["rec_key", "rec_value"])
    seqfile.write_sequence_file(kv, "rec_key", "rec_value", path, overwrite)
    return seqfile.read_sequence_file(spark, path)


def sorted_key_file_write(spark: SparkSession, tables_dir: str, path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Write the records in ascending key order with a sparse index; return them in file order."""
    path = path or scratch_path(spark, "sorted")
    kv = read_table(spark, tables_dir, KV, ["rec_key", "rec_value"])
    sorted_file.write_sorted(kv, "rec_key", path, overwrite)
    return sorted_file.read_sorted(spark, path).select("position", "rec_key", "rec_value")
