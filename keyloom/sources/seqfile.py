"""Binary SequenceFiles of (bigint key, string value) records.

PySpark chooses the key type by the size of each number, and a file has one key type only. Records
therefore lie in separate files: keys within 32 bits and larger ones, with and without a value. Any SequenceFile reader can read them; ``read_sequence_file`` reads all of
them together, with keys as bigint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import path_exists, require_free

# Written last; names the folder with the current records.
CURRENT = "current"


def write_sequence_file(df: DataFrame, key: str, value: str, path: str, overwrite: bool = False) -> None:
    """Write (bigint key, string value) rows as SequenceFiles under ``path``.

    Existing output is replaced only with ``overwrite``, and only once the new records are complete: they
    are written beside the old ones, and then become the current ones. The old ones stay in their
    folder ``records-...`` for readers that are still at work. NULL keys are refused.
    """
    spark = df.sparkSession
    require_free(spark, overwrite, path)
    key_column = F.col(key).cast("bigint")
    refused = F.raise_error("SequenceFile keys must not be NULL").cast("bigint")
    rows = df.select(F.when(key_column.isNull(), refused).otherwise(key_column).alias("k"), F.col(value).cast("string").alias("v"))
    small, empty = F.col("k").between(-(1 << 31), (1 << 31) - 1), F.col("v").isNull()
    version = f"records-{uuid.uuid4().hex[:12]}"
    for name, chosen in (("small", small & ~empty), ("large", ~small & ~empty), ("small-null", small & empty), ("large-null", ~small & empty)):
        part = rows.where(chosen)
        if not part.isEmpty():
            part.rdd.map(tuple).saveAsSequenceFile(f"{path}/{version}/{name}")
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{CURRENT}")


def read_sequence_file(spark: SparkSession, path: str, key: str = "rec_key", value: str = "rec_value") -> DataFrame:
    """All current records of the SequenceFiles under ``path``, typed by the files themselves."""
    files = f"{path}/{spark.read.text(f'{path}/{CURRENT}').first().value}/*/part-*"
    records = spark.sparkContext.sequenceFile(files) if path_exists(spark, files) else []
    return spark.createDataFrame(records, f"{key} bigint, {value} string")
