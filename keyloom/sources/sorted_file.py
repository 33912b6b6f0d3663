"""Key-sorted record files with a sparse key index.

The data folder holds Parquet part files in ascending key order: range
partitioned, sorted within each part, with a ``position`` column numbering the
records in file order. The index folder holds every ``index_every``-th
record's (position, key). A key-range lookup reads the index to find the
position range that can hold the keys, and the data scan then skips every
part file and row group whose position statistics lie outside it. A lookup of
many keys works alike: an ordered merge of the keys with the index tells which
stretches of the file can hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.ordered import in_blocks, last_known
from keyloom.operators.ranking import global_rank
from keyloom.sources.sinks import write_mode

INDEX_EVERY = 128
# About as many separate stretches of the file are read by a lookup of many keys.
MOST_STRETCHES = 64


def write_sorted(df: DataFrame, key: str, path: str, overwrite: bool = False, index_every: int = INDEX_EVERY) -> None:
    """Write ``df`` in ascending ``key`` order with a sparse index every ``index_every`` records."""
    # The other columns break ties, so copies of a hot key spread over several parts.
    ranked = global_rank(df, [key, *(c for c in df.columns if c != key)], "position")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (ranked.repartitionByRange(parts, "position").sortWithinPartitions("position")
     .select("position", *df.columns).write.mode(write_mode(overwrite)).parquet(path + "/data"))
    index = ranked.where(F.pmod(F.col("position") - 1, F.lit(index_every)) == 0).select("position", key)
    index.write.mode(write_mode(overwrite)).parquet(path + "/index")


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """All records with their position in file order."""
    return spark.read.parquet(path + "/data")


def lookup_range(spark: SparkSession, path: str, key: str, lo, hi) -> DataFrame:
    """Records with ``lo <= key <= hi``, reading only the positions the index points to."""
    index = spark.read.parquet(path + "/index")
    bounds = index.agg(
        F.max(F.when(F.col(key) < F.lit(lo), F.col("position"))).alias("start"),
        F.min(F.when(F.col(key) > F.lit(hi), F.col("position"))).alias("stop"),
    ).first()
    data = read_sorted(spark, path)
    if bounds["start"] is not None:
        data = data.where(F.col("position") >= F.lit(bounds["start"]))
    if bounds["stop"] is not None:
        data = data.where(F.col("position") < F.lit(bounds["stop"]))
    return data.where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi))).drop("position")


def stretches(spark: SparkSession, path: str, key: str, keys: DataFrame, index_every: int = INDEX_EVERY) -> list[tuple[int, int]]:
    """The stretches of the file that can hold ``keys`` (column ``key``), as first position and position after the last.

    A key's records lie between the last index entry with a smaller key and the entry after the
    last one that isn't greater. To find both, each key is merged into the ordered index twice:
    ahead of the entries that equal it, and behind them. Stretches close to each other
    are joined, so the list stays short however many keys there are.
    """
    index = spark.read.parquet(path + "/index").select(key, F.lit(1).alias("side"), F.col("position").alias("entry"))
    asked = keys.select(key).where(F.col(key).isNotNull()).distinct().select(
        key, F.explode(F.array(F.lit(0), F.lit(2))).alias("side"), F.lit(None).cast("bigint").alias("entry"))
    merged = last_known(in_blocks(index.unionByName(asked), [key, "side", "entry"]), [], {"reached": "entry"}).where("side != 1")
    side = lambda n: F.max(F.when(F.col("side") == n, F.col("reached")))
    found = merged.groupBy(key).agg(F.coalesce(side(0), F.lit(1)).alias("start"), side(2).alias("last")).where("last IS NOT NULL")
    region = F.floor(F.col("start") * MOST_STRETCHES / (index.agg(F.max("entry")).first()[0] or 1))
    regions = found.groupBy(region.alias("region")).agg(F.min("start").alias("start"), (F.max("last") + index_every).alias("stop"))
    joined: list[tuple[int, int]] = []
    for row in regions.orderBy("start").collect():  # at most MOST_STRETCHES + 1 rows
        if joined and row.start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], row.stop))
        else:
            joined.append((row.start, row.stop))
    return joined


def lookup_join(rows: DataFrame, path: str, key: str, index_every: int = INDEX_EVERY) -> DataFrame:
    """Join ``rows`` with the file's records of equal ``key``, reading only the stretches the index points to."""
    position = F.col("position")
    parts = [(position >= start) & (position < stop) for start, stop in stretches(rows.sparkSession, path, key, rows, index_every)]
    records = read_sorted(rows.sparkSession, path).where(reduce(lambda a, b: a | b, parts, F.lit(False))).drop("position")
    return rows.join(records, key)
