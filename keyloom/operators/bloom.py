"""Bloom filters built and probed with DataFrame operations.

Sizing: m = floor(-n ln p / (ln 2)^2) bits and k = round(m / n ln 2) hashes
(halves up), both at least 1. The m bits are divided into blocks, and a key sets
all its k bits in one block, chosen by its hash. Positions in the block use double
hashing of two 64-bit xxHash values. The filter is a table with one row per block
(its 64-bit words by number); it is stored with n, m and k.

Probing is one join on the block number at any size: Spark sends a small filter to
every task, and shuffles both sides for a large one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits per block; large enough that blocks fill evenly.
BLOCK_BITS = 4096


def sizing(n: int, p: float) -> tuple[int, int]:
    """(m, k) for ``n`` members at false-positive rate ``p``."""
    if n <= 0:
        return 1, 1
    m = max(1, math.floor(-n * math.log(p) / (math.log(2) ** 2)))
    k = max(1, math.floor(m / n * math.log(2) + 0.5))
    return m, k


def _blocks(m: int) -> int:
    return max(1, m // BLOCK_BITS)


def block_of(key: Column, m: int) -> Column:
    """Number of the block that holds the bits of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(_blocks(m))).cast("int")


def positions(key: Column, m: int, k: int) -> Column:
    """Array of the ``k`` bit positions of ``key`` in its block."""
    bits = F.lit(m // _blocks(m)).cast("bigint")
    # Reduced first so that h1 + i * h2 stays far from 64-bit overflow.
    h1 = F.pmod(F.xxhash64(F.lit(1), key), bits)
    h2 = F.pmod(F.xxhash64(F.lit(2), key), bits)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.pmod(h1 + i.cast("bigint") * h2, bits).cast("int"))


def build(keys: DataFrame, key: str, p: float) -> tuple[DataFrame, int, int, int]:
    """Blocks (block, words) over the distinct values of ``key``, and (n, m, k)."""
    members = keys.select(F.col(key).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    n = members.count()
    m, k = sizing(n, p)
    bits = members.select(block_of(F.col("key"), m).alias("block"), F.explode(positions(F.col("key"), m, k)).alias("at"))
    words = bits.groupBy("block", F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at") % 64)).alias("bits"))
    blocks = words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    return blocks, n, m, k


def save(spark: SparkSession, bits: DataFrame, n: int, m: int, k: int, path: str, overwrite: bool = False) -> None:
    mode = "overwrite" if overwrite else "errorifexists"
    bits.write.mode(mode).parquet(path + "/bits")
    spark.createDataFrame([(n, m, k)], "n bigint, m bigint, k int").write.mode(mode).parquet(path + "/meta")


def load(spark: SparkSession, path: str) -> tuple[DataFrame, int, int, int]:
    meta = spark.read.parquet(path + "/meta").first()
    return spark.read.parquet(path + "/bits"), meta["n"], meta["m"], meta["k"]


def might_contain(df: DataFrame, key: str, blocks: DataFrame, m: int, k: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` passes the filter (no false negatives)."""
    text = F.col(key).cast("string")
    found = df.withColumn("_block", block_of(text, m)).join(blocks.withColumnRenamed("block", "_block"), "_block")
    is_set = lambda at: F.getbit(F.coalesce(F.element_at("words", F.shiftright(at, 6)), F.lit(0).cast("bigint")), at % 64) == 1
    return found.where(text.isNotNull() & F.forall(positions(text, m, k), is_set)).select(df.columns)
