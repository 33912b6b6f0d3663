"""Ordering operators: global ranks, top-k and per-group top-k.

A rank over a whole table never goes through a window without a partition
(which would send every row to one task). Instead the rows are range
partitioned, each partition is sorted locally, and a partition's ranks are
offset by the row counts of the partitions before it. The offsets table has
one row per partition, so its size is fixed by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import checkpoint_root


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` across the whole table.

    ``order`` must be a total order over the rows (add a unique column to break
    ties); equal sort keys would get arbitrary relative ranks.
    The range-partitioned, locally sorted rows are checkpointed to the shared
    checkpoint folder so that partition membership and local order stay fixed
    between counting and numbering, even if executors are lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    local = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Within a partition the generated id is (partition << 33) + row index.
    local = local.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
        .drop("_part", "_mid", "_idx", "_off")
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a take-ordered step that keeps only ``k`` rows
    per partition before the final merge; the numbering then runs on at most
    ``k`` rows.
    """
    cols = _sort_cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark applies a per-partition group limit before the shuffle, so a hot group
    sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*_sort_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
