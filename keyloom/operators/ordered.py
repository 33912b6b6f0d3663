"""Running totals and last known values, for groups of any size.

Rows are cut into blocks: stretches of consecutive rows of the whole order. Windows
run within the blocks only, and what a group's earlier blocks hand over comes from a
table with one row per group and block. A group that holds most of the rows is thus
spread over many tasks, whereas a window over the whole group would put it into one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.ranking import global_rank

BLOCK_ROWS = 100_000


def in_blocks(df: DataFrame, order: Sequence[Column | str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``position`` (from 1, in ``order`` over the whole table) and ``block``, the stretch of positions it lies in.

    ``order`` must tell all rows apart. The numbered rows are checkpointed, so several
    passes over them agree.
    """
    return global_rank(df, order, "position").withColumn("block", F.floor((F.col("position") - 1) / block_rows))


def _carried(rows: DataFrame, by: list[str], order: str, columns: dict[str, str], before: bool,
             within: Callable[[Column], Column], whole_block: Callable[[Column], Column],
             join: Callable[[Column, Column], Column]) -> DataFrame:
    """Each row's window result within its block, joined with the result of the group's earlier blocks."""
    keys = [*by, "block"]
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.select("*", *[within(F.col(value)).over(frame).alias(name) for name, value in columns.items()])
    ends = rows.groupBy(*keys).agg(*[whole_block(F.col(value)).alias(name) for name, value in columns.items()])
    handed = ends.select(*keys, F.row_number().over(Window.partitionBy(*by).orderBy("block")).alias("nth"),
                         *[within(F.col(name)).over(earlier).alias(f"{name} before") for name in columns])
    joined = numbered.join(handed.where("nth > 1").drop("nth"), keys, "left")
    return joined.select(*rows.columns, *[join(F.col(name), F.col(f"{name} before")).alias(name) for name in columns])


def running_total(rows: DataFrame, by: list[str], columns: dict[str, str], order: str = "position") -> DataFrame:
    """Add ``{name: value column}`` as totals over the group's rows up to and including each row.

    ``rows`` has a ``block`` column that grows with ``order``; columns in ``by`` hold no nulls.
    """
    return _carried(rows, by, order, columns, False, F.sum, F.sum, lambda total, earlier: total + F.coalesce(earlier, F.lit(0)))


def last_known(rows: DataFrame, by: list[str], columns: dict[str, str], order: str = "position", before: bool = False) -> DataFrame:
    """Add ``{name: value column}`` as the group's latest value that is not null, up to and including each row.

    With ``before`` the row itself doesn't count.
    """
    latest = lambda value: F.last(value, ignorenulls=True)
    return _carried(rows, by, order, columns, before, latest, lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(order))),
                    lambda own, earlier: F.coalesce(own, earlier))


def with_edges(rows: DataFrame, reach: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copy the last ``reach`` rows of every block into the next one, marked by ``edge``.

    Windows over ``(group, block)`` that look back up to ``reach`` rows are then complete
    for all rows that are no copies. ``rows`` come from ``in_blocks`` with the same ``block_rows``.
    """
    last = F.col("position") > (F.col("block") + 1) * block_rows - reach
    copies = rows.where(last).withColumn("block", F.col("block") + 1).withColumn("edge", F.lit(True))
    return rows.withColumn("edge", F.lit(False)).unionByName(copies)
