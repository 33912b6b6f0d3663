"""The two-hop self-join of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def two_hop(edges: DataFrame) -> DataFrame:
    """Grandchild, parent, grandparent paths over (line_id, child, parent) edges.

    One row per ordered pair of edge rows (a, b) with a.parent = b.child;
    duplicates, cycles and self-loops are kept.
    """
    a = edges.select(F.col("line_id").alias("child_line_id"), F.col("child").alias("grandchild"),
                     F.col("parent"))
    b = edges.select(F.col("line_id").alias("parent_line_id"), F.col("child").alias("parent"),
                     F.col("parent").alias("grandparent"))
    return a.join(b, "parent").select("child_line_id", "parent_line_id", "grandchild", "parent", "grandparent")
