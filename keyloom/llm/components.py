"""Connected components of an undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import Rounds


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps that keep the components: every node points its larger
    neighbours, then its smaller ones, at its smallest neighbour. The links end as
    stars around the smallest nodes after a number of rounds that grows with the
    logarithm of the graph. Each round is written to the shared folder and replaces the one before. Links with
    a null end are ignored; repeated links and loops do no harm.
    """
    rounds, heads = Rounds("links"), Rounds("lowest")
    links = rounds.write(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    seen = None
    while (state := links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Written before the join, so that the join can split a node with very many neighbours.
        lowest = heads.write(both.groupBy("node").agg(F.least(F.min("root"), "node").alias("lowest")))
        links = (both.join(lowest, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct())
        links = rounds.write(links)
        lowest = heads.write(links.groupBy("node").agg(F.min("root").alias("lowest")))
        pointed = links.join(lowest, "node")
        links = (pointed.filter("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
                 .unionByName(lowest.withColumnRenamed("lowest", "root")).distinct())
        links = rounds.write(links)
    roots = links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return links.withColumnRenamed("root", "component").unionByName(roots)
