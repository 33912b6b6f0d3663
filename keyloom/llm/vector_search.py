"""Exact top-k search by inner product, with one KD-tree per shard.

The candidates are dealt to shards of bounded size, and each shard is built into a
tree once: a node splits at the median of the dimension in which its vectors
spread most, and keeps the tightest box around them. No vector in a box can score
higher against a query than the box corner that suits the query best. A search
visits boxes by that bound, best first, and stops when no box left can beat the
k-th best score. A first search in one shard gives every query a k-th score to
start from, which travels with it to all shards, so most boxes there are never
opened.

Queries are a stated set and meet all shards in blocks; per query and shard at
most k rows come back.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.session import materialize
from keyloom.sources.tables import read_table

SHARD_VECTORS = 4096
LEAF_VECTORS = 64
QUERY_BLOCK = 256
SCALE = 1024
NO_SCORE = np.iinfo(np.int64).min


class Tree(NamedTuple):
    """Vectors in leaf order, and per node its box, its range of vectors and its left child (-1: leaf; the right one follows)."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    span: np.ndarray
    child: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS) -> Tree:
    """A KD-tree by median splits; equal vectors may end up on both sides of a split."""
    order = np.arange(len(ids))
    spans, children, at = [(0, len(ids))], [], 0
    low, high = [], []
    while at < len(spans):
        lo, hi = spans[at]
        part = vectors[order[lo:hi]]
        low.append(part.min(axis=0))
        high.append(part.max(axis=0))
        spread = high[-1].astype(np.float64) - low[-1]
        if hi - lo <= leaf_vectors or not spread.any():
            children.append(-1)
        else:
            middle = (hi - lo) // 2
            order[lo:hi] = order[lo:hi][np.argpartition(part[:, np.argmax(spread)], middle)]
            children.append(len(spans))
            spans += [(lo, lo + middle), (lo + middle, hi)]
        at += 1
    return Tree(ids[order], vectors[order], np.array(low), np.array(high), np.array(spans), np.array(children))


def search_tree(tree: Tree, queries: np.ndarray, query_ids: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number, ids and scores of up to ``k`` vectors that score at least ``floor``.

    Higher scores come first, ties by smaller id. A vector with the query's own id
    takes no part.
    """
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    for number, query in enumerate(queries):
        bound, kth = bounds[number], floor[number]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        heap = [(-int(bound[0]), 0)]
        while heap and -heap[0][0] >= kth:
            node = heapq.heappop(heap)[1]
            child = tree.child[node]
            if child >= 0:
                for side in (child, child + 1):
                    if bound[side] >= kth:
                        heapq.heappush(heap, (-int(bound[side]), side))
                continue
            lo, hi = tree.span[node]
            found = tree.vectors[lo:hi] @ query
            good = np.flatnonzero((found >= kth) & (tree.ids[lo:hi] != query_ids[number]))
            if len(good):
                ids, scores = np.append(ids, tree.ids[lo:hi][good]), np.append(scores, found[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    kth = max(kth, scores[-1])
        yield number, ids, scores


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` as integers floor(1024 x), of rows whose vector is complete and finite."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad)
            .select("id", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector")))


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. Components count as floor(1024 x). Rows without an id, and vectors
    that are null or hold null or non-finite components, take no part; vectors of
    unequal length are compared as if the shorter ended in zeros. A candidate with
    the query's own id is no match; other repeated rows each count, and a repeated query
    gets its matches once per row. A query without any candidate gives no row; other columns are ignored. Scores must fit 64 bits.
    """
    found, asked = (materialize(_whole_vectors(df, id_col, vector_col).withColumn("row", F.monotonically_increasing_id()), "vectors")
                    for df in (candidates, queries))
    size, width = found.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_asked, asked_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, blocks, width = math.ceil(size / SHARD_VECTORS) or 1, math.ceil(n_asked / QUERY_BLOCK) or 1, max(width or 0, asked_width or 0, 1)

    def matrix(vectors: pd.Series) -> np.ndarray:
        return np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(-1, width)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(group["id"].to_numpy(), matrix(group["vector"]))
        return pd.DataFrame({"shard": [int(group["shard"].iloc[0])], "tree": [_pack(**tree._asdict())]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        packed = _pack(rows=group["row"].to_numpy(), ids=group["id"].to_numpy(), vectors=matrix(group["vector"]), floor=np.full(len(group), NO_SCORE))
        return pd.DataFrame({"block": [int(group["block"].iloc[0])], "queries": [packed]})

    # Dealing by row number keeps shards even, whatever repeats.
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    # As many partitions as shards, as the search takes its tasks from the files written here.
    trees = materialize(found.withColumn("shard", deal(shards)).repartition(shards, "shard")
                        .groupBy("shard").applyInPandas(build, "shard int, tree binary"), "trees")
    waiting = materialize(asked.withColumn("block", deal(blocks)).groupBy("block").applyInPandas(gather, "block int, queries binary"), "queries")

    def first_search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, packed, shard in part[["block", "queries", "tree"]].itertuples(index=False):
                asked, tree = np.load(io.BytesIO(packed)), Tree(**np.load(io.BytesIO(shard)))
                floor = asked["floor"].copy()
                for number, _, scores in search_tree(tree, asked["vectors"], asked["ids"], k, floor):
                    floor[number] = scores[-1] if len(scores) == k else NO_SCORE
                yield pd.DataFrame({"block": [block], "queries": [_pack(rows=asked["rows"], ids=asked["ids"], vectors=asked["vectors"], floor=floor)]})

    def full_search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for packed, shard in part[["queries", "tree"]].itertuples(index=False):
                asked, tree = np.load(io.BytesIO(packed)), Tree(**np.load(io.BytesIO(shard)))
                for number, ids, scores in search_tree(tree, asked["vectors"], asked["ids"], k, asked["floor"]):
                    yield pd.DataFrame({"row": asked["rows"][number], "query_id": asked["ids"][number], "vec_id": ids, "score": scores})

    # Every block of queries starts in one shard, then goes to all of them.
    first = F.pmod("block", F.lit(shards)).alias("shard")
    ready = materialize(waiting.select("*", first).join(trees, "shard").mapInPandas(first_search, "block int, queries binary"), "queries")
    # A cross join holds each block once, not once per shard.
    pairs = trees.select("tree").crossJoin(ready.select("queries"))
    matches = pairs.mapInPandas(full_search, "row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten best matches in the ``embeddings`` table for each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % every == 0))
