"""The prefix tree of a conversation table: where conversations begin alike, and what training on shared turns once would save.

A node stands for a distinct sequence of first turns. Identical conversations are
collapsed first: each distinct whole sequence is kept once, with the number of its
conversations as weight and the list of those that end there. A sequence that is a
proper prefix of another one is no leaf; an anti-join finds the others. Every sequence
then adds its weight to each of its prefixes, and the sums per prefix are the nodes.

A prefix is identified by the running sum of its turns' digests, each of which depends
on the turn's place. Such sums can be taken in blocks, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ordered import in_blocks, running_total
from keyloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# The digest of a turn is summed in four parts of 32 bits, which leave room for two billion turns.
PARTS = ["part0", "part1", "part2", "part3"]
IDS_TOGETHER = 1 << 16


def _prefix_name(depth: Column, sums: list[Column]) -> Column:
    return F.md5(F.concat_ws(" ", depth, *sums))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth, prefix`` (the turns up to here), ``parent`` (those before),
    ``words`` (of this turn) and ``above`` (words of those before)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"), F.lit(1).alias("one"))
    placed = running_total(in_blocks(materialize(said, "turns"), ["conv_id", F.col("turn").asc_nulls_first(), "said"]), ["conv_id"], {"depth": "one"})
    digest = placed.withColumn("digest", F.md5(F.concat_ws(" ", "depth", "said")))
    parts = digest.select("conv_id", "position", "block", "depth", "words", *[
        F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint").alias(part) for k, part in enumerate(PARTS)])
    summed = running_total(parts, ["conv_id"], {**{f"{part} sum": part for part in PARTS}, "through": "words"})
    sums = [F.col(f"{part} sum") for part in PARTS]
    return summed.select(
        "conv_id", "depth", _prefix_name(F.col("depth"), sums).alias("prefix"),
        _prefix_name(F.col("depth") - 1, [total - F.col(part) for total, part in zip(sums, PARTS)]).alias("parent"),
        "words", (F.col("through") - F.col("words")).alias("above"))


def _ends(members: DataFrame) -> DataFrame:
    """Per prefix the digest of the ids of the conversations that end there, ascending and joined by commas.

    Such a list can be long. It is put together in pieces, which pass through the digest one by one.
    """
    piece = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("piece")
    pieces = members.groupBy("prefix", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if prefix == current:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = prefix, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=["prefix", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["prefix", "ends_sha256"])

    return (pieces.repartition("prefix").sortWithinPartitions("prefix", "piece").select("prefix", "ids")
            .mapInArrow(digests, "prefix string, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree over ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, equal ones by content; a null role or text counts as
    empty, and turns without ``conv_id`` are left out. ``conversations`` (``conv_id``) may name
    conversations without turns, which end at the root. No conversations give no nodes.

    Per node: ``node`` and ``parent`` (names of their own), ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (leaves in its subtree), ``saved_tokens``
    (words in its subtree that repeat an earlier conversation) and ``ends_sha256``.
    """
    rows = materialize(prefixes(turns), "prefixes")
    root = _prefix_name(F.lit(0), [F.lit(0)] * len(PARTS))
    ends = rows.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"), F.max("depth").alias("length"), F.sum("words").alias("total"))
    if conversations is not None:
        ends = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left")
    members = materialize(ends.select("conv_id", F.coalesce("prefix", root).alias("prefix"), F.coalesce("length", F.lit(0)).alias("length"),
                                      F.coalesce("total", F.lit(0)).alias("total")), "members")
    whole = members.groupBy("prefix", "length", "total").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    whole = materialize(whole, "sequences")

    # Every prefix of every distinct sequence; the empty one is the root.
    path = rows.join(whole.select("conv_id", "weight", "total", "length"), "conv_id")
    path = path.unionByName(whole.select("conv_id", F.lit(0).alias("depth"), root.alias("prefix"), F.lit(None).cast("string").alias("parent"),
                                         F.lit(0).alias("words"), F.lit(0).alias("above"), "weight", "total", "length"))
    inner = path.where("depth < length").select("prefix").distinct()
    leaves = whole.join(inner, "prefix", "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    path = materialize(path.join(leaves, "conv_id", "left"), "paths")
    nodes = materialize(path.groupBy("prefix").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("above").alias("above"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        F.sum(F.col("weight") * (F.col("total") - F.col("above"))).alias("all_words")), "nodes")

    # The words of a subtree's distinct nodes: each node is counted for its owner, the leaf with the
    # smallest id below it. A leaf owns the lower end of its path, from ``start`` words on.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("above").alias("start"))
    own_words = (path.where("leaf").join(owned, "conv_id").groupBy("prefix").agg(F.sum(F.col("total") - F.col("start")).alias("own_words")))
    starts = owned.select(F.col("conv_id").alias("owner"), "start")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    distinct_words = F.col("own_words") - (F.col("above") - F.col("start"))
    return (nodes.join(own_words, "prefix").join(starts, "owner").join(children, "prefix", "left").join(parents, "parent", "left")
            .join(_ends(members), "prefix", "left").select(
                F.col("prefix").alias("node"), "parent", "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves",
                (F.col("all_words") - distinct_words).cast("bigint").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
