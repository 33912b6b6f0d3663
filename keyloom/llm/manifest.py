"""Merkle manifests: one digest for a whole table, and a short proof for each of its rows.

Every row is a leaf. The leaves of a group (a language, say) stand in the order of
their id, and up to eight neighbours at a time become the digest of their digests,
until one is left: the group's root. The groups' roots are combined likewise into the
root of the table.

The nodes are kept in an append log in the order in which they are completed: a node
follows all of its subtree. Where a node stands follows from the number of leaves alone
(see ``log_position``), so the log needs no links. Builders work side by side on
aligned stretches of leaves, each of which is a complete subtree, and their roots are
the leaves of the next round. To prove a row, the positions of its siblings are
computed and read from the log.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ranking import global_rank
from keyloom.session import materialize

FAN_OUT = 8
# A builder completes this many levels, so it works on a stretch of 8^4 leaves.
LEVELS = 4
STRETCH = FAN_OUT**LEVELS

LOG = "tree bigint, leaves bigint, stretch bigint, position bigint, level int, place bigint, digest string, root boolean"
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def nodes_at(level: int, leaves: int) -> int:
    """How many nodes a tree over ``leaves`` leaves has at a level."""
    return -(-leaves // FAN_OUT**level)


def log_position(level: int, places: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree over ``leaves`` leaves holds the nodes ``places`` of a level, from 0.

    A node is complete with its last leaf. Before it come all nodes up to its own level that
    are complete by then, and those of higher levels that were complete one leaf earlier.
    """
    last = np.minimum((places + 1) * FAN_OUT**level, leaves) - 1
    position, height, width = np.full(len(places), -1), 0, 1
    while height <= level or width < leaves:
        position += (last + width) // width if height <= level else last // width
        height, width = height + 1, width * FAN_OUT
    return position


def _builder(first_level: int):
    """Complete the subtree over a stretch of nodes of ``first_level``; its nodes come in the order of completion."""
    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        tree, leaves, stretch, place = (nodes.column(name)[0].as_py() for name in ("tree", "leaves", "stretch", "place"))
        digests, parts = nodes.column("digest").to_pylist(), []
        for level in range(first_level, first_level + LEVELS + 1):
            places, top = place + np.arange(len(digests)), nodes_at(level, leaves) == 1
            parts.append(pa.table([np.full(len(places), tree), np.full(len(places), leaves), np.full(len(places), stretch),
                                   log_position(level, places, leaves), np.full(len(places), level, np.int32), places,
                                   digests, np.full(len(places), top)],
                                  names=["tree", "leaves", "stretch", "position", "level", "place", "digest", "root"]))
            if top:
                break
            runs = range(0, len(digests), FAN_OUT)
            digests = [hashlib.sha256("".join(digests[k:k + FAN_OUT]).encode()).hexdigest() for k in runs]
            place //= FAN_OUT
        return pa.concat_tables(parts).sort_by("position")
    return build


def append_logs(nodes: DataFrame, most_leaves: int) -> list[DataFrame]:
    """Build every tree over ``nodes`` (``tree, leaves, place, digest``) and return its log, one table per round.

    ``most_leaves``, the size of the largest tree, fixes the number of rounds: each one
    leaves a root per stretch to the next. No builder gets more than STRETCH nodes.
    """
    logs, level = [], 0
    while True:
        stretches = nodes.select("tree", "leaves", "place", "digest", F.floor(F.col("place") / STRETCH).alias("stretch"))
        built = materialize(stretches.groupBy("tree", "stretch").applyInArrow(_builder(level), LOG), "manifest-log")
        level += LEVELS
        handed_on = (F.col("level") == level) & ~F.col("root")
        logs.append(built.where(~handed_on))
        if nodes_at(level, most_leaves) <= 1:
            return logs
        nodes = built.where(handed_on)


def _reader(first_level: int):
    """Read the siblings of each node, level by level, from the log of its stretch."""
    def read(nodes: pa.Table, log: pa.Table) -> pa.Table:
        if not len(nodes):
            return nodes.append_column("path", pa.array([], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))
        entries = log.filter(pa.compute.is_valid(log.column("position"))).sort_by("position")
        positions, digests = entries.column("position").to_numpy(), entries.column("digest").to_pylist()
        leaves, own = nodes.column("leaves")[0].as_py(), nodes.column("place").to_numpy()
        before, after, steps = [], [], []
        for level in range(first_level, first_level + LEVELS):
            count = nodes_at(level, leaves)
            if count == 1:
                break
            wanted, step = np.unique(own, return_inverse=True)
            low, high = int(wanted[0]) // FAN_OUT * FAN_OUT, min((int(wanted[-1]) // FAN_OUT + 1) * FAN_OUT, count)
            found = [digests[k] for k in np.searchsorted(positions, log_position(level, np.arange(low, high), leaves))]
            steps.append(step + len(before))
            for node in (wanted - low).tolist():
                run = node // FAN_OUT * FAN_OUT
                before.append("".join(found[run:node]))
                after.append("".join(found[node + 1:run + FAN_OUT]))
            own = own // FAN_OUT
        for upper in log.column("path").drop_null().to_pylist():  # the way on from the stretch's root
            for step in upper:
                steps.append(np.full(len(nodes), len(before)))
                before.append(step["before"])
                after.append(step["after"])
        taken = pa.array(np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64))
        path = pa.StructArray.from_arrays([pa.array(part, pa.string()).take(taken) for part in (before, after)], names=["before", "after"])
        offsets = pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * len(steps))
        return nodes.append_column("path", pa.ListArray.from_arrays(offsets, path))
    return read


def sibling_paths(nodes: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Add ``path`` to leaves (``tree, leaves, place`` and any other columns): their siblings on the way to the tree's root."""
    upper = None
    for turn in reversed(range(len(logs))):
        level = turn * LEVELS
        asked = nodes if turn == 0 else logs[turn].where(F.col("level") == level).select("tree", "leaves", "place")
        asked = asked.withColumn("stretch", F.floor(F.col("place") / STRETCH))
        log = logs[turn].select("tree", "stretch", "position", "digest")
        log = log.withColumn("path", F.lit(None).cast(PATH)) if upper is None else log.unionByName(upper, allowMissingColumns=True)
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in asked.schema)
        found = asked.groupBy("tree", "stretch").cogroup(log.groupBy("tree", "stretch")).applyInArrow(_reader(level), f"{schema}, path {PATH}")
        upper = found.select("tree", F.col("place").alias("stretch"), "path")
    return found.drop("stretch")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proven_rows(rows: DataFrame, group: str = "lang", row_id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the manifest of a table and prove each of its rows.

    ``rows`` has a column with the group, one with the id and one with the row's digest (see
    ``leaf_digest``). Added are ``subroot`` (the group's root), ``root`` (the table's) and
    ``path``, the siblings from the leaf to the root. A null group comes first, as do null
    ids; rows of equal id stand in the order of their digests. An empty table gives an empty result.
    """
    rows = materialize(rows, "leaves")
    ranked = global_rank(rows, [F.col(group).asc_nulls_first(), F.col(row_id).asc_nulls_first(), leaf], "position")
    groups = ranked.groupBy(F.col(group).alias("group")).agg((F.min("position") - 1).alias("tree"), F.count("*").alias("leaves"))
    groups = materialize(groups, "groups")
    most = groups.agg(F.max("leaves")).first()[0] or 0
    placed = (ranked.join(groups, ranked[group].eqNullSafe(groups["group"])).drop("group")
              .withColumn("place", F.col("position") - 1 - F.col("tree")).drop("position"))
    logs = append_logs(placed.withColumnRenamed(leaf, "digest"), most)

    roots = reduce(DataFrame.unionByName, [log.where("root").select("tree", F.col("digest").alias("subroot")) for log in logs])
    trees = groups.count()
    tops = global_rank(roots, ["tree"], "place").select(
        F.col("tree").alias("of"), "subroot", F.lit(0).cast("bigint").alias("tree"), F.lit(trees).cast("bigint").alias("leaves"),
        (F.col("place") - 1).alias("place"))
    top_paths = sibling_paths(tops, append_logs(tops.withColumnRenamed("subroot", "digest"), trees))
    top_paths = materialize(top_paths.select(F.col("of").alias("tree"), "subroot", F.col("path").alias("onward"),
                                             folded(F.col("subroot"), F.col("path")).alias("root")), "subroots")
    return (sibling_paths(placed, logs).join(top_paths, "tree")
            .select(*rows.columns, "subroot", "root", F.concat("path", "onward").alias("path")))


def check_rows(rows: DataFrame, shown: str = "shown", leaf: str = "leaf", **columns: str) -> DataFrame:
    """Check a copy of a table against the table's manifest.

    ``leaf`` holds each row's digest and ``shown`` the digest of the copy's row. Returns, beside
    the rows' columns, ``proof_sha256`` (of the siblings' digests, from the leaf up, left to
    right), ``folded_root`` (what the copy's row and the siblings lead to) and ``verified``.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (proven_rows(rows, leaf=leaf, **columns)
            .withColumn("proof_sha256", F.sha2(siblings, 256)).withColumn("folded_root", folded(F.col(shown), F.col("path")))
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("path"))
