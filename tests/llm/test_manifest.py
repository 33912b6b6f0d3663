"""Manifests against a plain recursive tree."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm import manifest

H = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """All levels of the tree, and the siblings of each leaf on its way up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([H(levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    siblings = [[d for level, at in ((levels[h], n // 8**h) for h in range(len(levels) - 1))
                 for k, d in enumerate(level[at // 8 * 8:at // 8 * 8 + 8], at // 8 * 8) if k != at] for n in range(len(leaves))]
    return levels, siblings


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 64, 65, 521, 4097])
def test_positions_follow_completion(leaves):
    order = []

    def complete(level, place):
        if level:
            for child in range(place * 8, min(place * 8 + 8, manifest.nodes_at(level - 1, leaves))):
                complete(level - 1, child)
        order.append((level, place))

    top = next(level for level in range(9) if manifest.nodes_at(level, leaves) == 1)
    complete(top, 0)
    assert [manifest.log_position(level, np.array([place]), leaves)[0] for level, place in order] == list(range(len(order)))


def plain_manifest(rows):
    """(id, leaf) -> (subroot, root, proof) for rows of (lang, id, leaf)."""
    groups = {}
    for lang, number, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(lang, []).append((number, leaf))
    trees = [plain_tree([leaf for _, leaf in members]) for members in groups.values()]
    tops, top_siblings = plain_tree([levels[-1][0] for levels, _ in trees])
    return {member: (levels[-1][0], tops[-1][0], H(own + above)) for members, (levels, siblings), above in
            zip(groups.values(), trees, top_siblings) for member, own in zip(members, siblings)}


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string").withColumn("shown", F.when(F.col("doc_id") % 5 == 0, "odd").otherwise(F.col("leaf")))


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)  # many rounds of small builders
    monkeypatch.setattr(manifest, "STRETCH", 8)
    rnd = random.Random(5)
    langs = [None, "", "é", "z"] + [f"l{n}" for n in range(9)]
    rows = [(lang, number, H([str(number)])) for number, lang in enumerate(["hot"] * 150 + langs + ["l1"] * 20)]
    rows += rows[-3:]  # repeated rows
    rnd.shuffle(rows)
    want = plain_manifest(rows)
    got = manifest.check_rows(rows_of(spark, rows)).collect()
    assert len(got) == len(rows)
    proofs = {}
    for row in got:
        assert (row.subroot, row.root) == want[row.doc_id, row.leaf][:2]
        assert row.verified == (row.doc_id % 5 != 0) == (row.folded_root == row.root)
        proofs[row.doc_id, row.leaf] = row.proof_sha256
    assert proofs == {key: proof for key, (_, _, proof) in want.items()}


def test_one_row_and_no_row(spark):
    [row] = manifest.check_rows(rows_of(spark, [(None, 1, "a")])).collect()
    assert (row.subroot, row.root, row.proof_sha256, row.verified) == ("a", "a", H([]), True)
    assert manifest.check_rows(rows_of(spark, [("en", 1, "a")]).where("doc_id = 0")).count() == 0


def test_leaf_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "é", None), (None, "", "x")], "n bigint, a string, b string")
    got = [r[0] for r in rows.select(manifest.leaf_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert got == [H(["1:1-2:é"]), H(["1:12:é-"]), H(["-0:1:x"])]
