"""The prefix tree against one built turn by turn. The chat turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from keyloom.llm.conversation_trie import conversation_trie
from keyloom.operators import ordered

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def plain_trie(rows, conversations):
    convs = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    nodes = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    found = set()
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        ends = sorted(c for c in members if len(convs[c]) == len(node))
        found.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children),
                   sum(not any(len(o) > len(n) and o[:len(n)] == n for o in below) for n in below),
                   sum((len(nodes[n]) - 1) * words(n) for n in below),
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found, len(nodes)


def answer(df):
    got = df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    return set(map(tuple, got)), len(got)


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    rnd = random.Random(2)
    said = [("user", "hello there"), ("user", "hello  there"), ("bot", "a b c"), (None, None), ("", "x"), ("bot", "\x0bq\n")]
    rows = []
    for conv in list(range(60)) + [70_000, 140_001]:
        turns = [rnd.choice(said[:3]) for _ in range(rnd.randint(1, 3))] + [rnd.choice(said) for _ in range(rnd.choice([0, 0, 1, 4]))]
        rows += [(conv, (n * 3 if n else None), *turn) for n, turn in enumerate(turns)]
    rows += [(conv, n, "user", f"same {n}") for conv in range(100, 140) for n in range(3)]  # one common conversation
    rows += [(200, n, "user", "long") for n in range(300)]
    rnd.shuffle(rows)
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    everyone = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {-5, 999}], "conv_id bigint")
    in_blocks = ordered.in_blocks
    monkeypatch.setattr("keyloom.llm.conversation_trie.in_blocks", lambda df, order: in_blocks(df, order, block_rows=11))
    assert answer(conversation_trie(table, everyone)) == plain_trie(rows, [-5, 999])


def test_no_turns(spark):
    none = spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA)
    assert conversation_trie(none).count() == 0
    alone = spark.createDataFrame([(3,), (3,), (None,)], "conv_id bigint")
    assert answer(conversation_trie(none, alone)) == plain_trie([], [3])
