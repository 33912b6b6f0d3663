"""Exact and near duplicates against brute force, on texts built for the tests."""

import hashlib
import random
import re

import xxhash

from keyloom.llm import exact_dedup, simhash
from keyloom.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, row int, digit string, code string, component string"


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, 7, "x", None, "y") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_equal_brute_force(spark):
    rnd = random.Random(1)
    long = "".join(rnd.choice("abcé ") for _ in range(90_000))
    texts = [None, "", " \t\r\n", "\u00a0", "a b", "ab ", "ab", "x" * 70, "x" * 70 + " ", "x" * 71, long, long + "\n", long[:-1] + "!",
             *["copy of one text " * 9] * 40, *("prefix " * 12 + rnd.choice("abc") * 3 + "tail" for _ in range(60))]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, i in g}
    got = exact_dedup.exact_duplicates(table(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_exact_duplicates_of_repeated_rows_and_null_ids(spark):
    got = exact_dedup.exact_duplicates(table(spark, ["a", "a", "b", "a"], [5, 5, 5, None])).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in got} == {5}
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(2)
    texts = [None, "", "one", "One", "two words", "É é"]
    for _ in range(25):
        words = [f"w{rnd.randint(0, 10**6)}" for _ in range(rnd.choice([3, 60, 300]))]
        for _ in range(4):
            words = words[:]
            words[rnd.randrange(len(words))] = f"v{rnd.randint(0, 99)}"
            texts.append("  ".join(words))
    codes, root = [slow_fingerprint(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = simhash.near_duplicates(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == [(i, f"{c:016x}", root[i]) for i, c in enumerate(codes)]
    assert len(set(root)) < len(texts) - 20


def test_every_pair_within_the_distance_is_linked(spark):
    rnd = random.Random(3)
    codes = {rnd.getrandbits(64) for _ in range(30)}
    codes |= {c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for c in list(codes) for _ in range(6)}
    signed = {c - (1 << 64) if c >> 63 else c for c in codes}
    got = {(r.a, r.b) for r in simhash.linked_codes(spark.createDataFrame([(c,) for c in signed], "code bigint")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4}


def test_variants_are_not_broadcast(spark, capsys):
    simhash.linked_codes(spark.range(1000).selectExpr("xxhash64(id) AS code")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 900), (900, 5), (3, 900), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3, 900: 3}
