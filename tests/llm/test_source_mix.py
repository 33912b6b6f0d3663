"""Source targets against a plain loop, and drawn documents against their targets and odds."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyloom.llm.source_mix import mix_sources, pareto_order, source_targets


def plain_targets(sizes, weights, most):
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [name for name in names if name not in full]
        share = {name: left * weight[name] / sum(weight[n] for n in open_) for name in open_}
        over = [name for name in open_ if share[name] > most * sizes[name]]
        if not over:
            return full | share
        for name in over:
            full[name] = most * sizes[name]
            left -= full[name]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "c": 1, "d": 5, None: 2}, {"a": 7}, {"a": 0, "b": 10, "c": 0}, {"é": 3, "z": 900, "": 40, None: 1}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, (1, 2, 3), 3))


def corpus(spark, seed=1):
    rnd = random.Random(seed)
    rows = [(n, rnd.choice(["hot"] * 5 + ["b", "c", None]), "w " * int(rnd.lognormvariate(3, 1))) for n in range(3000)]
    rows += [(3000 + n, f"tiny{n}", "one two three") for n in range(4)] + [(9000, "b", None), (9001, "b", ""), (None, None, " x y z\x0b")] + rows[:3]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("size", F.lit("clash")).repartition(5)


def test_every_source_comes_close_to_its_target(spark):
    got = mix_sources(corpus(spark)).collect()
    assert len(got) == 3014 - 4
    assert {r.size for r in got if r.doc_id is None} == {2}
    taken, target, smallest = defaultdict(int), {}, defaultdict(lambda: 10**9)
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= max(2, 0.001 * target[s]) for s in target)
    again = mix_sources(corpus(spark).repartition(2, "doc_id")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_chances_follow_the_odds(spark):
    rows = spark.range(40_000).select((F.col("id") % 4).alias("kind"), F.rand(7).alias("luck"))
    chance = (F.col("kind") + 1) / 10.0  # 0.1 to 0.4: a quarter of all are drawn
    first = rows.orderBy(pareto_order(F.col("luck"), chance)).limit(10_000).groupBy("kind").count().collect()
    assert {r.kind: r["count"] / 10_000 for r in first} == pytest.approx({0: 0.1, 1: 0.2, 2: 0.3, 3: 0.4}, abs=0.015)


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id bigint, source string, text string")
    assert {(r.size, r.target) for r in mix_sources(docs).collect()} == {(0, 0.0)}
    assert mix_sources(docs.limit(0)).count() == 0
