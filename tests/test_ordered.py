"""Running totals and last known values over blocks equal plain loops."""

import random

from keyloom.operators import ordered


def test_totals_and_last_values_cross_blocks(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("aaaab"), n, rnd.randint(0, 9), rnd.choice([None, None, n])) for n in range(200)]
    df = spark.createDataFrame(rows, "key string, n int, amount int, mark int").repartition(3)
    blocks = ordered.in_blocks(df, ["key", "n"], block_rows=7)
    got = ordered.last_known(ordered.running_total(blocks, ["key"], {"total": "amount"}), ["key"], {"latest": "mark"})
    got = ordered.last_known(got, ["key"], {"earlier": "mark"}, before=True)
    totals, latest, want = {}, {}, []
    for position, (key, n, amount, mark) in enumerate(sorted(rows, key=lambda r: r[:2]), 1):
        earlier = latest.get(key)
        totals[key] = totals.get(key, 0) + amount
        latest[key] = mark if mark is not None else latest.get(key)
        want.append((position, key, n, totals[key], latest[key], earlier))
    assert sorted(tuple(r) for r in got.select("position", "key", "n", "total", "latest", "earlier").collect()) == want


def test_total_over_the_whole_table_and_over_nothing(spark):
    blocks = ordered.in_blocks(spark.range(50), ["id"], block_rows=4)
    assert [r.total for r in ordered.running_total(blocks, [], {"total": "id"}).orderBy("id").collect()] == [n * (n + 1) // 2 for n in range(50)]
    assert ordered.running_total(ordered.in_blocks(spark.range(0), ["id"]), [], {"total": "id"}).count() == 0
