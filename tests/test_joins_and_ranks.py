import random

from pyspark.sql import functions as F

from keyloom.operators import ranking
from keyloom.operators.joins import two_hop
from keyloom.plans import join_jobs
from keyloom.sources import delimited
from tests.conftest import line_table, write_table


def test_org_city_joins_count_repeated_lines_once(spark, scratch):
    write_table(spark, scratch, "org_lines", line_table(spark, ["acme\t1", "bolt\t1", "acme\t1", "core\t9", "bad"], "orgs.txt"))
    write_table(spark, scratch, "city_lines", line_table(spark, ["1\tOslo", "1\tOslo", "2\tLima", "1\tChristiania"], "cities.txt"))
    counts = {(r.city_id, r.city): (r.orgs, r.org_lines) for r in join_jobs.org_count_by_city(spark, scratch).collect()}
    assert counts == {("1", "Oslo"): (2, 6), ("1", "Christiania"): (2, 3)}
    full = [(r.org, r.city_id, r.city) for r in join_jobs.org_city_full_join(spark, scratch).collect()]
    assert len(full) == 3 * 3 + 2 and ("core", "9", None) in full and (None, "2", "Lima") in full
    left = join_jobs.broadcast_key_join(spark, scratch)
    assert left.count() == 10 and join_jobs.org_city_join(spark, scratch).count() == 9


def test_two_hop_keeps_self_loops(spark):
    e = delimited.edges(line_table(spark, ["a\tb", "b\tc", "b\td", "x\tx", "q\t", "lone"]))
    got = {(r.grandchild, r.parent, r.grandparent) for r in two_hop(e).collect()}
    assert got == {("a", "b", "c"), ("a", "b", "d"), ("x", "x", "x")}


def test_global_rank_is_dense_total_order(spark):
    vals = random.Random(3).sample(range(-10**9, 10**9), 3000)
    df = spark.createDataFrame([(v,) for v in vals], "value bigint")
    ranked = ranking.global_rank(df, ["value"], "rank", num_partitions=7).collect()
    assert sorted((r.rank, r.value) for r in ranked) == list(enumerate(sorted(vals), start=1))


def test_top_k_per_group_ties_by_name(spark):
    df = spark.createDataFrame([("c", "s2", 3), ("c", "s1", 3), ("c", "s3", 1), ("d", "s9", 1)],
                               "category string, station string, lines bigint")
    got = ranking.top_k_per_group(df, ["category"], [F.col("lines").desc(), F.col("station")], 2).collect()
    assert sorted((r.category, r["rank"], r.station) for r in got) == [("c", 1, "s1"), ("c", 2, "s2"), ("d", 1, "s9")]
