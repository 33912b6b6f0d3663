import random

from pyspark.sql import functions as F

from keyloom.operators import bloom


def test_sizing_formulas():
    assert bloom.sizing(21, 0.01) == (201, 7)
    assert bloom.sizing(0, 0.01) == (1, 1)


def test_bloom_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.createDataFrame([(f"m{i}",) for i in range(2000)], "key string")
    bits, n, m, k = bloom.build(members, "key", 0.01)
    probe = spark.createDataFrame([(f"m{i}",) for i in range(2000)] + [(f"x{i}",) for i in range(5000)], "key string")
    passed = bloom.might_contain(probe, "key", bits, m, k)
    assert passed.where(F.col("key").startswith("m")).count() == 2000
    assert passed.where(F.col("key").startswith("x")).count() <= 100
