"""Numeric summaries per group: sums, extremes, exact and approximate medians.

Sum, count, min, max and the sample deviation merge partial results, so a hot
group is reduced on the map side. For exact medians each group is first collapsed
to (value, frequency) pairs, and the middle positions are then found range by range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import materialize


def sum_count_average(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(value).alias("total"),
        F.count(value).alias("n"),
        F.avg(value).alias("average"),
    )


def min_max_count(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(value).alias("n"),
    )


def value_histogram(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """(keys, value, freq): each group's distinct values with their frequency."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq"))


def ranged_summary(hist: DataFrame, keys: list[str], value: str = "value", freq: str = "freq",
                   buckets: int | None = None) -> DataFrame:
    """Full summary per group from (value, frequency) pairs, exact median included.

    Returns the keys, ``n``, ``total``, ``average``, ``min_value``, ``max_value``, ``median``
    (mean of the middle two for even n) and ``stddev`` (sample deviation, NULL for
    n = 1). No task needs all distinct values of a group: value-range boundaries are
    taken once from approximate quantiles of the distinct values (a bounded list);
    per (group, range) totals locate, with a running sum over at most ``buckets`` rows
    per group, the range that holds each middle position, and only the distinct values
    of that range are ranked. The deviation is the two-pass form around the mean.
    """
    spark = hist.sparkSession
    hist = materialize(hist, "histogram")
    b = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({c for c in hist.stat.approxQuantile(value, [i / b for i in range(1, b)], 1.0 / (4 * b)) if math.isfinite(c)})
    splits = [float("-inf"), *cuts, float("inf")]
    f, v = F.col(freq), F.col(value)
    binned = Bucketizer(splits=splits, inputCol=value, outputCol="_b").transform(hist) if cuts else hist.withColumn("_b", F.lit(0.0))
    ranges = binned.groupBy(*keys, "_b").agg(
        F.sum(f).alias("_c"), F.sum(f * v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max"))
    ranges = materialize(ranges, "ranges")
    moments = ranges.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.sum("_s").alias("total"), (F.sum("_s") / F.sum("_c")).alias("average"),
        F.min("_min").alias("min_value"), F.max("_max").alias("max_value"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranges.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)

    def holds(position, start, count):
        return (start < position) & (position <= start + count)

    middle = placed.where(holds(lo, F.col("_before"), F.col("_c")) | holds(hi, F.col("_before"), F.col("_c")))
    values = binned.join(middle.select(*keys, "_b", "_before", "_n"), [*keys, "_b"])
    running = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.sum(f).over(running) - f
    medians = values.withColumn("_start", start).groupBy(*keys).agg(
        (F.max(F.when(holds(lo, F.col("_start"), f), v)) * 0.5 + F.max(F.when(holds(hi, F.col("_start"), f), v)) * 0.5).alias("median"))
    spread = (hist.join(moments.select(*keys, "n", "average"), keys).groupBy(*keys)
              .agg(F.sqrt(F.sum(f * F.pow(v - F.col("average"), 2)) / F.nullif(F.max("n") - 1, F.lit(0))).alias("stddev")))
    return moments.join(medians, keys).join(spread, keys)


def approx_median(df: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10000) -> DataFrame:
    """Exact count and an approximate median that is one of the group's values.

    The quantile sketch has a rank error of about n / accuracy and a bounded
    size per group, so a hot group needs no more memory than a small one.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("median_estimate"),
    )
