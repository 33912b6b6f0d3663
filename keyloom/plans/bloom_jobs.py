"""Bloom filter jobs over station keys of description and reading lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import bloom
from keyloom.plans.common import lines
from keyloom.session import materialize, require_free, scratch_path
from keyloom.sources import delimited

READINGS = "reading_lines"
SIDE = "side_lines"
FALSE_POSITIVE_RATE = 0.01


def _side_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delimited.key_value(lines(spark, tables_dir, SIDE, ["line_id", "line"])).select("key").distinct()


def _reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delimited.key_value(lines(spark, tables_dir, READINGS, ["line_id", "line"])).select("line_id", "key")


def bloom_sizing(spark: SparkSession, tables_dir: str, p: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """Bits and hash count for the distinct side keys at rate ``p``."""
    n = _side_keys(spark, tables_dir).count()
    m, k = bloom.sizing(n, p)
    return spark.createDataFrame([(n, p, m, k)], "n bigint, p double, m bigint, k int")


def bloom_build(spark: SparkSession, tables_dir: str, path: str | None = None, overwrite: bool = False,
                p: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """Build and store the filter over side keys; one row (n, m, k) describes it."""
    path = path or scratch_path(spark, "bloom")
    require_free(spark, overwrite, path)
    bits, n, m, k = bloom.build(_side_keys(spark, tables_dir), "key", p)
    bloom.save(spark, bits, n, m, k, path, overwrite)
    return spark.createDataFrame([(n, m, k)], "n bigint, m bigint, k int")


def bloom_probe(spark: SparkSession, tables_dir: str, path: str | None = None,
                p: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """Reading lines whose key may be a side key, judged by the stored filter only."""
    if path is None:
        path = scratch_path(spark, "bloom")
        bits, n, m, k = bloom.build(_side_keys(spark, tables_dir), "key", p)
        bloom.save(spark, bits, n, m, k, path)
    bits, n, m, k = bloom.load(spark, path)
    return bloom.might_contain(_reading_keys(spark, tables_dir), "key", bits, m, k)


def bloom_semi_join(spark: SparkSession, tables_dir: str, p: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """Reading lines whose key has a description line: Bloom pre-filter, then the exact semi-join."""
    # The member keys are read for the filter and again for the exact step.
    keys = materialize(_side_keys(spark, tables_dir), "side-keys")
    bits, n, m, k = bloom.build(keys, "key", p)
    maybe = bloom.might_contain(_reading_keys(spark, tables_dir), "key", bits, m, k)
    return maybe.join(keys, "key", "left_semi").select("line_id", "key")


