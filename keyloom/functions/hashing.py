"""Deterministic hashing for sampling and Bloom filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform01(seed: int, *identity: Column) -> Column:
    """A value uniform in [0, 1) decided only by seed and the row's identity.

    The top 53 bits of a 64-bit xxHash become a double, so the value does not
    depend on partitioning, task order or retries.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keep_with_probability(fraction: float, seed: int, *identity: Column) -> Column:
    """Predicate keeping a row independently with the given probability."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return uniform01(seed, *identity) < F.lit(float(fraction))
