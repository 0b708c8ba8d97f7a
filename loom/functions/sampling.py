"""Deterministic Bernoulli sampling by key: a key is kept when a seeded 64-bit
hash of it, read as a fraction of 2**53, is below the sampling fraction. Every
row of a kept key is kept, and the choice does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def hash_fraction(key: Column, seed: int) -> Column:
    """A pseudo-uniform double in [0, 1) determined by ``key`` and ``seed``."""
    bits = F.xxhash64(key, F.lit(int(seed)).cast("bigint"))
    return F.shiftrightunsigned(bits, 11).cast("double") / F.lit(_UNIT)


def keep_key(key: Column, fraction: float, seed: int) -> Column:
    return hash_fraction(key, seed) < F.lit(float(fraction))
