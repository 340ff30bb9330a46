"""Seeded random numbers for sampling and dataset splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName

MANTISSA_BITS = 52


def uniform(key: ColumnOrName, seed: int) -> Column:
    """Generate a uniform value in the open interval (0, 1) by hashing the row key and seed.

    Unlike ``rand()``, the result is deterministic across repartitioning and task retries.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(key, F.lit(seed), F.lit(0)), 64 - MANTISSA_BITS
    )
    return (bits + 0.5) / 2.0**MANTISSA_BITS
