"""Integer arithmetic and deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full BIGINT range."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by ``seed`` and ``key_cols``.

    ``rand(seed)`` depends on a row's position in its partition, so a task retry or a different
    cluster size would produce different values. Hashing the key columns is deterministic.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(1 << _DOUBLE_BITS)
