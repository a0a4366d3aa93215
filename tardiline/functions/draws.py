"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand`, these are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_STEPS = 2**52


def random_sort_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def random_int_below(upper_bound: Column, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, `upper_bound`)."""
    return F.pmod(random_sort_key(seed, *key_cols), upper_bound)


def standard_normal(seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    u1, u2 = (
        (random_int_below(F.lit(_UNIFORM_STEPS), seed, F.lit(salt), *key_cols) + 0.5)
        / _UNIFORM_STEPS
        for salt in ("radius", "angle")
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
