"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and reruns
produce the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, log, sqrt

from tallyfit.functions.columns import literal, quoted

DEFAULT_SEED = 42


def hash_sql(*keys: str, seed: int | str) -> str:
    """Return SQL for a seeded 64-bit hash of the keys. It is collision-free on a single bigint key."""
    return seeded_hash_sql(literal(seed), *keys)


def seeded_hash_sql(seed_sql: str, *keys: str) -> str:
    """Like :func:`hash_sql`, but the seed is a SQL expression that may vary by row."""
    return f"xxhash64({', '.join(map(quoted, keys))}, {seed_sql})"


def uniform(*keys: str, seed: int | str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return expr(
        f"shiftrightunsigned({hash_sql(*keys, seed=seed)}, 11) / {literal(2.0**53)}"
    )


def standard_normal(*keys: str, seed: int | str) -> Column:
    """Return a standard normal random value using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(*keys, seed=f"{seed}/radius")))
    return radius * cos(2 * math.pi * uniform(*keys, seed=f"{seed}/angle"))
