"""Keyed uniform hashing: seeded, partition-independent draws.

``u(seed, salt, key)`` is the first 8 hex digits of ``md5('<seed>:<salt>:<key>')`` read as an
unsigned integer and divided by 2^32, so it is uniform on [0, 1). It depends only on its
arguments, never on row order or partitioning, which makes samples, cohorts and draws
reproducible on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_uniform(seed, salt, key) -> Column:
    """u(seed, salt, key) as a double column; ``key`` is rendered in decimal."""
    key_col = key if isinstance(key, Column) else F.col(key)
    text = F.concat(_as_col(str(seed)).cast("string"), F.lit(":"), _as_col(salt).cast("string"),
                    F.lit(":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def standin_factors(id_col, prefix: str, dim: int = 4, seed: int = 1) -> Column:
    """Fixed factors for exact scoring checks without training.

    Factor j is ``(floor(u(seed, prefix + j, id) * 17) - 8) / 8``: multiples of 1/8 in
    [-1, 1], so dot products are exact in floating point and ties are common.
    """
    key = id_col if isinstance(id_col, Column) else F.col(id_col)
    return F.array(*[
        ((F.floor(keyed_uniform(seed, f"{prefix}{j}", key) * 17) - 8) / 8.0).cast("double")
        for j in range(dim)
    ])
