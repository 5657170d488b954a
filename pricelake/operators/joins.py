"""Join helpers.

Model years are null for new vehicles and take part in grain and natural
keys, so key joins must treat null as equal to null.  Spark plans
``<=>`` conditions as ordinary equi-joins (hash or sort-merge), so they
still partition on the keys and AQE may still broadcast a small side or
split a skewed one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; keys appear once, from ``left``."""
    renamed = right.select(
        *[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
