"""Exact quantiles that stay distributed when one group holds most rows.

A quantile here is exact and interpolated: with ``n`` values sorted, the
p-quantile sits at position ``p * (n - 1)`` and is linear between the two
order statistics around it (DuckDB's ``quantile_cont``, Spark's
``percentile``).

Spark's ``percentile`` keeps every distinct value of a group in one hash map
in one task.  Here the values are first counted per (group, value), which
Spark combines map-side.  Each value falls in a fixed, order-preserving value
range (its binary exponent and four leading mantissa bits, so about sixteen
ranges per doubling).  Small per-(group, range) totals locate the range that
holds each target rank; only those ranges are sorted, in parallel, to find
the exact order statistics.  No step gathers all of a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.joins import join_null_safe

_V = "_qv"
# Sub-ranges per doubling of the value.
_STEPS = 16


def value_range(x: Column) -> Column:
    """Order-preserving range number of a value: equal values share a range and
    a larger value never gets a smaller range.

    ``16 * e + floor(16 * |x| / 2^e) - 16`` with ``e = floor(log2 |x|)`` stays
    monotone even when the floating-point ``log2`` is off by one at a power of
    two; negatives mirror the positives and zero is range 0.
    """
    a = F.abs(x.cast("double"))
    e = F.floor(F.log2(a))
    magnitude = _STEPS * (e + 1100) + F.floor(F.lit(float(_STEPS)) * a / F.pow(F.lit(2.0), e)) - _STEPS + 1
    return (F.when(x > 0, magnitude).when(x < 0, -magnitude).otherwise(F.lit(0))).cast("bigint")


def exact_quantiles(df: DataFrame, by: list[str], value: str | Column,
                    probs: dict[str, float], few_groups: bool = False) -> DataFrame:
    """Per group of ``by``: one double column per entry of ``probs``.

    Null values are ignored; groups without values are absent.  Group keys
    may be null (null is a group).  With ``few_groups``, such as months, the ranges
    of the target ranks are broadcast, and only values in them are sent again.
    """
    by = list(by)
    keys = by or ["_qall"]
    val = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(k) for k in by], val.alias(_V))
    if not by:
        base = base.withColumn("_qall", F.lit(0))
    base = base.where(F.col(_V).isNotNull())

    hist = (base.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias("_w"))
            .withColumn("_r", value_range(F.col(_V))))
    totals = hist.groupBy(*keys, "_r").agg(F.sum("_w").alias("_rw"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.select(
        *keys, "_r", "_rw",
        F.coalesce(F.sum("_rw").over(before), F.lit(0)).alias("_off"),
        F.sum("_rw").over(group).alias("_n"))

    def inside(rank: Column, lo: Column, width: Column) -> Column:
        return (lo <= rank) & (rank < lo + width)

    positions = {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs.items()}
    wanted = None
    for pos in positions.values():
        hit = (inside(F.floor(pos), F.col("_off"), F.col("_rw"))
               | inside(F.ceil(pos), F.col("_off"), F.col("_rw")))
        wanted = hit if wanted is None else wanted | hit
    needed = ranges.where(wanted).select(*keys, "_r", "_off", "_n")

    if few_groups:
        needed = F.broadcast(needed)
    picked = join_null_safe(hist, needed, keys + ["_r"], "inner")
    running = Window.partitionBy(*keys, "_r").orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    picked = picked.withColumn("_end", F.col("_off") + F.sum("_w").over(running))
    start = F.col("_end") - F.col("_w")
    aggs = [F.max("_n").alias("_n")]
    for name, pos in positions.items():
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when(inside(rank, start, F.col("_w")), F.col(_V))).alias(f"_{side}_{name}"))
    found = picked.groupBy(*keys).agg(*aggs)

    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.col(f"_lo_{name}").cast("double")
        hi = F.col(f"_hi_{name}").cast("double")
        out.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return found.select(*[F.col(k) for k in by], *out)


def exact_median(df: DataFrame, by: list[str], value: str | Column, name: str = "median") -> DataFrame:
    return exact_quantiles(df, by, value, {name: 0.5})
