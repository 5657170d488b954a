"""Exact distributed quantiles against a brute-force computation."""

from __future__ import annotations

import numpy as np
import pytest

from pricelake.operators.quantiles import exact_quantiles
from tests.test_plans import plan_of


def brute(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in (10, 20, 30, 100)], "v bigint")
    row = exact_quantiles(df, [], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    assert (row["q1"], row["med"], row["q3"]) == (17.5, 25.0, 47.5)


def test_skewed_groups_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up groups: one holds most rows, some values repeat, one group is a single row.
    for g, n in (("hot", 3000), ("a", 40), ("b", 7), ("c", 1)):
        vals = rng.integers(-300, 5000, size=n)
        rows += [(g, int(v)) for v in vals]
    rows += [(None, 5), (None, 9), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(brute(vals, p), rel=1e-12), (g, name)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [("x", i % 97) for i in range(2000)] + [("y", i * 3) for i in range(11)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    a = sorted(exact_quantiles(df.repartition(1), ["g"], "v", {"m": 0.5}).collect())
    b = sorted(exact_quantiles(df.repartition(13), ["g"], "v", {"m": 0.5}).collect())
    assert a == b


def test_double_values_and_ranges_are_monotone(spark):
    from pricelake.operators.quantiles import value_range
    from pyspark.sql import functions as F
    values = [-1e9, -3.5, -1.0, -0.25, 0.0, 1e-300, 0.24, 0.25, 1.0, 7.999999, 8.0, 8.000001, 1023.0, 1024.0, 9.7e8]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(value_range(F.col("v"))).collect()]
    assert got == sorted(got)
    q = exact_quantiles(df, [], "v", {"m": 0.5, "p": 0.3}).first()
    assert q["m"] == pytest.approx(brute(values, 0.5))
    assert q["p"] == pytest.approx(brute(values, 0.3))


def test_values_outside_the_target_ranges_are_not_sent_again_for_few_groups(spark):
    values = spark.range(1000).selectExpr("id % 3 AS k", "id AS v").repartition(4)
    plans = [exact_quantiles(values, ["k"], "v", {"m": 0.5}, few_groups=few) for few in (False, True)]
    assert plans[0].collect() and sorted(plans[0].collect()) == sorted(plans[1].collect())
    assert "BuildRight" in plan_of(plans[1])
