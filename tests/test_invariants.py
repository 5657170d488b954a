"""Invariants: partition count, inflation parsing, JSON records, split laws on real tables."""

from __future__ import annotations

import json

import pytest

from pricelake.operators import views as V
from pricelake.operators.silver import bronze_to_silver
from pricelake.operators.star import build_star
from pricelake.sources.bronze import read_bronze


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_results_do_not_depend_on_shuffle_partitions(spark, root):
    bronze = read_bronze(spark, f"{root}/price_history.parquet")
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            star = build_star(bronze_to_silver(bronze).silver)
            results.append(sorted(tuple(r) for r in V.monthly_market_summary(star).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_split_laws_hold_on_the_landed_history(spark, root):
    bronze = read_bronze(spark, f"{root}/price_history.parquet")
    split = bronze_to_silver(bronze)
    total = split.silver.count() + split.quarantine.count() + split.duplicates.count()
    assert total == bronze.count()
    keys = ["ano_referencia", "mes_referencia", "codigo_fipe", "ano_modelo", "sigla_combustivel"]
    assert split.silver.groupBy(*keys).count().where("count > 1").count() == 0
    assert split.silver.where("ano_modelo IS NULL AND NOT zero_km").count() == 0
