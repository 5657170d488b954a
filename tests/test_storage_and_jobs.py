"""Sinks and jobs: month partitions, refusals, Gold builds, catalog, catch-up runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricelake.operators.silver import bronze_to_silver
from pricelake.plans import jobs, storage
from tests.conftest import BRONZE_SCHEMA, base_rows, renumber
from tests.test_plans import plan_of

LANDING_SCHEMA = BRONZE_SCHEMA.replace("ano_modelo double", "ano_modelo bigint").replace(
    "source_index bigint, ", "") + ", release_tag string, landed_at timestamp"
RELEASE_SCHEMA = "tag_name string, draft boolean, html_url string, url string, published_at timestamp"


def history_rows():
    """Two made-up months, July and August 2026."""
    return renumber(base_rows(7) + base_rows(8))


def landing(rows, tag, landed):
    return [tuple(r[1:7]) + (None if r[7] is None else int(r[7]),) + tuple(r[8:]) + (tag, landed)
            for r in rows]


def release(tag, draft=False):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return (tag, draft, f"https://example.invalid/tag/{tag}", f"https://example.invalid/api/{tag}", when)


def test_month_layout_refusal_and_overwrite(spark, bronze, workdir):
    lake = f"{workdir}/lake"
    batch = bronze(base_rows())
    out = jobs.process_month(spark, batch, lake).first()
    assert (out["ano_referencia"], out["mes_referencia"], out["silver_rows"]) == (2026, 9, 2)
    assert os.path.isdir(f"{lake}/silver/year=2026/month=09")
    assert not os.path.exists(f"{lake}/quarantine") and not os.path.exists(f"{lake}/duplicates")
    with pytest.raises(storage.LoadError):
        jobs.process_month(spark, batch, lake)
    rows = base_rows() + [base_rows()[0]]
    jobs.process_month(spark, bronze(rows), lake, overwrite=True)
    assert storage.read_back_month(spark, lake, 2026, 9).collect()[2]["rows"] == 1
    # Overwriting again with a clean batch clears the earlier audit rows of the month.
    jobs.process_month(spark, batch, lake, overwrite=True)
    counts = {r["table_name"]: r["rows"] for r in storage.read_back_month(spark, lake, 2026, 9).collect()}
    assert counts == {"silver": 2, "quarantine": 0, "duplicates": 0}


def test_history_load_writes_every_month_and_parks_bad_periods(spark, bronze, workdir):
    lake = f"{workdir}/lake"
    rows = base_rows(9) + base_rows(10)
    rows.append(rows[0][:11] + (13,) + rows[0][12:])
    split = bronze_to_silver(bronze(rows))
    counts = {(r["ano_referencia"], r["mes_referencia"]): r for r in storage.load_history(spark, split, lake).collect()}
    assert counts[(2026, 9)]["silver_rows"] == 2 and counts[(2026, 10)]["silver_rows"] == 2
    assert counts[(0, 0)]["quarantine_rows"] == 1
    assert os.path.isdir(f"{lake}/quarantine/year=0000/month=00")
    with pytest.raises(storage.LoadError):
        storage.load_history(spark, split, lake)


def test_bootstrap_then_catch_up_and_rerun(spark, workdir):
    history_path = f"{workdir}/history"
    spark.createDataFrame(history_rows(), BRONZE_SCHEMA).drop("source_index").coalesce(1).write.parquet(history_path)
    lake = f"{workdir}/lake"
    boot = jobs.bootstrap_history(spark, history_path, lake).collect()
    assert [(r["ano_referencia"], r["mes_referencia"], r["fact_rows"]) for r in boot] == [(2026, 7, 2), (2026, 8, 2)]
    t = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
    september = base_rows(9)
    late_patch = [september[0][:9] + (10_100_000, "R$ 101.000,00") + september[0][11:]]
    landings = spark.createDataFrame(
        landing(base_rows(8), "v2026.08.1", t)            # a month at the watermark: ignored
        + landing(september, "v2026.09.0", t)
        + landing(late_patch + [september[1]], "v2026.09.1", t + dt.timedelta(days=3))
        + landing(base_rows(10), "v2026.10.0", t + dt.timedelta(days=30)),
        LANDING_SCHEMA)
    releases = spark.createDataFrame(
        [release(f"v2026.0{m}.0") for m in (7, 8, 9)] + [release("v2026.09.1"), release("v2026.10.0"),
                                                          release("v2026.11.0", draft=True), release("latest")],
        RELEASE_SCHEMA)
    history = spark.read.parquet(history_path)
    first = jobs.incremental_run(spark, lake, history, landings, releases).collect()
    assert [(r["mes_referencia"], r["release_tag"]) for r in first] == [(9, "v2026.09.1"), (10, "v2026.10.0")]
    assert all(r["bronze_rows"] == 2 and r["silver_rows"] == 2 for r in first)
    star = storage.read_gold(spark, lake)
    assert star.fact.count() == 8 and star.dim_date.count() == 4
    assert jobs.incremental_run(spark, lake, history, landings, releases).count() == 0


def test_catch_up_stops_on_a_release_gap(spark, workdir):
    history = spark.createDataFrame(history_rows(), BRONZE_SCHEMA)
    releases = spark.createDataFrame([release("v2026.10.0")], RELEASE_SCHEMA)
    landings = spark.createDataFrame([], LANDING_SCHEMA)
    with pytest.raises(jobs.CatchUpError, match="2026-09"):
        jobs.incremental_run(spark, f"{workdir}/lake", history, landings, releases)


def test_silver_scan_rejects_missing_and_empty_partitions(spark, bronze, workdir):
    lake = f"{workdir}/lake"
    with pytest.raises(storage.EmptyPartitionError):
        storage.scan_silver(spark, lake)
    jobs.process_month(spark, bronze(base_rows()), lake)
    assert storage.scan_silver(spark, lake).count() == 2
    os.makedirs(f"{lake}/silver/year=2026/month=10")
    with pytest.raises(storage.EmptyPartitionError, match="month=10"):
        storage.scan_silver(spark, lake)


def test_stale_gold_is_rebuilt_on_the_next_run(spark, workdir):
    history_path = f"{workdir}/history"
    spark.createDataFrame(history_rows(), BRONZE_SCHEMA).drop("source_index").write.parquet(history_path)
    lake = f"{workdir}/lake"
    jobs.bootstrap_history(spark, history_path, lake)
    built = storage.current_build(spark, lake)
    # A month loaded after the star was built (as after a stop between the two).
    jobs.process_month(spark, spark.createDataFrame(renumber(base_rows(9)), BRONZE_SCHEMA), lake)
    history = spark.read.parquet(history_path)
    landings = spark.createDataFrame([], LANDING_SCHEMA)
    releases = spark.createDataFrame([release("v2026.07.0"), release("v2026.08.0")], RELEASE_SCHEMA)
    assert jobs.incremental_run(spark, lake, history, landings, releases).count() == 0
    assert storage.current_build(spark, lake) != built
    assert storage.read_gold(spark, lake).fact.count() == 6


def test_catch_up_equals_one_bootstrap_when_fuel_names_agree(spark, workdir):
    cols = ["tipo_veiculo", "codigo_fipe", "nome_modelo", "nome_marca", "nome_combustivel", "sigla_combustivel",
            "ano_modelo", "zero_km", "valor_centavos", "valor_formatado", "mes_referencia", "ano_referencia"]
    september = base_rows(9) + [base_rows(9)[0]]
    whole = f"{workdir}/whole"
    spark.createDataFrame(renumber(history_rows() + september), BRONZE_SCHEMA).drop("source_index") \
        .coalesce(1).write.parquet(whole)
    one = f"{workdir}/one"
    jobs.bootstrap_history(spark, whole, one)
    part = f"{workdir}/part"
    spark.createDataFrame(history_rows(), BRONZE_SCHEMA).drop("source_index").coalesce(1).write.parquet(part)
    two = f"{workdir}/two"
    jobs.bootstrap_history(spark, part, two)
    t = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
    landings = spark.createDataFrame(landing(september, "v2026.09.0", t), LANDING_SCHEMA)
    releases = spark.createDataFrame([release("v2026.09.0")], RELEASE_SCHEMA)
    jobs.incremental_run(spark, two, spark.read.parquet(part), landings, releases)
    rows = lambda lake: sorted(tuple(r) for r in storage.read_silver(spark, lake).select(*cols).collect())
    assert rows(one) == rows(two)
    facts = lambda lake: sorted(tuple(r) for r in storage.read_gold(spark, lake).fact.collect())
    assert facts(one) == facts(two)


def test_rows_in_order_of_time_are_written_where_they_are_read(spark):
    # Made-up rows: two years in order, and the same months mixed over all tasks.
    rows = spark.range(0, 2400, 1, 8).select(F.lit("814207-3").alias("codigo_fipe"), "id")
    in_order = rows.select("*", (F.col("id") / 1200 + 2024).cast("int").alias("ano_referencia"),
                           (F.col("id") % 1200 / 100 + 1).cast("int").alias("mes_referencia"))
    mixed = rows.select("*", (F.col("id") % 2 + 2024).cast("int").alias("ano_referencia"),
                        (F.col("id") % 24 / 2 + 1).cast("int").alias("mes_referencia"))
    assert "Exchange" not in plan_of(storage.by_period(in_order, 2400))
    assert "Exchange" in plan_of(storage.by_period(mixed, 2400))
