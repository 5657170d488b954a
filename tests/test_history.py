"""Labels over time, landing drift, forecasts, stored Bronze and restated months.  All vehicles are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.operators import drift, forecast
from pricelake.plans import jobs, storage
from tests.conftest import BRONZE_SCHEMA, base_rows, renumber
from tests.test_star import star_of, vehicle
from tests.test_storage_and_jobs import LANDING_SCHEMA, RELEASE_SCHEMA, landing, release


def test_forecast_learns_by_age_and_never_from_later_prices(spark, bronze):
    # Used cars keep 90 % a year, new ones gain 5 %.
    rows = [vehicle(f"71{i:04d}-1", year, year is None, "g", int((5_000_000 + 90_000 * i) * factor ** (yr - 2022)), 6, yr=yr)
            for i in range(30) for yr in range(2022, 2027) for year, factor in ((2013.0 + i % 6, 0.9), (None, 1.05))]
    rows.append(vehicle("790000-1", 1990.0, False, "d", 1_000_000, 6, yr=2026, typ="caminhão"))
    _, star = star_of(bronze, rows)
    # The months between, so that the star has no gap, are not needed for a forecast.
    found = forecast.residual_value_forecast(star).join(star.dim_vehicle, "vehicle_key")
    tested = found.where("origin_key = 202506").select("ano_modelo", "preco_base", "preco_previsto", "preco_real").collect()
    assert len(tested) == 60
    for year, base, expected, real in tested:
        assert abs(expected / real - 1) < 0.03 < abs(base / real - 1), year
    newest = found.where("origin_key = 202606")
    assert newest.where("preco_real IS NOT NULL OR preco_previsto IS NULL OR target_key <> 202706").count() == 0
    assert newest.count() == 61
    star.fact = star.fact.withColumn("valor_centavos", F.when(F.col("date_key") == 202606, F.lit(7)).otherwise(F.col("valor_centavos")).cast("bigint"))
    again = forecast.residual_value_forecast(star).where("origin_key = 202506")
    assert {r["preco_previsto"] for r in again.collect()} == {r[2] for r in tested}


def test_landing_drift_counts_what_changed(spark, bronze):
    def month(codes, m, brand="Aurora", typ="carro"):
        return [vehicle(c, 2020.0, False, "g", 5_000_000, m, brand=brand, typ=typ) for c in codes]
    history = bronze(month("abcd", 5) + month("abc", 6) + month("ab", 7) + [vehicle("e", 2020.0, False, "g", 1, 5, typ=None)])
    t = dt.datetime(2026, 8, 10)
    first = month("ab", 8) + month("x", 8, "Nova") + month("c", 8, typ="trator") + month("e", 8, typ="moto") + month("z", 7) + [
        vehicle(None, 2020.0, False, "g", 5_000_000, 8, brand=None, typ=None)]
    later = month("ab", 10)
    frame = spark.createDataFrame(landing(first, "v2026.08.0", t) + landing(month("a", 9), "v2026.09.0", t) + landing(
        month("abxq", 9), "v2026.09.1", t) + landing(later, "v2026.10.0", t) + landing(later, "v2026.12.0", t) + landing(
        later, "newest", t), LANDING_SCHEMA)
    got = {r["release_tag"]: tuple(r)[1:] for r in drift.landing_drift_report(history, frame).collect()}
    # The history's months changed by -40 % and -33 %.
    assert got["v2026.08.0"] == (6, 2, 200.0, True, 1, 0, 1, 1, 1)
    assert got["v2026.09.0"][:2] == (1, 6) and got["v2026.09.0"][5] == 4
    assert got["v2026.10.0"] == (2, 4, -50.0, True, 0, 2, 0, 0, 0)
    assert got["v2026.12.0"] == (0, None, None, None, 0, None, 0, 0, 0)
    assert set(got) == {"v2026.08.0", "v2026.09.0", "v2026.09.1", "v2026.10.0", "v2026.12.0"}


@pytest.fixture
def landed(spark):
    """July and August as history; a revised August, September, and October with a later patch."""
    t = dt.datetime(2026, 9, 10)
    bike, truck = base_rows(8)
    august = [bike[:9] + (1_800_000, "R$ 18.000,00") + bike[11:], bike[:2] + ("900001-1",) + bike[3:], bike[:2] + ("900001-1",) + bike[3:]]
    october = base_rows(10)
    landings = spark.createDataFrame(
        landing(august, "v2026.08.2", t) + landing(base_rows(9), "v2026.09.0", t) + landing(october, "v2026.10.0", t) + landing(
            october[:1], "v2026.10.1", t) + landing(base_rows(9)[:1], "v2026.09.7", t), LANDING_SCHEMA)
    releases = spark.createDataFrame([release(f"v2026.{m}") for m in ("07.0", "08.0", "08.2", "09.0", "10.0", "10.1")], RELEASE_SCHEMA)
    history = spark.createDataFrame(renumber(base_rows(7) + base_rows(8)), BRONZE_SCHEMA).drop("source_index")
    return history, landings, releases


def test_revised_months_are_replaced_once(spark, workdir, landed):
    history, landings, releases = landed
    lake = f"{workdir}/lake"
    history.coalesce(1).write.parquet(f"{workdir}/history")
    jobs.bootstrap_history(spark, f"{workdir}/history", lake)
    jobs.incremental_run(spark, lake, history, landings.where("release_tag IN ('v2026.09.0', 'v2026.10.0')"), releases)
    got = [tuple(r) for r in jobs.restate_revised_months(spark, lake, landings, releases).collect()]
    # August: one vehicle repriced, one gone, one new (landed twice).  v2026.09.7 was never published.
    assert got == [(2026, 8, "v2026.08.2", 2, 2, 1, 1, 1), (2026, 10, "v2026.10.1", 2, 1, 0, 1, 0)]
    facts = dict(storage.read_gold(spark, lake).fact.groupBy("date_key").count().collect())
    assert facts == {202607: 2, 202608: 2, 202609: 2, 202610: 1}
    assert storage.read_back_month(spark, lake, 2026, 8).where("table_name = 'duplicates'").first()["rows"] == 1
    build = storage.current_build(spark, lake)
    assert jobs.restate_revised_months(spark, lake, landings, releases).count() == 0
    assert storage.current_build(spark, lake) == build
    # A run that stopped while it replaced a month is finished and reported by the next.
    state = storage.load_state(spark, lake, 202608)
    storage.record_load(spark, lake, 202608, "loading", release_tag=state["release_tag"], changes=state["changes"])
    assert [tuple(r) for r in jobs.restate_revised_months(spark, lake, landings, releases).collect()] == got[:1]


def test_an_extended_star_keeps_its_vehicle_keys(spark, workdir):
    # July has b and d; August brings a and e, and a new name for b; September brings c.
    def month(m, *codes, name="Lince"):
        return [vehicle(f"71000{'abcde'.index(c)}-1", None, True, "g", 5_000_000 + m, m, model=name) for c in codes]
    t = dt.datetime(2026, 9, 10)
    august = landing(month(8, "a", "e", "d") + month(8, "b", name="Lince GT"), "v2026.08.0", t)
    september = landing(month(9, "c", "d"), "v2026.09.0", t)
    releases = spark.createDataFrame([release(f"v2026.0{m}.0") for m in (7, 8, 9)], RELEASE_SCHEMA)
    history = spark.createDataFrame(month(7, "d", "b"), BRONZE_SCHEMA).drop("source_index")
    history.coalesce(1).write.parquet(f"{workdir}/history")
    expected = {1: ("710001-1", "Lince GT", 202607, 202608, 2), 2: ("710003-1", "Lince", 202607, 202609, 3),
                3: ("710000-1", "Lince", 202608, 202608, 1), 4: ("710004-1", "Lince", 202608, 202608, 1),
                5: ("710002-1", "Lince", 202609, 202609, 1)}
    for name, steps in (("together", [august + september]), ("singly", [august, august + september])):
        lake = f"{workdir}/{name}"
        jobs.bootstrap_history(spark, f"{workdir}/history", lake)
        for rows in steps:
            found = jobs.extend_star(spark, lake, history, spark.createDataFrame(rows, LANDING_SCHEMA), releases)
        assert {r["vehicle_key"]: (r["codigo_fipe"], r["nome_modelo"], *r[-3:]) for r in found.collect()} == expected
        assert spark.table("fct_fipe_prices").count() == 8
    build = storage.current_build(spark, lake)
    jobs.extend_star(spark, lake, history, spark.createDataFrame(steps[-1], LANDING_SCHEMA), releases)
    jobs.incremental_run(spark, lake, history, spark.createDataFrame(steps[-1], LANDING_SCHEMA), releases)
    assert storage.current_build(spark, lake) == build
