"""Fleets, price indexes and price revisions.  All vehicles, owners and prices are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pricelake.operators import price_index, revisions, valuation
from pricelake.operators.silver import bronze_to_silver
from pricelake.sources.bronze import with_source_index
from tests.test_star import star_of, vehicle
from tests.test_storage_and_jobs import LANDING_SCHEMA, RELEASE_SCHEMA, landing, release


def test_fleet_is_valued_at_each_year_end(spark, bronze):
    # Priced in October 2024 (100), December 2024 (90), February 2025 (80); another model from January 2025 on.
    rows = [vehicle("710001-1", 2020.0, False, "g", p, m, yr=y) for y, m, p in ((2024, 10, 100), (2024, 12, 90), (2025, 2, 80))]
    rows += [vehicle("720001-1", None, True, "g", 1000 + m, m, yr=2025) for m in (1, 2, 3)]
    _, star = star_of(bronze, rows)
    fleet = spark.createDataFrame(
        [(1, 1, 202411), (1, 1, 202411), (1, 2, 202001), (2, 1, None), (None, 2, 202503), (3, 2, 202504), (4, 9, 202401)],
        "owner long, vehicle_key long, bought int")
    got = {(r["owner"], r["ano_referencia"]): tuple(r)[2:] for r in valuation.fleet_valuation(star, fleet).collect()}
    # November takes October's price; March 2025 has no price of the first vehicle; April 2025 is after the last month.
    assert got == {(1, 2024): (2, 200, 180, 0), (1, 2025): (3, 200 + 1001, 160 + 1003, 2), (2, 2024): (1, 100, 90, 0),
                   (2, 2025): (1, 100, 80, 1), (None, 2025): (1, 1003, 1003, 0)}


def least_squares(rows):
    """Month effects of one type by a plain dense fit over all rows."""
    keys = [sorted({r[i] for r in rows}, key=str) for i in range(3)]
    design = np.array([[float(r[i] == k) for i in range(3) for k in keys[i]] for r in rows])
    effects = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0][-len(keys[2]):]
    return dict(zip(keys[2], 100 * np.exp(effects - effects[0])))


def test_index_equals_a_plain_fit_and_leaves_unlinked_months_open(spark, bronze):
    rng = np.random.default_rng(5)
    rows, plain = [], []
    for i in range(12):
        for year in (None, 2019, 2020, 2021):
            for m in range(1, 7):
                if rng.random() < 0.6:
                    price = int(5_000_000 * (1 + i / 5) * rng.uniform(0.8, 1.2) * (1 + m / 50))
                    rows.append(vehicle(f"71{i:04d}-1", year and float(year), year is None, "g", price, m))
                    plain.append((i, None if year is None else 2026 - year, 202600 + m, price))
    rows += [vehicle("800001-1", 2020.0, False, "d", 700 * m, m, typ="moto") for m in (2, 3)]
    rows.append(vehicle("800002-1", 2015.0, False, "d", 900, 5, typ="moto"))  # No other month has this model.
    _, star = star_of(bronze, rows)
    got = {(r["tipo_veiculo"], r["date_key"]): (r["precos"], r["indice"]) for r in price_index.constant_quality_index(star).collect()}
    expected = least_squares(plain)
    assert {k[1] for k in got if k[0] == "carro"} == set(expected)
    for month, index in expected.items():
        assert got["carro", month] == (sum(r[2] == month for r in plain), pytest.approx(index, rel=1e-9))
    assert {k[1]: v for k, v in got.items() if k[0] == "moto"} == {
        202602: (1, pytest.approx(100)), 202603: (1, pytest.approx(150)), 202605: (1, None)}


def test_every_price_version_keeps_the_time_it_held(spark, bronze, workdir):
    def month(m, **prices):
        return [vehicle(f"7100{code[1:]}-1", None, True, "g", p, m) for code, p in prices.items()]
    history = month(7, a01=700, a02=800) + month(8, a01=500, a02=600, a03=900)
    day = lambda n: dt.datetime(2026, 9, n, tzinfo=dt.timezone.utc)
    landings = [("v2026.08.0", day(1), month(8, a01=1)),  # not above the history's patch 0
                ("v2026.08.2", day(2), month(8, a01=500, a02=650)),
                ("v2026.08.1", day(3), month(8, a01=2)),  # late and lower
                ("v2026.08.3", day(4), month(8, a01=510, a02=650, a03=900)),
                ("v2026.08.4", day(5), month(8, a01=0)),  # no Silver rows
                ("v2026.08.5", day(6), month(8, a01=3)),  # never published
                ("v2026.09.1", day(7), month(9, a01=400) * 2), ("v2026.09.2", day(8), month(9, a02=410))]
    frame = spark.createDataFrame([r for tag, when, rows in landings for r in landing(rows, tag, when)], LANDING_SCHEMA)
    frame.write.parquet(f"{workdir}/landings")
    releases = spark.createDataFrame([release(t) for t, *_ in landings if t != "v2026.08.5"], RELEASE_SCHEMA)
    silver = bronze_to_silver(bronze(history)).silver
    found = revisions.price_revision_history(silver, with_source_index(spark.read.parquet(f"{workdir}/landings")), releases)
    days = lambda t: None if t is None else t.day
    got = sorted(((r["mes_referencia"], r["codigo_fipe"][4:6], r["valor_centavos"], days(r["known_from"]), days(r["known_to"]), r["release_tag"])
                  for r in found.collect()), key=str)
    assert got == sorted([
        (7, "01", 700, None, None, None), (7, "02", 800, None, None, None),
        (8, "01", 500, None, 4, None), (8, "01", 510, 4, None, "v2026.08.3"),
        (8, "02", 600, None, 2, None), (8, "02", 650, 2, None, "v2026.08.2"),
        (8, "03", 900, None, 2, None), (8, "03", 900, 4, None, "v2026.08.3"),
        (9, "01", 400, 7, 8, "v2026.09.1"), (9, "02", 410, 8, None, "v2026.09.2")], key=str)
