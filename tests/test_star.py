"""Star schema: dimensions, dense keys, null model years, checks and measures."""

from __future__ import annotations

import pytest
from pricelake.operators import measures as M
from pricelake.operators import reports as RP
from pricelake.operators import star as ST
from pricelake.operators import views as V
from pricelake.operators.silver import bronze_to_silver


def vehicle(code, year, new, fuel, price, month, yr=2026, brand="Marca A", model="Modelo A", typ="carro"):
    fuel_name = {"g": "Gasolina", "f": "Flex", "d": "Diesel"}[fuel]
    reais = price // 100
    text = "R$ " + f"{reais:,}".replace(",", ".") + f",{price % 100:02d}"
    return (0, typ, code, model, brand, fuel_name, fuel, year, new, price, text, month, yr)


def star_of(bronze, rows):
    silver = bronze_to_silver(bronze(rows)).silver
    return silver, ST.build_star(silver)


def test_dense_keys_follow_natural_key_order_with_nulls_last(bronze):
    rows = [vehicle("001001-1", None, True, "g", 9_000_000, 9),
            vehicle("001001-1", 2025.0, False, "g", 8_000_000, 9),
            vehicle("001001-1", 2024.0, False, "g", 7_000_000, 9),
            vehicle("001001-1", 2025.0, False, "f", 8_100_000, 9),
            vehicle("000999-9", 2020.0, False, "d", 5_000_000, 9)]
    _, star = star_of(bronze, rows)
    order = [(r["codigo_fipe"], r["ano_modelo"], r["sigla_combustivel"])
             for r in star.dim_vehicle.orderBy("vehicle_key").collect()]
    assert order == [("000999-9", 2020, "d"), ("001001-1", 2024, "g"), ("001001-1", 2025, "f"),
                     ("001001-1", 2025, "g"), ("001001-1", None, "g")]
    fact = star.fact.join(star.dim_vehicle, "vehicle_key").where("ano_modelo IS NULL").collect()
    assert len(fact) == 1 and fact[0]["vehicle_key"] == 5


def test_gap_in_months_stops_the_build(bronze):
    rows = [vehicle("001001-1", 2025.0, False, "g", 10_000_000, 7),
            vehicle("001001-1", 2025.0, False, "g", 10_000_000, 9)]
    silver, _ = star_of(bronze, rows)
    assert [r["date_key"] for r in ST.period_continuity(silver).collect()] == [202608]
    with pytest.raises(ST.StarBuildError, match="202608"):
        ST.check_silver_for_star(silver)


def test_views_report_the_newest_month_and_its_median(bronze):
    # July: one truck.  August: four vehicles of two brands at 31, 42, 56 and 90 thousand.
    rows = [vehicle("640210-5", 2017.0, False, "d", 9_300_000, 7, brand="Serrana", typ="caminhão"),
            vehicle("640210-5", 2017.0, False, "d", 9_000_000, 8, brand="Serrana", typ="caminhão"),
            vehicle("730118-2", 2019.0, False, "f", 3_100_000, 8, brand="Litoral"),
            vehicle("730118-2", 2020.0, False, "f", 4_200_000, 8, brand="Litoral"),
            vehicle("730445-9", 2021.0, False, "g", 5_600_000, 8, brand="Litoral")]
    _, star = star_of(bronze, rows)
    monthly = {r["date_key"]: r["median_price_brl"] for r in V.monthly_market_summary(star).collect()}
    assert monthly == {202607: 93_000.0, 202608: 49_000.0}
    brands = {r["nome_marca"]: r["median_price_brl"] for r in V.latest_brand_summary(star).collect()}
    assert brands == {"Serrana": 90_000.0, "Litoral": 42_000.0}
    shares = {r["nome_combustivel"]: r["pct"] for r in V.latest_fuel_mix(star).collect()}
    assert shares == {"Flex": 50.0, "Gasolina": 25.0, "Diesel": 25.0}
    types = {r["tipo_veiculo"]: r.asDict() for r in V.vehicle_type_summary(star).collect()}
    assert types["caminhão"] == {"tipo_veiculo": "caminhão", "rows": 2, "distinct_vehicles": 1, "pct": 40.0,
                                 "distinct_fipe_codes": 1, "median_price_brl": 91_500.0}
    top = V.top_brands_by_median(star).orderBy("rank_position").collect()
    assert [(r["rank_position"], r["nome_marca"]) for r in top] == [(1, "Serrana"), (2, "Litoral")]
    row = V.prices_enriched(star).where("date_key = 202607").first().asDict()
    assert (row["codigo_fipe"], row["nome_mes"], str(row["data_referencia"]), row["valor_centavos"]) == (
        "640210-5", "Julho", "2026-07-01", 9_300_000)


def test_growth_of_a_selected_month_still_finds_the_month_before(bronze):
    rows = [vehicle(f"73{i:04d}-2", 2019.0, False, "f", 3_100_000, 7) for i in range(3)]
    rows += [vehicle(f"73{i:04d}-2", 2019.0, False, "f", 3_100_000, 8) for i in range(4)]
    _, star = star_of(bronze, rows)
    row = M.config_growth_abs(star.sliced(months=(202608, 202608)), "month").collect()
    assert [(r["current_count"], r["previous_count"], r["change"]) for r in row] == [(4, 3, 1)]


def test_price_band_bounds(bronze):
    rows = [vehicle("001001-1", 2025.0, False, "g", 2_500_000, 9),
            vehicle("001002-0", 2025.0, False, "g", 100_000_000, 9),
            vehicle("001003-8", 2025.0, False, "g", 2_499_999, 9)]
    _, star = star_of(bronze, rows)
    bands = sorted((r["faixa_preco_ordem"], r["faixa_preco"]) for r in M.price_bands(star).collect())
    assert [b[0] for b in bands] == [1, 2, 7]
    assert bands[1][1] == "R$ 25–50 mil"


def test_growth_compares_same_months_a_year_earlier(bronze):
    rows = [vehicle("001001-1", 2025.0, False, "g", 10_000_000, m, yr=2025) for m in range(1, 13)]
    rows += [vehicle("001002-0", 2025.0, False, "g", 10_000_000, m, yr=2025) for m in range(10, 13)]
    rows += [vehicle("001001-1", 2025.0, False, "g", 10_000_000, m, yr=2026) for m in (1, 2, 3)]
    rows += [vehicle("001003-8", 2025.0, False, "g", 10_000_000, m, yr=2026) for m in (1, 2, 3)]
    _, star = star_of(bronze, rows)
    growth = {r["bucket"]: r for r in M.config_growth_pct(star, "year").collect()}
    # 2026 holds Jan-Mar: two configurations against one in Jan-Mar 2025.
    assert growth["2026"]["current_count"] == 2 and growth["2026"]["previous_count"] == 1
    assert growth["2026"]["pct"] == pytest.approx(1.0)
    assert growth["2025"]["pct"] is None
    absolute = {r["bucket"]: r["change"] for r in M.config_growth_abs(star, "year").collect()}
    assert absolute["2025"] == 2
    quarters = {r["bucket"]: r for r in M.config_growth_pct(star, "quarter").collect()}
    assert quarters["2026 Q1"]["previous_count"] == 2


def test_snapshot_excludes_brands_last_priced_earlier(bronze):
    rows = [vehicle("001001-1", 2025.0, False, "g", 10_000_000, 8, brand="Antiga"),
            vehicle("001002-0", 2025.0, False, "g", 10_000_000, 9, brand="Atual")]
    _, star = star_of(bronze, rows)
    assert [r["nome_marca"] for r in M.snapshot_count(star).collect()] == ["Atual"]
    top = RP.top_brands_by_variety(star).collect()
    assert [r["nome_marca"] for r in top] == ["Atual"]


def test_top_n_keeps_ties(bronze):
    rows = [vehicle(f"{100100 + i:06d}-1", 2025.0, False, "g", 10_000_000, 9, brand=f"B{i:02d}") for i in range(12)]
    _, star = star_of(bronze, rows)
    top = RP.top_brands_by_variety(star).collect()
    assert len(top) == 12 and {r["brand_rank"] for r in top} == {1}


def test_decomposition_keeps_five_children_per_parent(bronze):
    rows = [vehicle(f"{100100 + i:06d}-1", 2025.0, False, "g", 1_000_000 * (i + 1), 9, brand=f"B{i:02d}")
            for i in range(8)]
    _, star = star_of(bronze, rows)
    tree = RP.price_decomposition(star).collect()
    brands = [r for r in tree if r["level"] == 3]
    assert len(brands) == 5
    assert {r["nome_marca"] for r in brands} == {"B07", "B06", "B05", "B04", "B03"}
    assert {r["level"] for r in tree} == {1, 2, 3, 4, 5, 6}


def test_selection_filters_flow_from_dimensions_to_the_fact(bronze):
    rows = [vehicle("001001-1", 2025.0, False, "g", 10_000_000, 8, brand="Antiga"),
            vehicle("001002-0", 2025.0, False, "g", 20_000_000, 9, brand="Atual"),
            vehicle("001003-8", 2025.0, False, "d", 30_000_000, 9, brand="Atual", typ="caminhão")]
    _, star = star_of(bronze, rows)
    old_brand = star.sliced(brands=["Antiga"])
    # The snapshot month stays September: the old brand is empty there.
    assert old_brand.dim_date.count() == 2
    assert M.snapshot_count(old_brand).count() == 0
    trucks = RP.market_kpis(star.sliced(types=["caminhão"])).first()
    assert (trucks["qtd_veiculos"], trucks["mediana_preco"]) == (1, 300_000.0)
    august = RP.market_kpis(star.sliced(months=(202608, 202608))).first()
    assert (august["qtd_veiculos"], august["mediana_preco"]) == (1, 100_000.0)
    assert RP.slice_rows(star, fuels=["Diesel"]).count() == 1


def test_period_end_by_type_takes_each_quarters_last_month(bronze):
    # August is the third quarter's last month here; July's price must not count.
    rows = [vehicle("730118-2", 2019.0, False, "f", 9_900_000, 7, brand="Litoral"),
            vehicle("730118-2", 2019.0, False, "f", 3_000_000, 8, brand="Litoral"),
            vehicle("730445-9", 2021.0, False, "g", 5_000_000, 8, brand="Litoral"),
            vehicle("640210-5", 2017.0, False, "d", 9_000_000, 8, brand="Serrana", typ="caminhão")]
    _, star = star_of(bronze, rows)
    found = {r["tipo_veiculo"]: tuple(r)[2:] for r in M.period_end_by_type(star).collect()}
    assert found == {None: (3, 3, 2, 30_000.0, 40_000.0, 50_000.0, 70_000.0, 90_000.0),
                     "carro": (2, 2, 1, 30_000.0, 35_000.0, 40_000.0, 45_000.0, 50_000.0),
                     "caminhão": (1, 1, 1, 90_000.0, 90_000.0, 90_000.0, 90_000.0, 90_000.0)}
    assert {r["bucket"] for r in M.period_end_by_type(star).collect()} == {"2026 Q3"}
    spread = M.period_end_spread(star).first()
    assert tuple(spread) == (2026, 40_000.0, 70_000.0, 30_000.0, 90_000.0)


def test_depreciation_multiplies_median_ratios_up_to_a_gap(bronze):
    # One car keeps 80 % and then 90 %; a truck is seen at the age of 3 alone.
    rows = [vehicle("730118-2", 2023.0, False, "f", price, 8, yr=year)
            for year, price in ((2023, 10_000_000), (2024, 8_000_000), (2025, 7_200_000))]
    rows += [vehicle("640210-5", 2022.0, False, "d", price, 8, yr=year, typ="caminhão")
             for year, price in ((2024, 20_000_000), (2025, 15_000_000))]
    rows += [vehicle("730445-9", None, True, "g", 5_000_000, 8, yr=year) for year in (2024, 2025)]
    _, star = star_of(bronze, rows)
    found = {(r["tipo_veiculo"], r["idade"]): r for r in M.depreciation_curve(star).collect()}
    assert {k: (r["pares"], r["razao_mediana"]) for k, r in found.items()} == {
        ("carro", 1): (1, 0.8), ("carro", 2): (1, 0.9), ("caminhão", 3): (1, 0.75)}
    assert found["carro", 2]["valor_retido"] == pytest.approx(0.72)
    assert found["caminhão", 3]["valor_retido"] is None


def test_models_of_a_brand_add_up_to_the_brand(bronze):
    rows = [vehicle("730118-2", 2019.0, False, "f", 3_000_000, 8, brand="Litoral", model="Duna"),
            vehicle("730118-2", 2020.0, False, "f", 4_000_000, 8, brand="Litoral", model="Duna"),
            vehicle("730445-9", 2021.0, False, "g", 5_000_000, 8, brand="Litoral", model="Maré"),
            vehicle("640210-5", 2017.0, False, "d", 9_000_000, 8, brand="Serrana", model="Duna")]
    _, star = star_of(bronze, rows)
    found = {tuple(r)[:2]: tuple(r)[2:5] for r in RP.brand_positioning(star, by=["nome_marca", "nome_modelo"]).collect()}
    assert found == {("Litoral", "Duna"): (2, 35_000.0, 1), ("Litoral", "Maré"): (1, 50_000.0, 1),
                     ("Serrana", "Duna"): (1, 90_000.0, 1)}
    assert {r["nome_marca"]: r["qtd_veiculos"] for r in RP.brand_positioning(star).collect()} == {"Litoral": 3, "Serrana": 1}


def test_coverage_trend_by_month_has_both_grains(bronze):
    rows = [vehicle(f"73{i:04d}-2", 2019.0, False, "f", 3_100_000, m) for m, n in ((6, 2), (7, 3)) for i in range(n)]
    _, star = star_of(bronze, rows)
    found = {(r["grain"], r["bucket"]): tuple(r)[2:] for r in RP.coverage_trend_by_month(star).collect()}
    assert found == {("month", "202606"): (None, None, 2), ("month", "202607"): (0.5, 0.5, 1),
                     ("quarter", "2026 Q2"): (None, None, 2), ("quarter", "2026 Q3"): (None, None, 3)}
