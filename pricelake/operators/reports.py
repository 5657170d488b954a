"""Report tables: the data behind each visual of the market report.

Single-month pages use the snapshot month (the newest month of the date
dimension unless ``as_of`` is given); trend pages group months into buckets
of a chosen grain.  Rankings keep ties: a brand's rank is one plus the
number of brands with more configurations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import labels as L
from pricelake.functions.periods import bucket_label
from pricelake.operators import measures as M
from pricelake.operators.joins import join_null_safe
from pricelake.operators.star import STAR_SQL_CTES, Star
from pricelake.operators.views import fact_with_vehicle
from pricelake.session import shared_dir


def _distinct_vehicles(rows: DataFrame, by: list[str], name: str = "qtd_veiculos") -> DataFrame:
    return rows.groupBy(*by).agg(F.count_distinct(C.VEHICLE_KEY).alias(name))


def _share_within(df: DataFrame, count: str, by: list[str]) -> DataFrame:
    """``share`` = count / sum of count over the rows sharing ``by``.

    The per-group totals are an aggregate joined back, so no window needs a
    whole group in one task.
    """
    if by:
        totals = df.groupBy(*by).agg(F.sum(count).alias("_total"))
        joined = join_null_safe(df, totals, by, "inner")
    else:
        joined = df.crossJoin(df.agg(F.sum(count).alias("_total")))
    return joined.withColumn("share", F.col(count).cast("double") / F.col("_total")).drop("_total")


def _ranked(df: DataFrame, count: str, limit: int, rank_name: str) -> DataFrame:
    """Rows whose rank by ``count`` (1 + rows with more) is at most ``limit``.

    A distributed top-k finds the ``limit``-th largest count; only rows at or
    above it (the top rows and their ties) are ranked, in one small window.
    """
    top = df.select(count).orderBy(F.desc(count)).limit(limit)
    cutoff = top.agg(F.min(count).alias("_cutoff"))
    kept = df.crossJoin(cutoff).where(F.col(count) >= F.col("_cutoff")).drop("_cutoff")
    ranked = kept.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc(count))).cast("int"))
    return ranked.where(F.col(rank_name) <= limit)


def market_kpis(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [C.CODE, C.BRAND], as_of)
    counts = rows.agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe"),
        F.count_distinct(C.BRAND).alias("qtd_marcas"))
    median = M.reais_quantiles(rows, [], {"mediana_preco": 0.5})
    return (counts.crossJoin(median)
            .select("mediana_preco", "qtd_veiculos", "qtd_cod_fipe", "qtd_marcas"))


def type_mix(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [C.TYPE], as_of)
    by_type = _distinct_vehicles(rows, [C.TYPE])
    total = rows.agg(F.count_distinct(C.VEHICLE_KEY).alias("_all"))
    return by_type.crossJoin(total).select(
        C.TYPE, "qtd_veiculos", (F.col("qtd_veiculos") / F.col("_all")).alias("share")
    ).orderBy(F.desc("qtd_veiculos"), C.TYPE)


def median_by_type(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [C.TYPE], as_of)
    return M.reais_quantiles(rows, [C.TYPE], {"mediana_preco_periodo": 0.5}).orderBy(
        F.desc("mediana_preco_periodo"), C.TYPE)


def top_brands_by_variety(star: Star, as_of: int | None = None, top: int = 10) -> DataFrame:
    rows = M.snapshot_rows(star, [C.BRAND], as_of)
    ranked = _ranked(_distinct_vehicles(rows, [C.BRAND]), "qtd_veiculos", top, "brand_rank")
    return ranked.select(C.BRAND, "qtd_veiculos", "brand_rank").orderBy("brand_rank", C.BRAND)


def price_band_distribution(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [], as_of).withColumn(
        "faixa_preco_ordem", L.price_band_ordinal(C.CENTS))
    bands = _distinct_vehicles(rows, ["faixa_preco_ordem"])
    shared = _share_within(bands, "qtd_veiculos", [])
    return shared.select("faixa_preco_ordem", L.price_band_label("faixa_preco_ordem").alias("faixa_preco"),
                         "qtd_veiculos", "share").orderBy("faixa_preco_ordem")


def _bucketed(star: Star, grain: str, columns: list[str]) -> DataFrame:
    rows = fact_with_vehicle(star, columns)
    return rows.join(M.month_buckets(star, grain), C.DATE_KEY)


def median_price_trend(star: Star, grain: str = "year") -> DataFrame:
    """Median of all fact rows of each bucket's months taken together."""
    rows = _bucketed(star, grain, [])
    return M.reais_quantiles(rows, ["bucket"], {"mediana_preco": 0.5}).orderBy("bucket")


def _coverage_trends(star: Star, grains: list[str]) -> DataFrame:
    now, before = (f"{C.VEHICLE_KEY}_{side}" for side in ("now", "before"))
    return M.growth_counts(star, grains, [C.VEHICLE_KEY, C.CODE]).select(
        "grain", "bucket", M.growth_pct(now, before).alias("qtd_veiculos_variacao_pct"),
        M.growth_pct(f"{C.CODE}_now", f"{C.CODE}_before").alias("qtd_codigos_fipe_variacao_pct"),
        (F.col(now) - F.coalesce(before, F.lit(0))).cast("bigint").alias("qtd_veiculos_variacao_abs")).orderBy("grain", "bucket")


def coverage_trend(star: Star, grain: str = "year") -> DataFrame:
    return _coverage_trends(star, [grain]).drop("grain")


def type_composition_trend(star: Star, grain: str = "year") -> DataFrame:
    rows = _bucketed(star, grain, [C.TYPE])
    counts = _distinct_vehicles(rows, ["bucket", C.TYPE])
    return _share_within(counts, "qtd_veiculos", ["bucket"]).select(
        "bucket", C.TYPE, "qtd_veiculos", "share").orderBy("bucket", C.TYPE)


def coverage_trend_by_month(star: Star) -> DataFrame:
    """The coverage trend at month and at quarter grain, told apart by ``grain``."""
    return _coverage_trends(star, ["month", "quarter"])


def brand_positioning(star: Star, as_of: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Counts, median and quartiles of each brand, or of each group of the labels ``by``."""
    by = [C.BRAND] if by is None else by
    rows = M.snapshot_rows(star, [C.CODE, *by], as_of)
    counts = rows.groupBy(*by).agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe"))
    q = M.reais_quantiles(rows, by, {"mediana_preco": 0.5, "preco_q1": 0.25, "preco_q3": 0.75})
    return counts.join(q, by).select(
        *by, "qtd_veiculos", "mediana_preco", "qtd_cod_fipe", "preco_q1", "preco_q3"
    ).orderBy(F.desc("qtd_veiculos"), *by)


def brand_price_distribution(star: Star, as_of: int | None = None, top: int = 15) -> DataFrame:
    rows = M.snapshot_rows(star, [C.BRAND], as_of)
    ranked = _ranked(_distinct_vehicles(rows, [C.BRAND]), "qtd_veiculos", top, "_rank")
    chosen = rows.join(ranked.select(C.BRAND), C.BRAND, "left_semi")
    summary = M.five_number_summary(chosen, [C.BRAND], {
        "min": "preco_min", "q1": "preco_q1", "median": "preco_mediana", "q3": "preco_q3",
        "max": "preco_max"})
    return ranked.join(summary, C.BRAND).select(
        C.BRAND, "qtd_veiculos", "preco_min", "preco_q1", "preco_mediana", "preco_q3", "preco_max"
    ).orderBy("preco_mediana", C.BRAND)


def _levels(df: DataFrame, columns: list[str], levels: list[int], extra: list[str]) -> DataFrame:
    """Repeat each row once per level, nulling the columns below the level."""
    parts = []
    for level in levels:
        parts.append(df.select(
            F.lit(level).alias("level"),
            *[(F.col(c) if i < level else F.lit(None).cast(df.schema[c].dataType)).alias(c)
              for i, c in enumerate(columns)],
            *extra))
    return reduce(DataFrame.unionByName, parts)


def brand_model_fuel_drilldown(star: Star, as_of: int | None = None) -> DataFrame:
    """Brand, brand-model and brand-model-fuel rows; no grand total.

    Model-year ranges come from every vehicle of the group, whatever the month.
    """
    cols = [C.BRAND, C.MODEL, C.FUEL_NAME]
    keys = ["level", *cols]
    rows = M.snapshot_rows(star, [C.CODE, *cols], as_of)
    expanded = _levels(rows, cols, [1, 2, 3], [C.VEHICLE_KEY, C.CODE, C.CENTS])
    counts = expanded.groupBy(*keys).agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe"))
    summary = M.five_number_summary(expanded, keys, {
        "min": "preco_min", "q1": "preco_q1", "median": "preco_mediana", "q3": "preco_q3",
        "max": "preco_max"})
    years = _levels(star.dim_vehicle, cols, [1, 2, 3], [C.MODEL_YEAR]).groupBy(*keys).agg(
        F.min(C.MODEL_YEAR).alias("ano_modelo_min"), F.max(C.MODEL_YEAR).alias("ano_modelo_max"))
    out = join_null_safe(counts, years, keys, "left")
    out = join_null_safe(out, summary, keys, "inner")
    return out.select(*keys, "qtd_veiculos", "qtd_cod_fipe", "ano_modelo_min", "ano_modelo_max",
                      "preco_min", "preco_q1", "preco_mediana", "preco_q3", "preco_max"
                      ).orderBy(C.BRAND, F.asc_nulls_first(C.MODEL), F.asc_nulls_first(C.FUEL_NAME))


def price_by_model_year(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [C.MODEL_YEAR], as_of)
    medians = M.reais_quantiles(rows, [C.MODEL_YEAR], {"mediana_preco": 0.5})
    counts = _distinct_vehicles(rows, [C.MODEL_YEAR])
    return join_null_safe(medians, counts, [C.MODEL_YEAR], "inner").select(
        C.MODEL_YEAR, "mediana_preco", "qtd_veiculos").orderBy(F.asc_nulls_last(C.MODEL_YEAR))


def fuel_mix_by_type(star: Star, as_of: int | None = None) -> DataFrame:
    rows = M.snapshot_rows(star, [C.TYPE, C.FUEL_NAME], as_of)
    counts = _distinct_vehicles(rows, [C.TYPE, C.FUEL_NAME])
    return _share_within(counts, "qtd_veiculos", [C.TYPE]).select(
        C.TYPE, C.FUEL_NAME, "qtd_veiculos", "share").orderBy(C.TYPE, C.FUEL_NAME)


def price_heatmap(star: Star, as_of: int | None = None) -> DataFrame:
    """Median per (row level, fuel) cell; rows are type, type-brand, type-brand-model."""
    cols = [C.TYPE, C.BRAND, C.MODEL]
    rows = M.snapshot_rows(star, [*cols, C.FUEL_NAME], as_of)
    expanded = _levels(rows, cols, [1, 2, 3], [C.FUEL_NAME, C.CENTS])
    keys = ["level", *cols, C.FUEL_NAME]
    medians = M.reais_quantiles(expanded, keys, {"mediana_preco": 0.5})
    return medians.select(*keys, "mediana_preco",
                          F.log10(F.col("mediana_preco") + 1.0).alias("preco_mediano_log"))


DECOMPOSITION_PATH = [C.TYPE, C.FUEL_NAME, C.BRAND, C.MODEL, C.NEW_FLAG, C.MODEL_YEAR]


def price_decomposition(star: Star, as_of: int | None = None, children: int = 5) -> DataFrame:
    """Decomposition tree of the median price; five children shown per node.

    Every level's medians are computed from fact rows (medians do not add
    up).  Siblings are ranked per parent over the aggregated nodes, and a
    node is kept only if each ancestor is kept as well.
    """
    cols = DECOMPOSITION_PATH
    rows = M.snapshot_rows(star, cols, as_of)
    expanded = _levels(rows, cols, list(range(1, len(cols) + 1)), [C.CENTS])
    keys = ["level", *cols]
    # One row per tree node; checkpointed (to the shared folder) because every
    # level below reads it again.
    shared_dir(rows.sparkSession)
    nodes = M.reais_quantiles(expanded, keys, {"mediana_preco": 0.5}).checkpoint(eager=True)
    kept = nodes.where(F.col("level") == 1)
    result = kept
    for level in range(2, len(cols) + 1):
        parent_cols = cols[:level - 1]
        child = cols[level - 1]
        sibling_order = Window.partitionBy(*parent_cols).orderBy(
            F.desc("mediana_preco"), F.asc_nulls_last(child))
        level_nodes = nodes.where(F.col("level") == level).withColumn(
            "_pos", F.row_number().over(sibling_order)).where(F.col("_pos") <= children).drop("_pos")
        parents = kept.select(*parent_cols)
        kept = join_null_safe(level_nodes, parents, parent_cols, "left_semi")
        result = result.unionByName(kept)
    return result.select("level", *cols, "mediana_preco").orderBy(
        "level", *[F.asc_nulls_last(c) for c in cols])


def slice_selection(star: Star) -> DataFrame:
    """Choices offered by the report filters."""
    choices = [
        star.dim_date.select(F.lit("month").alias("slicer"), F.col("ano_mes").alias("value")),
        star.dim_vehicle.select(F.lit("type").alias("slicer"), F.col(C.TYPE).alias("value")),
        star.dim_vehicle.select(F.lit("brand").alias("slicer"), F.col(C.BRAND).alias("value")),
        star.dim_vehicle.select(F.lit("fuel").alias("slicer"), F.col(C.FUEL_NAME).alias("value")),
    ]
    return reduce(DataFrame.unionByName, choices).distinct().orderBy("slicer", "value")


def slice_rows(star: Star, months: tuple[int, int] | None = None, types: list[str] | None = None,
               brands: list[str] | None = None, fuels: list[str] | None = None) -> DataFrame:
    """Fact rows with vehicle attributes under a report selection."""
    sliced = star.sliced(months, types, brands, fuels)
    return sliced.fact.join(sliced.dim_vehicle, C.VEHICLE_KEY)


# Reference SQL (DuckDB) over the star CTEs.
def _q(p: float) -> str:
    return f"quantile_cont(CAST(valor_centavos AS DOUBLE), {p}) / 100.0"


_SNAP = "snap AS (SELECT * FROM fv WHERE date_key = (SELECT max(date_key) FROM dim_date))"
_FIVE = (f"min(valor_centavos) / 100.0 AS preco_min, {_q(0.25)} AS preco_q1, {_q(0.5)} AS preco_mediana, "
         f"{_q(0.75)} AS preco_q3, max(valor_centavos) / 100.0 AS preco_max")

MARKET_KPIS_SQL = STAR_SQL_CTES + f""", {_SNAP}
SELECT {_q(0.5)} AS mediana_preco, count(DISTINCT vehicle_key) AS qtd_veiculos,
       count(DISTINCT codigo_fipe) AS qtd_cod_fipe, count(DISTINCT nome_marca) AS qtd_marcas FROM snap
"""

TYPE_MIX_SQL = STAR_SQL_CTES + f""", {_SNAP}
SELECT tipo_veiculo, count(DISTINCT vehicle_key) AS qtd_veiculos,
       count(DISTINCT vehicle_key) / (SELECT count(DISTINCT vehicle_key) FROM snap) AS share
FROM snap GROUP BY 1
"""

MEDIAN_BY_TYPE_SQL = STAR_SQL_CTES + f""", {_SNAP}
SELECT tipo_veiculo, {_q(0.5)} AS mediana_preco_periodo FROM snap GROUP BY 1
"""

TOP_BRANDS_BY_VARIETY_SQL = STAR_SQL_CTES + f""", {_SNAP},
b AS (SELECT nome_marca, count(DISTINCT vehicle_key) AS qtd_veiculos FROM snap GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY qtd_veiculos DESC) AS INTEGER) AS brand_rank FROM b)
SELECT * FROM r WHERE brand_rank <= 10
"""

PRICE_BAND_DISTRIBUTION_SQL = STAR_SQL_CTES + """,
snap AS (SELECT *, CAST(CASE WHEN valor_centavos < 2500000 THEN 1 WHEN valor_centavos < 5000000 THEN 2
  WHEN valor_centavos < 10000000 THEN 3 WHEN valor_centavos < 20000000 THEN 4
  WHEN valor_centavos < 50000000 THEN 5 WHEN valor_centavos < 100000000 THEN 6 ELSE 7 END AS INTEGER) AS o
  FROM fv WHERE date_key = (SELECT max(date_key) FROM dim_date)),
b AS (SELECT o AS faixa_preco_ordem, count(DISTINCT vehicle_key) AS qtd_veiculos FROM snap GROUP BY 1)
SELECT faixa_preco_ordem, """ + "([" + ", ".join(f"'{label}'" for _, _, label in C.PRICE_BANDS) + """])[faixa_preco_ordem] AS faixa_preco,
       qtd_veiculos, qtd_veiculos / sum(qtd_veiculos) OVER () AS share FROM b ORDER BY 1
"""

MEDIAN_PRICE_TREND_SQL = STAR_SQL_CTES + f"""
SELECT CAST(date_key // 100 AS VARCHAR) AS bucket, {_q(0.5)} AS mediana_preco FROM fv GROUP BY 1 ORDER BY 1
"""

TYPE_COMPOSITION_TREND_SQL = STAR_SQL_CTES + """,
b AS (SELECT CAST(date_key // 100 AS VARCHAR) AS bucket, tipo_veiculo, count(DISTINCT vehicle_key) AS qtd_veiculos
      FROM fv GROUP BY 1, 2)
SELECT *, qtd_veiculos / sum(qtd_veiculos) OVER (PARTITION BY bucket) AS share FROM b
"""

BRAND_POSITIONING_SQL = STAR_SQL_CTES + f""", {_SNAP}
SELECT nome_marca, count(DISTINCT vehicle_key) AS qtd_veiculos, {_q(0.5)} AS mediana_preco,
       count(DISTINCT codigo_fipe) AS qtd_cod_fipe, {_q(0.25)} AS preco_q1, {_q(0.75)} AS preco_q3
FROM snap GROUP BY 1
"""

BRAND_PRICE_DISTRIBUTION_SQL = STAR_SQL_CTES + f""", {_SNAP},
b AS (SELECT nome_marca, count(DISTINCT vehicle_key) AS qtd_veiculos FROM snap GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY qtd_veiculos DESC) AS k FROM b)
SELECT r.nome_marca, r.qtd_veiculos, {_FIVE}
FROM snap JOIN r USING (nome_marca) WHERE r.k <= 15 GROUP BY r.nome_marca, r.qtd_veiculos
"""

BRAND_MODEL_FUEL_DRILLDOWN_SQL = STAR_SQL_CTES + f""", {_SNAP},
lv AS (
  SELECT 1 AS level, nome_marca, NULL::VARCHAR AS nome_modelo, NULL::VARCHAR AS nome_combustivel, * EXCLUDE (nome_marca, nome_modelo, nome_combustivel) FROM snap
  UNION ALL SELECT 2, nome_marca, nome_modelo, NULL::VARCHAR, * EXCLUDE (nome_marca, nome_modelo, nome_combustivel) FROM snap
  UNION ALL SELECT 3, nome_marca, nome_modelo, nome_combustivel, * EXCLUDE (nome_marca, nome_modelo, nome_combustivel) FROM snap
),
yr AS (
  SELECT 1 AS level, nome_marca, NULL::VARCHAR AS nome_modelo, NULL::VARCHAR AS nome_combustivel,
         min(ano_modelo) AS ano_modelo_min, max(ano_modelo) AS ano_modelo_max FROM dim_vehicle GROUP BY 1, 2, 3, 4
  UNION ALL SELECT 2, nome_marca, nome_modelo, NULL, min(ano_modelo), max(ano_modelo) FROM dim_vehicle GROUP BY 1, 2, 3, 4
  UNION ALL SELECT 3, nome_marca, nome_modelo, nome_combustivel, min(ano_modelo), max(ano_modelo)
  FROM dim_vehicle GROUP BY 1, 2, 3, 4
),
agg AS (
  SELECT CAST(level AS INTEGER) AS level, nome_marca, nome_modelo, nome_combustivel,
         count(DISTINCT vehicle_key) AS qtd_veiculos, count(DISTINCT codigo_fipe) AS qtd_cod_fipe, {_FIVE}
  FROM lv GROUP BY 1, 2, 3, 4
)
SELECT agg.level, agg.nome_marca, agg.nome_modelo, agg.nome_combustivel, qtd_veiculos, qtd_cod_fipe,
       ano_modelo_min, ano_modelo_max, preco_min, preco_q1, preco_mediana, preco_q3, preco_max
FROM agg LEFT JOIN yr ON agg.level = yr.level AND agg.nome_marca IS NOT DISTINCT FROM yr.nome_marca
 AND agg.nome_modelo IS NOT DISTINCT FROM yr.nome_modelo AND agg.nome_combustivel IS NOT DISTINCT FROM yr.nome_combustivel
"""

PRICE_BY_MODEL_YEAR_SQL = STAR_SQL_CTES + f""", {_SNAP}
SELECT ano_modelo, {_q(0.5)} AS mediana_preco, count(DISTINCT vehicle_key) AS qtd_veiculos FROM snap GROUP BY 1
"""

FUEL_MIX_BY_TYPE_SQL = STAR_SQL_CTES + f""", {_SNAP},
b AS (SELECT tipo_veiculo, nome_combustivel, count(DISTINCT vehicle_key) AS qtd_veiculos FROM snap GROUP BY 1, 2)
SELECT *, qtd_veiculos / sum(qtd_veiculos) OVER (PARTITION BY tipo_veiculo) AS share FROM b
"""

PRICE_HEATMAP_SQL = STAR_SQL_CTES + f""", {_SNAP},
lv AS (
  SELECT 1 AS level, tipo_veiculo, NULL::VARCHAR AS nome_marca, NULL::VARCHAR AS nome_modelo, nome_combustivel, valor_centavos FROM snap
  UNION ALL SELECT 2, tipo_veiculo, nome_marca, NULL::VARCHAR, nome_combustivel, valor_centavos FROM snap
  UNION ALL SELECT 3, tipo_veiculo, nome_marca, nome_modelo, nome_combustivel, valor_centavos FROM snap
)
SELECT CAST(level AS INTEGER) AS level, tipo_veiculo, nome_marca, nome_modelo, nome_combustivel,
       {_q(0.5)} AS mediana_preco, log10({_q(0.5)} + 1) AS preco_mediano_log
FROM lv GROUP BY 1, 2, 3, 4, 5
"""

SLICE_SELECTION_SQL = STAR_SQL_CTES + """
SELECT DISTINCT * FROM (
  SELECT 'month' AS slicer, ano_mes AS value FROM dim_date
  UNION ALL SELECT 'type', tipo_veiculo FROM dim_vehicle
  UNION ALL SELECT 'brand', nome_marca FROM dim_vehicle
  UNION ALL SELECT 'fuel', nome_combustivel FROM dim_vehicle)
"""

COVERAGE_TREND_SQL = STAR_SQL_CTES + """,
buckets AS (SELECT date_key, CAST(ano_referencia AS VARCHAR) AS bucket,
                   ano_referencia * 12 + mes_referencia - 1 AS i FROM dim_date),
shifted AS (SELECT bucket, CAST(((i - 12) // 12) * 100 + (i - 12) % 12 + 1 AS INTEGER) AS date_key FROM buckets),
cur AS (SELECT b.bucket, count(DISTINCT fv.vehicle_key) AS v, count(DISTINCT fv.codigo_fipe) AS c
        FROM fv JOIN buckets b USING (date_key) GROUP BY 1),
prev AS (SELECT s.bucket, count(DISTINCT fv.vehicle_key) AS v, count(DISTINCT fv.codigo_fipe) AS c
         FROM fv JOIN shifted s USING (date_key) GROUP BY 1),
g AS (SELECT DISTINCT bucket FROM buckets)
SELECT g.bucket,
       CASE WHEN prev.v > 0 THEN (COALESCE(cur.v, 0) - prev.v) / prev.v END AS qtd_veiculos_variacao_pct,
       CASE WHEN prev.c > 0 THEN (COALESCE(cur.c, 0) - prev.c) / prev.c END AS qtd_codigos_fipe_variacao_pct,
       CAST(COALESCE(cur.v, 0) - COALESCE(prev.v, 0) AS BIGINT) AS qtd_veiculos_variacao_abs
FROM g LEFT JOIN cur USING (bucket) LEFT JOIN prev USING (bucket) ORDER BY 1
"""
