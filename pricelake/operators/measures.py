"""Measures over the star, each a grouped aggregate with an explicit anchor.

Two anchors exist.  A *period-end* measure takes, for every cell of a time
grouping, the last month of that cell.  A *snapshot* measure takes the last
month of the whole selection (``as_of``).  Both come from the date
dimension.  Growth compares the months of a bucket with the same months
shifted back by the grain (1, 3 or 12 months), whether or not those earlier
months are selected; it is not a lag over buckets.

Month maps (month -> bucket) have one row per calendar month of the date
dimension, so they are broadcast with a size bounded by the calendar.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import labels as L
from pricelake.functions.periods import (GRAIN_SHIFT, bucket_label, key_from_index,
                                         month_index)
from pricelake.operators.joins import join_null_safe
from pricelake.operators.quantiles import exact_quantiles
from pricelake.operators.star import STAR_SQL_CTES, Star
from pricelake.operators.views import fact_with_vehicle

FIVE_NUMBERS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def snapshot_key(star: Star, as_of: int | None = None) -> int | None:
    """The snapshot month: ``as_of`` or the largest month of the date dimension."""
    if as_of is not None:
        return int(as_of)
    return star.dim_date.agg(F.max(C.DATE_KEY)).first()[0]


def snapshot_rows(star: Star, columns: list[str], as_of: int | None = None) -> DataFrame:
    """Fact rows of the snapshot month with the chosen vehicle attributes.

    The month is a literal, so the fact scan prunes to its partition.
    """
    key = snapshot_key(star, as_of)
    return fact_with_vehicle(star, columns, F.col(C.DATE_KEY) == F.lit(key))


def month_buckets(star: Star, grain: str, shift: int = 0) -> DataFrame:
    """Month map of the date dimension: (date_key shifted back, bucket)."""
    months = star.dim_date.select(C.DATE_KEY)
    return F.broadcast(months.select(
        key_from_index(month_index() - F.lit(shift)).alias(C.DATE_KEY),
        bucket_label(grain).alias("bucket")))


def period_end_anchors(star: Star, grain: str = "year") -> DataFrame:
    """Per ``bucket`` of the date dimension, its last month."""
    return F.broadcast(star.dim_date.groupBy(bucket_label(grain).alias("bucket")).agg(
        F.max(C.DATE_KEY).alias(C.DATE_KEY)))


def reais_quantiles(rows: DataFrame, by: list[str], probs: dict[str, float]) -> DataFrame:
    q = exact_quantiles(rows, by, C.CENTS, probs)
    return q.select(*by, *[(F.col(n) / 100.0).alias(n) for n in probs])


def coverage_counts(star: Star) -> DataFrame:
    """Distinct priced configurations, codes and brands per month."""
    rows = fact_with_vehicle(star, [C.CODE, C.BRAND])
    return rows.groupBy(C.DATE_KEY).agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe"),
        F.count_distinct(C.BRAND).alias("qtd_marcas"),
    ).orderBy(C.DATE_KEY)


def median_price(star: Star, by: list[str] | None = None) -> DataFrame:
    """Exact median price of all fact rows of each group, pooled over months."""
    by = [C.BRAND] if by is None else by
    rows = fact_with_vehicle(star, by)
    return reais_quantiles(rows, by, {"mediana_preco": 0.5})


def _anchor_rows(star: Star, columns: list[str], grain: str = "year") -> DataFrame:
    """Fact rows of each bucket's last month.

    The months (one for each bucket of the calendar) are literals, so only their
    partitions are read.
    """
    anchors = period_end_anchors(star, grain)
    months = [r[C.DATE_KEY] for r in anchors.collect()]
    rows = fact_with_vehicle(star, columns, F.col(C.DATE_KEY).isin(months))
    return rows.join(anchors, C.DATE_KEY).withColumn(C.YEAR, F.floor(F.col(C.DATE_KEY) / 100).cast("int"))


def period_end_coverage(star: Star) -> DataFrame:
    rows = _anchor_rows(star, [C.CODE, C.BRAND])
    return rows.groupBy(C.YEAR).agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos_periodo"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe_periodo"),
        F.count_distinct(C.BRAND).alias("qtd_marcas_periodo"),
    ).orderBy(C.YEAR)


def period_end_median(star: Star) -> DataFrame:
    rows = _anchor_rows(star, [])
    return reais_quantiles(rows, [C.YEAR], {"mediana_preco_periodo": 0.5}).orderBy(C.YEAR)


def period_end_spread(star: Star) -> DataFrame:
    rows = _anchor_rows(star, [])
    q = reais_quantiles(rows, [C.YEAR], {"preco_q1_periodo": 0.25, "preco_q3_periodo": 0.75})
    extremes = rows.groupBy(C.YEAR).agg(
        (F.min(C.CENTS) / 100.0).alias("preco_min_periodo"),
        (F.max(C.CENTS) / 100.0).alias("preco_max_periodo"))
    return q.join(extremes, C.YEAR).select(
        C.YEAR, "preco_q1_periodo", "preco_q3_periodo", "preco_min_periodo", "preco_max_periodo"
    ).orderBy(C.YEAR)


def period_end_by_type(star: Star, grain: str = "quarter") -> DataFrame:
    """Coverage and price spread at the last month of each bucket.

    One row for each vehicle type and one, with a null type, for the whole market.
    """
    keys = ["bucket", C.TYPE]
    rows = _anchor_rows(star, [C.TYPE, C.CODE, C.BRAND], grain)
    rows = rows.withColumn(C.TYPE, F.explode(F.array(F.col(C.TYPE), F.lit(None).cast("string"))))
    counts = rows.groupBy(*keys).agg(
        F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos_periodo"),
        F.count_distinct(C.CODE).alias("qtd_cod_fipe_periodo"),
        F.count_distinct(C.BRAND).alias("qtd_marcas_periodo"))
    names = {"min": "preco_min_periodo", "q1": "preco_q1_periodo", "median": "mediana_preco_periodo",
             "q3": "preco_q3_periodo", "max": "preco_max_periodo"}
    summary = five_number_summary(rows, keys, names)
    return join_null_safe(counts, summary, keys, "inner").select(
        *keys, "qtd_veiculos_periodo", "qtd_cod_fipe_periodo", "qtd_marcas_periodo", *names.values()
    ).orderBy("bucket", F.asc_nulls_first(C.TYPE))


def snapshot_count(star: Star, as_of: int | None = None, by: list[str] | None = None) -> DataFrame:
    by = [C.BRAND] if by is None else by
    rows = snapshot_rows(star, by, as_of)
    return rows.groupBy(*by).agg(F.count_distinct(C.VEHICLE_KEY).alias("qtd_veiculos_snapshot"))


def five_number_summary(rows: DataFrame, by: list[str], names: dict[str, str]) -> DataFrame:
    """min, q1, median, q3, max per group, named by ``names`` (keys: min q1 median q3 max)."""
    q = reais_quantiles(rows, by, {names[k]: p for k, p in FIVE_NUMBERS.items()})
    extremes = rows.groupBy(*by).agg(
        (F.min(C.CENTS) / 100.0).alias(names["min"]),
        (F.max(C.CENTS) / 100.0).alias(names["max"]))
    joined = join_null_safe(extremes, q, by, "inner") if by else extremes.crossJoin(q)
    return joined.select(*by, names["min"], names["q1"], names["median"], names["q3"], names["max"])


def snapshot_distribution(star: Star, as_of: int | None = None, by: list[str] | None = None) -> DataFrame:
    by = [C.TYPE] if by is None else by
    rows = snapshot_rows(star, by, as_of)
    return five_number_summary(rows, by, {
        "min": "preco_min_snapshot", "q1": "preco_q1", "median": "preco_mediana_snapshot",
        "q3": "preco_q3", "max": "preco_max_snapshot"})


def growth_counts(star: Star, grains: list[str], counted: list[str]) -> DataFrame:
    """Distinct vehicles or codes of each bucket's months, and of those months shifted back by the grain.

    Each month's keys become bitmaps in one scan of the fact; every bucket, grain and
    side then combines the bitmaps of its months.  Keys are whole numbers: vehicle keys
    are dense, and a code's digits are at most 10 million.  One row per ``grain`` and
    ``bucket`` with ``<column>_now`` (0 if none) and ``<column>_before`` (null if none).
    """
    spans = reduce(DataFrame.unionByName, [
        month_buckets(star, g, shift).select(C.DATE_KEY, F.lit(g).alias("grain"), "bucket", F.lit(side).alias("side"))
        for g in grains for side, shift in (("now", 0), ("before", GRAIN_SHIFT[g]))])
    whole = star if star.all_months is None else replace(star, fact=star.all_months)
    number = {C.VEHICLE_KEY: F.col(C.VEHICLE_KEY), C.CODE: F.replace(F.col(C.CODE), F.lit("-"), F.lit("")).cast("bigint")}
    keys = fact_with_vehicle(whole, counted).join(F.broadcast(spans.select(C.DATE_KEY).distinct()), C.DATE_KEY, "left_semi").select(
        C.DATE_KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("of"), number[c].alias("n")) for c in counted])))
    months = keys.groupBy(C.DATE_KEY, "of", F.bitmap_bucket_number("n").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("seen"))
    counts = months.join(F.broadcast(spans), C.DATE_KEY).groupBy("grain", "bucket", "side", "of", "part").agg(
        F.bitmap_count(F.bitmap_or_agg("seen")).alias("n"))
    total = lambda c, side: F.sum(F.when((F.col("of") == c) & (F.col("side") == side), F.col("n")))
    found = counts.groupBy("grain", "bucket").agg(
        *[total(c, side).alias(f"{c}_{side}") for c in counted for side in ("now", "before")])
    buckets = spans.where("side = 'now'").select("grain", "bucket").distinct()
    return buckets.join(found, ["grain", "bucket"], "left").fillna(0, [f"{c}_now" for c in counted])


def _growth_counts(star: Star, grain: str, distinct_of: str) -> DataFrame:
    return growth_counts(star, [grain], [distinct_of]).select(
        "bucket", F.col(f"{distinct_of}_now").alias("current_count"), F.col(f"{distinct_of}_before").alias("previous_count"))


def growth_pct(current: str, previous: str) -> Column:
    return F.when(F.col(previous) > 0,
                  (F.col(current) - F.col(previous)).cast("double") / F.col(previous))


def config_growth_pct(star: Star, grain: str = "year") -> DataFrame:
    g = _growth_counts(star, grain, C.VEHICLE_KEY)
    return g.select("bucket", "current_count", "previous_count",
                    growth_pct("current_count", "previous_count").alias("pct")).orderBy("bucket")


def code_growth_pct(star: Star, grain: str = "year") -> DataFrame:
    g = _growth_counts(star, grain, C.CODE)
    return g.select("bucket", "current_count", "previous_count",
                    growth_pct("current_count", "previous_count").alias("pct")).orderBy("bucket")


def config_growth_abs(star: Star, grain: str = "year") -> DataFrame:
    g = _growth_counts(star, grain, C.VEHICLE_KEY)
    return g.select("bucket", "current_count", "previous_count",
                    (F.col("current_count") - F.coalesce("previous_count", F.lit(0)))
                    .cast("bigint").alias("change")).orderBy("bucket")


def monthly_rates(rates: DataFrame) -> DataFrame:
    """One rate per month; a month with several records takes the largest."""
    return rates.groupBy(C.DATE_KEY).agg(F.max("ipca_mensal_pct").alias("_rate"))


def compounded(rate: str = "_rate") -> Column:
    """prod(1 + rate) - 1 over the rows that have a rate; null if none."""
    return F.when(F.count(rate) > 0, F.product(F.lit(1.0) + F.col(rate)) - 1.0)


def compounded_inflation(star: Star, rates: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Compounded inflation over each group's date-dimension months."""
    by = [C.YEAR] if by is None else by
    months = star.dim_date.join(monthly_rates(rates), C.DATE_KEY, "left")
    return months.groupBy(*by).agg(compounded().alias("ipca_acumulado")).orderBy(*by)


def inflation_for_range(star: Star, rates: DataFrame, from_key: int | None = None,
                        to_key: int | None = None) -> DataFrame:
    bounds = star.dim_date.agg(F.min(C.DATE_KEY), F.max(C.DATE_KEY)).first()
    lo = bounds[0] if from_key is None else from_key
    hi = bounds[1] if to_key is None else to_key
    months = star.dim_date.where(F.col(C.DATE_KEY).between(lo, hi))
    rated = months.join(monthly_rates(rates), C.DATE_KEY, "left")
    return rated.agg(compounded().alias("ipca_acumulado"))


def log_median_price(star: Star, as_of: int | None = None) -> DataFrame:
    """log10(median + 1) per brand at the newest month; 0 for a brand without rows."""
    key = star.fact.agg(F.max(C.DATE_KEY)).first()[0] if as_of is None else as_of
    rows = fact_with_vehicle(star, [C.BRAND], F.col(C.DATE_KEY) == F.lit(key))
    medians = reais_quantiles(rows, [C.BRAND], {"_m": 0.5})
    brands = star.dim_vehicle.select(C.BRAND).distinct()
    return brands.join(medians, C.BRAND, "left").select(
        C.BRAND, F.log10(F.coalesce("_m", F.lit(0.0)) + 1.0).alias("preco_mediano_log"))


def price_bands(star: Star) -> DataFrame:
    ordinal = L.price_band_ordinal(C.CENTS)
    return star.fact.select(C.DATE_KEY, C.VEHICLE_KEY, ordinal.alias("faixa_preco_ordem")).select(
        C.DATE_KEY, C.VEHICLE_KEY, L.price_band_label("faixa_preco_ordem").alias("faixa_preco"),
        "faixa_preco_ordem")


def calendar_attributes(star: Star) -> DataFrame:
    d = F.make_date(C.YEAR, C.MONTH, F.lit(1))
    return star.dim_date.select(
        C.DATE_KEY, d.alias("data"),
        F.concat_ws(" ", F.col(C.YEAR).cast("string"), F.col("trimestre")).alias("ano_trimestre"),
        F.date_format(d, "yyyy/MMM").alias("mes_ano"),
    ).orderBy(C.DATE_KEY)


def vehicle_attributes(star: Star) -> DataFrame:
    return star.dim_vehicle.select(
        C.VEHICLE_KEY, L.title_case(C.TYPE).alias(C.TYPE),
        F.concat(F.col(C.BRAND), F.lit(" | "), F.col(C.MODEL)).alias("marca_modelo"))


def like_for_like_price_change(star: Star) -> DataFrame:
    """Per month: vehicles priced in it and in the month before, and the exact
    median and the mean of their percent price change.

    The month before is found in a window over a vehicle's months (one row each).
    """
    month_before = Window.partitionBy(C.VEHICLE_KEY).orderBy("_i").rangeBetween(-1, -1)
    pairs = star.fact.withColumn("_i", month_index().cast("int")).withColumn(
        "_before", F.max(C.CENTS).over(month_before)).where("_before IS NOT NULL").select(
            C.DATE_KEY, ((F.col(C.CENTS) - F.col("_before")) * 100.0 / F.col("_before")).alias("_pct"))
    counts = pairs.groupBy(C.DATE_KEY).agg(F.count(F.lit(1)).alias("matched_vehicles"),
                                           F.avg("_pct").alias("mean_change_pct"))
    medians = exact_quantiles(pairs, [C.DATE_KEY], "_pct", {"median_change_pct": 0.5}, few_groups=True)
    return counts.join(medians, C.DATE_KEY).select(
        C.DATE_KEY, "matched_vehicles", "median_change_pct", "mean_change_pct").orderBy(C.DATE_KEY)


def depreciation_curve(star: Star) -> DataFrame:
    """How much of its price a used vehicle keeps per year of age, by vehicle type.

    A vehicle's price is compared with its own of twelve months before, found in
    a window over its months (one row each).  ``razao_mediana`` is the exact median
    ratio at an age; ``valor_retido`` multiplies the medians up to that age and is
    null if one of these ages has no pair.  New vehicles are left out.
    """
    rows = fact_with_vehicle(star, [C.TYPE, C.MODEL_YEAR]).where(F.col(C.MODEL_YEAR).isNotNull())
    year_before = Window.partitionBy(C.VEHICLE_KEY).orderBy("_i").rangeBetween(-12, -12)
    pairs = rows.withColumn("_i", month_index().cast("int")).withColumn(
        "_before", F.max(C.CENTS).over(year_before)).select(
            C.TYPE, (F.floor(F.col(C.DATE_KEY) / 100) - F.col(C.MODEL_YEAR)).cast("int").alias("idade"),
            (F.col(C.CENTS) / F.col("_before")).alias("_ratio")).where("_ratio IS NOT NULL AND idade >= 1")
    keys = [C.TYPE, "idade"]
    medians = exact_quantiles(pairs, keys, "_ratio", {"razao_mediana": 0.5}, few_groups=True)
    curve = pairs.groupBy(*keys).agg(F.count("*").alias("pares")).join(medians, keys)
    younger = Window.partitionBy(C.TYPE).orderBy("idade").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(*keys, "pares", "razao_mediana", F.when(
        F.count("*").over(younger) == F.col("idade"), F.product("razao_mediana").over(younger)
    ).alias("valor_retido")).orderBy(*keys)


def real_monthly_median(star: Star, rates: DataFrame) -> DataFrame:
    """Monthly median price restated in reais of the newest month with a rate.

    The factor of a month is the product of (1 + rate) over the later months
    up to the last rated one; months after it keep their nominal value.  The
    window runs over one row per month.
    """
    medians = reais_quantiles(star.fact, [C.DATE_KEY], {"median_price_brl": 0.5})
    rated = star.dim_date.select(C.DATE_KEY).join(monthly_rates(rates), C.DATE_KEY, "left")
    later = Window.orderBy(C.DATE_KEY).rowsBetween(1, Window.unboundedFollowing)
    factors = rated.select(C.DATE_KEY, F.coalesce(
        F.exp(F.sum(F.log1p(F.col("_rate"))).over(later)), F.lit(1.0)).alias("factor"))
    return medians.join(factors, C.DATE_KEY).select(
        C.DATE_KEY, "median_price_brl", "factor",
        (F.col("median_price_brl") * F.col("factor")).alias("real_median_price_brl")).orderBy(C.DATE_KEY)


# Reference SQL (DuckDB) over the star CTEs.
def _q(p: float) -> str:
    return f"quantile_cont(CAST(valor_centavos AS DOUBLE), {p}) / 100.0"


_ANCHORS = "anchors AS (SELECT ano_referencia, max(date_key) AS date_key FROM dim_date GROUP BY 1)"
_SNAPSHOT = "(SELECT max(date_key) FROM dim_date)"

COVERAGE_COUNTS_SQL = STAR_SQL_CTES + """
SELECT date_key, count(DISTINCT vehicle_key) AS qtd_veiculos, count(DISTINCT codigo_fipe) AS qtd_cod_fipe,
       count(DISTINCT nome_marca) AS qtd_marcas FROM fv GROUP BY 1 ORDER BY 1
"""

MEDIAN_PRICE_SQL = STAR_SQL_CTES + f"""
SELECT nome_marca, {_q(0.5)} AS mediana_preco FROM fv GROUP BY 1
"""

PERIOD_END_COVERAGE_SQL = STAR_SQL_CTES + f""", {_ANCHORS}
SELECT a.ano_referencia, count(DISTINCT vehicle_key) AS qtd_veiculos_periodo,
       count(DISTINCT codigo_fipe) AS qtd_cod_fipe_periodo, count(DISTINCT nome_marca) AS qtd_marcas_periodo
FROM fv JOIN anchors a USING (date_key) GROUP BY 1 ORDER BY 1
"""

PERIOD_END_MEDIAN_SQL = STAR_SQL_CTES + f""", {_ANCHORS}
SELECT a.ano_referencia, {_q(0.5)} AS mediana_preco_periodo
FROM fv JOIN anchors a USING (date_key) GROUP BY 1 ORDER BY 1
"""

PERIOD_END_SPREAD_SQL = STAR_SQL_CTES + f""", {_ANCHORS}
SELECT a.ano_referencia, {_q(0.25)} AS preco_q1_periodo, {_q(0.75)} AS preco_q3_periodo,
       min(valor_centavos) / 100.0 AS preco_min_periodo, max(valor_centavos) / 100.0 AS preco_max_periodo
FROM fv JOIN anchors a USING (date_key) GROUP BY 1 ORDER BY 1
"""

SNAPSHOT_COUNT_SQL = STAR_SQL_CTES + f"""
SELECT nome_marca, count(DISTINCT vehicle_key) AS qtd_veiculos_snapshot
FROM fv WHERE date_key = {_SNAPSHOT} GROUP BY 1
"""

SNAPSHOT_DISTRIBUTION_SQL = STAR_SQL_CTES + f"""
SELECT tipo_veiculo, min(valor_centavos) / 100.0 AS preco_min_snapshot, {_q(0.25)} AS preco_q1,
       {_q(0.5)} AS preco_mediana_snapshot, {_q(0.75)} AS preco_q3, max(valor_centavos) / 100.0 AS preco_max_snapshot
FROM fv WHERE date_key = {_SNAPSHOT} GROUP BY 1
"""


BUCKET_SQL = {
    "month": "CAST(date_key AS VARCHAR)",
    "quarter": "CAST(ano_referencia AS VARCHAR) || ' Q' || CAST((mes_referencia - 1) // 3 + 1 AS VARCHAR)",
    "year": "CAST(ano_referencia AS VARCHAR)",
}
SHIFT_SQL = {"month": 1, "quarter": 3, "year": 12}


def growth_sql(distinct_of: str, select: str, grain: str = "year") -> str:
    """Growth at a grain: each bucket's months against the same months shifted back."""
    k = SHIFT_SQL[grain]
    return STAR_SQL_CTES + f""",
buckets AS (SELECT date_key, {BUCKET_SQL[grain]} AS bucket,
                   ano_referencia * 12 + mes_referencia - 1 AS i FROM dim_date),
cur AS (SELECT b.bucket, count(DISTINCT fv.{distinct_of}) AS n FROM fv JOIN buckets b USING (date_key) GROUP BY 1),
prev AS (SELECT b.bucket, count(DISTINCT fv.{distinct_of}) AS n FROM fv
         JOIN buckets b ON fv.date_key = CAST(((b.i - {k}) // 12) * 100 + (b.i - {k}) % 12 + 1 AS INTEGER)
         GROUP BY 1),
g AS (SELECT DISTINCT bucket FROM buckets)
SELECT g.bucket, COALESCE(cur.n, 0) AS current_count, prev.n AS previous_count, {select}
FROM g LEFT JOIN cur USING (bucket) LEFT JOIN prev USING (bucket) ORDER BY 1
"""


_PCT = "CASE WHEN prev.n > 0 THEN (COALESCE(cur.n, 0) - prev.n) / prev.n END AS pct"
_CHANGE = "CAST(COALESCE(cur.n, 0) - COALESCE(prev.n, 0) AS BIGINT) AS change"
CONFIG_GROWTH_PCT_SQL = growth_sql("vehicle_key", _PCT)
CODE_GROWTH_PCT_SQL = growth_sql("codigo_fipe", _PCT)
CONFIG_GROWTH_ABS_SQL = growth_sql("vehicle_key", _CHANGE)


def grain_sql(name: str, grain: str) -> str:
    """Reference SQL of a grain-parameterised measure or trend at ``grain``."""
    if name == "config_growth_pct":
        return growth_sql("vehicle_key", _PCT, grain)
    if name == "code_growth_pct":
        return growth_sql("codigo_fipe", _PCT, grain)
    if name == "config_growth_abs":
        return growth_sql("vehicle_key", _CHANGE, grain)
    bucket = BUCKET_SQL[grain]
    if name == "median_price_trend":
        return STAR_SQL_CTES + f"""
SELECT {bucket} AS bucket, {_q(0.5)} AS mediana_preco FROM fv JOIN dim_date USING (date_key) GROUP BY 1
"""
    if name == "type_composition_trend":
        return STAR_SQL_CTES + f""",
b AS (SELECT {bucket} AS bucket, tipo_veiculo, count(DISTINCT vehicle_key) AS qtd_veiculos
      FROM fv JOIN dim_date USING (date_key) GROUP BY 1, 2)
SELECT *, qtd_veiculos / sum(qtd_veiculos) OVER (PARTITION BY bucket) AS share FROM b
"""
    raise KeyError(name)

_RATES = """rates AS (
  SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, max(CAST(trim(valor) AS DOUBLE) / 100.0) AS r
  FROM (SELECT strptime(data, '%d/%m/%Y')::DATE AS d, valor FROM inflation_rates)
  WHERE d >= DATE '2001-01-01' GROUP BY 1
)"""

COMPOUNDED_INFLATION_SQL = STAR_SQL_CTES + f""", {_RATES}
SELECT d.ano_referencia, CASE WHEN count(r.r) > 0 THEN product(1 + r.r) - 1 END AS ipca_acumulado
FROM dim_date d LEFT JOIN rates r USING (date_key) GROUP BY 1 ORDER BY 1
"""

INFLATION_FOR_RANGE_SQL = STAR_SQL_CTES + f""", {_RATES}
SELECT CASE WHEN count(r.r) > 0 THEN product(1 + r.r) - 1 END AS ipca_acumulado
FROM dim_date d LEFT JOIN rates r USING (date_key)
"""

LOG_MEDIAN_PRICE_SQL = STAR_SQL_CTES + f""",
m AS (SELECT nome_marca, {_q(0.5)} AS med FROM fv WHERE date_key = (SELECT max(date_key) FROM fact) GROUP BY 1)
SELECT b.nome_marca, log10(COALESCE(m.med, 0) + 1) AS preco_mediano_log
FROM (SELECT DISTINCT nome_marca FROM dim_vehicle) b LEFT JOIN m USING (nome_marca)
"""

_BAND_CASE = """CASE WHEN valor_centavos < 2500000 THEN 1 WHEN valor_centavos < 5000000 THEN 2
  WHEN valor_centavos < 10000000 THEN 3 WHEN valor_centavos < 20000000 THEN 4
  WHEN valor_centavos < 50000000 THEN 5 WHEN valor_centavos < 100000000 THEN 6 ELSE 7 END"""
_BAND_LABELS = "[" + ", ".join(f"'{label}'" for _, _, label in C.PRICE_BANDS) + "]"

PRICE_BANDS_SQL = STAR_SQL_CTES + f"""
SELECT date_key, vehicle_key, ({_BAND_LABELS})[{_BAND_CASE}] AS faixa_preco,
       CAST({_BAND_CASE} AS INTEGER) AS faixa_preco_ordem FROM fact
"""

CALENDAR_ATTRIBUTES_SQL = STAR_SQL_CTES + """
SELECT date_key, make_date(ano_referencia, mes_referencia, 1) AS data,
       CAST(ano_referencia AS VARCHAR) || ' ' || trimestre AS ano_trimestre,
       strftime(make_date(ano_referencia, mes_referencia, 1), '%Y/%b') AS mes_ano
FROM dim_date ORDER BY 1
"""

VEHICLE_ATTRIBUTES_SQL = STAR_SQL_CTES + """
SELECT vehicle_key, upper(tipo_veiculo[1]) || lower(tipo_veiculo[2:]) AS tipo_veiculo,
       nome_marca || ' | ' || nome_modelo AS marca_modelo FROM dim_vehicle
"""

LIKE_FOR_LIKE_PRICE_CHANGE_SQL = STAR_SQL_CTES + """,
p AS (
  SELECT c.date_key, (c.valor_centavos - b.valor_centavos) * 100.0 / b.valor_centavos AS pct
  FROM fact c JOIN fact b ON c.vehicle_key = b.vehicle_key
   AND (c.date_key // 100) * 12 + c.date_key % 100 - 1 = (b.date_key // 100) * 12 + b.date_key % 100
)
SELECT date_key, count(*) AS matched_vehicles, quantile_cont(pct, 0.5) AS median_change_pct,
       avg(pct) AS mean_change_pct FROM p GROUP BY 1 ORDER BY 1
"""

REAL_MONTHLY_MEDIAN_SQL = STAR_SQL_CTES + f""", {_RATES},
m AS (SELECT date_key, {_q(0.5)} AS median_price_brl FROM fact GROUP BY 1),
f AS (SELECT d.date_key, COALESCE(exp(sum(ln(1 + r.r)) OVER (ORDER BY d.date_key
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)), 1.0) AS factor
      FROM dim_date d LEFT JOIN rates r USING (date_key))
SELECT m.date_key, median_price_brl, factor, median_price_brl * factor AS real_median_price_brl
FROM m JOIN f USING (date_key) ORDER BY 1
"""
