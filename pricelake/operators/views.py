"""Analytical views over the star: enriched prices and market summaries.

Prices are reported in reais (cents / 100) as doubles; medians are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions.periods import first_of_month
from pricelake.operators.joins import join_null_safe
from pricelake.operators.quantiles import exact_quantiles
from pricelake.operators.star import STAR_SQL_CTES, Star


def reais(cents: str | Column) -> Column:
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / 100.0


def share_pct(part: str, total: str) -> Column:
    """100 * part / total rounded half up to two decimals, as a double."""
    return F.round(F.col(part).cast("double") * 100.0 / F.col(total), 2)


def fact_with_vehicle(star: Star, columns: list[str], where: Column | None = None) -> DataFrame:
    """Fact rows with the chosen vehicle attributes (filter applied to the fact first).

    With no attribute asked for, the fact is returned without a join: a built
    star has no orphan keys, and a sliced star already carries its vehicle
    filters on the fact.
    """
    fact = star.fact if where is None else star.fact.where(where)
    wanted = [c for c in columns if c != C.VEHICLE_KEY]
    if not wanted:
        return fact
    return fact.join(star.dim_vehicle.select(C.VEHICLE_KEY, *wanted), C.VEHICLE_KEY)


def newest_date_key(star: Star) -> int | None:
    """Largest fact month, as a literal so scans prune to that partition."""
    return star.fact.agg(F.max(C.DATE_KEY)).first()[0]


def prices_enriched(star: Star) -> DataFrame:
    dates = star.dim_date.select(C.DATE_KEY, C.YEAR, C.MONTH, "ano_mes", "trimestre", "nome_mes")
    enriched = star.fact.join(dates, C.DATE_KEY).join(star.dim_vehicle, C.VEHICLE_KEY)
    return enriched.select(
        C.DATE_KEY, C.VEHICLE_KEY, first_of_month().alias(C.REFERENCE_DATE),
        C.YEAR, C.MONTH, "ano_mes", "trimestre", "nome_mes",
        C.CODE, C.BRAND, C.MODEL, C.TYPE, C.MODEL_YEAR, C.NEW_FLAG, C.FUEL_CODE, C.FUEL_NAME,
        C.CENTS)


def summary_by(rows: DataFrame, by: list[str], extra: dict[str, Column] | None = None,
               median_name: str = "median_price_brl") -> DataFrame:
    """Rows, distinct vehicles and codes and the exact median per group of ``by``."""
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(C.VEHICLE_KEY).alias("distinct_vehicles"),
        F.count_distinct(C.CODE).alias("distinct_fipe_codes"),
        *[expr.alias(name) for name, expr in (extra or {}).items()],
    )
    medians = exact_quantiles(rows, by, C.CENTS, {"_median": 0.5}, few_groups=by == [C.DATE_KEY])
    joined = join_null_safe(counts, medians, by, "left") if by else counts.crossJoin(medians)
    return joined.withColumn(median_name, F.col("_median") / 100.0).drop("_median")


def monthly_market_summary(star: Star) -> DataFrame:
    """Per month: rows, distinct vehicles, distinct codes, median price."""
    rows = fact_with_vehicle(star, [C.CODE])
    summary = summary_by(rows, [C.DATE_KEY])
    dates = star.dim_date.select(C.DATE_KEY, C.YEAR, C.MONTH)
    return summary.join(dates, C.DATE_KEY).select(
        C.DATE_KEY, first_of_month().alias(C.REFERENCE_DATE), C.YEAR, C.MONTH,
        "rows", "distinct_vehicles", "distinct_fipe_codes", "median_price_brl",
    ).orderBy(C.DATE_KEY)


def latest_brand_summary(star: Star) -> DataFrame:
    """Newest month by brand: counts, median, minimum and maximum price."""
    newest = newest_date_key(star)
    rows = fact_with_vehicle(star, [C.CODE, C.BRAND], F.col(C.DATE_KEY) == F.lit(newest))
    summary = summary_by(rows, [C.BRAND], {
        "min_price_brl": reais(F.min(C.CENTS)), "max_price_brl": reais(F.max(C.CENTS))})
    return summary.select(C.BRAND, "rows", "distinct_vehicles", "distinct_fipe_codes",
                          "median_price_brl", "min_price_brl", "max_price_brl"
                          ).orderBy(F.desc("median_price_brl"), C.BRAND)


def latest_fuel_mix(star: Star) -> DataFrame:
    """Newest month by fuel: rows, vehicles, share of rows, median price."""
    newest = newest_date_key(star)
    rows = fact_with_vehicle(star, [C.CODE, C.FUEL_NAME, C.FUEL_CODE], F.col(C.DATE_KEY) == F.lit(newest))
    summary = summary_by(rows, [C.FUEL_NAME, C.FUEL_CODE])
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return summary.crossJoin(total).select(
        C.FUEL_NAME, C.FUEL_CODE, "rows", "distinct_vehicles",
        share_pct("rows", "_total").alias("pct"), "median_price_brl",
    ).orderBy(F.desc("rows"), C.FUEL_NAME, C.FUEL_CODE)


def vehicle_type_summary(star: Star) -> DataFrame:
    """Whole history by vehicle type: rows, vehicles, share, codes, median."""
    rows = fact_with_vehicle(star, [C.CODE, C.TYPE])
    summary = summary_by(rows, [C.TYPE])
    total = star.fact.agg(F.count(F.lit(1)).alias("_total"))
    return summary.crossJoin(total).select(
        C.TYPE, "rows", "distinct_vehicles", share_pct("rows", "_total").alias("pct"),
        "distinct_fipe_codes", "median_price_brl",
    ).orderBy(F.desc("rows"), C.TYPE)


def dataset_overview(star: Star) -> DataFrame:
    return star.fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(C.VEHICLE_KEY).alias("distinct_vehicles"),
        F.min(C.DATE_KEY).alias("first_date_key"),
        F.max(C.DATE_KEY).alias("last_date_key"),
    )


def top_brands_by_median(star: Star, k: int = 20) -> DataFrame:
    """The k brands with the highest newest-month median (ties by name)."""
    summary = latest_brand_summary(star)
    top = summary.orderBy(F.desc("median_price_brl"), F.asc(C.BRAND)).limit(k)
    ranked = top.withColumn("rank_position", F.row_number().over(
        Window.orderBy(F.desc("median_price_brl"), F.asc(C.BRAND))).cast("int"))
    return ranked.select("rank_position", C.BRAND, "rows", "distinct_vehicles", "distinct_fipe_codes",
                         "median_price_brl", "min_price_brl", "max_price_brl").orderBy("rank_position")


# Reference SQL (DuckDB) over the star CTEs.
DATASET_OVERVIEW_SQL = STAR_SQL_CTES + """
SELECT count(*) AS fact_rows, count(DISTINCT vehicle_key) AS distinct_vehicles,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key FROM fact
"""
