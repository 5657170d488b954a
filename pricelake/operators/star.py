"""Star schema from Silver: date and vehicle dimensions and the price fact.

Dimension keys are rebuilt on every build, so a fact must only be paired
with the dimensions of its own build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import labels as L
from pricelake.functions.periods import date_key, key_from_index, month_index
from pricelake.operators.joins import join_null_safe
from pricelake.operators.quality import SPLIT_SQL_CTES
from pricelake.sources.bronze import missing_columns

# Leading code characters that bucket the vehicle keys.  Silver codes are
# ``######-#``, so there are at most 10,000 buckets: the per-bucket offset
# table is bounded by the code format, not by the data.
KEY_PREFIX_LENGTH = 4

DIM_DATE_COLUMNS = [C.DATE_KEY, C.YEAR, C.MONTH, "ano_mes", "trimestre", "nome_mes"]
DIM_VEHICLE_COLUMNS = [C.VEHICLE_KEY, C.CODE, C.BRAND, C.MODEL, C.TYPE, C.MODEL_YEAR,
                       C.NEW_FLAG, C.FUEL_CODE, C.FUEL_NAME]
FACT_COLUMNS = [C.DATE_KEY, C.VEHICLE_KEY, C.CENTS]
FACT_NEEDED_COLUMNS = C.BRONZE_COLUMNS


class StarBuildError(RuntimeError):
    """Silver cannot form a consistent star."""


@dataclass
class Star:
    dim_date: DataFrame
    dim_vehicle: DataFrame
    fact: DataFrame
    #: Under a selection of months: the fact of all months, for comparisons with earlier ones.
    all_months: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_vehicle": self.dim_vehicle,
                "fct_fipe_prices": self.fact}

    def sliced(self, months: tuple[int, int] | None = None, types: list[str] | None = None,
               brands: list[str] | None = None, fuels: list[str] | None = None) -> "Star":
        """The star under a report selection (a filter context).

        Filters flow from the dimensions to the fact: a month range restricts
        the date dimension and the fact (growth still finds the months before,
        through ``all_months``); vehicle filters restrict the vehicle
        dimension and, through a semi join, the fact.  Vehicle filters do not
        reach the date dimension, so snapshot and period-end anchors stay the
        selection's months and a brand last priced earlier is empty there.
        """
        dates, vehicles, fact = self.dim_date, self.dim_vehicle, self.fact
        whole = fact if self.all_months is None else self.all_months
        if months is not None:
            lo, hi = months
            dates = dates.where(F.col(C.DATE_KEY).between(lo, hi))
            fact = fact.where(F.col(C.DATE_KEY).between(lo, hi))
        filtered = False
        for column, values in ((C.TYPE, types), (C.BRAND, brands), (C.FUEL_NAME, fuels)):
            if values:
                vehicles = vehicles.where(F.col(column).isin(list(values)))
                filtered = True
        if filtered:
            fact, whole = (f.join(vehicles.select(C.VEHICLE_KEY), C.VEHICLE_KEY, "left_semi") for f in (fact, whole))
        return Star(dim_date=dates, dim_vehicle=vehicles, fact=fact, all_months=whole)


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per month observed in Silver."""
    months = silver.select(C.YEAR, C.MONTH).distinct()
    return months.select(
        date_key().alias(C.DATE_KEY),
        F.col(C.YEAR).cast("int"),
        F.col(C.MONTH).cast("int"),
        L.year_month_label().alias("ano_mes"),
        L.quarter_label().alias("trimestre"),
        L.month_name_pt().alias("nome_mes"),
    )


def latest_labels(silver: DataFrame) -> DataFrame:
    """Per natural key, the labels of its newest Silver month (SCD type 1).

    A key has at most one Silver row per month, so the newest row is unique.  The last month
    of each set of labels is found first: Spark combines these where the rows are read,
    without sorting them, and few sets per key are left to choose from.
    """
    seen = silver.groupBy(*C.NATURAL_KEY, *C.VEHICLE_LABELS).agg(F.max(C.REFERENCE_DATE).alias("_last"))
    newest = F.max_by(F.struct(*C.VEHICLE_LABELS), "_last")
    return (seen.groupBy(*C.NATURAL_KEY).agg(newest.alias("_labels"))
            .select(*C.NATURAL_KEY, *[F.col(f"_labels.{c}").alias(c) for c in C.VEHICLE_LABELS]))


def dense_keys(vehicles: DataFrame, after: list[str] | None = None) -> DataFrame:
    """Number vehicles 1..N by code, model year (nulls last), new flag, fuel code; within ``after``, if given.

    Keys are numbered within buckets of the code's leading characters, which
    spreads the work over many tasks; a bounded table of bucket sizes gives
    each bucket its offset.  The numbering is the same as one global sort.
    """
    bucket = F.substring(F.col(C.CODE), 1, KEY_PREFIX_LENGTH)
    keyed = vehicles.withColumn("_bucket", F.struct(*(after or []), bucket.alias("_start")))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    order = Window.partitionBy("_bucket").orderBy(
        F.col(C.CODE).asc(), F.col(C.MODEL_YEAR).asc_nulls_last(),
        F.col(C.NEW_FLAG).asc(), F.col(C.FUEL_CODE).asc())
    numbered = keyed.withColumn("_local", F.row_number().over(order))
    numbered = numbered.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(C.VEHICLE_KEY, (F.col("_offset") + F.col("_local")).cast("bigint"))


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """One row per natural key with a dense surrogate key and its newest labels."""
    return dense_keys(latest_labels(silver)).select(*DIM_VEHICLE_COLUMNS)


def fact_prices(silver: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per Silver row: month key, vehicle key, price in cents.

    A many-to-one join on the natural key (null model years match).  Rows
    that find no vehicle keep a null key, which ``build_gold`` refuses to publish.
    """
    keys = vehicles.select(*C.NATURAL_KEY, C.VEHICLE_KEY)
    joined = join_null_safe(silver.select(C.YEAR, C.MONTH, *C.NATURAL_KEY, C.CENTS), keys,
                            C.NATURAL_KEY, "left")
    return joined.select(date_key().alias(C.DATE_KEY), F.col(C.VEHICLE_KEY),
                         F.col(C.CENTS).cast("bigint"))


def build_star(silver: DataFrame) -> Star:
    vehicles = dim_vehicle(silver)
    return Star(dim_date=dim_date(silver), dim_vehicle=vehicles, fact=fact_prices(silver, vehicles))


def extended_star(star: Star, silver: DataFrame) -> Star:
    """The star with the later months of ``silver``: whole dimensions, and the fact of the new months alone.

    Known vehicles keep their keys.  Each month's new vehicles take the next numbers,
    oldest month first, so months added one by one get the same keys as months added
    together.  Vehicles take the labels of their newest month.
    """
    newest = F.max_by(F.struct(*C.VEHICLE_LABELS), C.REFERENCE_DATE).alias("_labels")
    seen = silver.groupBy(*C.NATURAL_KEY).agg(newest, F.min(date_key()).alias("_month"))
    known = join_null_safe(star.dim_vehicle, seen.drop("_month"), C.NATURAL_KEY, "left").select(
        C.VEHICLE_KEY, *C.NATURAL_KEY, *[F.coalesce(F.col(f"_labels.{c}"), F.col(c)).alias(c) for c in C.VEHICLE_LABELS])
    last = star.dim_vehicle.agg(F.max(C.VEHICLE_KEY)).first()[0] or 0
    new = dense_keys(join_null_safe(seen, star.dim_vehicle.select(*C.NATURAL_KEY), C.NATURAL_KEY, "left_anti"), ["_month"])
    vehicles = known.unionByName(new.select(
        (F.col(C.VEHICLE_KEY) + last).alias(C.VEHICLE_KEY), *C.NATURAL_KEY, "_labels.*")).select(*DIM_VEHICLE_COLUMNS)
    return Star(dim_date=star.dim_date.unionByName(dim_date(silver)), dim_vehicle=vehicles, fact=fact_prices(silver, vehicles))


def period_continuity(silver: DataFrame) -> DataFrame:
    """Calendar months between the first and last Silver month with no rows."""
    months = silver.select(date_key().alias(C.DATE_KEY)).distinct()
    bounds = months.agg(F.min(month_index()).alias("_lo"), F.max(month_index()).alias("_hi"))
    # sequence() fails when start > end, so an empty Silver yields no range.
    calendar = bounds.where(F.col("_lo") <= F.col("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("_i")).select(key_from_index(F.col("_i")).alias(C.DATE_KEY))
    return calendar.join(months, C.DATE_KEY, "left_anti").orderBy(C.DATE_KEY)


def fact_grain_check(silver: DataFrame) -> DataFrame:
    """Silver rows, missing needed columns and rows repeating the fact grain."""
    missing = len(missing_columns(silver, FACT_NEEDED_COLUMNS))
    if missing:
        rows = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
        return rows.select("silver_rows", F.lit(missing).cast("int").alias("missing_columns"),
                           F.lit(None).cast("bigint").alias("repeated_rows"))
    # One row per vehicle and year, with the rows of each month: far fewer to send than one per month.
    months = [f"_{m}" for m in range(1, 13)]
    counts = silver.groupBy(C.YEAR, *C.NATURAL_KEY).agg(
        *[F.count_if(F.col(C.MONTH) == m).alias(name) for m, name in enumerate(months, 1)])
    return counts.agg(
        F.coalesce(F.sum(sum(F.col(m) for m in months)), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.lit(0).alias("missing_columns"),
        F.coalesce(F.sum(sum(F.when(F.col(m) > 1, F.col(m)).otherwise(0) for m in months)), F.lit(0))
        .cast("bigint").alias("repeated_rows"),
    )


def check_silver_for_star(silver: DataFrame) -> tuple[int, int]:
    """Raise unless Silver has rows, its columns, no gaps and a unique grain.

    Returns the first and last ``YYYYMM``.  The month list that reaches the
    driver has one entry per calendar month held.
    """
    grain = fact_grain_check(silver).first()
    if grain["missing_columns"]:
        raise StarBuildError(f"Silver lacks {grain['missing_columns']} needed columns")
    if not grain["silver_rows"]:
        raise StarBuildError("Silver has no rows")
    if grain["repeated_rows"]:
        raise StarBuildError(f"{grain['repeated_rows']} Silver rows repeat the fact grain")
    months = sorted(r[0] for r in silver.select(date_key()).distinct().collect())
    held = {(k // 100) * 12 + k % 100 - 1 for k in months}
    lo, hi = min(held), max(held)
    gaps = [(i // 12) * 100 + i % 12 + 1 for i in range(lo, hi + 1) if i not in held]
    if gaps:
        raise StarBuildError("Silver is missing periods: " + ", ".join(str(g) for g in gaps))
    return months[0], months[-1]


# Reference SQL (DuckDB): the star built from the split's ``silver`` CTE.

_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in C.MONTH_NAMES_PT) + "]"

STAR_SQL_CTES = SPLIT_SQL_CTES + f""",
dim_date AS (
  SELECT DISTINCT CAST(ano_referencia * 100 + mes_referencia AS INTEGER) AS date_key,
         ano_referencia, mes_referencia,
         printf('%04d-%02d', ano_referencia, mes_referencia) AS ano_mes,
         'Q' || CAST((mes_referencia - 1) // 3 + 1 AS VARCHAR) AS trimestre,
         ({_MONTHS_SQL})[mes_referencia] AS nome_mes
  FROM silver
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY codigo_fipe, ano_modelo, zero_km, sigla_combustivel
                               ORDER BY data_referencia DESC) AS rn
  FROM silver
),
dim_vehicle AS (
  SELECT CAST(row_number() OVER (ORDER BY codigo_fipe, ano_modelo NULLS LAST, zero_km, sigla_combustivel)
              AS BIGINT) AS vehicle_key,
         codigo_fipe, nome_marca, nome_modelo, tipo_veiculo, ano_modelo, zero_km, sigla_combustivel,
         nome_combustivel
  FROM latest WHERE rn = 1
),
fact AS (
  SELECT CAST(s.ano_referencia * 100 + s.mes_referencia AS INTEGER) AS date_key, v.vehicle_key,
         s.valor_centavos
  FROM silver s JOIN dim_vehicle v
    ON s.codigo_fipe = v.codigo_fipe AND s.ano_modelo IS NOT DISTINCT FROM v.ano_modelo
   AND s.zero_km = v.zero_km AND s.sigla_combustivel = v.sigla_combustivel
),
fv AS (
  SELECT f.date_key, f.valor_centavos, v.* FROM fact f JOIN dim_vehicle v USING (vehicle_key)
)
"""

DIM_DATE_SQL = STAR_SQL_CTES + "SELECT * FROM dim_date"
DIM_VEHICLE_SQL = STAR_SQL_CTES + "SELECT * FROM dim_vehicle"
FACT_PRICES_SQL = STAR_SQL_CTES + "SELECT * FROM fact"

PERIOD_CONTINUITY_SQL = STAR_SQL_CTES + """,
months AS (SELECT DISTINCT ano_referencia * 12 + mes_referencia - 1 AS i FROM silver),
calendar AS (SELECT unnest(range(min(i), max(i) + 1)) AS i FROM months)
SELECT CAST((i // 12) * 100 + i % 12 + 1 AS INTEGER) AS date_key FROM calendar
WHERE i NOT IN (SELECT i FROM months) ORDER BY 1
"""

FACT_GRAIN_CHECK_SQL = STAR_SQL_CTES + """,
g AS (SELECT count(*) AS n FROM silver
      GROUP BY ano_referencia, mes_referencia, codigo_fipe, ano_modelo, zero_km, sigla_combustivel)
SELECT CAST(sum(n) AS BIGINT) AS silver_rows, 0 AS missing_columns,
       CAST(COALESCE(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS repeated_rows FROM g
"""
