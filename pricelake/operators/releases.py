"""Incremental discovery: watermark, landing inventory, releases and gaps.

The watermark is the newest valid period of the historical Bronze.  Releases
are tagged ``vYYYY.MM.patch``; per period only the highest published patch
counts.  All period arithmetic uses month indexes (``year * 12 + month - 1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.functions.periods import date_key, key_from_index, month_index

TAG_PATTERN = r"\Av([0-9]{4})\.([0-9]{2})\.([0-9]+)\z"
PERIOD = [C.YEAR, C.MONTH]


def period_watermark(bronze: DataFrame) -> DataFrame:
    """Newest valid (year, month); one row of nulls for an empty table."""
    newest = bronze.where(R.valid_period()).agg(F.max(F.struct(C.YEAR, C.MONTH)).alias("_p"))
    return newest.select(F.col(f"_p.{C.YEAR}").cast("int").alias(C.YEAR),
                         F.col(f"_p.{C.MONTH}").cast("int").alias(C.MONTH))


def watermark_key(bronze: DataFrame) -> int | None:
    row = period_watermark(bronze).first()
    return None if row[C.YEAR] is None else row[C.YEAR] * 100 + row[C.MONTH]


def period_inventory(landings: DataFrame) -> DataFrame:
    """Per landing (release tag): rows, distinct valid periods, its single period."""
    valid_key = F.when(R.valid_period(), date_key())
    per_tag = landings.groupBy("release_tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(valid_key).alias("periods"),
        F.max(valid_key).alias("_key"))
    single = F.col("periods") == 1
    inv = per_tag.select(
        "release_tag", "rows", "periods",
        F.when(single, F.floor(F.col("_key") / 100)).cast("int").alias(C.YEAR),
        F.when(single, F.col("_key") % 100).cast("int").alias(C.MONTH),
        single.alias("single_period"),
        F.when(single, F.col("_key")).alias("_single_key"))
    holders = inv.where(F.col("single_period")).groupBy("_single_key").agg(
        F.count(F.lit(1)).alias("_holders"))
    return inv.join(holders, "_single_key", "left").select(
        "release_tag", "rows", "periods", C.YEAR, C.MONTH, "single_period",
        F.coalesce(F.col("_holders") > 1, F.lit(False)).alias("held_twice"),
    ).orderBy("release_tag")


def parsed_releases(releases: DataFrame) -> DataFrame:
    """Published releases with a well-formed tag: period and numeric patch."""
    tag = F.col("tag_name")
    ok = F.coalesce(tag.rlike(TAG_PATTERN) & ~F.col("draft"), F.lit(False))
    parsed = releases.where(ok).select(
        "tag_name",
        F.regexp_extract(tag, TAG_PATTERN, 1).cast("int").alias(C.YEAR),
        F.regexp_extract(tag, TAG_PATTERN, 2).cast("int").alias(C.MONTH),
        F.regexp_extract(tag, TAG_PATTERN, 3).try_cast("int").alias("patch"))
    return parsed.where((F.col(C.YEAR) >= 2000) & F.col(C.MONTH).between(1, 12)
                        & F.col("patch").isNotNull())


def latest_release(releases: DataFrame) -> DataFrame:
    """Per period, the highest published patch and its tag."""
    return parsed_releases(releases).groupBy(*PERIOD).agg(
        F.max("patch").alias("patch"), F.max_by("tag_name", "patch").alias("tag_name")
    ).orderBy(*PERIOD)


def missing_periods(bronze: DataFrame, landings: DataFrame, releases: DataFrame) -> DataFrame:
    """Released periods above the watermark with no landed rows, oldest first."""
    mark = watermark_key(bronze)
    released = latest_release(releases).select(*PERIOD, date_key().alias(C.DATE_KEY))
    if mark is not None:
        released = released.where(F.col(C.DATE_KEY) > F.lit(mark))
    landed = landings.where(R.valid_period()).select(date_key().alias(C.DATE_KEY)).distinct()
    return released.join(landed, C.DATE_KEY, "left_anti").select(*PERIOD).orderBy(*PERIOD)


def release_gaps(bronze: DataFrame, releases: DataFrame) -> DataFrame:
    """Months after the watermark up to the newest release that have no release."""
    mark = watermark_key(bronze)
    released = latest_release(releases).select(date_key().alias(C.DATE_KEY))
    spark = bronze.sparkSession
    if mark is None:
        return spark.createDataFrame([], "ano_referencia int, mes_referencia int")
    bounds = released.agg(F.max(C.DATE_KEY).alias("_hi")).select(
        (month_index(F.lit(mark)) + 1).alias("_lo"), month_index(F.col("_hi")).alias("_hi"))
    # sequence() fails when start > end; an empty or missing range yields nothing.
    months = bounds.where(F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi"))).select(
        F.explode(F.sequence("_lo", "_hi")).alias("_i")).select(
        key_from_index(F.col("_i")).alias(C.DATE_KEY))
    gaps = months.join(released, C.DATE_KEY, "left_anti")
    return gaps.select(F.floor(F.col(C.DATE_KEY) / 100).cast("int").alias(C.YEAR),
                       (F.col(C.DATE_KEY) % 100).cast("int").alias(C.MONTH)).orderBy(*PERIOD)


def pending_periods(landings: DataFrame, silver: DataFrame) -> DataFrame:
    """Valid landed periods with no Silver rows yet, oldest first."""
    landed = landings.where(R.valid_period()).select(*PERIOD).distinct()
    held = silver.select(*PERIOD).distinct()
    return landed.join(held, PERIOD, "left_anti").orderBy(*PERIOD)


# Reference SQL (DuckDB) over the landed tables.
_VALID_SQL = "ano_referencia IS NOT NULL AND mes_referencia BETWEEN 1 AND 12"

PERIOD_WATERMARK_SQL = f"""
SELECT max_p.ano_referencia, max_p.mes_referencia FROM (
  SELECT max({{'ano_referencia': ano_referencia, 'mes_referencia': mes_referencia}}) AS max_p
  FROM price_history WHERE {_VALID_SQL})
"""

PERIOD_INVENTORY_SQL = f"""
WITH t AS (
  SELECT release_tag, count(*) AS rows,
         count(DISTINCT CASE WHEN {_VALID_SQL} THEN ano_referencia * 100 + mes_referencia END) AS periods,
         max(CASE WHEN {_VALID_SQL} THEN ano_referencia * 100 + mes_referencia END) AS k
  FROM price_monthly GROUP BY 1),
s AS (SELECT *, periods = 1 AS single_period, CASE WHEN periods = 1 THEN k END AS sk FROM t)
SELECT release_tag, rows, periods, CAST(CASE WHEN single_period THEN k // 100 END AS INTEGER) AS ano_referencia,
       CAST(CASE WHEN single_period THEN k % 100 END AS INTEGER) AS mes_referencia, single_period,
       COALESCE(count(sk) OVER (PARTITION BY sk) > 1, false) AS held_twice
FROM s
"""

_RELEASED_SQL = """released AS (
  SELECT CAST(regexp_extract(tag_name, '^v([0-9]{4})[.]([0-9]{2})[.]([0-9]+)$', 1) AS INTEGER) AS ano_referencia,
         CAST(regexp_extract(tag_name, '^v([0-9]{4})[.]([0-9]{2})[.]([0-9]+)$', 2) AS INTEGER) AS mes_referencia,
         CAST(regexp_extract(tag_name, '^v([0-9]{4})[.]([0-9]{2})[.]([0-9]+)$', 3) AS INTEGER) AS patch, tag_name
  FROM price_releases WHERE NOT draft AND regexp_full_match(tag_name, 'v[0-9]{4}[.][0-9]{2}[.][0-9]+')
),
latest AS (
  SELECT ano_referencia, mes_referencia, max(patch) AS patch, arg_max(tag_name, patch) AS tag_name
  FROM released WHERE ano_referencia >= 2000 AND mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2
)"""

LATEST_RELEASE_SQL = "WITH " + _RELEASED_SQL + " SELECT * FROM latest ORDER BY 1, 2"

_MARK_SQL = f"""mark AS (
  SELECT max(ano_referencia * 100 + mes_referencia) AS k FROM price_history WHERE {_VALID_SQL}
)"""

MISSING_PERIODS_SQL = "WITH " + _RELEASED_SQL + ", " + _MARK_SQL + f"""
SELECT ano_referencia, mes_referencia FROM latest
WHERE ano_referencia * 100 + mes_referencia > (SELECT k FROM mark)
  AND ano_referencia * 100 + mes_referencia NOT IN (
      SELECT ano_referencia * 100 + mes_referencia FROM price_monthly WHERE {_VALID_SQL})
ORDER BY 1, 2
"""

RELEASE_GAPS_SQL = "WITH " + _RELEASED_SQL + ", " + _MARK_SQL + """,
bounds AS (SELECT ((SELECT k FROM mark) // 100) * 12 + (SELECT k FROM mark) % 100 AS lo,
                  max(ano_referencia * 12 + mes_referencia - 1) AS hi FROM latest),
months AS (SELECT unnest(range(lo, hi + 1)) AS i FROM bounds WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi)
SELECT CAST(i // 12 AS INTEGER) AS ano_referencia, CAST(i % 12 + 1 AS INTEGER) AS mes_referencia FROM months
WHERE i NOT IN (SELECT ano_referencia * 12 + mes_referencia - 1 FROM latest) ORDER BY 1, 2
"""
