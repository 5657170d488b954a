"""Profiles of the raw history: nulls, volumes, domains, codes, grain and drift.

Every profile reads the Bronze rows as landed (repeats kept) and reduces
them with aggregates; only small summary tables come out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.operators import quality as Q
from pricelake.operators.joins import join_null_safe
from pricelake.operators.quantiles import exact_quantiles

STAT_PROBS = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _is_missing(column: str, df: DataFrame) -> F.Column:
    c = F.col(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(bronze: DataFrame) -> DataFrame:
    """Per column: table rows, nulls (NaN counts as null) and their share."""
    columns = [c for c in bronze.columns if c != C.SOURCE_INDEX]
    counts = bronze.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(_is_missing(c, bronze)).alias(f"_n{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)]
    rows = counts.select("_rows", F.inline(F.array(*entries)))
    return rows.select(
        "_pos", "column_name", F.col("_rows").alias("rows"), "null_count",
        F.when(F.col("_rows") > 0, F.col("null_count") * 100.0 / F.col("_rows")).alias("null_pct"),
    ).orderBy("_pos").drop("_pos")


def null_crosstab(bronze: DataFrame) -> DataFrame:
    """New flag against missing model year, with margins (cube)."""
    flagged = bronze.select(C.NEW_FLAG, R.model_year().isNull().alias("year_missing"))
    cube = flagged.cube(C.NEW_FLAG, "year_missing").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid"))
    return cube.select(C.NEW_FLAG, "year_missing", (F.col("_gid") > 0).alias("is_margin"), "rows"
                       ).orderBy("is_margin", C.NEW_FLAG, "year_missing")


def monthly_volume(bronze: DataFrame) -> DataFrame:
    """Rows per valid period and % change from the previous observed period.

    The window runs over one row per period, a calendar-sized table.
    """
    periods = bronze.where(R.valid_period()).groupBy(C.YEAR, C.MONTH).agg(
        F.count(F.lit(1)).alias("rows"))
    previous = F.lag("rows").over(Window.orderBy(C.YEAR, C.MONTH))
    return periods.select(
        C.YEAR, C.MONTH, "rows",
        (100.0 * (F.col("rows") / previous - 1.0)).alias("pct_change"),
    ).orderBy(C.YEAR, C.MONTH)


def describe(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """n, mean, sample std, min, exact quartiles and max of a column (nulls ignored)."""
    by = by or []
    values = df.where(F.col(column).isNotNull())
    moments = values.groupBy(*by).agg(
        F.count(column).alias("n"), F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"),
        F.min(column).cast("double").alias("min"), F.max(column).cast("double").alias("max"))
    quartiles = exact_quantiles(values, by, column, STAT_PROBS)
    joined = moments.join(quartiles, by, "left") if by else moments.crossJoin(quartiles)
    return joined.select(*by, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def volume_stats(bronze: DataFrame) -> DataFrame:
    volume = monthly_volume(bronze)
    long = volume.select(F.inline(F.array(
        F.struct(F.lit("rows").alias("measure"), F.col("rows").cast("double").alias("_x")),
        F.struct(F.lit("pct_change").alias("measure"), F.col("pct_change").alias("_x")))))
    return describe(long, "_x", ["measure"]).orderBy(F.desc("measure"))


def domain_profile(bronze: DataFrame) -> DataFrame:
    types = bronze.groupBy(F.col(C.TYPE).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(C.TYPE).alias("attribute"), "value", "rows")
    pair = F.concat(F.coalesce(F.col(C.FUEL_CODE), F.lit("null")), F.lit("="),
                    F.coalesce(F.col(C.FUEL_NAME), F.lit("null")))
    fuels = bronze.groupBy(pair.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("fuel").alias("attribute"), "value", "rows")
    return types.unionByName(fuels).orderBy("attribute", F.desc("rows"), "value")


def code_profile(bronze: DataFrame) -> DataFrame:
    code = F.col(C.CODE)
    stripped = F.regexp_replace(code, r"(?U)^\s+|\s+$", "")
    return bronze.agg(
        F.count_if(code.isNull()).alias("null_codes"),
        F.count_if(code.isNotNull() & (F.length(code) != 8)).alias("bad_length"),
        F.count_if(code.isNotNull() & ~code.rlike(R.CODE_PATTERN)).alias("off_pattern"),
        F.count_if(code.isNotNull() & (stripped != code)).alias("padded"),
        F.count_distinct(code).alias("distinct_codes"),
    )


def model_year_gap(bronze: DataFrame) -> DataFrame:
    gaps = bronze.select((R.model_year() - F.col(C.YEAR)).cast("double").alias("gap")).where(
        F.col("gap").isNotNull())
    return describe(gaps, "gap")


def price_anomalies(bronze: DataFrame) -> DataFrame:
    """Rows priced zero or below, with the table's count of price-text mismatches."""
    mismatches = bronze.agg(F.count_if(R.price_text_mismatch()).alias("text_mismatch_rows"))
    bad = bronze.where(F.col(C.CENTS) <= 0).select(
        C.CODE, C.MODEL_YEAR, C.FUEL_CODE, C.CENTS, C.PRICE_TEXT, C.MONTH, C.YEAR)
    return bad.crossJoin(mismatches)


def grain_profile(bronze: DataFrame) -> DataFrame:
    """Histogram of raw rows per grain key (nulls and NaN equal)."""
    sizes = Q.grain_counts(bronze)
    return sizes.groupBy(F.col("_grain_rows").alias("group_size")).agg(
        F.count(F.lit(1)).alias("groups")).select(
        F.col("group_size").cast("bigint"), "groups",
        (F.col("group_size") * F.col("groups")).cast("bigint").alias("rows")).orderBy("group_size")


def duplicate_profile(bronze: DataFrame) -> DataFrame:
    groups = Q.copy_groups(Q.shared_grain_rows(bronze))
    copies = groups.where(F.col("_copies") > 1).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("excess_copies"))
    collisions = Q.grain_counts(groups).agg(
        F.coalesce(F.sum(F.when(F.col("_grain_rows") > 1, F.col("_grain_rows"))), F.lit(0))
        .cast("bigint").alias("collision_rows"))
    return copies.crossJoin(collisions)


NON_GRAIN_COLUMNS = [C.TYPE, C.MODEL, C.BRAND, C.FUEL_NAME, C.NEW_FLAG, C.CENTS, C.PRICE_TEXT]


def _varies(column: str) -> F.Column:
    """Whether a group holds several values of the column; null is a value."""
    held = F.count(column)
    return F.coalesce(F.min(column) != F.max(column), F.lit(False)) | ((held > 0) & (held < F.count("*")))


def collision_attribution(bronze: DataFrame) -> DataFrame:
    """Per non-grain column, the collision groups in which it takes several values.

    Colliding grain keys are found first; only their rows go through the
    per-column comparison of smallest and largest value (AQE broadcasts the keys when they are few).
    """
    deduped = Q.copy_groups(Q.shared_grain_rows(bronze)).withColumn(Q._MY, R.model_year())
    colliding = Q.grain_counts(deduped.drop(Q._MY)).where(F.col("_grain_rows") > 1).select(*Q.GRAIN_KEYS)
    rows = join_null_safe(deduped, colliding, Q.GRAIN_KEYS, "left_semi")
    per_group = rows.groupBy(*Q.GRAIN_KEYS).agg(
        *[_varies(c).alias(f"_d{i}") for i, c in enumerate(NON_GRAIN_COLUMNS)])
    counts = per_group.agg(*[F.count_if(f"_d{i}").alias(f"_v{i}")
                             for i in range(len(NON_GRAIN_COLUMNS))])
    entries = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                        F.col(f"_v{i}").alias("groups_varying")) for i, c in enumerate(NON_GRAIN_COLUMNS)]
    return counts.select(F.inline(F.array(*entries))).orderBy("_pos").drop("_pos")


CARDINALITY_ATTRIBUTES = [C.BRAND, C.MODEL, C.TYPE, C.FUEL_CODE, C.FUEL_NAME]


def code_labels(bronze: DataFrame) -> DataFrame:
    """Every combination of labels that a code carries, with its rows and years.

    The profiles of labels per code start from this summary: raw rows are read once and
    combined before they are shuffled.
    """
    return bronze.where(F.col(C.CODE).isNotNull()).groupBy(C.CODE, *CARDINALITY_ATTRIBUTES).agg(
        F.count("*").alias("occurrences"), F.min(C.YEAR).alias("first_year"), F.max(C.YEAR).alias("last_year"))


def attribute_cardinality(bronze: DataFrame) -> DataFrame:
    per_code = code_labels(bronze).groupBy(C.CODE).agg(
        *[F.count_distinct(a).alias(a) for a in CARDINALITY_ATTRIBUTES])
    long = per_code.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(a).alias("attribute"), F.col(a).alias("_k"))
        for i, a in enumerate(CARDINALITY_ATTRIBUTES)])))
    return long.groupBy("_pos", "attribute").agg(
        F.count(F.lit(1)).alias("codes"), F.avg("_k").alias("mean"), F.max("_k").alias("max"),
        F.count_if(F.col("_k") > 1).alias("codes_with_several"),
    ).orderBy("_pos").drop("_pos")


def _drifting(bronze: DataFrame, labels: list[str]) -> DataFrame:
    """Labels of codes that carry two or more distinct non-null ones, with their rows and years."""
    found = code_labels(bronze).dropna(subset=labels).groupBy(C.CODE, *labels).agg(
        F.sum("occurrences").alias("occurrences"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    return found.withColumn("_k", F.count("*").over(Window.partitionBy(C.CODE))).where("_k > 1").drop("_k")


def brand_drift(bronze: DataFrame) -> DataFrame:
    return _drifting(bronze, [C.BRAND]).orderBy(C.CODE, C.BRAND)


def _numbered(df: DataFrame, order: list, limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("row_position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def model_name_drift(bronze: DataFrame, limit: int = 50) -> DataFrame:
    top = _numbered(_drifting(bronze, [C.MODEL]), [F.asc(C.CODE), F.desc("occurrences"), F.asc(C.MODEL)], limit)
    return top.select("row_position", C.CODE, C.MODEL, "occurrences").orderBy("row_position")


def fuel_drift(bronze: DataFrame, limit: int = 50) -> DataFrame:
    top = _numbered(_drifting(bronze, [C.FUEL_CODE, C.FUEL_NAME]), [F.asc(C.CODE), F.asc(C.FUEL_CODE), F.asc(C.FUEL_NAME)], limit)
    return top.select("row_position", C.CODE, C.FUEL_CODE, C.FUEL_NAME, "occurrences",
                      "first_year", "last_year").orderBy("row_position")


# Reference SQL (DuckDB) over the raw ``price_history`` view.
_COLUMNS_SQL = ["tipo_veiculo", "codigo_fipe", "nome_modelo", "nome_marca", "nome_combustivel",
                "sigla_combustivel", "ano_modelo", "zero_km", "valor_centavos", "valor_formatado",
                "mes_referencia", "ano_referencia"]
_MY_SQL = "CASE WHEN isnan(ano_modelo) THEN NULL ELSE ano_modelo END"


def _stats_sql(x: str) -> str:
    return (f"count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS std, CAST(min({x}) AS DOUBLE) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, "
            f"CAST(max({x}) AS DOUBLE) AS max")


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(ano_modelo)' if c == 'ano_modelo' else ''}) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR isnan(ano_modelo)' if c == 'ano_modelo' else ''}) / count(*) AS null_pct "
    f"FROM price_history" for c in _COLUMNS_SQL)

NULL_CROSSTAB_SQL = f"""
SELECT zero_km, year_missing, grouping(zero_km, year_missing) > 0 AS is_margin, count(*) AS rows
FROM (SELECT zero_km, {_MY_SQL} IS NULL AS year_missing FROM price_history)
GROUP BY CUBE (zero_km, year_missing)
"""

MONTHLY_VOLUME_SQL = """
WITH p AS (SELECT ano_referencia, mes_referencia, count(*) AS rows FROM price_history
           WHERE ano_referencia IS NOT NULL AND mes_referencia BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT *, 100.0 * (rows / lag(rows) OVER (ORDER BY ano_referencia, mes_referencia) - 1) AS pct_change
FROM p ORDER BY 1, 2
"""

VOLUME_STATS_SQL = f"""
WITH v AS ({MONTHLY_VOLUME_SQL})
SELECT 'rows' AS measure, {_stats_sql("CAST(rows AS DOUBLE)")} FROM v
UNION ALL SELECT 'pct_change', {_stats_sql("pct_change")} FROM v
"""

DOMAIN_PROFILE_SQL = """
SELECT 'tipo_veiculo' AS attribute, tipo_veiculo AS value, count(*) AS rows FROM price_history GROUP BY 2
UNION ALL
SELECT 'fuel', COALESCE(sigla_combustivel, 'null') || '=' || COALESCE(nome_combustivel, 'null'), count(*)
FROM price_history GROUP BY 2
"""

_WS_SQL = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CODE_PROFILE_SQL = f"""
SELECT count(*) FILTER (WHERE codigo_fipe IS NULL) AS null_codes,
       count(*) FILTER (WHERE length(codigo_fipe) <> 8) AS bad_length,
       count(*) FILTER (WHERE NOT regexp_full_match(codigo_fipe, '[0-9]{{6}}-[0-9]')) AS off_pattern,
       count(*) FILTER (WHERE regexp_replace(codigo_fipe, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') <> codigo_fipe) AS padded,
       count(DISTINCT codigo_fipe) AS distinct_codes
FROM price_history
"""

MODEL_YEAR_GAP_SQL = f"""
SELECT {_stats_sql("gap")} FROM (SELECT CAST({_MY_SQL} - ano_referencia AS DOUBLE) AS gap FROM price_history)
WHERE gap IS NOT NULL
"""

GRAIN_PROFILE_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM price_history
           GROUP BY ano_referencia, mes_referencia, codigo_fipe, {_MY_SQL}, sigla_combustivel)
SELECT n AS group_size, count(*) AS groups, n * count(*) AS rows FROM g GROUP BY n ORDER BY 1
"""

_DEDUP_SQL = "SELECT DISTINCT * FROM price_history"

DUPLICATE_PROFILE_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM price_history GROUP BY {", ".join(_COLUMNS_SQL)}),
d AS (SELECT count(*) AS n FROM ({_DEDUP_SQL})
      GROUP BY ano_referencia, mes_referencia, codigo_fipe, {_MY_SQL}, sigla_combustivel)
SELECT (SELECT COALESCE(sum(n), 0) FROM c WHERE n > 1) AS rows_in_duplicate_groups,
       (SELECT COALESCE(sum(n - 1), 0) FROM c WHERE n > 1) AS excess_copies,
       (SELECT COALESCE(sum(n), 0) FROM d WHERE n > 1) AS collision_rows
"""

_NON_GRAIN_SQL = ["tipo_veiculo", "nome_modelo", "nome_marca", "nome_combustivel", "zero_km",
                  "valor_centavos", "valor_formatado"]

COLLISION_ATTRIBUTION_SQL = "WITH g AS (SELECT count(*) AS n, " + ", ".join(
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS d_{c}" for c in _NON_GRAIN_SQL
) + f" FROM ({_DEDUP_SQL}) GROUP BY ano_referencia, mes_referencia, codigo_fipe, {_MY_SQL}, sigla_combustivel) " + \
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE n > 1 AND d_{c} > 1) AS groups_varying FROM g"
                       for c in _NON_GRAIN_SQL)

_CARD_SQL = ["nome_marca", "nome_modelo", "tipo_veiculo", "sigla_combustivel", "nome_combustivel"]

ATTRIBUTE_CARDINALITY_SQL = "WITH p AS (SELECT codigo_fipe, " + ", ".join(
    f"count(DISTINCT {a}) AS {a}" for a in _CARD_SQL) + " FROM price_history WHERE codigo_fipe IS NOT NULL GROUP BY 1) " + \
    " UNION ALL ".join(f"SELECT '{a}' AS attribute, count(*) AS codes, avg({a}) AS mean, max({a}) AS max, "
                       f"count(*) FILTER (WHERE {a} > 1) AS codes_with_several FROM p" for a in _CARD_SQL)

BRAND_DRIFT_SQL = """
WITH r AS (SELECT * FROM price_history WHERE codigo_fipe IS NOT NULL AND nome_marca IS NOT NULL),
c AS (SELECT codigo_fipe FROM r GROUP BY 1 HAVING count(DISTINCT nome_marca) > 1)
SELECT codigo_fipe, nome_marca, count(*) AS occurrences, min(ano_referencia) AS first_year,
       max(ano_referencia) AS last_year
FROM r WHERE codigo_fipe IN (SELECT codigo_fipe FROM c) GROUP BY 1, 2 ORDER BY 1, 2
"""

MODEL_NAME_DRIFT_SQL = """
WITH r AS (SELECT * FROM price_history WHERE codigo_fipe IS NOT NULL AND nome_modelo IS NOT NULL),
c AS (SELECT codigo_fipe FROM r GROUP BY 1 HAVING count(DISTINCT nome_modelo) > 1),
o AS (SELECT codigo_fipe, nome_modelo, count(*) AS occurrences FROM r
      WHERE codigo_fipe IN (SELECT codigo_fipe FROM c) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY codigo_fipe, occurrences DESC, nome_modelo) AS INTEGER) AS row_position, *
FROM o ORDER BY row_position LIMIT 50
"""

FUEL_DRIFT_SQL = """
WITH r AS (SELECT * FROM price_history WHERE codigo_fipe IS NOT NULL AND sigla_combustivel IS NOT NULL
           AND nome_combustivel IS NOT NULL),
c AS (SELECT codigo_fipe FROM r GROUP BY 1 HAVING count(DISTINCT (sigla_combustivel, nome_combustivel)) > 1),
o AS (SELECT codigo_fipe, sigla_combustivel, nome_combustivel, count(*) AS occurrences,
             min(ano_referencia) AS first_year, max(ano_referencia) AS last_year
      FROM r WHERE codigo_fipe IN (SELECT codigo_fipe FROM c) GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY codigo_fipe, sigla_combustivel, nome_combustivel) AS INTEGER) AS row_position, *
FROM o ORDER BY row_position LIMIT 50
"""

def _price_anomalies_sql() -> str:
    from pricelake.operators.quality import PRICE_TEXT_SQL, row_rule_sql
    return PRICE_ANOMALIES_TEMPLATE.replace("__PRICE_TEXT__", PRICE_TEXT_SQL).replace(
        "__TEXT_RULE__", row_rule_sql("raw")["DQ-PRICE-002"])


PRICE_ANOMALIES_TEMPLATE = f"""
WITH raw AS (SELECT *, {_MY_SQL} AS my, __PRICE_TEXT__ AS price_text FROM price_history),
m AS (SELECT count(*) FILTER (WHERE __TEXT_RULE__) AS text_mismatch_rows FROM raw)
SELECT codigo_fipe, ano_modelo, sigla_combustivel, valor_centavos, valor_formatado, mes_referencia,
       ano_referencia, m.text_mismatch_rows FROM raw, m WHERE valor_centavos <= 0
"""


PRICE_ANOMALIES_SQL = _price_anomalies_sql()
