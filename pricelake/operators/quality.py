"""Data-quality rules over a Bronze batch: report, gate, deduplication, reasons.

The batch is whatever frame is passed in: the whole history for a bootstrap,
one landed month for a monthly run.  Rules that look across rows (exact
copies, grain collisions, fuel-name consistency) are computed as aggregates
first, which Spark combines map-side, and then joined back to the rows; a key
shared by a large share of the rows is therefore never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.llm.common import light, stored
from pricelake.operators.joins import join_null_safe
from pricelake.sources.bronze import missing_columns

# Helper column holding the model year with NaN as null, for grain keys.
_MY = "_model_year"
GRAIN_KEYS = [C.YEAR, C.MONTH, C.CODE, _MY, C.FUEL_CODE]
# Rows per file of a stored large batch: a file holds few months, and a task that reads some
# of these files can sort their rows in memory.
ROWS_PER_FILE = 100_000
# Marks of a large batch's rows, and the bytes of them that are broadcast at most: 3 bits for
# each row, so enough for some 700 million rows.
_MARKS = ["_later", "_first", "_collides"]
MOST_MARKS = 256 << 20

_DESCRIPTIONS = {
    "DQ-SCHEMA-001": "required columns are missing",
    "DQ-NULL-001": "rows have a null required column",
    "DQ-NULL-002": "rows have a new flag that contradicts the model year",
    "DQ-TIME-001": "rows have a reference month outside 1-12",
    "DQ-TIME-002": "rows have a model year beyond reference year + 1",
    "DQ-CODE-001": "rows have a malformed model code",
    "DQ-PRICE-001": "rows have a null or non-positive price",
    "DQ-PRICE-002": "rows have a price text that does not match the cents",
    "DQ-DUP-001": "rows belong to exact duplicate groups",
    "DQ-GRAIN-001": "rows share their grain with another row after deduplication",
    "DQ-FUEL-001": "rows use a fuel code with several names",
}


class PipelineBlocked(RuntimeError):
    """A data-quality rule with action FAIL_PIPELINE failed."""


def data_columns(bronze: DataFrame) -> list[str]:
    """Every column that takes part in exact-copy comparison."""
    return [c for c in bronze.columns if c != C.SOURCE_INDEX]


def copy_groups(bronze: DataFrame) -> DataFrame:
    """One row per group of identical rows (null equals null, NaN equals NaN).

    ``source_index`` is the smallest position in the group (the kept copy) and
    ``_copies`` the group size.  This is also the deduplicated batch.
    """
    return bronze.groupBy(*data_columns(bronze)).agg(
        F.min(C.SOURCE_INDEX).alias(C.SOURCE_INDEX),
        F.count(F.lit(1)).alias("_copies"),
    )


def kept_row() -> Column:
    """1 for each deduplicated row, read from both outputs of ``copy_groups``.

    Branches of one plan that all read the copy aggregation through the same
    outputs ask for the same aggregation, so Spark computes it (and scans
    Bronze) once and reuses the exchange.
    """
    return F.when(F.col("_copies").isNotNull() & F.col(C.SOURCE_INDEX).isNotNull(), F.lit(1))


def fuel_name_counts(bronze: DataFrame, rows: Column | None = None, batch: list[str] | None = None) -> DataFrame:
    """Per fuel code (null is a code): rows and distinct names (null is a name)."""
    return bronze.groupBy(*(batch or []), C.FUEL_CODE).agg(
        F.count(F.lit(1) if rows is None else rows).alias("_rows"),
        (F.count_distinct(C.FUEL_NAME)
         + F.max(F.col(C.FUEL_NAME).isNull().cast("int"))).alias("_names"),
    )


def conflicting_fuel_codes(bronze: DataFrame, rows: Column | None = None, batch: list[str] | None = None) -> DataFrame:
    """Fuel codes that carry more than one name in the batch."""
    counts = fuel_name_counts(bronze, rows, batch)
    return counts.where((F.col("_names") > 1) & (F.col("_rows") > 0)).select(*(batch or []), C.FUEL_CODE)


def grain_counts(deduplicated: DataFrame, rows: Column | None = None, batch: list[str] | None = None) -> DataFrame:
    """Rows per grain key (nulls and NaN equal); ``rows`` picks what is counted."""
    return deduplicated.withColumn(_MY, R.model_year()).groupBy(*(batch or []), *GRAIN_KEYS).agg(
        F.count(F.lit(1) if rows is None else rows).alias("_grain_rows"))


def tag_reasons(bronze: DataFrame, groups: DataFrame | None = None, batch: list[str] | None = None) -> DataFrame:
    """Deduplicated rows with ``dq_reasons`` and ``_copies``.

    ``dq_reasons`` joins, in fixed order, the ids of every rule the row breaks;
    it is empty for a clean row.  A grain collision has no winner: every row
    of a colliding group is tagged, clean or not.  ``batch`` names columns that tell
    several batches in one frame apart; each is then judged by itself.
    """
    batch = batch or []
    groups = copy_groups(bronze) if groups is None else groups
    # Distinct names per fuel code are the same over copies as over rows.
    return _with_reasons(_with_collisions(groups, batch), conflicting_fuel_codes(groups, kept_row(), batch), batch)


def _with_collisions(groups: DataFrame, batch: list[str]) -> DataFrame:
    """Deduplicated rows with ``_collides``, true where another one has the same grain."""
    colliding = (grain_counts(groups, kept_row(), batch)
                 .where(F.col("_grain_rows") > 1)
                 .select(*batch, *GRAIN_KEYS, F.lit(True).alias("_collides")))
    return join_null_safe(groups.withColumn(_MY, R.model_year()), colliding, batch + GRAIN_KEYS, "left").drop(_MY)


def _with_reasons(rows: DataFrame, fuel: DataFrame, batch: list[str]) -> DataFrame:
    """``dq_reasons`` of deduplicated rows with ``_collides``, given the fuel codes of several names."""
    tagged = join_null_safe(rows, fuel.withColumn("_fuel_conflict", F.lit(True)), [*batch, C.FUEL_CODE], "left")
    flags = {rule_id: rule() for rule_id, rule in R.ROW_RULES.items()}
    flags["DQ-FUEL-001"] = F.coalesce(F.col("_fuel_conflict"), F.lit(False))
    flags["DQ-GRAIN-001"] = F.coalesce(F.col("_collides"), F.lit(False))
    reasons = F.concat_ws("|", *[F.when(flags[r], F.lit(r)) for r in C.REASON_ORDER])
    return tagged.withColumn(C.REASONS, reasons).drop("_collides", "_fuel_conflict")


def _by_vehicle_year(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with ``_vehicle_year``, and its values (stored) whose rows may share a grain.

    Rows are counted per vehicle and year, next to the months they fill, which Spark combines
    where a year's rows are read.  Only vehicles with more rows than months in a year may
    share a grain.
    """
    keyed = bronze.withColumn("_vehicle_year", F.xxhash64(C.YEAR, C.CODE, R.model_year(), C.FUEL_CODE))
    month = F.coalesce(F.pmod(F.col(C.MONTH), F.lit(63)).cast("int"), F.lit(63))
    months = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), month)))
    repeated = keyed.groupBy("_vehicle_year").agg(F.count(F.lit(1)).alias("_rows"), months.alias("_months"))
    return keyed, light(stored(repeated.where("_rows > _months").select("_vehicle_year"), "grains"), 16)


def rows_by_grain(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose grain is surely their own, and those (stored) that may share it with others.

    Whole rows stay where they are read, unless too many vehicles may share a grain to broadcast them.
    """
    keyed, repeated = _by_vehicle_year(bronze)
    shared = keyed.join(repeated, "_vehicle_year", "left_semi").select(*bronze.columns)
    return keyed.join(repeated, "_vehicle_year", "left_anti").select(*bronze.columns), stored(shared, "shared-grains")


def shared_grain_rows(bronze: DataFrame) -> DataFrame:
    """Every copy and every row of a grain collision, and few others: all that a search for these needs."""
    return rows_by_grain(bronze)[1]


def _row_marks(bronze: DataFrame) -> DataFrame:
    """Which rows are later copies, have later copies or collide, as bits by position.

    One row per ``_block`` of 4096 positions, with 64 longs for each mark; blocks without
    marks are left out.  Rows travel as their grain and a hash of their other columns, so
    this stays small next to the batch even if every row is repeated.
    """
    keyed, repeated = _by_vehicle_year(bronze)
    shared = keyed.join(repeated, "_vehicle_year", "left_semi")
    others = [c for c in data_columns(bronze) if c not in GRAIN_KEYS]
    # A hash passes over nulls, so it takes in which columns are null.
    digest = F.xxhash64(*[F.col(c).isNull() for c in others], *others)
    groups = shared.select(C.SOURCE_INDEX, R.model_year().alias(_MY), *[c for c in GRAIN_KEYS if c != _MY], digest.alias("_digest"))
    groups = stored(groups.groupBy(*GRAIN_KEYS, "_digest").agg(
        F.min(C.SOURCE_INDEX).alias(C.SOURCE_INDEX), F.count(F.lit(1)).alias("_copies")).drop("_digest"), "copies")
    kept = _with_collisions(groups.withColumnRenamed(_MY, C.MODEL_YEAR), [])
    # A row that is a copy and kept counts twice, so that only later copies stay marked.
    rows = shared.select(C.SOURCE_INDEX, F.lit(False).alias("_first"), F.lit(False).alias("_collides")).unionByName(
        kept.select(C.SOURCE_INDEX, (F.col("_copies") > 1).alias("_first"), F.coalesce("_collides", F.lit(False)).alias("_collides")))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(C.SOURCE_INDEX).bitwiseAND(63).cast("int"))
    words = rows.groupBy(F.shiftright(C.SOURCE_INDEX, 6).alias("_word")).agg(
        F.bit_xor(bit).alias("_later"), *[F.bit_or(F.when(F.col(c), bit).otherwise(0)).alias(c) for c in ("_first", "_collides")])
    words = words.where("_later != 0 or _first != 0 or _collides != 0")
    blocks = words.groupBy(F.shiftright("_word", 6).alias("_block")).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("_word").bitwiseAND(63).cast("int"), F.struct(*_MARKS)))).alias("_words"))

    def longs(mark: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(
            F.try_element_at("_words", i)[mark], F.lit(0).cast("bigint"))).alias(mark)
    return stored(blocks.select("_block", *map(longs, _MARKS)), "marks")


def tag_large(bronze: DataFrame) -> DataFrame:
    """Every row of a large batch, later copies included, with ``dq_reasons``; stored.

    ``_later`` marks the later copies of a row, ``_repeated`` all its copies.  The reasons of
    a row that is kept are those of ``tag_reasons``; later copies take no part in collisions.
    Whole rows stay where they are read, however many are repeated.
    """
    fuel = light(stored(conflicting_fuel_codes(bronze), "fuel-codes"), 64)
    position = F.col(C.SOURCE_INDEX)
    marked = bronze.withColumn("_block", F.shiftright(position, 12)).join(
        light(_row_marks(bronze), 64 * 8 * len(_MARKS), MOST_MARKS), "_block", "left")
    slot, bit = F.shiftright(position, 6).bitwiseAND(63).cast("int"), position.bitwiseAND(63).cast("int")
    later, first, collides = (F.coalesce(F.getbit(F.get(c, slot), bit) == 1, F.lit(False)) for c in _MARKS)
    rows = marked.select(*bronze.columns, later.alias("_later"), (later | first).alias("_repeated"), collides.alias("_collides"))
    return stored(_with_reasons(rows, fuel, []), "tagged", maxRecordsPerFile=ROWS_PER_FILE, compression="zstd")


def quarantine_reasons(bronze: DataFrame) -> DataFrame:
    """``source_index`` and ``dq_reasons`` of every deduplicated row."""
    return tag_reasons(bronze).select(C.SOURCE_INDEX, C.REASONS)


def _rule_rows(counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of per-rule counts into the report rows."""
    entries = []
    for position, (rule_id, severity, action) in enumerate(C.RULES):
        entries.append(F.struct(
            F.lit(position).alias("_position"),
            F.lit(rule_id).alias("rule"),
            F.col(rule_id).cast("bigint").alias("invalid_rows"),
            F.lit(severity).alias("severity"),
            F.lit(action).alias("action"),
        ))
    rows = counts.select(F.inline(F.array(*entries)))
    passed = F.col("invalid_rows") == 0
    message = F.when(passed, F.concat(F.lit("No rows break "), F.col("rule"), F.lit(".")))
    descriptions = F.create_map(*[x for r, d in _DESCRIPTIONS.items() for x in (F.lit(r), F.lit(d))])
    message = message.otherwise(F.format_string(
        "%d %s.", F.col("invalid_rows"), F.element_at(descriptions, F.col("rule"))))
    message = F.when((F.col("rule") == "DQ-SCHEMA-001") & passed,
                     F.lit("All required columns are present.")).otherwise(message)
    return rows.select(
        "_position", "rule", passed.alias("passed"), "invalid_rows", "severity", "action",
        F.when(passed, F.lit("NONE")).otherwise(F.col("action")).alias("effective_action"),
        message.alias("message"),
    ).orderBy("_position").drop("_position")


def dq_report(bronze: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Evaluate the eleven rules on a batch; one row per rule in report order.

    Counts are over the raw rows except the grain rule, which is judged after
    exact copies are removed.  Every count comes from one pass: the exact-copy
    groups, each weighted by its number of copies (a row rule gives the same
    answer for identical rows).  Pass ``groups`` (``copy_groups``) to share
    that pass with the split.  If a required column is missing only the
    schema rule's row is returned.  ``groups`` may also be the rows of ``tag_large``.
    """
    spark = bronze.sparkSession
    missing = missing_columns(bronze)
    if missing:
        rule_id, severity, action = C.RULES[0]
        return spark.createDataFrame(
            [(rule_id, False, len(missing), severity, action, action,
              f"{len(missing)} required columns are missing: {', '.join(missing)}.")],
            "rule string, passed boolean, invalid_rows bigint, severity string, action string, "
            "effective_action string, message string")
    groups = copy_groups(bronze) if groups is None else groups
    copies = F.col("_copies")
    if C.REASONS in groups.columns:
        broken = F.split(C.REASONS, r"\|")
        return _rule_rows(groups.agg(
            F.lit(0).alias("DQ-SCHEMA-001"), F.count_if("_repeated").alias("DQ-DUP-001"),
            *[F.count_if(F.array_contains(broken, r)).alias(r) for r in C.REASON_ORDER]))
    row_counts = groups.agg(
        *[F.coalesce(F.sum(F.when(rule(), copies)), F.lit(0)).alias(rule_id)
          for rule_id, rule in R.ROW_RULES.items()],
        F.coalesce(F.sum(F.when(copies > 1, copies)), F.lit(0)).alias("DQ-DUP-001"))
    # Deduplicated rows are counted through ``_copies`` so that this branch's
    # copy aggregation equals the other two and Spark reuses its exchange.
    grain = groups.withColumn(_MY, R.model_year()).groupBy(*GRAIN_KEYS).agg(
        F.count(F.when(F.col("_copies") > 0, F.lit(1))).alias("_grain_rows")).agg(
        F.coalesce(F.sum(F.when(F.col("_grain_rows") > 1, F.col("_grain_rows"))), F.lit(0))
        .alias("DQ-GRAIN-001"))
    fuel = groups.groupBy(C.FUEL_CODE).agg(
        F.sum(copies).alias("_rows"),
        (F.count_distinct(C.FUEL_NAME)
         + F.max(F.col(C.FUEL_NAME).isNull().cast("int"))).alias("_names")
    ).agg(F.coalesce(F.sum(F.when(F.col("_names") > 1, F.col("_rows"))), F.lit(0)).alias("DQ-FUEL-001"))
    counts = row_counts.crossJoin(grain).crossJoin(fuel).withColumn("DQ-SCHEMA-001", F.lit(0))
    return _rule_rows(counts)


def dq_gate(report: DataFrame) -> DataFrame:
    """Stop on a FAIL_PIPELINE rule; otherwise the failed rules in report order.

    Only the report's at most eleven rows reach the driver.
    """
    failed = report.where(~F.col("passed")).select("rule", "invalid_rows", "effective_action")
    rows = failed.collect()
    blocking = [r["rule"] for r in rows if r["effective_action"] == "FAIL_PIPELINE"]
    if blocking:
        raise PipelineBlocked(f"pipeline blocked by rule(s): {', '.join(blocking)}")
    return report.sparkSession.createDataFrame(
        [(r["rule"], r["invalid_rows"], r["effective_action"]) for r in rows],
        "rule string, invalid_rows bigint, effective_action string")


def failed_rules(report: DataFrame) -> str:
    """Failed rule ids joined by '|' in report order ('' when all pass)."""
    return "|".join(r["rule"] for r in report.where(~F.col("passed")).select("rule").collect())


# Reference SQL (DuckDB): the same split stated as set logic over the raw
# ``price_history`` view.  Shared CTEs; queries append their final SELECT.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PRICE_TEXT_SQL = ("regexp_replace(replace(replace(replace(valor_formatado, 'R$', ''), '.', ''), ',', '.'), "
                  f"'^{_WS}+|{_WS}+$', '', 'g')")
MODEL_YEAR_SQL = "CASE WHEN isnan(ano_modelo) THEN NULL ELSE ano_modelo END"


def row_rule_sql(a: str) -> dict[str, str]:
    """Row rules over a relation alias carrying ``my`` and ``price_text``."""
    nulls = " OR ".join(f"{a}.{c} IS NULL" for c in C.NON_NULL_COLUMNS)
    return {
        "DQ-NULL-001": f"({nulls})",
        "DQ-NULL-002": f"COALESCE({a}.zero_km <> ({a}.my IS NULL), false)",
        "DQ-TIME-001": f"COALESCE(NOT ({a}.mes_referencia BETWEEN 1 AND 12), true)",
        "DQ-TIME-002": f"COALESCE({a}.my > {a}.ano_referencia + 1, false)",
        "DQ-CODE-001": f"NOT COALESCE(regexp_full_match({a}.codigo_fipe, '[0-9]{{6}}-[0-9]'), false)",
        "DQ-PRICE-001": f"COALESCE({a}.valor_centavos <= 0, true)",
        "DQ-PRICE-002": (f"COALESCE(round_even(TRY_CAST(CASE WHEN regexp_full_match({a}.price_text, "
                         f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN {a}.price_text END "
                         f"AS DOUBLE) * 100, 0) <> CAST({a}.valor_centavos AS DOUBLE), true)"),
    }


_FLAGS = ",\n    ".join(f"{expr} AS \"{rule}\"" for rule, expr in row_rule_sql("d").items())
_REASONS = ", ".join(f"CASE WHEN \"{r}\" THEN '{r}' END" for r in C.REASON_ORDER)

def split_sql_ctes(source: str = "price_history") -> str:
    """The split as SQL CTEs over ``source``, a relation with the Bronze columns in file order."""
    return f"""
WITH bronze AS (
  SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS source_index, * FROM {source}
),
raw AS (
  SELECT *, {MODEL_YEAR_SQL} AS my, {PRICE_TEXT_SQL} AS price_text FROM bronze
),
copy_groups AS (
  SELECT tipo_veiculo, codigo_fipe, nome_modelo, nome_marca, nome_combustivel, sigla_combustivel,
         ano_modelo, zero_km, valor_centavos, valor_formatado, mes_referencia, ano_referencia,
         min(source_index) AS source_index, count(*) AS copies
  FROM bronze GROUP BY ALL
),
deduped AS (
  SELECT *, {MODEL_YEAR_SQL} AS my, {PRICE_TEXT_SQL} AS price_text FROM copy_groups
),
fuel_conflicts AS (
  SELECT sigla_combustivel, true AS hit FROM bronze GROUP BY sigla_combustivel
  HAVING count(DISTINCT nome_combustivel) + max(CASE WHEN nome_combustivel IS NULL THEN 1 ELSE 0 END) > 1
),
grain_counts AS (
  SELECT ano_referencia, mes_referencia, codigo_fipe, my, sigla_combustivel, count(*) AS n
  FROM deduped GROUP BY ano_referencia, mes_referencia, codigo_fipe, my, sigla_combustivel
),
flagged AS (
  SELECT d.*,
    {_FLAGS},
    COALESCE(f.hit, false) AS "DQ-FUEL-001",
    COALESCE(g.n > 1, false) AS "DQ-GRAIN-001"
  FROM deduped d
  LEFT JOIN fuel_conflicts f ON d.sigla_combustivel IS NOT DISTINCT FROM f.sigla_combustivel
  LEFT JOIN grain_counts g
    ON d.ano_referencia IS NOT DISTINCT FROM g.ano_referencia
   AND d.mes_referencia IS NOT DISTINCT FROM g.mes_referencia
   AND d.codigo_fipe IS NOT DISTINCT FROM g.codigo_fipe
   AND d.my IS NOT DISTINCT FROM g.my
   AND d.sigla_combustivel IS NOT DISTINCT FROM g.sigla_combustivel
),
tagged AS (
  SELECT *, concat_ws('|', {_REASONS}) AS dq_reasons FROM flagged
),
silver AS (
  SELECT source_index, tipo_veiculo, codigo_fipe, nome_modelo, nome_marca, nome_combustivel,
         sigla_combustivel, CAST(my AS BIGINT) AS ano_modelo, zero_km, valor_centavos, valor_formatado,
         mes_referencia, ano_referencia, make_date(ano_referencia, mes_referencia, 1) AS data_referencia
  FROM tagged WHERE dq_reasons = ''
)
"""


SPLIT_SQL_CTES = split_sql_ctes()

QUARANTINE_REASONS_SQL = SPLIT_SQL_CTES + "SELECT source_index, dq_reasons FROM tagged"


def report_sql(source: str = "price_history") -> str:
    """Reference SQL (DuckDB) for the report over ``source``, with the same message wording."""
    counts = ", ".join(f"count(*) FILTER (WHERE {expr}) AS \"{rule}\""
                       for rule, expr in row_rule_sql("raw").items())
    meta = ", ".join(f"({i}, '{r}', '{sev}', '{act}', '{_DESCRIPTIONS[r]}')"
                     for i, (r, sev, act) in enumerate(C.RULES))
    picks = " ".join(f"WHEN '{r}' THEN c.\"{r}\"" for r, _, _ in C.RULES[1:])
    return split_sql_ctes(source) + f""",
rc AS (SELECT {counts} FROM raw),
dc AS (SELECT COALESCE(sum(copies) FILTER (WHERE copies > 1), 0) AS "DQ-DUP-001" FROM copy_groups),
gc AS (SELECT COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS "DQ-GRAIN-001" FROM grain_counts),
fc AS (SELECT count(*) AS "DQ-FUEL-001" FROM bronze b
       JOIN fuel_conflicts f ON b.sigla_combustivel IS NOT DISTINCT FROM f.sigla_combustivel),
c AS (SELECT * FROM rc, dc, gc, fc),
meta(pos, rule, severity, action, description) AS (VALUES {meta}),
r AS (SELECT m.pos, m.rule, m.severity, m.action, m.description,
             CAST(CASE m.rule WHEN 'DQ-SCHEMA-001' THEN 0 {picks} END AS BIGINT) AS invalid_rows
      FROM meta m, c)
SELECT rule, invalid_rows = 0 AS passed, invalid_rows, severity, action,
       CASE WHEN invalid_rows = 0 THEN 'NONE' ELSE action END AS effective_action,
       CASE WHEN rule = 'DQ-SCHEMA-001' AND invalid_rows = 0 THEN 'All required columns are present.'
            WHEN invalid_rows = 0 THEN 'No rows break ' || rule || '.'
            ELSE CAST(invalid_rows AS VARCHAR) || ' ' || description || '.' END AS message
FROM r ORDER BY pos
"""


DQ_REPORT_SQL = report_sql()

DQ_GATE_SQL = "SELECT rule, invalid_rows, effective_action FROM (" + DQ_REPORT_SQL + ") WHERE NOT passed"
