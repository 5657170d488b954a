"""End-to-end jobs: bootstrap the history, process a month, catch up increments.

Each job reads landed Parquet, validates, splits, writes and rebuilds, all as
Spark plans; only counts, period lists and the eleven-row report come back
to the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.functions.periods import date_key
from pricelake.operators import quality as Q
from pricelake.operators.quality import report_sql, split_sql_ctes
from pricelake.operators import releases as REL
from pricelake.operators.silver import bronze_to_silver, split_large
from pricelake.operators.star import Star, StarBuildError, build_star, check_silver_for_star, extended_star, fact_grain_check
from pricelake.operators import integrity as I
from pricelake.plans import bronze_store, catalog, fs, storage
from pricelake.sources.bronze import missing_columns, read_bronze, require_columns, with_source_index


#: What a restated month reports of its change.
CHANGES = ["silver_before", "silver_after", "added", "removed", "repriced"]


class CatchUpError(RuntimeError):
    """Released months above the watermark have gaps, or a batch is malformed."""


@dataclass
class GoldBuild:
    silver_rows: int
    fact_rows: int
    vehicle_rows: int
    date_rows: int
    first_date_key: int
    last_date_key: int
    path: str


def build_gold(spark: SparkSession, lake: str, overwrite: bool = False) -> GoldBuild:
    """Check Silver, build the star, check it and publish it as one build."""
    if not overwrite and storage.gold_exists(spark, lake):
        raise storage.GoldExistsError("Gold already exists; pass overwrite=True to rebuild")
    stamp = storage.load_stamp(spark, lake)
    silver = storage.scan_silver(spark, lake)
    first, last = check_silver_for_star(silver)
    rec = {}

    def check(star: Star) -> None:
        rec.update(I.layer_reconciliation(silver, star).first().asDict())
        orphans = I.orphan_keys(star).first()
        if not rec["rows_match"] or orphans["date_orphans"] or orphans["vehicle_orphans"]:
            raise StarBuildError("the star's rows or keys do not match Silver; it was not published")

    path = storage.publish_gold(spark, build_star(silver), lake, overwrite=True, check=check, stamp=stamp)
    return GoldBuild(rec["silver_rows"], rec["fact_rows"], rec["vehicle_rows"], rec["date_rows"],
                     first, last, path)


def _tag_key(release_tag: str) -> int:
    """Month (YYYYMM) of a release tag; a malformed tag is an error."""
    parts = re.fullmatch(r"v([0-9]{4})\.([0-9]{2})\.[0-9]+", release_tag)
    if not parts:
        raise ValueError(f"malformed release tag {release_tag!r} (expected vYYYY.MM.patch)")
    return int(parts[1]) * 100 + int(parts[2])


def land_snapshot(spark: SparkSession, snapshot_path: str, release_tag: str, lake: str) -> DataFrame:
    """Accept a full-history snapshot as Bronze if its newest period matches the tag.

    An accepted snapshot is stored unchanged.  It replaces a stored one unless that
    is of a later month.
    """
    df = spark.read.parquet(snapshot_path)
    require_columns(df)
    summary = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.max(F.when(R.valid_period(), F.struct(C.YEAR, C.MONTH))).alias("_p")).first()
    if not summary["rows"]:
        raise ValueError("the snapshot is empty")
    key, newest = _tag_key(release_tag), summary["_p"]
    accepted = newest is not None and newest[0] * 100 + newest[1] == key
    if accepted and _tag_key(bronze_store.record(spark, lake, bronze_store.HISTORY).get("release_tag", release_tag)) <= key:
        bronze_store.store(spark, df, lake, bronze_store.HISTORY, release_tag=release_tag)
    return spark.createDataFrame(
        [(release_tag, summary["rows"], newest[0] if newest else None,
          newest[1] if newest else None, accepted)],
        "release_tag string, rows bigint, newest_year int, newest_month int, accepted boolean")


def extract_period(spark: SparkSession, snapshot: DataFrame, year: int, month: int, lake: str) -> DataFrame:
    """Cut one month out of a snapshot into monthly Bronze, written once.

    The month filter reaches the Parquet scan.  An existing month is compared with
    the snapshot, row by row in any order, and not rewritten; a difference is an error.
    """
    rows = snapshot.where((F.col(C.YEAR) == year) & (F.col(C.MONTH) == month)).select(*C.BRONZE_COLUMNS)
    if rows.isEmpty():
        raise ValueError(f"the snapshot holds no rows for {year:04d}-{month:02d}")
    name = bronze_store.month_name(year * 100 + month)
    held = bronze_store.record(spark, lake, name)
    if held and held["contents"] != bronze_store.contents(rows):
        raise ValueError(f"stored month {year:04d}-{month:02d} differs from the snapshot")
    if not held:
        bronze_store.store(spark, rows, lake, name)
    return bronze_store.read(spark, lake, name).select(*C.BRONZE_COLUMNS)


def process_month(spark: SparkSession, batch: DataFrame, lake: str, overwrite: bool = False,
                  **details) -> DataFrame:
    """Validate, gate, split and load one landed month (rules judged in the batch).

    ``batch`` carries ``source_index``.  Rows without a valid period are
    quarantined; a second valid period is an error.  ``details`` are recorded
    with the finished load.
    """
    if missing_columns(batch):
        Q.dq_gate(Q.dq_report(batch))
    periods = batch.where(R.valid_period()).select(C.YEAR, C.MONTH).distinct().collect()
    if len(periods) != 1:
        raise CatchUpError(f"a monthly batch must hold one valid period, not {len(periods)}")
    year, month = periods[0][C.YEAR], periods[0][C.MONTH]
    groups = Q.copy_groups(batch).persist()
    report = Q.dq_report(batch, groups).persist()
    Q.dq_gate(report)
    failed = Q.failed_rules(report)
    report.unpersist()
    split = bronze_to_silver(batch, groups=groups).persist()
    bronze_rows = batch.count()
    # Copies of rows without a valid period count as quarantined rows too.
    invalid_copies = split.duplicates.where(~R.valid_period()).count()
    load = storage.load_period(spark, split, lake, overwrite=overwrite, invalid_copies=invalid_copies, **details)
    split.unpersist()
    groups.unpersist()
    q = load.counts["quarantine"] + invalid_copies
    d = load.counts["duplicates"] - invalid_copies
    return spark.createDataFrame(
        [(year, month, bronze_rows, load.counts["silver"], q, d, failed)],
        "ano_referencia int, mes_referencia int, bronze_rows bigint, silver_rows bigint, "
        "quarantine_rows bigint, duplicate_rows bigint, failed_rules string")


def bootstrap_history(spark: SparkSession, snapshot_path: str, lake: str, overwrite: bool = False) -> DataFrame:
    """Load the whole history: validate, split, write, build and publish the star, register views."""
    bronze = read_bronze(spark, snapshot_path, check=False)
    if missing_columns(bronze):
        Q.dq_gate(Q.dq_report(bronze))
    split = split_large(bronze)
    Q.dq_gate(Q.dq_report(bronze, split.tagged))
    # A bootstrap keeps months that hold only audit rows; they are reported too.
    counts = storage.load_history(spark, split, lake, overwrite=overwrite, require_silver_periods=False)
    build_gold(spark, lake, overwrite=overwrite)
    catalog.register_catalog(spark, lake, count_rows=False)
    star = storage.read_gold(spark, lake)
    facts = star.fact.groupBy(C.DATE_KEY).agg(F.count(F.lit(1)).alias("fact_rows"))
    out = counts.withColumn(C.DATE_KEY, date_key()).join(facts, C.DATE_KEY, "left")
    return out.select(C.YEAR, C.MONTH, "silver_rows", "quarantine_rows", "duplicate_rows",
                      F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows")
                      ).orderBy(C.YEAR, C.MONTH)


def resolve_landings(history: DataFrame, landings: DataFrame, releases: DataFrame) -> DataFrame:
    """Per period after the watermark: the highest-patch valid release tag that landed.

    Landings of periods at or before the watermark are ignored.
    """
    mark = REL.watermark_key(history)
    valid = REL.parsed_releases(releases).select("tag_name", C.YEAR, C.MONTH, "patch")
    landed = landings.select("release_tag").distinct()
    usable = valid.join(landed, valid["tag_name"] == landed["release_tag"], "left_semi")
    usable = usable.withColumn(C.DATE_KEY, date_key())
    if mark is not None:
        usable = usable.where(F.col(C.DATE_KEY) > F.lit(mark))
    return usable.groupBy(C.DATE_KEY, C.YEAR, C.MONTH).agg(
        F.max_by("tag_name", "patch").alias("release_tag")).orderBy(C.DATE_KEY)


def _gold_current(spark: SparkSession, lake: str) -> bool:
    """Whether the published star was built from the months as they are loaded now."""
    return storage.built_from(spark, lake) == storage.load_stamp(spark, lake)


def incremental_run(spark: SparkSession, lake: str, history: DataFrame, landings: DataFrame,
                    releases: DataFrame, rebuild_gold: bool = True) -> DataFrame:
    """Catch up monthly landings after the history; a rerun does nothing.

    Months whose load was finished are skipped, so a restart resumes at the
    first month that is not wholly in Silver.  The star is rebuilt when anything
    changed, is missing or was built from other loads, and the views are then
    refreshed.
    """
    gaps = REL.release_gaps(history, releases).collect()
    if gaps:
        raise CatchUpError("released months above the watermark have gaps: " +
                           ", ".join(f"{r[C.YEAR]:04d}-{r[C.MONTH]:02d}" for r in gaps))
    plan = resolve_landings(history, landings, releases).collect()
    indexed = landings if C.SOURCE_INDEX in landings.columns else with_source_index(landings)
    results = []
    for row in plan:
        year, month, tag = row[C.YEAR], row[C.MONTH], row["release_tag"]
        if storage.is_loaded(spark, lake, year * 100 + month):
            continue
        batch = indexed.where(F.col("release_tag") == tag).drop("release_tag", "landed_at")
        summary = process_month(spark, batch, lake).first()
        results.append((year, month, tag, summary["bronze_rows"], summary["silver_rows"],
                        summary["quarantine_rows"], summary["duplicate_rows"], summary["failed_rules"]))
    if rebuild_gold and (results or not _gold_current(spark, lake)):
        build_gold(spark, lake, overwrite=True)
        catalog.register_catalog(spark, lake, count_rows=False)
    return spark.createDataFrame(
        results, "ano_referencia int, mes_referencia int, release_tag string, bronze_rows bigint, "
                 "silver_rows bigint, quarantine_rows bigint, duplicate_rows bigint, failed_rules string")


def extend_star(spark: SparkSession, lake: str, history: DataFrame, landings: DataFrame, releases: DataFrame) -> DataFrame:
    """Catch up monthly landings and add them to the published star, whose vehicles keep their keys.

    The fact rows of earlier months stay as stored; only the new months' are written.
    Returns every vehicle with the months that it is priced in.  Months are found by what
    the star lacks, so a stopped run is finished by the next, and one without new months
    changes nothing.  (A rebuild of the star numbers its vehicles anew.)
    """
    incremental_run(spark, lake, history, landings, releases, rebuild_gold=False)
    star, stamp = storage.read_gold(spark, lake), storage.load_stamp(spark, lake)
    held = {r[0] for r in star.dim_date.select(C.DATE_KEY).collect()}
    silver = storage.read_silver(spark, lake)
    new = sorted({r[0] for r in silver.select(date_key()).distinct().collect()} - held)
    if new:
        months = sorted(held.union(new))
        steps = [b // 100 * 12 + b % 100 - a // 100 * 12 - a % 100 for a, b in zip(months, months[1:])]
        if new[0] < max(held) or max(steps) > 1:
            raise StarBuildError("the star can only be extended by the months that follow its last one, without gaps")
        added = silver.where(F.col(C.YEAR).between(new[0] // 100, new[-1] // 100) & date_key().isin(new))
        if fact_grain_check(added).first()["repeated_rows"]:
            raise StarBuildError("rows of the new months repeat the fact grain")

        def check(whole: Star) -> None:
            fresh = Star(whole.dim_date, whole.dim_vehicle, whole.fact.where(F.col(C.DATE_KEY) >= new[0]))
            if not I.duplicate_keys(fresh).first()["integrity_passed"]:
                raise StarBuildError("the extended star has orphan or repeated keys; it was not published")

        storage.publish_gold(spark, extended_star(star, added), lake, overwrite=True, check=check, stamp=stamp,
                             extends=storage.current_build(spark, lake))
        catalog.register_catalog(spark, lake, count_rows=False)
        star = storage.read_gold(spark, lake)
    priced = star.fact.groupBy(C.VEHICLE_KEY).agg(
        F.min(C.DATE_KEY).alias("first_date_key"), F.max(C.DATE_KEY).alias("last_date_key"), F.count("*").alias("priced_months"))
    return star.dim_vehicle.join(priced, C.VEHICLE_KEY).select(
        C.VEHICLE_KEY, *C.NATURAL_KEY, *C.VEHICLE_LABELS, "first_date_key", "last_date_key", "priced_months")


def store_bronze(spark: SparkSession, lake: str, history: DataFrame, landings: DataFrame, releases: DataFrame,
                 release_tag: str) -> None:
    """Store a history snapshot and the later months as Bronze, rows as landed.

    Each month comes from its highest published patch that landed.  Stored months that
    are no longer among them are taken out of use.
    """
    gaps = REL.release_gaps(history, releases).collect()
    if gaps:
        raise CatchUpError("months without a release: " + ", ".join(f"{r[C.YEAR]:04d}-{r[C.MONTH]:02d}" for r in gaps))
    bronze_store.store(spark, history, lake, bronze_store.HISTORY, release_tag=release_tag)
    kept = {bronze_store.HISTORY}
    for row in resolve_landings(history, landings, releases).collect():
        name, tag = bronze_store.month_name(row[C.DATE_KEY]), row["release_tag"]
        bronze_store.store(spark, landings.where(F.col("release_tag") == tag), lake, name, release_tag=tag)
        kept.add(name)
    for name in set(bronze_store.names(spark, lake)) - kept:
        bronze_store.forget(spark, lake, name)


def rebuild_from_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """Build Silver, audit tables, star and views anew from stored Bronze alone.

    Each stored release is split by itself and replaces whatever its months held;
    months that no release fills are cleared.  One row per release: the months and
    rows of its split, and the star's fact rows in those months.
    """
    names = bronze_store.names(spark, lake)
    if bronze_store.HISTORY not in names:
        raise FileNotFoundError("no stored history snapshot")
    batches = {name: with_source_index(bronze_store.read(spark, lake, name)) for name in names}
    for batch in batches.values():
        if missing_columns(batch):
            Q.dq_gate(Q.dq_report(batch))
    rows = []
    for name in sorted(names, key=lambda n: (n != bronze_store.HISTORY, n)):
        batch, tag = batches[name].select(C.SOURCE_INDEX, *C.BRONZE_COLUMNS), bronze_store.record(spark, lake, name)["release_tag"]
        split = split_large(batch)
        if name == bronze_store.HISTORY:
            counts = storage.load_history(spark, split, lake, overwrite=True, require_silver_periods=False)
            filled = F.when(F.col("silver_rows") > 0, date_key())
            found = counts.agg(F.min(filled), F.max(filled), *[F.sum(n) for n in storage.COUNT_NAMES.values()]).first()
        else:
            load = storage.load_period(spark, split, lake, overwrite=True, release_tag=tag)
            found = [load.year * 100 + load.month] * 2 + [load.counts[t] for t in storage.TABLES]
        if not found[2]:
            raise storage.LoadError(f"release {tag} has no Silver rows")
        rows.append((tag, found[0], found[1], batch.count(), *found[2:]))
    build_gold(spark, lake, overwrite=True)
    catalog.register_catalog(spark, lake, count_rows=False)
    facts = dict(storage.read_gold(spark, lake).fact.groupBy(C.DATE_KEY).count().collect())
    return spark.createDataFrame(
        [(*r, sum(n for key, n in facts.items() if r[1] <= key <= r[2])) for r in rows],
        "release_tag string, first_period int, last_period int, bronze_rows bigint, silver_rows bigint, "
        "quarantine_rows bigint, duplicate_rows bigint, fact_rows bigint")


def month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of a month's Silver rows by vehicle: rows of each, added, removed and repriced vehicles."""
    sides = old.select(*C.NATURAL_KEY, F.col(C.CENTS).alias("old"), F.lit(None).cast("bigint").alias("new")).unionByName(
        new.select(*C.NATURAL_KEY, F.lit(None).cast("bigint").alias("old"), F.col(C.CENTS).alias("new")))
    vehicles = sides.groupBy(*C.NATURAL_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return vehicles.agg(
        F.count("old").alias("silver_before"), F.count("new").alias("silver_after"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("repriced"))


def restate_revised_months(spark: SparkSession, lake: str, landings: DataFrame, releases: DataFrame) -> DataFrame:
    """Replace every loaded month for which a higher patch has landed, and report what changed.

    A month of the history counts as its patch 0.  What changed is recorded before a
    month is replaced, so a run that was stopped is finished, and reported whole, by
    the next one.  The star and views are refreshed if any month changed since they were built.
    """
    landed = landings.select(F.col("release_tag").alias("tag_name")).distinct()
    newest = REL.parsed_releases(releases).join(landed, "tag_name", "left_semi").groupBy(date_key().alias(C.DATE_KEY)).agg(
        F.max_by(F.struct("tag_name", "patch"), "patch").alias("top")).orderBy(C.DATE_KEY).collect()
    indexed = landings if C.SOURCE_INDEX in landings.columns else with_source_index(landings)
    results = []
    for key, (tag, patch) in newest:
        state = storage.load_state(spark, lake, key)
        unfinished = state.get("state") == "loading" and state.get("release_tag") == tag and "changes" in state
        if not unfinished and (state.get("state") != "loaded" or patch <= int(state.get("release_tag", "0").split(".")[-1])):
            continue
        batch = indexed.where(F.col("release_tag") == tag)
        bronze_store.store(spark, batch.drop(C.SOURCE_INDEX), lake, bronze_store.month_name(key), release_tag=tag)
        split = bronze_to_silver(batch.select(C.SOURCE_INDEX, *C.BRONZE_COLUMNS)).persist()
        changes = state.get("changes") if unfinished else month_changes(
            spark.read.parquet(storage.partition_path(f"{lake}/silver", key // 100, key % 100)), split.silver).first().asDict()
        if not changes["silver_after"]:
            raise storage.LoadError(f"release {tag} has no Silver rows")
        storage.load_period(spark, split, lake, overwrite=True, release_tag=tag, changes=changes)
        split.unpersist()
        results.append((key // 100, key % 100, tag, *(changes[c] for c in CHANGES)))
    if not _gold_current(spark, lake):
        build_gold(spark, lake, overwrite=True)
        catalog.register_catalog(spark, lake, count_rows=False)
    return spark.createDataFrame(results, "ano_referencia int, mes_referencia int, release_tag string, " +
                                 ", ".join(f"{c} bigint" for c in CHANGES))


# Reference SQL (DuckDB) for the jobs' returned summaries over the landed tables.
_VALID = "ano_referencia IS NOT NULL AND mes_referencia BETWEEN 1 AND 12"
_COLUMNS = ", ".join(C.BRONZE_COLUMNS)

EXTRACT_PERIOD_SQL = f"""
SELECT {_COLUMNS} FROM price_history WHERE ano_referencia = 2026 AND mes_referencia = 6
"""

LAND_SNAPSHOT_SQL = f"""
WITH p AS (SELECT max({{'y': ano_referencia, 'm': mes_referencia}}) FILTER (WHERE {_VALID}) AS newest,
                  count(*) AS rows FROM price_history)
SELECT 'v2026.06.0' AS release_tag, rows, newest.y AS newest_year, newest.m AS newest_month,
       COALESCE(newest.y = 2026 AND newest.m = 6, false) AS accepted FROM p
"""


def _period_counts_sql(source: str) -> str:
    """Per stored period (0/0 for rows without a valid one): Silver, quarantine, duplicate rows."""
    period = f"CASE WHEN {_VALID} THEN ano_referencia ELSE 0 END, CASE WHEN {_VALID} THEN mes_referencia ELSE 0 END"
    return split_sql_ctes(source) + f""",
parts AS (
  SELECT {period}, 1 AS s, 0 AS q, 0 AS d FROM tagged WHERE dq_reasons = ''
  UNION ALL SELECT {period}, 0, 1, 0 FROM tagged WHERE dq_reasons <> ''
  UNION ALL SELECT {period}, 0, 0, copies - 1 FROM copy_groups WHERE copies > 1
),
counts AS (
  SELECT CAST(#1 AS INTEGER) AS ano_referencia, CAST(#2 AS INTEGER) AS mes_referencia,
         CAST(sum(s) AS BIGINT) AS silver_rows, CAST(sum(q) AS BIGINT) AS quarantine_rows,
         CAST(sum(d) AS BIGINT) AS duplicate_rows
  FROM parts GROUP BY 1, 2
)"""


LOAD_HISTORY_SQL = _period_counts_sql("price_history") + " SELECT * FROM counts ORDER BY 1, 2"

BOOTSTRAP_HISTORY_SQL = _period_counts_sql("price_history") + \
    " SELECT *, silver_rows AS fact_rows FROM counts ORDER BY 1, 2"


def _batch(tag: str) -> str:
    return f"(SELECT * EXCLUDE (release_tag, landed_at) FROM price_monthly WHERE release_tag = '{tag}')"


def _process_month_sql(tag: str) -> str:
    failed = ("(SELECT COALESCE(string_agg(rule, '|' ORDER BY pos), '') FROM (SELECT row_number() OVER () AS pos, * "
              f"FROM ({report_sql(_batch(tag))})) WHERE NOT passed)")
    return split_sql_ctes(_batch(tag)) + f"""
SELECT (SELECT DISTINCT ano_referencia FROM bronze WHERE {_VALID}) AS ano_referencia,
       (SELECT DISTINCT mes_referencia FROM bronze WHERE {_VALID}) AS mes_referencia,
       (SELECT count(*) FROM bronze) AS bronze_rows,
       (SELECT count(*) FROM tagged WHERE dq_reasons = '') AS silver_rows,
       (SELECT count(*) FROM tagged WHERE dq_reasons <> '' AND {_VALID})
         + (SELECT count(*) FROM bronze WHERE NOT COALESCE({_VALID}, false)) AS quarantine_rows,
       (SELECT COALESCE(sum(copies - 1), 0) FROM copy_groups WHERE copies > 1 AND {_VALID}) AS duplicate_rows,
       {failed} AS failed_rules
"""


PROCESS_MONTH_SQL = _process_month_sql("v2026.09.0")

LOAD_PERIOD_SQL = split_sql_ctes(_batch("v2026.07.0")) + """
SELECT 'silver' AS table_name, count(*) AS rows FROM tagged WHERE dq_reasons = ''
UNION ALL SELECT 'quarantine', count(*) FROM tagged WHERE dq_reasons <> ''
UNION ALL SELECT 'duplicates', COALESCE(sum(copies - 1), 0) FROM copy_groups WHERE copies > 1
"""

PENDING_PERIODS_SQL = split_sql_ctes() + f"""
SELECT DISTINCT ano_referencia, mes_referencia FROM price_monthly WHERE {_VALID}
  AND (ano_referencia, mes_referencia) NOT IN (SELECT DISTINCT ano_referencia, mes_referencia FROM silver)
ORDER BY 1, 2
"""
