"""Sinks: Silver and audit tables by month, and the star published per build.

Layout under one lake root::

    silver/year=YYYY/month=MM/         trusted rows
    quarantine/year=YYYY/month=MM/     rejected rows with reasons
    duplicates/year=YYYY/month=MM/     removed exact copies
    gold/<build id>/dim_date, dim_vehicle, fct_fipe_prices

Rows with no valid period go to ``year=0000/month=00`` of the audit tables in a
history load, and to the batch's own month in a monthly load.
A month partition is replaced by writing its folder in overwrite mode, so
other months are untouched.  ``_loads/YYYYMM`` says how far a month's load got, and
``_loads/history`` that of all months loaded together; they say ``loaded`` only after
all data is committed, so a load that was stopped is done again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.operators.silver import SplitResult
from pricelake.operators.star import (DIM_DATE_COLUMNS, DIM_VEHICLE_COLUMNS, FACT_COLUMNS, Star)
from pricelake.plans import fs

TABLES = ("silver", "quarantine", "duplicates")
# Count column of each table in read-back summaries.
COUNT_NAMES = {"silver": "silver_rows", "quarantine": "quarantine_rows", "duplicates": "duplicate_rows"}

# Rows that a written file should hold on average, where months are large enough.
ROWS_PER_WRITE = 25_000


class LoadError(RuntimeError):
    """A load was refused by its preflight checks."""


class GoldExistsError(RuntimeError):
    """Gold already exists and overwrite was not requested."""


def _period_columns() -> list[Column]:
    """Partition values: the period as text, ``0000``/``00`` when it is not valid."""
    valid = R.valid_period()
    return [F.when(valid, F.format_string("%04d", F.col(C.YEAR))).otherwise(F.lit("0000")).alias("year"),
            F.when(valid, F.format_string("%02d", F.col(C.MONTH))).otherwise(F.lit("00")).alias("month")]


def partition_path(table_root: str, year: int, month: int) -> str:
    return f"{table_root}/year={year:04d}/month={month:02d}"


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Read a month-partitioned table; ``year`` and ``month`` come from the folders."""
    return spark.read.option("basePath", table_root).parquet(table_root)


def load_state(spark: SparkSession, lake: str, key: int) -> dict:
    """What is recorded of the load of month ``key`` (YYYYMM); empty if it never began.

    A month that was loaded by itself has its own record; else that of the history counts.
    """
    own = json.loads(fs.read_text(spark, f"{lake}/_loads/{key}") or "{}")
    if own:
        return own
    whole = json.loads(fs.read_text(spark, f"{lake}/_loads/history") or "{}")
    return {"state": whole["state"]} if key in whole.get("months", []) else {}


def own_loads(spark: SparkSession, lake: str) -> list[int]:
    """Months (YYYYMM) that have a record of their own."""
    return [int(name) for name in fs.list_files(spark, f"{lake}/_loads") if name.isdigit()]


def record_load(spark: SparkSession, lake: str, key: int | str, state: str, **details) -> None:
    """Record that the load of a month, or of the ``history``, is ``loading`` or ``loaded``."""
    fs.write_text(spark, f"{lake}/_loads/{key}", json.dumps({"state": state, **details}))


def is_loaded(spark: SparkSession, lake: str, key: int) -> bool:
    """Whether a load of this month was finished."""
    return load_state(spark, lake, key).get("state") == "loaded"


def load_stamp(spark: SparkSession, lake: str) -> str:
    """Stands for the loads of all months as they are now; every load changes it."""
    return json.dumps(fs.list_times(spark, f"{lake}/_loads"))


def built_from(spark: SparkSession, lake: str) -> str | None:
    """The ``load_stamp`` that the published star was built from; None if there is no star."""
    build = current_build(spark, lake)
    return fs.read_text(spark, f"{build}/_PUBLISHED") if build else None


class EmptyPartitionError(LoadError):
    """Silver has no month partitions, or one holds no data file."""


def scan_silver(spark: SparkSession, lake: str) -> DataFrame:
    """All Silver month partitions as one frame; none at all, or an empty one, is an error.

    Empty partitions yield no rows in a Spark scan, so the folders are
    checked through the file listing first.
    """
    root = f"{lake}/silver"
    months = [f"{root}/{y}/{m}" for y in fs.list_dirs(spark, root) if y.startswith("year=")
              for m in fs.list_dirs(spark, f"{root}/{y}") if m.startswith("month=")]
    if not months:
        raise EmptyPartitionError("Silver has no partitions")
    empty = [p for p in months if not fs.has_data_files(spark, p)]
    if empty:
        raise EmptyPartitionError("empty Silver partitions: " + ", ".join(empty))
    return read_silver(spark, lake)


def read_silver(spark: SparkSession, lake: str) -> DataFrame:
    from pricelake.operators.silver import SILVER_SCHEMA
    names = [f.split()[0] for f in SILVER_SCHEMA.split(", ")]
    return read_table(spark, f"{lake}/silver").select(*names)


def split_counts(split: SplitResult) -> DataFrame:
    """Rows per (partition year, month) of each output, before writing."""
    parts = []
    for name, df in (("silver", split.silver), ("quarantine", split.quarantine),
                     ("duplicates", split.duplicates)):
        parts.append(df.select(*_period_columns()).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias(name)))
    out = parts[0].join(parts[1], ["year", "month"], "full").join(parts[2], ["year", "month"], "full")
    return out.select("year", "month", *[F.coalesce(F.col(t), F.lit(0)).alias(t) for t in TABLES])


@dataclass
class MonthLoad:
    year: int
    month: int
    counts: dict[str, int]


def load_period(spark: SparkSession, split: SplitResult, lake: str, overwrite: bool = False,
                **details) -> MonthLoad:
    """Write one processed month under its year and month.

    Refuses empty Silver, several periods, audit rows of another valid period
    or an existing month without ``overwrite``.  Audit rows without a valid
    period belong to the batch and are written with its month, so overwriting
    the month replaces them too.  An audit table with no rows is not written,
    but an earlier run's files of that month are replaced.  ``details`` are
    recorded with the finished load.
    """
    silver_periods = split.silver.select(C.YEAR, C.MONTH).distinct().collect()
    if not silver_periods:
        raise LoadError("Silver is empty; nothing to load")
    if len(silver_periods) > 1:
        raise LoadError(f"Silver holds {len(silver_periods)} periods; a monthly load takes one")
    year, month = silver_periods[0][C.YEAR], silver_periods[0][C.MONTH]
    key = year * 100 + month
    targets = {t: partition_path(f"{lake}/{t}", year, month) for t in TABLES}
    if not overwrite and is_loaded(spark, lake, key):
        raise LoadError(f"period {year:04d}-{month:02d} already loaded; pass overwrite=True")
    counts = {}
    audits = (("quarantine", split.quarantine), ("duplicates", split.duplicates))
    for name, df in audits:
        stray = df.where(R.valid_period() & ((F.col(C.YEAR) * 100 + F.col(C.MONTH)) != key)).count()
        if stray:
            raise LoadError(f"{stray} {name} rows belong to another period")
        counts[name] = df.count()
    record_load(spark, lake, key, "loading", **details)
    for name, df in audits:
        # Files of an earlier load of the month, finished or not, are replaced.
        if counts[name] or fs.exists(spark, targets[name]):
            df.write.mode("overwrite").parquet(targets[name])
    counts["silver"] = split.silver.count()
    split.silver.write.mode("overwrite").parquet(targets["silver"])
    record_load(spark, lake, key, "loaded", **details)
    return MonthLoad(year, month, counts)


def read_back_month(spark: SparkSession, lake: str, year: int, month: int) -> DataFrame:
    """Rows per table in one written month, read back from storage."""
    rows = []
    for t in TABLES:
        path = partition_path(f"{lake}/{t}", year, month)
        n = spark.read.parquet(path).count() if fs.has_data_files(spark, path) else 0
        rows.append((t, n))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def by_period(df: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` of a table with their partition columns, dealt so that few files are written.

    Rows stay where they are read if each task holds few months, as it does when the source
    is more or less in order of time.  Else range boundaries on (period, code) split a large
    month over several tasks while keeping each task's files to a few months.
    """
    parted = df.select("*", *_period_columns())
    task = F.spark_partition_id().alias("_task")
    files, months = parted.select(task, "year", "month").distinct().agg(
        F.count("*"), F.count_distinct("year", "month")).first()
    return parted if files <= max(4 * months, rows // ROWS_PER_WRITE) else parted.repartitionByRange("year", "month", C.CODE)


def load_history(spark: SparkSession, split: SplitResult, lake: str, overwrite: bool = False,
                 require_silver_periods: bool = True) -> DataFrame:
    """Write every month of a split at once, after preflight checks.

    Preflight: each audit period with a valid month also holds Silver rows
    (unless ``require_silver_periods`` is false), and no target partition
    exists unless ``overwrite``.  Returns per-period counts read back from
    storage.
    """
    counts = split_counts(split).persist()
    orphan = counts.where((F.col("silver") == 0) & (F.col("year") != "0000")).count()
    if orphan and require_silver_periods:
        raise LoadError(f"{orphan} audit periods have no Silver rows")
    if not overwrite:
        for t in TABLES:
            if fs.has_data_files(spark, f"{lake}/{t}"):
                raise LoadError(f"{t} already holds partitions; pass overwrite=True")
    held = {(r["year"], r["month"]): r for r in counts.collect()}
    counts.unpersist()
    months = [int(y + m) for (y, m), r in held.items() if r["silver"]]
    record_load(spark, lake, "history", "loading", months=months)
    for key in own_loads(spark, lake):
        fs.write_text(spark, f"{lake}/_loads/{key}", "{}")
    writes = [("quarantine", split.quarantine), ("duplicates", split.duplicates), ("silver", split.silver)]
    for name, df in writes:
        (by_period(df, sum(r[name] for r in held.values())).write.mode("overwrite")
         .options(partitionOverwriteMode="dynamic", compression="zstd")
         .partitionBy("year", "month").parquet(f"{lake}/{name}"))
        # Months that an earlier load filled and this one leaves empty.
        for year in fs.list_dirs(spark, f"{lake}/{name}"):
            for month in fs.list_dirs(spark, f"{lake}/{name}/{year}"):
                now = held.get((year.removeprefix("year="), month.removeprefix("month=")))
                if month.startswith("month=") and not (now and now[name]):
                    df.limit(0).write.mode("overwrite").parquet(f"{lake}/{name}/{year}/{month}")
    record_load(spark, lake, "history", "loaded", months=months)
    return read_back_counts(spark, lake)


def read_back_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per stored period: Silver, quarantine and duplicate rows."""
    parts = []
    for t in TABLES:
        root = f"{lake}/{t}"
        if fs.has_data_files(spark, root):
            parts.append(read_table(spark, root).groupBy("year", "month").agg(
                F.count(F.lit(1)).alias(COUNT_NAMES[t])))
        else:
            parts.append(spark.createDataFrame([], f"year int, month int, {COUNT_NAMES[t]} bigint"))
    out = parts[0].join(parts[1], ["year", "month"], "full").join(parts[2], ["year", "month"], "full")
    return out.select(
        F.col("year").cast("int").alias(C.YEAR), F.col("month").cast("int").alias(C.MONTH),
        *[F.coalesce(F.col(COUNT_NAMES[t]), F.lit(0)).cast("bigint").alias(COUNT_NAMES[t]) for t in TABLES],
    ).orderBy(C.YEAR, C.MONTH)


def _complete_builds(spark: SparkSession, gold_root: str) -> list[str]:
    builds = []
    for build in fs.list_dirs(spark, gold_root):
        base = f"{gold_root}/{build}"
        if all(fs.exists(spark, f"{base}/{t}/_SUCCESS") for t in C.GOLD_TABLES) and \
                fs.exists(spark, f"{base}/_PUBLISHED"):
            builds.append(build)
    return builds


def current_build(spark: SparkSession, lake: str) -> str | None:
    """Folder of the newest build in which all three tables were published."""
    builds = _complete_builds(spark, f"{lake}/gold")
    return f"{lake}/gold/{builds[-1]}" if builds else None


def gold_exists(spark: SparkSession, lake: str) -> bool:
    return current_build(spark, lake) is not None


def publish_gold(spark: SparkSession, star: Star, lake: str, overwrite: bool = False,
                 check: Callable[[Star], None] | None = None, stamp: str = "", extends: str | None = None) -> str:
    """Write the three star tables into a new build folder, check them, then mark it published.

    Readers take the newest published build, so they never mix two builds,
    and a failed write or ``check`` leaves the previous build current.  ``stamp`` says
    which loads the star was built from.  ``extends`` is the folder of a build whose fact
    rows stay where they are and belong to the new build too.
    """
    if not overwrite and gold_exists(spark, lake):
        raise GoldExistsError("Gold already exists; pass overwrite=True to rebuild")
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = f"{lake}/gold/{now}-{uuid.uuid4().hex[:8]}"
    star.dim_date.coalesce(1).write.parquet(f"{base}/dim_date")
    star.dim_vehicle.write.parquet(f"{base}/dim_vehicle")
    fact = star.fact.repartitionByRange(C.DATE_KEY, C.VEHICLE_KEY).sortWithinPartitions(
        C.DATE_KEY, C.VEHICLE_KEY)
    fact.write.option("compression", "zstd").partitionBy(C.DATE_KEY).parquet(f"{base}/fct_fipe_prices")
    if extends:
        fs.write_text(spark, f"{base}/_EXTENDS", json.dumps([*_fact_builds(spark, extends)]))
    if check:
        check(_read_build(spark, base))
    fs.write_text(spark, f"{base}/_PUBLISHED", stamp)
    return base


def read_gold(spark: SparkSession, lake: str) -> Star:
    base = current_build(spark, lake)
    if base is None:
        raise FileNotFoundError("no published Gold build")
    return _read_build(spark, base)


def _fact_builds(spark: SparkSession, base: str) -> list[str]:
    """Names of the builds that hold a build's fact rows: those it extends, then itself."""
    return json.loads(fs.read_text(spark, f"{base}/_EXTENDS") or "[]") + [base.rsplit("/", 1)[1]]


def _read_build(spark: SparkSession, base: str) -> Star:
    root = base.rsplit("/", 1)[0]
    facts = [spark.read.parquet(f"{root}/{name}/fct_fipe_prices").select(*FACT_COLUMNS) for name in _fact_builds(spark, base)]
    return Star(
        dim_date=spark.read.parquet(f"{base}/dim_date").select(*DIM_DATE_COLUMNS),
        dim_vehicle=spark.read.parquet(f"{base}/dim_vehicle").select(*DIM_VEHICLE_COLUMNS),
        fact=reduce(DataFrame.union, facts),
    )


def gold_table_rows(spark: SparkSession, lake: str) -> DataFrame:
    star = read_gold(spark, lake)
    rows = [(name, df.count()) for name, df in star.tables().items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
