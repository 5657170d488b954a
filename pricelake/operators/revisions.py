"""Every published version of every price, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions.periods import date_key
from pricelake.operators import quality as Q
from pricelake.operators.joins import join_null_safe
from pricelake.operators.releases import parsed_releases
from pricelake.operators.silver import silver_rows
from pricelake.session import shared_dir

TAG = "release_tag"


def landed_silver(landings: DataFrame) -> DataFrame:
    """Silver rows of all landings, each landing judged by itself, in one pass; ``landings`` has ``source_index``."""
    rows = landings.select(C.SOURCE_INDEX, *C.BRONZE_COLUMNS, TAG)
    return silver_rows(Q.tag_reasons(rows, batch=[TAG]), batch=[TAG])


def month_versions(silver: DataFrame, landed: DataFrame, landings: DataFrame) -> DataFrame:
    """The versions that each month had, numbered from 1, with the time at which the next one replaced them.

    The history is a month's first version.  Of its landings with Silver rows, in the
    order in which they landed, those count whose patch is higher than every one before.
    One row per month and version, so the windows hold a handful of rows.
    """
    arrived = landings.groupBy(TAG).agg(F.min("landed_at").alias("landed_at"))
    held = silver.select(date_key().alias(C.DATE_KEY)).distinct().select(
        C.DATE_KEY, F.lit(None).cast("string").alias(TAG), F.lit(0).alias("patch"), F.lit(None).cast("timestamp").alias("landed_at"))
    later = landed.select(C.DATE_KEY, TAG, "patch").distinct().join(arrived, TAG)
    order = [F.col(TAG).isNotNull(), F.col("landed_at"), F.col(TAG)]
    month = Window.partitionBy(C.DATE_KEY).orderBy(*order)
    before = F.max("patch").over(month.rowsBetween(Window.unboundedPreceding, -1))
    kept = held.unionByName(later).withColumn("_before", before).where(F.col("_before").isNull() | (F.col("patch") > F.col("_before")))
    return kept.select(
        C.DATE_KEY, TAG, "landed_at", F.row_number().over(month).alias("version"), F.lead("landed_at").over(month).alias("replaced_at"),
        F.count("*").over(Window.partitionBy(C.DATE_KEY)).alias("versions"))


def price_revision_history(silver: DataFrame, landings: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per month, vehicle and unbroken run of versions with the same price.

    ``known_from`` is null for prices known from the start, ``known_to`` for those that
    still hold.  A price ends when a version brings another one or lacks the vehicle.
    Only months with several versions are shuffled; the others, nearly all of a long
    history, pass straight from the scan.
    """
    tags = parsed_releases(releases).select(F.col("tag_name").alias(TAG), date_key().alias(C.DATE_KEY), "patch").distinct()
    price = [*C.NATURAL_KEY, C.CENTS]
    shared_dir(silver.sparkSession)
    # Stored, as both the list of versions and the rows read it.
    landed = landed_silver(landings).select(TAG, date_key().alias(C.DATE_KEY), *price).join(
        F.broadcast(tags), [TAG, C.DATE_KEY]).checkpoint()
    versions = month_versions(silver, landed, landings)
    revised = sorted({r[0] for r in versions.where("versions > 1").select(C.DATE_KEY).collect()})  # months, at most
    is_revised = F.col(C.YEAR).isin(sorted({k // 100 for k in revised})) & date_key().isin(revised)
    columns = [(F.floor(F.col(C.DATE_KEY) / 100)).cast("int").alias(C.YEAR), (F.col(C.DATE_KEY) % 100).cast("int").alias(C.MONTH),
               *C.NATURAL_KEY, "known_from", "known_to", TAG, C.CENTS]

    first = silver.select(date_key().alias(C.DATE_KEY), F.lit(None).cast("string").alias(TAG), *price, is_revised.alias("_revised"))
    unchanged = first.where(~F.col("_revised")).withColumns(
        {"known_from": F.lit(None).cast("timestamp"), "known_to": F.lit(None).cast("timestamp")})
    rows = first.where("_revised").drop("_revised").unionByName(landed.select(C.DATE_KEY, TAG, *price))
    rows = join_null_safe(rows, F.broadcast(versions), [C.DATE_KEY, TAG])
    vehicle = Window.partitionBy(C.DATE_KEY, *C.NATURAL_KEY).orderBy("version")
    goes_on = (F.lag("version").over(vehicle) == F.col("version") - 1) & (F.lag(C.CENTS).over(vehicle) == F.col(C.CENTS))
    runs = rows.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(vehicle))
    changed = runs.groupBy(C.DATE_KEY, *C.NATURAL_KEY, "_run", C.CENTS).agg(
        F.min_by("landed_at", "version").alias("known_from"), F.min_by(TAG, "version").alias(TAG),
        F.max_by("replaced_at", "version").alias("known_to"))
    return unchanged.select(*columns).unionByName(changed.select(*columns))
