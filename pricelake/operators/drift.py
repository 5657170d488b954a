"""Comparing each monthly landing with what came before, to catch a broken delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.functions.periods import date_key, key_from_index, month_index
from pricelake.operators.profiling import monthly_volume
from pricelake.operators.releases import parsed_releases

KNOWN_TYPES = ["carro", "moto", "caminhão"]


def _previous_codes(history: DataFrame, landed: DataFrame, tags: DataFrame) -> DataFrame:
    """Codes and rows of the month before each landing: the history's, else those of its highest-patch landing."""
    months = [r[0] for r in tags.select("_before").distinct().collect()]  # at most one per landing
    held = history.where(R.valid_period() & date_key().isin(months)).groupBy(date_key().alias("_before"), C.CODE).agg(
        F.count("*").alias("_rows"))
    inside = {r[0] for r in held.select("_before").distinct().collect()}
    patches = tags.where(~F.col("_key").isin(list(inside))).join(landed.select("release_tag").distinct(), "release_tag", "left_semi")
    newest = patches.groupBy("_key").agg(F.max_by("release_tag", "patch").alias("release_tag"))
    later = landed.groupBy("release_tag", C.CODE).agg(F.count("*").alias("_rows")).join(newest, "release_tag").select(
        F.col("_key").alias("_before"), C.CODE, "_rows")
    return tags.select("release_tag", "_before").join(held.unionByName(later), "_before").drop("_before")


def landing_drift_report(history: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per landing: how its volume, codes, types and brands differ from the month before and the history.

    Only rows dated in the landing's month count; null codes, types and brands are no
    values.  What depends on the month before is null where there is none.
    """
    named = landings.groupBy("release_tag").count().select(F.col("release_tag").alias("tag_name"), F.lit(False).alias("draft"))
    tags = parsed_releases(named).select(F.col("tag_name").alias("release_tag"), date_key().alias("_key"), "patch").withColumn(
        "_before", key_from_index(month_index("_key") - 1))
    landed = landings.join(F.broadcast(tags), "release_tag").where(R.valid_period() & (date_key() == F.col("_key")))
    volume = landed.groupBy("release_tag").agg(
        F.count("*").alias("rows"), F.count_if(~F.col(C.TYPE).isin(KNOWN_TYPES)).alias("unknown_type_rows"))
    codes = landed.where(F.col(C.CODE).isNotNull()).groupBy("release_tag", C.CODE).agg(F.collect_set(C.TYPE).alias("_types"))
    usual = history.where(F.col(C.CODE).isNotNull()).groupBy(C.CODE).agg(F.collect_set(C.TYPE).alias("_usual"))
    other = (F.size("_usual") > 0) & (F.size(F.array_except("_types", "_usual")) > 0)
    code_counts = codes.join(usual, C.CODE, "left").groupBy("release_tag").agg(
        F.count_if(F.col("_usual").isNull()).alias("new_codes"), F.count_if(other).alias("type_change_codes"))
    brands = landed.select("release_tag", C.BRAND).dropna().distinct().join(
        history.select(C.BRAND).distinct(), C.BRAND, "left_anti").groupBy("release_tag").agg(F.count("*").alias("new_brands"))
    before = _previous_codes(history, landed, tags)
    gone = before.where(F.col(C.CODE).isNotNull()).join(codes, ["release_tag", C.CODE], "left_anti").groupBy(
        "release_tag").agg(F.count("*").alias("_gone"))
    previous = before.groupBy("release_tag").agg(F.sum("_rows").alias("previous_rows"))
    usual_change = monthly_volume(history).agg(F.min("pct_change").alias("_low"), F.max("pct_change").alias("_high"))
    out = tags.select("release_tag")
    for part in (volume, code_counts, brands, previous, gone):
        out = out.join(part, "release_tag", "left")
    counts = ["rows", "new_codes", "type_change_codes", "unknown_type_rows", "new_brands"]
    pct = 100.0 * (F.col("rows") / F.col("previous_rows") - 1)
    return out.fillna(0, counts).crossJoin(F.broadcast(usual_change)).withColumn("volume_pct", pct).select(
        "release_tag", "rows", "previous_rows", "volume_pct",
        (~F.col("volume_pct").between(F.col("_low"), F.col("_high"))).alias("volume_alarm"), "new_codes",
        F.when(F.col("previous_rows").isNotNull(), F.coalesce("_gone", F.lit(0))).alias("gone_codes"),
        "type_change_codes", "unknown_type_rows", "new_brands").orderBy("release_tag")
