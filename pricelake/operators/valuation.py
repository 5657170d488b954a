"""What fleets of vehicles are worth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions.periods import month_index
from pricelake.operators.star import Star


def carried_prices(star: Star) -> DataFrame:
    """Per vehicle: its ``first`` priced month, and from then to the newest month the price that held in each.

    A month without a price keeps the one before; ``fresh`` says which months have their
    own.  The lists have one entry per calendar month, so the calendar fixes a row's size.
    """
    newest = star.dim_date.agg(F.max(month_index()).cast("int")).first()[0] or 0
    months = star.fact.groupBy(C.VEHICLE_KEY).agg(F.sort_array(F.collect_list(
        F.struct(month_index().cast("int").alias("month"), F.col(C.CENTS).alias("cents")))).alias("_m"))
    held = lambda m, i: F.coalesce(F.get("_m", i + 1)["month"], F.lit(newest + 1)) - m["month"]
    prices = F.transform("_m", lambda m, i: F.transform(
        F.sequence(F.lit(1), held(m, i)), lambda k: F.struct(m["cents"].alias("cents"), (k == 1).alias("fresh"))))
    return months.select(C.VEHICLE_KEY, F.col("_m")[0]["month"].alias("first"), F.flatten(prices).alias("prices"))


def fleet_valuation(star: Star, fleet: DataFrame) -> DataFrame:
    """Each owner's fleet at the end of each year: vehicles, what they were worth when bought, and are worth then.

    ``fleet`` has one row per vehicle owned: ``owner`` (null is an owner too),
    ``vehicle_key`` and ``bought``, a month as YYYYMM.  A vehicle bought before its first
    price, or at an unknown time, counts from its first priced month.  A year ends with
    its last month in the date dimension.  The fleet meets the prices in one join,
    however many years there are, and is summed before it is dealt out by owner.
    """
    ends = star.dim_date.groupBy(C.YEAR).agg(F.max(month_index()).cast("int").alias("month")).orderBy(C.YEAR).collect()
    years = F.array(*[F.struct(F.lit(r[C.YEAR]).alias(C.YEAR), F.lit(r["month"]).alias("month")) for r in ends])
    if not ends:
        years = F.array().cast(f"array<struct<{C.YEAR}:int,month:int>>")
    owned = fleet.join(carried_prices(star), C.VEHICLE_KEY).withColumn(
        "_bought", F.greatest(month_index("bought").cast("int"), "first"))
    price = lambda month: F.get("prices", month - F.col("first"))
    valued = owned.select(
        "owner", price(F.col("_bought"))["cents"].alias("_paid"),
        F.inline(F.transform(F.filter(years, lambda y: y["month"] >= F.col("_bought")), lambda y: F.struct(
            y[C.YEAR].alias(C.YEAR), price(y["month"]).alias("_now")))))
    return valued.groupBy("owner", C.YEAR).agg(
        F.count("*").alias("veiculos"), F.sum("_paid").alias("compra_centavos"),
        F.sum("_now.cents").alias("valor_centavos"), F.count_if(~F.col("_now.fresh")).alias("sem_preco"))
