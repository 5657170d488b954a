"""Price forecasts twelve months ahead, from how vehicles of the same kind moved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions.periods import key_from_index, month_index
from pricelake.operators.joins import join_null_safe
from pricelake.operators.measures import fact_with_vehicle
from pricelake.operators.star import Star
from pricelake.session import shared_dir

AHEAD = 12
#: Months of price changes that a forecast learns from.
LEARNT = 36
#: Vehicle-years of a wider group's mean that a group's own changes are weighed against.
WEIGHT = 20
#: Larger changes of log price count as this: a wrong price can't sway its group.
LARGEST = 1.0


def yearly_changes(prices: DataFrame, origins: list[int]) -> list[DataFrame]:
    """Expected ``change`` of log price over twelve months, by ``origin``, age and type; by age; and for all new or used.

    ``prices`` has each price with that of twelve months later.  A change counts if it
    ended at most ``LEARNT`` months before the origin and not after it.  The mean of an
    age and type leans on that of the age, and that on the mean of all used vehicles, the
    more the fewer changes it has.  New vehicles have no age.
    """
    shared_dir(prices.sparkSession)
    change = F.log(F.col("_later") / F.col(C.CENTS))
    ended = F.col("_month") + AHEAD
    known = F.filter(F.array(*map(F.lit, origins)), lambda o: (ended <= o) & (ended > o - LEARNT))
    kinds = prices.where("_later IS NOT NULL").select(
        C.TYPE, "novo", "idade", F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), change)).alias("_change"),
        F.explode(known).alias("origin")).groupBy("origin", "novo", "idade", C.TYPE).agg(
        F.sum("_change").alias("_sum"), F.count("*").alias("_n")).checkpoint()
    levels = [kinds.groupBy("origin", "novo").agg((F.sum("_sum") / F.sum("_n")).alias("change"))]
    for keys in (["origin", "novo", "idade"], ["origin", "novo", "idade", C.TYPE]):
        own = kinds.groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        levels.insert(0, join_null_safe(own, levels[0], levels[0].columns[:-1]).select(
            *keys, ((F.col("_sum") + WEIGHT * F.col("change")) / (F.col("_n") + WEIGHT)).alias("change")))
    return levels


def residual_value_forecast(star: Star) -> DataFrame:
    """Price of every priced vehicle twelve months after the newest month, and the same forecast a year earlier.

    The earlier one has the true price beside it (``preco_real``), as a back-test.  A
    forecast uses no price later than its origin.  Prices are nominal, in reais.
    """
    newest = star.fact.agg(F.max(month_index())).first()[0] or 0
    origins = [int(newest) - AHEAD, int(newest)]
    first = origins[0] - LEARNT - AHEAD
    star = star.sliced(months=(first // 12 * 100 + first % 12 + 1, newest // 12 * 100 + newest % 12 + 1))
    rows = fact_with_vehicle(star, [C.TYPE, C.MODEL_YEAR]).select(
        C.VEHICLE_KEY, C.TYPE, C.CENTS, month_index().cast("int").alias("_month"),
        F.col(C.MODEL_YEAR).isNull().alias("novo"),
        (F.floor(F.col(C.DATE_KEY) / 100) - F.col(C.MODEL_YEAR)).cast("int").alias("idade"))
    later = Window.partitionBy(C.VEHICLE_KEY).orderBy("_month").rangeBetween(AHEAD, AHEAD)
    prices = rows.withColumn("_later", F.max(C.CENTS).over(later))
    found = prices.where(F.col("_month").isin(origins)).withColumnRenamed("_month", "origin")
    for i, level in enumerate(yearly_changes(prices, origins)):
        found = join_null_safe(found, level.withColumnRenamed("change", f"_change{i}"), level.columns[:-1], "left")
    change = F.coalesce("_change0", "_change1", "_change2", F.lit(0.0))
    return found.select(
        C.VEHICLE_KEY, key_from_index(F.col("origin")).alias("origin_key"),
        key_from_index(F.col("origin") + AHEAD).alias("target_key"), (F.col(C.CENTS) / 100).alias("preco_base"),
        (F.col(C.CENTS) / 100 * F.exp(change)).alias("preco_previsto"), (F.col("_later") / 100).alias("preco_real"))
