"""How the price level moved for vehicles of unchanged model and age."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.operators.star import Star
from pricelake.operators.views import fact_with_vehicle

#: Eigenvalues below this belong to effects that the prices don't settle; the largest is about 2.
UNSETTLED = 1e-11


def _sums_without_codes(size: int):
    """Task function: normal equations of month and age effects, with each code's own mean taken out.

    Yields one row per type and place of an effect: its products with all effects, with
    the log prices, and its number of prices.  Rows come sorted by type and code; the
    last code of a batch waits for the next batch.
    """
    def add(rows: pd.DataFrame, sums: dict[str, np.ndarray]) -> None:
        for kind, part in rows.groupby(C.TYPE, sort=False):
            total = sums.setdefault(kind, np.zeros((size, size + 2)))
            places, n, logs = (part["month"].to_numpy(), part["age"].to_numpy()), part["n"].to_numpy(), part["logs"].to_numpy()
            code = pd.factorize(part[C.CODE])[0]
            own = np.zeros((code.max() + 1, size + 1))
            for place in places:
                for other in places:
                    np.add.at(total, (place, other), n)
                np.add.at(total, (place, size), logs)
                np.add.at(total, (place, size + 1), n)
                np.add.at(own, (code, place), n)
            np.add.at(own, (code, size), logs)
            own /= np.sqrt(np.bincount(code, n))[:, None]
            total[:, :-1] -= own[:, :-1].T @ own

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch])
            last = (rows[C.CODE] == rows[C.CODE].iloc[-1]) & (rows[C.TYPE] == rows[C.TYPE].iloc[-1])
            waiting = rows[last]
            add(rows[~last], sums)
        if waiting is not None:
            add(waiting, sums)
        for kind, total in sums.items():
            yield pd.DataFrame({C.TYPE: kind, "place": range(size), "sums": list(total)})
    return run


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[:1].assign(sums=[np.sum(np.stack(rows["sums"]), axis=0)])


def _month_effects(months: list[int]):
    """Task function: least-squares effects of one type's months against its first month."""
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(rows.sort_values("place")["sums"])
        used = np.flatnonzero(sums[:, -1])
        counts = sums[used, -1]
        scale = 1 / np.sqrt(counts)[:, None]
        values, vectors = np.linalg.eigh(sums[np.ix_(used, used)] * scale * scale.T)
        free = values < UNSETTLED
        effects = scale * vectors[:, ~free] @ ((scale * vectors[:, ~free]).T @ sums[used, -2] / values[~free])
        held = np.count_nonzero(used < len(months))
        # Equally good fits differ by the free directions: these may move a month only together with the first.
        moves = (scale * vectors[:, free])[:held] * np.sqrt(counts.mean())
        loose = np.abs(moves - moves[0]).max(axis=1, initial=0) > 1e-5
        return pd.DataFrame({
            C.TYPE: rows[C.TYPE].iloc[0], C.DATE_KEY: [months[i] for i in used[:held]], "precos": counts[:held].astype("int64"),
            "indice": [None if out else 100 * np.exp(e - effects[0]) for e, out in zip(effects, loose)]})
    return solve


def constant_quality_index(star: Star) -> DataFrame:
    """Price index per vehicle type and month, 100 in the type's first month, for unchanged model and age.

    Log prices are the sum of an effect of the model code, one of the age and one of the
    month, fitted by least squares over all prices; new vehicles are an age of their own.
    Codes, of which there are many, are taken out in the tasks that hold their prices.
    What remains has one row per calendar month and age, whatever the number of prices.
    A month is null where equally good fits disagree on it, as when no model links it
    to the first month.
    """
    months = sorted(r[0] for r in star.dim_date.select(C.DATE_KEY).collect())
    years = [r[0] for r in star.dim_vehicle.select(C.MODEL_YEAR).distinct().collect()]
    ages = sorted({m // 100 - y for m in months for y in years if y is not None})
    size = len(months) + 1 + len(ages)
    place = lambda values, column: F.array_position(F.array(*map(F.lit, values)).cast("array<int>"), column)
    age = (F.floor(F.col(C.DATE_KEY) / 100) - F.col(C.MODEL_YEAR)).cast("int")
    # Dealt by code once, for the sums and the fit alike: few prices share a code, month and age.
    prices = fact_with_vehicle(star, [C.TYPE, C.CODE, C.MODEL_YEAR]).select(C.TYPE, C.CODE, C.DATE_KEY, age.alias("_age"), C.CENTS)
    cells = prices.repartition(C.TYPE, C.CODE).groupBy(C.TYPE, C.CODE, C.DATE_KEY, "_age").agg(
        F.count("*").alias("n"), F.sum(F.log(C.CENTS)).alias("logs"))
    placed = cells.select(
        C.TYPE, C.CODE, (place(months, F.col(C.DATE_KEY)) - 1).alias("month"),
        (F.coalesce(place(ages, F.col("_age")), F.lit(0)) + len(months)).alias("age"), "n", "logs")
    sums = placed.sortWithinPartitions(C.TYPE, C.CODE).mapInPandas(
        _sums_without_codes(size), f"{C.TYPE} string, place int, sums array<double>")
    whole = sums.groupBy(C.TYPE, "place").applyInPandas(_add_up, sums.schema)
    return whole.groupBy(C.TYPE).applyInPandas(
        _month_effects(months), f"{C.TYPE} string, {C.DATE_KEY} int, precos bigint, indice double")
