"""Materialised layers of a landed history, shared by the queries of a session.

The split of the history (Silver, quarantine, duplicates) and the star built
from it are written once per session and input under the shared folder, then
read back.  Queries over the star therefore start from Parquet tables with
short lineage (a lost executor recomputes from those files, not from Bronze)
and get partition pruning on ``date_key``.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake import contract as C
from pricelake.operators.silver import split_large
from pricelake.operators.star import Star, build_star, check_silver_for_star
from pricelake.session import new_run_dir
from pricelake.sources.bronze import read_bronze

_lock = threading.Lock()
_cache: dict[tuple, "HistoryLayers"] = {}


@dataclass
class HistoryLayers:
    silver: DataFrame
    quarantine: DataFrame
    duplicates: DataFrame
    star: Star
    path: str


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def fingerprint(path: str) -> tuple:
    """Identity of an input file: path, size and modification time."""
    return _fingerprint(path)


def _fingerprint(path: str) -> tuple:
    local = path.removeprefix("file:")
    if os.path.exists(local):
        st = os.stat(local)
        return (os.path.abspath(local), st.st_size, st.st_mtime_ns)
    return (path,)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_star(spark: SparkSession, path: str) -> Star:
    from pricelake.operators.star import DIM_DATE_COLUMNS, DIM_VEHICLE_COLUMNS, FACT_COLUMNS
    return Star(
        dim_date=spark.read.parquet(f"{path}/dim_date").select(*DIM_DATE_COLUMNS),
        dim_vehicle=spark.read.parquet(f"{path}/dim_vehicle").select(*DIM_VEHICLE_COLUMNS),
        fact=spark.read.parquet(f"{path}/fct_fipe_prices").select(*FACT_COLUMNS),
    )


def write_star(star: Star, path: str, mode: str = "errorifexists") -> None:
    """Write the three star tables; the fact is range-partitioned by its key."""
    write_table(star.dim_date.coalesce(1), f"{path}/dim_date", mode=mode)
    write_table(star.dim_vehicle, f"{path}/dim_vehicle", mode=mode)
    fact = star.fact.repartitionByRange(C.DATE_KEY, C.VEHICLE_KEY).sortWithinPartitions(
        C.DATE_KEY, C.VEHICLE_KEY)
    write_table(fact, f"{path}/fct_fipe_prices", partition_by=[C.DATE_KEY], mode=mode)


def history_layers(spark: SparkSession, root: str) -> HistoryLayers:
    """Split and star of ``root``'s price history, built once per session."""
    source = table_path(root, "price_history")
    key = (spark.sparkContext.applicationId, _fingerprint(source))
    with _lock:
        if key in _cache:
            return _cache[key]
        path = new_run_dir(spark, "history")
        split = split_large(read_bronze(spark, source))
        check_silver_for_star(split.silver)
        write_star(build_star(split.silver), f"{path}/gold")
        layers = HistoryLayers(
            silver=split.silver,
            quarantine=split.quarantine,
            duplicates=split.duplicates,
            star=read_star(spark, f"{path}/gold"),
            path=path,
        )
        _cache[key] = layers
        return layers


def history_star(spark: SparkSession, root: str) -> Star:
    return history_layers(spark, root).star
