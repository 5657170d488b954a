"""Spark session settings and the shared working folder.

Jobs that materialise intermediate tables (the Gold star reused by many
queries, job outputs, stream progress) write them under the folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage that survives the loss of any executor.  Only a local session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pricelake session should carry; AQE re-plans joins at run
# time (broadcast when a side proves small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "pricelake", extra: dict | None = None,
                  local_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    In local mode the driver JVM is also the only executor, so it gets
    ``local_memory`` (Spark's default of 1 GB makes wide aggregations spill)
    and 8 shuffle partitions; a cluster keeps its own number unless one is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; audit timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when it is unset on a local session is a new temporary
    folder created and registered; on a cluster an unset folder is an error,
    since a machine-local folder would not survive an executor loss.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    local = tempfile.mkdtemp(prefix="pricelake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/pricelake/{purpose}-{uuid.uuid4().hex[:12]}"
