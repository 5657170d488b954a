"""File-system checks through Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a committed Parquet file, at any depth.

    Spark keeps the files of unfinished writes under names that begin with
    ``_`` or ``.``; those never count.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    depth = jpath.depth()
    while files.hasNext():
        found = files.next().getPath()
        below = found.toUri().getPath().split("/")[depth + 1:]
        if found.getName().endswith(".parquet") and not any(p.startswith(("_", ".")) for p in below):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing what it held."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None if there is none."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    source = fs.open(jpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def list_times(spark: SparkSession, path: str) -> dict[str, int]:
    """When each file directly in ``path`` was last written (milliseconds since 1970)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return {}
    return dict(sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(jpath) if s.isFile()))
