"""Bronze readers: the full-history snapshot and the monthly landings.

Bronze is immutable raw data.  Reading it adds ``source_index``, the row's
zero-based position in its input, taken from Parquet's per-file row index and
offset by the row counts of the files before it in file-name order.  Only a
table of per-file counts (one row per file) is broadcast to the scan, never
the rows themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import contract as C


class SchemaError(ValueError):
    """A required column is missing from an input."""


def missing_columns(df: DataFrame, required: list[str] = C.BRONZE_COLUMNS) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str] = C.BRONZE_COLUMNS) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")


def with_source_index(df: DataFrame) -> DataFrame:
    """Add ``source_index`` (first column) to a frame read from Parquet files.

    A frame read straight from Parquet files uses the hidden ``_metadata``
    column.  Any other frame (built in memory, or already transformed) is
    numbered in its partition order with ``monotonically_increasing_id``, which
    is increasing in row order though not dense.
    """
    try:
        meta = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    except AnalysisException:
        return df.select(F.monotonically_increasing_id().alias(C.SOURCE_INDEX), *df.columns)
    files = df.inputFiles()
    if len(files) <= 1:
        indexed = meta.withColumn(C.SOURCE_INDEX, F.col("_row"))
    else:
        indexed = offset_by_file(meta, "_file", "_row")
    cols = [c for c in df.columns]
    return indexed.select(F.col(C.SOURCE_INDEX).cast("bigint").alias(C.SOURCE_INDEX), *cols)


def offset_by_file(df: DataFrame, file_col: str, row_col: str) -> DataFrame:
    """Add ``source_index`` = rows of the files before (in file-name order) + row in file.

    The offset table has one row per input file, a size the file listing
    fixes, so it is broadcast.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        file_col,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return df.join(F.broadcast(offsets), file_col).withColumn(
        C.SOURCE_INDEX, F.col("_offset") + F.col(row_col)).drop("_offset")


def read_bronze(spark: SparkSession, path: str, with_index: bool = True,
                check: bool = True) -> DataFrame:
    """Read a Bronze snapshot; with ``check``, a missing required column is an error."""
    df = spark.read.parquet(path)
    if check:
        require_columns(df)
    return with_source_index(df) if with_index else df


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly Bronze landings (the twelve columns plus release metadata)."""
    df = spark.read.parquet(path)
    require_columns(df, C.BRONZE_COLUMNS + ["release_tag"])
    return df


def landing_batch(landings: DataFrame, release_tag: str) -> DataFrame:
    """The Bronze rows of one landing, with ``source_index`` their file position.

    ``landings`` must already carry ``source_index`` (see ``with_source_index``);
    positions are not renumbered, which would need one task over the batch.
    """
    return landings.where(F.col("release_tag") == F.lit(release_tag))


def read_bronze_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Bronze files whose ``ano_modelo`` is stored as double in some and
    as integer in others.

    One Parquet scan cannot merge the two types, so paths are grouped by
    schema (a footer read per path), each group is scanned once with its row
    positions, the model year is cast to double and the groups are unioned by
    name.  Positions stay per input: files are offset in path order.
    """
    groups: dict[str, list[str]] = {}
    for path in sorted(paths):
        schema = spark.read.parquet(path).schema
        groups.setdefault(schema.simpleString(), []).append(path)
    frames = []
    offset = 0
    for key in sorted(groups, key=lambda k: groups[k][0]):
        df = with_source_index(spark.read.parquet(*groups[key]))
        require_columns(df)
        df = df.withColumn(C.MODEL_YEAR, F.col(C.MODEL_YEAR).cast("double"))
        df = df.withColumn(C.SOURCE_INDEX, F.col(C.SOURCE_INDEX) + F.lit(offset))
        offset += df.count()
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
