"""Bronze to Silver: one tagged pass split three ways.

Every Bronze row ends in exactly one of three outputs: Silver (clean, typed),
quarantine (broke a rule; kept as read with its reasons) or duplicates (a
later exact copy of a kept row).  Bronze rows = Silver + quarantine +
duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.functions.periods import first_of_month
from pricelake.operators import quality as Q
from pricelake.operators.joins import join_null_safe

SILVER_SCHEMA = (
    "source_index bigint, tipo_veiculo string, codigo_fipe string, nome_modelo string, "
    "nome_marca string, nome_combustivel string, sigla_combustivel string, ano_modelo bigint, "
    "zero_km boolean, valor_centavos bigint, valor_formatado string, mes_referencia int, "
    "ano_referencia int, data_referencia date")


@dataclass
class SplitResult:
    """The three outputs of one Bronze batch and the run's audit timestamp."""
    silver: DataFrame
    quarantine: DataFrame
    duplicates: DataFrame
    processed_at: datetime
    tagged: DataFrame | None = None

    def persist(self) -> "SplitResult":
        """Keep the tagged rows for the three writes (recomputed if lost)."""
        if self.tagged is not None:
            self.tagged.persist()
        return self

    def unpersist(self) -> None:
        if self.tagged is not None:
            self.tagged.unpersist()


def processed_timestamp() -> datetime:
    """One UTC timestamp for the whole run."""
    return datetime.now(timezone.utc)


def _audit(df: DataFrame, reasons, severity: str, action: str, processed_at: datetime) -> DataFrame:
    columns = [F.col(c).cast("double").alias(c) if c == C.MODEL_YEAR else F.col(c)
               for c in C.BRONZE_COLUMNS]
    return df.select(
        C.SOURCE_INDEX, *columns,
        reasons.alias(C.REASONS),
        F.lit(severity).alias(C.SEVERITY),
        F.lit(action).alias(C.ACTION),
        F.lit(processed_at).cast("timestamp").alias(C.PROCESSED_AT),
    )


def silver_rows(tagged: DataFrame, batch: list[str] | None = None) -> DataFrame:
    """Clean rows typed for Silver, after any ``batch`` columns; the reference date is built for clean rows only."""
    clean = tagged.where(F.col(C.REASONS) == "")
    return clean.select(
        *(batch or []),
        F.col(C.SOURCE_INDEX).cast("bigint"),
        *[F.col(c) for c in C.BRONZE_COLUMNS[:6]],
        R.model_year().cast("bigint").alias(C.MODEL_YEAR),
        F.col(C.NEW_FLAG).cast("boolean"),
        F.col(C.CENTS).cast("bigint"),
        F.col(C.PRICE_TEXT),
        F.col(C.MONTH).cast("int"),
        F.col(C.YEAR).cast("int"),
        first_of_month().alias(C.REFERENCE_DATE),
    )


def quarantine_rows(tagged: DataFrame, processed_at: datetime) -> DataFrame:
    """Rows with reasons, as read, with ERROR / QUARANTINE audit columns."""
    bad = tagged.where(F.col(C.REASONS) != "")
    return _audit(bad, F.col(C.REASONS), "ERROR", "QUARANTINE", processed_at)


def _later_copies(rows: DataFrame, processed_at: datetime) -> DataFrame:
    return _audit(rows, F.lit("DQ-DUP-001"), "WARNING", "DEDUPLICATE", processed_at)


def duplicate_rows(bronze: DataFrame, processed_at: datetime, groups: DataFrame | None = None) -> DataFrame:
    """Every later copy of an exact duplicate group, with WARNING / DEDUPLICATE.

    Only groups with copies are joined back to the rows; AQE broadcasts them
    when few and splits a group that holds many of the rows.
    """
    groups = Q.copy_groups(bronze) if groups is None else groups
    repeated = (groups.where(F.col("_copies") > 1)
                .select(*Q.data_columns(bronze), F.col(C.SOURCE_INDEX).alias("_kept")))
    copies = join_null_safe(bronze, repeated, Q.data_columns(bronze), "inner")
    return _later_copies(copies.where(F.col(C.SOURCE_INDEX) != F.col("_kept")), processed_at)


def bronze_to_silver(bronze: DataFrame, processed_at: datetime | None = None,
                     groups: DataFrame | None = None) -> SplitResult:
    """Split a Bronze batch (with ``source_index``) into its three outputs.

    The fuel rule is judged within the batch; pass one month for a monthly
    run and the whole history for a bootstrap.
    """
    processed_at = processed_at or processed_timestamp()
    tagged = Q.tag_reasons(bronze, groups)
    return SplitResult(
        silver=silver_rows(tagged),
        quarantine=quarantine_rows(tagged, processed_at),
        duplicates=duplicate_rows(bronze, processed_at, groups=tagged),
        processed_at=processed_at,
        tagged=tagged,
    )


def split_large(bronze: DataFrame) -> SplitResult:
    """``bronze_to_silver`` of a batch of any size, such as the whole history.

    The tagged rows are stored under the shared folder and read from there by all
    outputs; whole rows are not shuffled.
    """
    processed_at = processed_timestamp()
    tagged = Q.tag_large(bronze)
    kept = tagged.where(~F.col("_later"))
    return SplitResult(
        silver=silver_rows(kept),
        quarantine=quarantine_rows(kept, processed_at),
        duplicates=_later_copies(tagged.where("_later"), processed_at),
        processed_at=processed_at,
        tagged=tagged,
    )


# Reference SQL (DuckDB) for the split.
BRONZE_TO_SILVER_SQL = Q.SPLIT_SQL_CTES + "SELECT * FROM silver"


_AUDIT_COLUMNS = ", ".join(["source_index"] + C.BRONZE_COLUMNS)

# The audit tables without their run timestamp.
QUARANTINE_ROWS_SQL = Q.SPLIT_SQL_CTES + f"""
SELECT {_AUDIT_COLUMNS}, dq_reasons, 'ERROR' AS dq_severity, 'QUARANTINE' AS dq_action
FROM tagged WHERE dq_reasons <> ''
"""

DUPLICATE_ROWS_SQL = Q.SPLIT_SQL_CTES + f"""
SELECT {", ".join("b." + c for c in ["source_index"] + C.BRONZE_COLUMNS)},
       'DQ-DUP-001' AS dq_reasons, 'WARNING' AS dq_severity, 'DEDUPLICATE' AS dq_action
FROM bronze b JOIN copy_groups g ON {" AND ".join(f"b.{c} IS NOT DISTINCT FROM g.{c}" for c in C.BRONZE_COLUMNS)}
WHERE g.copies > 1 AND b.source_index <> g.source_index
"""
