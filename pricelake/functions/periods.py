"""Reference periods: ``YYYYMM`` keys, month arithmetic and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake import contract as C

GRAINS = ("month", "quarter", "year")

# How many months back the previous bucket of each grain starts.
GRAIN_SHIFT = {"month": 1, "quarter": 3, "year": 12}


def date_key(year: str | Column = C.YEAR, month: str | Column = C.MONTH) -> Column:
    """``YYYYMM`` integer key of a (year, month)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return (y * 100 + m).cast("int")


def key_year(key: str | Column = C.DATE_KEY) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k / 100).cast("int")


def key_month(key: str | Column = C.DATE_KEY) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return (k % 100).cast("int")


def month_index(key: str | Column = C.DATE_KEY) -> Column:
    """Months since year 0 of a ``YYYYMM`` key, for shifting by whole months."""
    return key_year(key) * 12 + key_month(key) - 1


def key_from_index(index: Column) -> Column:
    """``YYYYMM`` key of a month index."""
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def first_of_month(year: str | Column = C.YEAR, month: str | Column = C.MONTH) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def bucket_label(grain: str, key: str | Column = C.DATE_KEY) -> Column:
    """Label of the time bucket holding a month: ``YYYYMM``, ``YYYY Qn`` or ``YYYY``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    k = F.col(key) if isinstance(key, str) else key
    if grain == "month":
        return k.cast("string")
    if grain == "quarter":
        quarter = F.floor((key_month(k) - 1) / 3) + 1
        return F.format_string("%d Q%d", key_year(k), quarter.cast("int"))
    return key_year(k).cast("string")
