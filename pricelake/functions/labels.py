"""Display labels: month names, quarters, price bands, calendar and vehicle text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake import contract as C


def month_name_pt(month: str | Column = C.MONTH) -> Column:
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in C.MONTH_NAMES_PT])
    return F.element_at(names, m.cast("int"))


def quarter_label(month: str | Column = C.MONTH) -> Column:
    """``Q1`` to ``Q4``."""
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit("Q"), (F.floor((m - 1) / 3) + 1).cast("int").cast("string"))


def year_month_label(year: str | Column = C.YEAR, month: str | Column = C.MONTH) -> Column:
    """``YYYY-MM``."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.format_string("%04d-%02d", y, m)


def price_band_ordinal(cents: str | Column = C.CENTS) -> Column:
    """Band 1-7 of a price; upper bounds in reais are exclusive."""
    c = F.col(cents) if isinstance(cents, str) else cents
    expr = None
    for upper, ordinal, _ in C.PRICE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(ordinal))
        else:
            cond = c < F.lit(upper * 100)
            expr = F.when(cond, F.lit(ordinal)) if expr is None else expr.when(cond, F.lit(ordinal))
    return expr.cast("int")


def price_band_label(ordinal: str | Column) -> Column:
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    labels = F.array(*[F.lit(label) for _, _, label in C.PRICE_BANDS])
    return F.element_at(labels, o)


def title_case(col: str | Column) -> Column:
    """First letter of each word upper-case, the rest lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)
