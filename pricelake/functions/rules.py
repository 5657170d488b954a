"""Row-level data-quality rules as boolean Spark columns.

Every predicate is coalesced to a non-null boolean so that three-valued logic
never lets a broken row through: a null month, code or price breaks its own
rule as well as the null rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake import contract as C

# Full match of a model code: six ASCII digits, a hyphen, one digit.  \A and
# \z anchor the whole string, so a trailing newline does not pass.
CODE_PATTERN = r"\A[0-9]{6}-[0-9]\z"

# A plain decimal number, optionally signed and with an exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def model_year(col: str = C.MODEL_YEAR) -> Column:
    """The model year with NaN turned into null (NaN marks a new vehicle)."""
    c = F.col(col)
    return F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(c)


def null_required() -> Column:
    """DQ-NULL-001: a required column other than the model year is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in C.NON_NULL_COLUMNS])


def new_flag_mismatch() -> Column:
    """DQ-NULL-002: the new flag disagrees with a missing model year."""
    return F.coalesce(F.col(C.NEW_FLAG) != model_year().isNull(), F.lit(False))


def month_out_of_domain() -> Column:
    """DQ-TIME-001: the reference month is null or outside 1-12."""
    return F.coalesce(~F.col(C.MONTH).between(1, 12), F.lit(True))


def model_year_too_new() -> Column:
    """DQ-TIME-002: the model year is beyond reference year + 1."""
    return F.coalesce(model_year() > F.col(C.YEAR) + 1, F.lit(False))


def bad_code() -> Column:
    """DQ-CODE-001: the code is null or not of the form ######-#."""
    return ~F.coalesce(F.col(C.CODE).rlike(CODE_PATTERN), F.lit(False))


def non_positive_price() -> Column:
    """DQ-PRICE-001: the price in cents is null, zero or negative."""
    return F.coalesce(F.col(C.CENTS) <= 0, F.lit(True))


def parsed_price_cents(col: str = C.PRICE_TEXT) -> Column:
    """Cents read from a price text such as ``R$ 1.234,56``; null if unparsable.

    ``R$`` and thousands dots are removed anywhere, the decimal comma becomes
    a point, surrounding white space (no-break space included) is stripped,
    and reais times 100 are rounded half to even.
    """
    text = F.replace(F.col(col), F.lit("R$"), F.lit(""))
    text = F.replace(text, F.lit("."), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    text = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.bround(number * 100, 0)


def price_text_mismatch() -> Column:
    """DQ-PRICE-002: the price text is unparsable or differs from the cents.

    Nearly all texts are the cents in their usual form; only the others are parsed.
    """
    cents = F.col(C.CENTS)
    usual = F.concat(F.lit("R$ "), F.floor(cents / 100).cast("string"), F.lit(","), F.lpad((cents % 100).cast("string"), 2, "0"))
    # Parsing is exact for prices of this size.
    same = cents.between(0, 10**14) & (F.replace(F.col(C.PRICE_TEXT), F.lit("."), F.lit("")) == usual)
    return F.when(same, F.lit(False)).otherwise(F.coalesce(parsed_price_cents() != cents.cast("double"), F.lit(True)))


# Row rules evaluated on single rows, by rule id, in reason order.
ROW_RULES = {
    "DQ-NULL-001": null_required,
    "DQ-NULL-002": new_flag_mismatch,
    "DQ-TIME-001": month_out_of_domain,
    "DQ-TIME-002": model_year_too_new,
    "DQ-CODE-001": bad_code,
    "DQ-PRICE-001": non_positive_price,
    "DQ-PRICE-002": price_text_mismatch,
}


def valid_period() -> Column:
    """A usable reference period: a year and a month in 1-12."""
    return F.coalesce(F.col(C.YEAR).isNotNull() & F.col(C.MONTH).between(1, 12), F.lit(False))


def null_safe_equal(left, right, columns: list[str]) -> Column:
    """Join condition equating ``columns`` of two frames, null equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
