"""Value conversions shared by the table builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_or_null(col: str | Column) -> Column:
    """Text as int; NULL when empty or not an integer (``'10.0'`` is not)."""
    return _c(col).try_cast("int")


def bigint_or_null(col: str | Column) -> Column:
    return _c(col).try_cast("bigint")


def whole_number(col: str | Column) -> Column:
    """Round half away from zero to a whole number, typed decimal(18,0).

    218.5 becomes 219 and 218.49 becomes 218; -0.5 becomes -1.
    """
    return F.round(_c(col), 0).cast("decimal(18,0)")


def text_to_double(col: str | Column) -> Column:
    """Numeric text to double; empty or malformed text gives NULL."""
    return _c(col).try_cast("double")


def text_to_bigint(col: str | Column) -> Column:
    """Whole-number text to bigint; ``'1200.0'`` is read through double first."""
    c = _c(col)
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def text_to_float(col: str | Column) -> Column:
    """Numeric text to a 32-bit float; empty text gives NULL."""
    return _c(col).try_cast("float")


def split_token(col: str | Column, sep: str, n: int) -> Column:
    """The n-th token (1-based) of ``col`` split on the literal ``sep``."""
    return F.split_part(_c(col), F.lit(sep), F.lit(n))


def upper_key(col: str | Column) -> Column:
    """Upper-cased text with full Unicode case mapping, nothing trimmed."""
    return F.upper(_c(col))


def file_day(source_file: str | Column) -> Column:
    """Day of month named by a ``...YYYY-MM-DD-events...`` file path."""
    return F.regexp_extract(_c(source_file), r"(\d{4})-(\d{2})-(\d{2})", 3).try_cast("int")


def non_empty(col: str | Column) -> Column:
    """Neither NULL nor the empty string; a field of spaces counts as non-empty."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))
