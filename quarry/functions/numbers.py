"""Arithmetic, casting and formatting column transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator * 100 / denominator`` in double; NULL for NULL or zero divisor."""
    n = as_column(numerator).cast("double")
    d = as_column(denominator).cast("double")
    return F.try_divide(n * F.lit(100.0), d)


def format_postal_code(col: Column | str, digits: int = 5) -> Column:
    """Zero-pad an integer code to ``digits``; longer codes stay whole."""
    c = as_column(col)
    return F.when(c.isNotNull(), F.format_string(f"%0{digits}d", c.cast("bigint")))


def present(col: Column | str, data_type: str = "double") -> Column:
    """The value, or NULL where it is missing (NaN counts as missing)."""
    c = as_column(col)
    if data_type in ("double", "float"):
        return F.when(~F.isnan(c), c)
    return c
