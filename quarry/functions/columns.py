"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a Column or a column name (names may contain dots or spaces)."""
    return col if isinstance(col, Column) else F.col(quote_name(col))


def quote_name(name: str) -> str:
    """Back-quote a column name so dots and spaces are taken literally."""
    if name.startswith("`") and name.endswith("`"):
        return name
    return "`" + name.replace("`", "``") + "`"
