"""Caller-supplied Python functions applied to a column, in Arrow batches.

Built-in expressions cover every transform the jobs themselves need; this is
the escape hatch for a caller's own per-value function. It wraps the function
in a scalar pandas UDF, so values cross to Python a batch at a time rather
than a row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column


def apply_column_function(col: Column | str, fn: Callable, return_type: str = "string",
                          skip_nulls: bool = True) -> Column:
    """Apply ``fn`` to each value of a column; NULLs stay NULL unless ``skip_nulls`` is False."""
    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        if skip_nulls:
            return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))
        return values.map(fn)
    return apply(as_column(col))
