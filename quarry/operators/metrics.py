"""Rates, peaks, totals and running sums.

Design for skew: a running total per entity is never computed with a window
over raw rows, because one hot entity would then land in a single task.
Instead rows are first pre-aggregated per (entity, date) (map-side partial
aggregation), the cumulative sum runs over those small daily totals, and the
result is joined back to the rows on (entity, date), a key that spreads even a
hot entity over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_column, quote_name
from quarry.functions.numbers import percentage


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[quote_name(k)].eqNullSafe(right[quote_name(k)])
        cond = c if cond is None else cond & c
    return cond


def running_total(df: DataFrame, partition_by: str | Sequence[str], order_by: str,
                  value: str, out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` per partition key by ``order_by``.

    Rows with equal order values share one total (the SQL default RANGE
    frame). The total is NULL until the first non-NULL value and then carries
    over NULLs. The result keeps every input row and adds ``out``.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    group_cols = keys + [order_by]
    daily = (df.groupBy(*[quote_name(c) for c in group_cols])
               .agg(F.sum(quote_name(value)).alias("__step_sum")))
    window = (Window.partitionBy(*[quote_name(k) for k in keys]).orderBy(quote_name(order_by))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select(*[quote_name(c) for c in group_cols],
                          F.sum("__step_sum").over(window).alias(out))
    left = df.alias("rows")
    right = totals.alias("totals")
    cond = _null_safe_on(left, right, group_cols)
    return left.join(right, cond, "left").select(*[left[quote_name(c)] for c in df.columns],
                                                 right[quote_name(out)])


def group_max(df: DataFrame, keys: str | Sequence[str], value: str, out: str) -> DataFrame:
    """Largest ``value`` per group; NULL when all values are NULL."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*[quote_name(k) for k in keys]).agg(F.max(quote_name(value)).alias(out))


def group_peak_rate(df: DataFrame, keys: Sequence[str], count: str, base: str,
                    peak_out: str, rate_out: str) -> DataFrame:
    """Peak count and peak percentage of ``count / base`` per group."""
    return (df.groupBy(*[quote_name(k) for k in keys])
              .agg(F.max(quote_name(count)).alias(peak_out),
                   F.max(percentage(count, base)).alias(rate_out)))


def ratio_of_sums(df: DataFrame, numerator: str, denominator: str, num_out: str,
                  den_out: str, rate_out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Two totals and their percentage, overall or per group."""
    grouped = df.groupBy(*[quote_name(k) for k in keys]) if keys else df.groupBy()
    sums = grouped.agg(F.sum(quote_name(denominator)).alias(den_out),
                       F.sum(quote_name(numerator)).alias(num_out))
    return sums.select(*[quote_name(k) for k in keys], den_out, num_out,
                       percentage(num_out, den_out).alias(rate_out))


def value_counts(df: DataFrame, col: str, out: str = "value_count") -> DataFrame:
    """Frequency per value; the NULL group counts 0 because NULLs are not counted."""
    return df.groupBy(quote_name(col)).agg(F.count(quote_name(col)).alias(out))


def group_means(df: DataFrame, key: str, cols: Sequence[str], drop_null_key: bool = True,
                nan_as_missing: bool = True) -> DataFrame:
    """Mean of each column per group, ignoring NULL (and NaN) values."""
    base = df.where(as_column(key).isNotNull()) if drop_null_key else df
    dtypes = dict(base.dtypes)
    aggs = []
    for c in cols:
        v = as_column(c)
        if nan_as_missing and dtypes[c] in ("double", "float"):
            v = F.when(~F.isnan(v), v)
        aggs.append(F.avg(v).alias(c))
    return base.groupBy(quote_name(key)).agg(*aggs)


def latest_per_key(df: DataFrame, key: str, order_by: str, values: Sequence[str],
                   order_out: str | None = None) -> DataFrame:
    """Per key, the values of the row with the largest ``order_by``.

    Uses ``max_by`` so the work is a partial aggregation: a hot key is
    combined map-side instead of being gathered into one task.
    """
    picked = F.max_by(F.struct(*[as_column(v).alias(v) for v in values]), as_column(order_by))
    out = df.groupBy(quote_name(key)).agg(F.max(quote_name(order_by)).alias(order_out or order_by),
                                          picked.alias("__picked"))
    return out.select(quote_name(key), order_out or order_by,
                      *[F.col("__picked").getField(v).alias(v) for v in values])
