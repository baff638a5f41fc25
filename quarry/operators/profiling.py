"""Column profiling: schema overview, missing and distinct counts, summary
statistics, quantiles, correlation and box-plot numbers.

Missing means NULL, or NaN for floating-point columns. Every statistic is one
scan with partial aggregation, except exact quantiles: those are found by
accumulating the counts of range-partitioned distinct values rather than by Spark's exact ``percentile``, which buffers a whole column inside a single
aggregation buffer. ``approx_quantiles`` offers the bounded-memory sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.functions.columns import quote_name

FLOATING = ("double", "float")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(quote_name(name))
    return F.when(~F.isnan(c), c) if dict(df.dtypes)[name] in FLOATING else c


def _long_rows(values: list[Column]) -> Column:
    return F.inline(F.array(*values))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-missing count per column, with the row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(_present(df, c)).alias(f"__nm{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(t).alias("data_type"), F.col(f"__nm{i}").alias("non_missing"),
                     F.col("__rows").alias("row_count"))
            for i, (c, t) in enumerate(df.dtypes)]
    return wide.select(_long_rows(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    profile = column_profile(df)
    return profile.select("column_name", (F.col("row_count") - F.col("non_missing")).alias("missing"))


def distinct_counts(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct non-missing values per column, exact or estimated (HyperLogLog++)."""
    out = "distinct_estimate" if approximate else "distinct_count"
    aggs = []
    for i, c in enumerate(df.columns):
        v = _present(df, c)
        aggs.append((F.approx_count_distinct(v, rsd) if approximate else F.count_distinct(v))
                    .alias(f"__d{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias(out))
            for i, c in enumerate(df.columns)]
    return wide.select(_long_rows(rows))


def to_long(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to (name, value double), dropping missing values."""
    rows = [F.struct(*[F.col(quote_name(k)).alias(k) for k in keep],
                     F.lit(c).alias(name_col), _present(df, c).cast("double").alias(value_col))
            for c in columns]
    return df.select(_long_rows(rows)).where(F.col(value_col).isNotNull())


def counted_values(long: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """How often each value occurs per key, range-partitioned in order, with the partition of each row.

    Equal values become one row before the rows are dealt out, so ties never fill a partition. The result is
    checkpointed: later steps rely on each row staying in its partition.
    """
    parts = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("occurrences"))
    return (counts.repartitionByRange(parts, key, value)
                  .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))


def exact_quantiles(long: DataFrame, probabilities: Sequence[float], key: str = "column_name",
                    value: str = "value", names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles per key by linear interpolation between closest ranks.

    For n values and probability p the 0-based position is h = p * (n - 1);
    the result is v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]).
    Totals per key and partition tell which partitions hold a wanted rank;
    only their values are accumulated. ``value`` must not be NULL. Output: key
    plus one column per name in ``names``.
    """
    names = list(names or [f"q{i}" for i in range(len(probabilities))])
    counts = counted_values(long, key, value)
    # One row per key and partition, however many values there are.
    whole = Window.partitionBy(key)
    spans = counts.groupBy(key, "part").agg(F.sum("occurrences").alias("__n")).select(
        key, "part", F.sum("__n").over(whole).alias("__total"),
        (F.sum("__n").over(whole.orderBy("part")) - F.col("__n")).alias("__before"),
        F.sum("__n").over(whole.orderBy("part")).alias("__upto"))
    positions = [F.lit(float(p)) * (F.col("__total") - 1).cast("double") for p in probabilities]
    ranks = [(F.floor(h), F.ceil(h)) for h in positions]

    def holds(rank: Column) -> Column:
        return (F.col("__before") <= rank) & (rank < F.col("__upto"))

    wanted = spans.where(reduce(Column.__or__, [holds(r) for pair in ranks for r in pair])).drop("__upto")
    upto = F.col("__before") + F.sum("occurrences").over(Window.partitionBy(key, "part").orderBy(value))
    ranked = counts.join(wanted, [key, "part"]).withColumn("__upto", upto).withColumn(
        "__before", F.col("__upto") - F.col("occurrences"))
    picked = ranked.groupBy(key).agg(
        F.max("__total").alias("__total"),
        *[F.max(F.when(holds(r), F.col(value))).alias(f"__{end}{i}")
          for i, pair in enumerate(ranks) for end, r in zip(("low", "high"), pair)])
    return picked.select(key, *[
        (F.col(f"__low{i}") + (h - F.floor(h)) * (F.col(f"__high{i}") - F.col(f"__low{i}"))).alias(name)
        for i, (h, name) in enumerate(zip(positions, names))])


def quartiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact (column_name, q1, median, q3) per numeric column, NULL and NaN ignored."""
    cols = list(columns or numeric_columns(df))
    return exact_quantiles(to_long(df, cols), [0.25, 0.5, 0.75], names=["q1", "median", "q3"])


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                     quartile_table: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    ``quartile_table`` (from ``quartiles``) lets several reports share one
    exact-quantile computation.
    """
    cols = list(columns or numeric_columns(df))
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = (quartile_table if quartile_table is not None else quartiles(df, cols)).select(
        "column_name", F.col("q1").alias("q25"), F.col("median").alias("q50"),
        F.col("q3").alias("q75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    full = names.join(stats, "column_name", "left").join(quart, "column_name", "left")
    return full.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                       "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                       "min", "q25", "q50", "q75", "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     names: Sequence[str] = ("q1", "median", "q3"),
                     accuracy: int = 10000) -> DataFrame:
    """Quantile sketch per column (rank error about 1/accuracy), bounded memory."""
    cols = list(columns or numeric_columns(df))
    aggs = [F.percentile_approx(_present(df, c).cast("double"), list(probabilities), accuracy)
            .alias(f"__p{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"__p{i}").getItem(j).alias(n) for j, n in enumerate(names)])
            for i, c in enumerate(cols)]
    return wide.select(_long_rows(rows))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair, over pairwise-complete rows.

    Each row is expanded in place into one (pair index, x, y) entry per
    unordered column pair, then a single grouped aggregate computes the
    co-moments per pair. The expansion never crosses a shuffle: partial aggregation
    reduces it to one row per pair and partition before the exchange.
    NULL when fewer than two complete rows or a column is constant over them.
    """
    cols = list(columns or numeric_columns(df))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    names = F.array(*[F.lit(c) for c in cols])
    first = F.array(*[F.lit(i + 1) for i, _ in pairs])
    second = F.array(*[F.lit(j + 1) for _, j in pairs])
    rows = df.select(F.array(*[_present(df, c).cast("double") for c in cols]).alias("v"),
                     F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("p"))
    long = rows.select(F.col("p"), F.element_at("v", F.element_at(first, F.col("p"))).alias("x"),
                       F.element_at("v", F.element_at(second, F.col("p"))).alias("y"))
    y, x = F.col("y"), F.col("x")
    stats = long.groupBy("p").agg(
        F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"))
    corr = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt("sxx") * F.sqrt("syy")))
    upper = stats.select(F.element_at(names, F.element_at(first, F.col("p"))).alias("column_a"),
                         F.element_at(names, F.element_at(second, F.col("p"))).alias("column_b"),
                         corr.alias("correlation"))
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "correlation")
    return upper.unionByName(lower)


def box_statistics(df: DataFrame, columns: Sequence[str] | None = None, whisker: float = 1.5,
                   quartile_table: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whisker`` IQR) and outlier counts."""
    cols = list(columns or numeric_columns(df))
    long = to_long(df, cols)
    quart = quartile_table if quartile_table is not None else quartiles(df, cols)
    fences = quart.select("column_name", "q1", "median", "q3",
                          (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.withColumns({"__lo": F.col("q1") - F.lit(whisker) * F.col("iqr"),
                                 "__hi": F.col("q3") + F.lit(whisker) * F.col("iqr")})
    # One fence row per column: a broadcast bounded by the column count.
    marked = long.join(F.broadcast(fences.select("column_name", "__lo", "__hi")), "column_name")
    inside = (F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi"))
    spans = marked.groupBy("column_name").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    full = names.join(fences, "column_name", "left").join(spans, "column_name", "left")
    return full.select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                       F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def profile_table(df: DataFrame, quartile_table: DataFrame | None = None) -> DataFrame:
    """One row per column: counts, distinct values and summary statistics."""
    base = column_profile(df)
    distinct = distinct_counts(df)
    numeric = describe_numeric(df, quartile_table=quartile_table).select(
        "column_name", "mean", "std", "min", F.col("q25").alias("q1"),
        F.col("q50").alias("median"), F.col("q75").alias("q3"), "max")
    full = base.join(distinct, "column_name").join(numeric, "column_name", "left")
    return full.select(
        F.col("position").cast("int").alias("position"), "column_name", "data_type", "row_count",
        "non_missing", (F.col("row_count") - F.col("non_missing")).alias("missing"),
        "distinct_count", "mean", "std", "min", "q1", "median", "q3", "max")


def top_k(df: DataFrame, by: str, k: int, tie_breaker: str, position: str = "position") -> DataFrame:
    """The ``k`` rows with the largest present ``by`` values, numbered 1..k.

    Planned as a TakeOrderedAndProject (per-partition top-k, then merge); the
    numbering window runs over the k survivors only.
    """
    from pyspark.sql import Window
    present = df.where(_present(df, by).isNotNull())
    top = present.orderBy(F.col(quote_name(by)).desc(), F.col(quote_name(tie_breaker)).asc()).limit(k)
    order = Window.orderBy(F.col(quote_name(by)).desc(), F.col(quote_name(tie_breaker)).asc())
    return top.select(F.row_number().over(order).cast("int").alias(position), *df.columns)
