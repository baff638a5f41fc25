"""Estimates for every row that owe nothing to the row's own value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import quote_name

FOLDS = 5


def estimate_from_others(df: DataFrame, row_id: str, value: str, numbers: dict[str, Column], groups: dict[str, Column],
                         out: str, folds: int = FOLDS, places: int = 2048, penalty: float = 0.03) -> DataFrame:
    """``row_id``, ``value`` and ``out``, a positive estimate of ``value`` from rows that are like this one.

    Rows are dealt into folds by id. Each fold is estimated by a ridge regression of the logarithm of ``value`` on
    ``numbers`` and ``groups`` (text; a missing one is a group too), fitted on the positive values of all other folds, so
    a row's own value cannot reach its estimate. Features are hashed into ``places`` columns, which bounds the model
    whatever the number of groups. Estimates stay within the range of the values learned from; with nothing to learn
    from they are 1.
    """
    fold = F.pmod(F.xxhash64(row_id), F.lit(folds))
    rows = df.select(F.col(quote_name(row_id)).alias("id"), F.col(quote_name(value)).alias("value"), fold.alias("fold"),
                     *[F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"n_{k}") for k, c in numbers.items()],
                     *[F.coalesce(c.cast("string"), F.lit("")).alias(f"g_{k}") for k, c in groups.items()])
    hasher = FeatureHasher(inputCols=rows.columns[3:], outputCol="features", numFeatures=places)
    hashed = hasher.transform(rows).select("id", "value", "fold", "features", F.log(F.when(F.col("value") > 0, F.col("value"))).alias("label"))
    regression = LinearRegression(regParam=penalty, elasticNetParam=0.0, standardization=False)
    parts: list[DataFrame] = []
    spans = {row["fold"]: row for row in hashed.where("label is not null").groupBy("fold").agg(
        F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    for number in range(folds):
        others, own = hashed.where((F.col("fold") != number) & F.col("label").isNotNull()), hashed.where(F.col("fold") == number)
        known = [span for k, span in spans.items() if k != number]
        if not known:
            parts.append(own.select("id", "value", F.lit(1.0).alias(out)))
            continue
        low, high = min(span["low"] for span in known), max(span["high"] for span in known)
        found = regression.fit(others).transform(own)
        parts.append(found.select("id", "value", F.exp(F.greatest(F.lit(low), F.least(F.lit(high), "prediction"))).alias(out)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumnsRenamed({"id": row_id, "value": value})
