"""Packing texts into batches of similar length, with bucket boundaries that minimise padding.

A histogram of all lengths is small, because longer texts are cut at the maximum length. Dynamic programming
over it finds the best boundaries. Each bucket then fills batches up to a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import running_sums
from quarry.llm.storage import Scratch
from quarry.llm.texts import word_count

MAX_LENGTH = 4096
BUCKETS = 12
BATCH_TOKENS = 65_536


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, each one of ``lengths`` (ascending), that minimise total padding.

    A text is padded to the first boundary that is not below its length.
    """
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts)])
    # cost[j]: padded tokens of the j shortest lengths in the buckets so far.
    cost, choices = np.where(rows > 0, np.inf, 0.0), []
    for _ in range(min(buckets, len(lengths))):
        padded, choice = np.zeros(len(rows)), np.zeros(len(rows), int)
        for j in range(1, len(rows)):
            options = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]).astype(float)
            choice[j] = options.argmin()
            padded[j] = options[choice[j]]
        cost = padded
        choices.append(choice)
    found, j = [], len(lengths)
    for choice in reversed(choices):
        if j:
            found.append(int(lengths[j - 1]))
            j = choice[j]
    return found[::-1]


def pack(docs: DataFrame, size: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
         max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``id_col``, ``start`` and ``length`` (tokens of the piece inside its document), ``bucket_length``
    (its padded length), ``batch`` (numbered from 0 inside each bucket) and ``place`` in the batch. Texts
    longer than ``max_length`` give several pieces; NULL texts and those without tokens give none. Rows that
    repeat are packed as often as they occur, each at a random place of its own, so copies seldom share a batch.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    tokens = docs.select(F.col(id_col).alias("id"), (word_count(F.col(text_col)) if size is None else size).alias("tokens"))
    pieces = tokens.where("tokens > 0").select("id", "tokens", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(max_length).cast("long"))).alias("start"))
    rows = scratch.keep(pieces.select("id", "start", F.least(F.lit(max_length), F.col("tokens") - F.col("start")).alias("length"),
                                      F.xxhash64("start", F.monotonically_increasing_id()).alias("key")))
    histogram = rows.groupBy("length").count().orderBy("length").toPandas()
    bounds = bucket_boundaries(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.lit(None).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("length") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    placed = scratch.keep(rows.withColumns({"bucket_length": bucket, "one": F.lit(1)}))
    per_bucket = placed.select("bucket_length").distinct().withColumn(
        "rows_each", F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length"))))
    numbered = running_sums(placed, "bucket_length", "one", per_bucket)
    return numbered.select(F.col("id").alias(id_col), "start", "length", "bucket_length",
                           F.floor(F.col("before") / F.col("rows_each")).alias("batch"),
                           (F.col("before") % F.col("rows_each")).alias("place"))


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into batches, measured in words."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
