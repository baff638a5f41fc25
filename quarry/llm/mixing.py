"""Mixing sources to target weights by cutting randomly ordered documents at exact token budgets.

Every document gets a random but repeatable key. Within its source, documents lie in order of that key;
the key range is cut in slices, so that prefix sums come from one small sum per slice and a running sum
inside each slice. No task ever holds a whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import running_sums
from quarry.llm.storage import Scratch
from quarry.llm.texts import word_count

MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weight: Column, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target tokens per source: ``sizes`` (source, source_size) with a column ``target``.

    All sources together get as many tokens as they have. A source gets its share by weight, but at most
    ``max_epochs`` times its size; what it cannot use goes to the others by weight. Windows over all
    sources are safe here, as ``sizes`` has one row per source.
    """
    weighted = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    # Sources that reach their cap first come first; the level is the tokens per unit of weight once
    # all sources before this one are full. The first source below its cap fixes the level for all.
    filled = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighted.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    return levelled.withColumn("_shared", F.first(fits, ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "source", "source_size",
        F.least("_cap", F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_cap"))).alias("target"))


def ranked_weights(weights: list[float]) -> Column:
    """Weights dealt to the sources in order of their names (NULL last), over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def mix_sources(docs: DataFrame, weights: list[float], size: Column | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", seed: int = 17,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many tokens of each document a mix takes so that every source meets its target exactly.

    Returns per row: ``id_col``, ``size``, ``source_size``, ``target`` and ``taken``. A source is taken whole
    as often as its target allows; the rest comes from its first documents in random order, the last of
    them in part. Rows with a NULL source form a source of their own. Empty texts have size 0 and add
    nothing. Ids need not be unique; rows that tie in every respect share alike.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        (word_count(F.col(text_col)) if size is None else size).alias("size"))
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), F.col("id").cast("string"), "size"))
    rows = Scratch(docs.sparkSession, "mix").keep(keyed)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), ranked_weights(weights), max_epochs)
    placed = running_sums(rows, "source", "size", targets)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long") - F.col("before")
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", (
        epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))


def repeat_to_mix(docs: DataFrame, weights: list[float], id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it.

    A document taken in part counts as a whole one from half of its tokens on. Documents without tokens
    cannot move a source towards its target and stay once.
    """
    share = F.coalesce(F.try_divide("taken", "size"), F.lit(1.0))
    copies = mix_sources(docs, weights, id_col=id_col, **options).groupBy(F.col(id_col).alias("_mixed_id")).agg(
        F.max(F.floor(share + 0.5)).cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mixed_id")))
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), [5, 2, 1])
