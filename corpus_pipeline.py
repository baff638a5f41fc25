"""From raw documents to packed training batches, stage by stage.

Every stage takes the session, the rows that the stage before it kept, and the folder of the input tables.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.exact_dedup import drop_exact_copies
from quarry.llm.mixing import repeat_to_mix
from quarry.llm.packing import pack
from quarry.llm.pairwise_quality import CUT, fit_quality
from quarry.llm.signature_trees import keep_one_per_group
from quarry.llm.storage import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least as high as the threshold learned from the labelled ones."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score() >= CUT)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of similar texts."""
    return keep_one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents dropped or repeated until sources have the weights 5, 2 and 1 in turn."""
    return repeat_to_mix(docs, [5, 2, 1])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in batches of similar length."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_exact_copies),
    ("near-copy join", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing the rows between stages to shared files."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
