"""Publishing several tables together, so that readers see all of the old ones or all of the new ones.

A version is a folder with one Parquet table per name. It counts from the moment a row about it stands in the
version log, which is written last and by a single commit. A job that fails before leaves what was published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_if_exists


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` below ``store`` and make them the current version; returns its name."""
    version = uuid.uuid4().hex[:12]
    for name, table in tables.items():
        table.write.parquet(f"{store}/{version}/{name}")
    log = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    log.coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return version


def current_version(spark: SparkSession, store: str) -> str | None:
    """The version published last, or None."""
    log = read_if_exists(spark, f"{store}/versions")
    return None if log is None else log.agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]


def read_published(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the current version."""
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"nothing is published in {store}")
    return spark.read.parquet(f"{store}/{version}/{name}")
