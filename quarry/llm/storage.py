"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.sources.tables import stage_table


class Scratch:
    """Tables that one operator writes once, reads back and may drop when they are superseded.

    Reading back written files cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the frame that reads it back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        stored = stage_table(df, path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for df in stored:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
