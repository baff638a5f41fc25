"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``): the smallest node it reaches.

    Returns ``node`` and ``component``. Every round links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones; the longest path to a root shrinks each time. Both sides of every
    join are written tables, so adaptive execution can split the links of a node that a third of the graph
    hangs on. Edges with a NULL end and loops are ignored; no edges give an empty result.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.keep(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while not _is_flat(links):
        ends = links.union(links.select("to", "node")).groupBy("node").agg(F.min("to").alias("low"))
        lowest = scratch.keep(ends.select(F.col("node").alias("to"), F.least("node", "low").alias("low")))
        large = scratch.keep(links.join(lowest, "to").select("node", F.col("low").alias("to")))
        parents = scratch.keep(large.groupBy("node").agg(F.min("to").alias("low")))
        small = large.join(parents, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        contracted = scratch.keep(small.union(parents.select("node", "low")).distinct())
        scratch.drop(links, lowest, large, parents)
        links = contracted
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)


def _is_flat(links: DataFrame) -> bool:
    """Whether every node has one link at most, and no node that others link to has one."""
    up, down = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")), links.select("to", F.lit(0), F.lit(1))
    ends = up.union(down).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").isEmpty()
