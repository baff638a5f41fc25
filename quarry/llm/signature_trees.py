"""Jaccard join of word n-grams by signature trees, reduced to its connected groups.

Two stages lose no link between similar texts. First, texts are routed: minima of random hashes over a
text's shingles form band keys, and texts that share a key, directly or through others, form a cluster.
Then the texts of a cluster meet in signature trees: each node holds the OR of the token bitmaps below it
and their range of sizes, and a dual traversal drops every pair of nodes whose largest possible overlap is
too small. What is left is compared exactly. Pairs already connected need no comparison, so groups of near
copies cost about one comparison per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import Scratch
from quarry.llm.texts import LOWER, mix, utf8, window_hashes, word_hashes

WORDS = 5
PERCENT = 80
#: Keys per text and hashes per key. Two texts at 80 % similarity share no key with a chance of
#: (1 - 0.8^4)^50, about 4 in 10^12, and any closer pair with a smaller one.
BANDS, ROWS = 50, 4
#: Shingles that one tree holds; larger clusters are split into trees that are joined pair by pair.
TREE_SHINGLES = 2_000_000

_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words; a shorter text is one run."""
    hashed = word_hashes(text.translate(LOWER))
    return np.unique(window_hashes(hashed, min(words, len(hashed)))) if len(hashed) else hashed


def set_key(values: np.ndarray) -> int:
    """A 64-bit key that equal shingle sets share."""
    both = np.bitwise_xor.reduce(mix(values), keepdims=True) + values.sum(keepdims=True)
    return int(mix(both)[0].astype(np.int64))


def band_keys(values: np.ndarray) -> np.ndarray:
    """The routing keys of a shingle set."""
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(values), 4096):
        lowest = np.minimum(lowest, (values[start:start + 4096, None] * _FACTORS).min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.astype(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in utf8(batch.column(1))]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], ["id", "n_shingles", "node", "bands"])


class SignatureTree:
    """A binary tree over shingle sets: level 0 holds the sets, each higher node covers two below it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        bits = 1 << max(6, int(2 * sizes.max() - 1).bit_length())
        bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, values in enumerate(sets):
            place = values & np.uint64(bits - 1)
            np.bitwise_or.at(bitmaps[row], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        # A set has more shingles than set bits where several fall on one bit; they may all be shared.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            bitmaps, low, hidden = (np.concatenate([x, x[-1:]]) if len(x) % 2 else x for x in self.levels[-1])
            self.levels.append((bitmaps[::2] | bitmaps[1::2], np.minimum(low[::2], low[1::2]), np.maximum(hidden[::2], hidden[1::2])))

    def candidates(self, percent: int, groups: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of sets that may reach the similarity and whose ``groups`` differ when they are reached."""
        waiting = [(len(self.levels) - 1, np.zeros((1, 2), np.int64))]
        while waiting:
            level, pairs = waiting.pop()
            bitmaps, low, hidden = self.levels[level]
            width = max(1, (1 << 22) // bitmaps.shape[1] // 8)
            if len(pairs) > width:
                waiting += [(level, pairs[a:a + width]) for a in range(0, len(pairs), width)]
                continue
            one, two = pairs.T
            if level == 0:
                apart = groups[one] != groups[two]
                one, two = one[apart], two[apart]
            overlap = np.bitwise_count(bitmaps[one] & bitmaps[two]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[one], hidden[two])
            # Similar sets share at least this part of the larger set, and of both sizes together.
            possible = (100 * overlap >= percent * np.maximum(low[one], low[two])) & (
                (100 + percent) * overlap >= percent * (low[one] + low[two]))
            one, two = one[possible], two[possible]
            if level == 0:
                yield from zip(one.tolist(), two.tolist())
                continue
            below = np.concatenate([np.stack([2 * one + a, 2 * two + b], axis=1) for a in (0, 1) for b in (0, 1)])
            last = len(self.levels[level - 1][1])
            below = below[(below[:, 1] < last) & (below[:, 0] < last)]
            keep = below[:, 0] < below[:, 1] if level == 1 else below[:, 0] <= below[:, 1]
            waiting.append((level - 1, below[keep]))


def grouped(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """A number per set, equal for sets that similar pairs connect, directly or through others."""
    groups = np.arange(len(sets))
    for one, two in SignatureTree(sets).candidates(percent, groups):
        if groups[one] != groups[two]:
            shared = len(np.intersect1d(sets[one], sets[two], assume_unique=True))
            if 100 * shared >= percent * (len(sets[one]) + len(sets[two]) - shared):
                groups[groups == groups[two]] = groups[one]
    return groups


def _join_tree(table: pa.Table) -> pa.Table:
    """Links between the texts of one group; texts whose rows repeat an id with another text drop out."""
    found = {}
    for node, text in zip(table["node"].to_pylist(), utf8(table["text"].combine_chunks())):
        if node not in found and set_key(values := shingles(text)) == node:
            found[node] = values
    # Neighbours in the order of size and smallest hash are likely copies, which keeps node bitmaps sparse.
    nodes = sorted(found, key=lambda node: (len(found[node]).bit_length(), found[node][0], node))
    groups = grouped([found[node] for node in nodes]) if nodes else np.empty(0, int)
    # Every text links to the smallest of its group, which leaves little to contract.
    smallest: dict[int, int] = {}
    for node, group in zip(nodes, groups.tolist()):
        smallest[group] = min(node, smallest.get(group, node))
    links = [(node, smallest[group]) for node, group in zip(nodes, groups.tolist()) if node != smallest[group]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _tree_groups(members: DataFrame, scratch: Scratch, tree_shingles: int) -> DataFrame:
    """The trees in which each text of a cluster takes part.

    Texts meet others of at most twice their size, rounded to powers of two; one just above a power of two
    also joins the smaller group. A group with too many shingles is dealt into parts, and each pair of parts
    has a tree of its own.
    """
    level = F.floor(F.log2(F.col("n_shingles") + 0.5)).cast("int")
    smaller = 4 * F.col("n_shingles") <= 5 * F.pow(F.lit(2.0), level)
    placed = scratch.keep(members.withColumn("level", F.explode(
        F.when(smaller, F.array(level, level - 1)).otherwise(F.array(level)))))
    groups = scratch.keep(placed.groupBy("cluster", "level").agg(
        F.ceil(F.sum("n_shingles") / tree_shingles).alias("parts"), F.count("*").alias("texts")).where("texts > 1"))
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return placed.join(groups, ["cluster", "level"]).select("*", part.alias("part"), other.alias("other")).select(
        "id", "node", "cluster", "level", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tree_shingles: int = TREE_SHINGLES) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of 80 % or more between their five-word shingles.

    Returns a row per input row: ``id_col`` (an integer), ``n_shingles`` and ``component_id``, the smallest
    id in its group. Texts that are NULL, empty or without words are linked with nothing. Rows that repeat
    an id stand for one document with several texts; rows with a NULL id get a NULL component unless a
    similar text has an id.
    """
    scratch = Scratch(docs.sparkSession, "signature-trees")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = scratch.keep(texts.mapInArrow(_summaries, "id long, n_shingles long, node long, bands array<long>"))
    keys = sets.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = scratch.keep(keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                          .where("first < last").select("band", "first"))
    routes = keys.join(shared, "band").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    clusters = connected_components(routes)
    owners = scratch.keep(sets.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles")))
    members = clusters.withColumnRenamed("component", "cluster").join(owners, "node")
    trees = scratch.keep(_tree_groups(members, scratch, tree_shingles))
    # The list of members grows with the corpus, so it is merged with the texts and never broadcast.
    links = scratch.keep(texts.join(trees.hint("merge"), "id").groupBy("cluster", "level", "part", "other").applyInArrow(_join_tree, "a long, b long"))
    same_id = sets.where("node is not null").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b and id is not null")
    components = connected_components(links.union(same_id.select("a", "b")))
    placed = owners.join(components, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = scratch.keep(placed.join(smallest, "component").select("node", "component_id"))
    return sets.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that have the smallest id of their group of similar texts.

    Rows that share an id, or have none, cannot be told apart, so they stay or go together: those without an id stay
    as soon as one of them is unlike every text that has an id.
    """
    kept = similar_groups(docs, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(
        F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi")


def documents_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
