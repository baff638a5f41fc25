"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are its nearest rows of the same label. Hard negatives are rows of other labels that
score a little below a positive: near enough to teach something, but not so near that they are likely
mislabelled. Tasks take the rows in blocks (Arrow batches). For each dimension, a block lists its rows in order of
that component. A search reads all lists from the end that the anchor's sign favours, scores each new row in full,
and stops once no row further down can enter any of its results.

Anchors are taken in passes of a fixed number, so what is sent to every task has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch

SCALE = 256
ANCHORS_PER_PASS = 4096
#: Rows read from every list before the first check of the threshold; each further step reads twice as many.
FIRST_STEP = 16


@dataclass(frozen=True)
class Block:
    """Rows of one block: ids, labels, integer vectors, and per dimension the row order by rising component."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        return cls(ids, labels, vectors, np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))

    def scored(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Sorted access in growing steps: rows not met before, their scores, and the most an unmet row can score."""
        used = np.flatnonzero(anchor)
        falling = np.where((anchor[used] > 0)[:, None], self.order[used, ::-1], self.order[used])
        met, depth, step, count = np.zeros(len(self.ids), bool), 0, FIRST_STEP, len(self.ids)
        while depth < count and len(used):
            deeper = min(count, depth + step)
            fresh = np.zeros(count, bool)
            fresh[falling[:, depth:deeper]] = True
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            last = self.vectors[falling[:, deeper - 1], used]
            yield fresh, self.vectors[fresh] @ anchor, int(last @ anchor[used])
            depth, step = deeper, 2 * step
        rest = np.flatnonzero(~met)
        if len(rest):  # an anchor of zeros has no list to read; every row scores 0
            yield rest, self.vectors[rest] @ anchor, np.iinfo(np.int64).min


def top_in_windows(block: Block, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
                   k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the rows and scores of its ``k`` best ``allowed`` rows (equal scores by id).

    Reading stops when the most that an unmet row can score lies strictly below the kth score of each window,
    or below the window itself.
    """
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for fresh, found, most in block.scored(anchor):
        useful = allowed[fresh] & (found >= low.min(initial=np.iinfo(np.int64).max))
        rows, scores = np.concatenate([rows, fresh[useful]]), np.concatenate([scores, found[useful]])
        order = np.lexsort((block.ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        # Scores fall, so each window is one run of them.
        first, end = np.searchsorted(-scores, -high, "left"), np.searchsorted(-scores, -low, "right")
        full = end - first >= k
        kth = np.where(full, scores[np.minimum(first + k, len(scores)) - 1] if len(scores) else 0, low)
        if (most < kth)[low <= high].all():
            break
    return [(rows[a:min(b, a + k)], scores[a:min(b, a + k)]) for a, b in zip(first, end)] if len(block.ids) else []


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows of equal length; missing trailing components are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _fitted(anchors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(anchors, ((0, 0), (0, max(0, width - anchors.shape[1]))))[:, :width]


def _search(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list[tuple[np.ndarray, np.ndarray]],
            same_label: bool, k: int):
    """Per block the best rows for every window of every anchor of a pass."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Block.of(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
            fitted = _fitted(vectors, block.vectors.shape[1])
            found: list[tuple] = []
            for number, (low, high) in enumerate(windows):
                allowed = (block.labels == labels[number]) == same_label
                if same_label:
                    allowed &= block.ids != ids[number]
                if not len(low):
                    continue
                for window, (rows, scores) in enumerate(top_in_windows(block, fitted[number], allowed, low, high, k)):
                    found.append((np.full(len(rows), number), np.full(len(rows), window), block.ids[rows], scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                                 ["anchor", "window", "id", "score"])

    return search


def _best(rows: DataFrame, search, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, "anchor long, window long, id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90, anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """The best rows of other labels that score between two shares of a positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, all of them integers, for the rows where ``is_anchor`` holds and each of their nearest
    ``positives`` rows of the same label. A score is the inner product of both vectors, each component x taken
    as floor(256 * x); a shorter vector counts as filled up with zeros. Equal scores are ranked by id.

    Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part. Rows that
    repeat an id are one row, that of the smallest label and vector. An empty table gives an empty result.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "hard-negatives")
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = scratch.keep(usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE))))
    repeated = whole.groupBy("id").count().where("count > 1").select("id")
    single = whole.join(repeated, "id", "left_anti").unionByName(
        whole.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", "row.*"))
    searched = scratch.keep(single.select("id", "label", "vector", "is_anchor"))
    chosen, searched = searched.where("is_anchor"), searched.drop("is_anchor")
    passes = max(1, -(-chosen.count() // anchors_per_pass))
    parts = []
    for turn in range(passes):
        # About anchors_per_pass rows, whatever the size of the table.
        taken = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        if not taken.num_rows:
            continue
        ids, labels = (taken[name].to_numpy() for name in ("id", "label"))
        vectors = _matrix(taken["vector"].combine_chunks())
        everything = [(np.array([np.iinfo(np.int64).min + 1]), np.array([np.iinfo(np.int64).max]))] * len(ids)
        near = _best(searched, _search(ids, labels, vectors, everything, True, positives), positives).toArrow()
        near = near.sort_by([("anchor", "ascending"), ("rank", "ascending")])
        owner, positive, score = (near[name].to_numpy() for name in ("anchor", "id", "score"))
        starts = np.searchsorted(owner, np.arange(len(ids) + 1))
        # 100 * negative lies between both shares, so the bounds round inwards.
        low, high = -(-low_percent * score // 100), high_percent * score // 100
        windows = [(low[a:b], high[a:b]) for a, b in zip(starts, starts[1:])]
        found = _best(searched, _search(ids, labels, vectors, windows, False, negatives), negatives)
        names = spark.createDataFrame(pa.table({
            "anchor": owner, "window": np.arange(len(owner)) - starts[owner], "anchor_id": ids[owner],
            "positive_id": positive, "positive_score": score}))
        parts.append(scratch.keep(found.join(F.broadcast(names), ["anchor", "window"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result

