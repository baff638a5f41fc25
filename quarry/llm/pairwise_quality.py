"""A quality score learned from pairs: a good text should score above a bad one.

The Bradley-Terry model gives the chance that one text beats another as the logistic function of the
difference of their scores. Scores are weighted sums of counts taken from the whole text, so the weights
come from a logistic loss on differences of features. The threshold is the quantile of the training scores
that matches the share of bad texts. Every labelled text takes part in both: tasks pair the texts of one group
each and add up their losses, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm.storage import Scratch
from quarry.llm.texts import utf8
from quarry.operators.cleaning import renumber_rows

#: Texts of the commoner kind in a group, about, and how many of the rarer kind they meet (all, if there are fewer).
GROUP_ROWS, RARE_ROWS = 5_000, 500
PAIRS_PER_TEXT = 20
#: The score at the threshold between rejected and accepted texts.
CUT = 0.3

_LETTERS_UPPER, _LETTERS_LOWER = slice(65, 91), slice(97, 123)
_SYMBOLS = list(b"#*$%&<>=@^~_{}[]\\")


def features(text: bytes) -> np.ndarray:
    """Shares and rates that tell prose from junk; all are bounded, and the empty text gives zeros."""
    words = text.split()
    if not words:
        return np.zeros(12)
    counts, n = np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper, lower = counts[_LETTERS_UPPER].sum(), counts[_LETTERS_LOWER].sum()
    distinct = len(set(words))
    following = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return np.array([
        1.0,
        min(1.0, counts[_SYMBOLS].sum() / n),
        min(1.0, counts[124] / n),
        min(1.0, counts[33] / n),
        min(1.0, (counts[44] + counts[46]) / n),
        upper / max(1, upper + lower),
        counts[48:58].sum() / len(text),
        min(1.0, len(text) / n / 20),
        # Longer texts repeat more words by chance, so the share counts against a slowly falling norm.
        min(1.0, distinct / n**0.85),
        1.0 - following,
        1.0 - len(set(lines)) / len(lines),
        min(1.0, np.log10(n) / 5),
    ])


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(text) for text in utf8(texts)], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted model, and the raw score at its threshold."""

    weights: np.ndarray
    cut: float

    def score(self, text_col: str = "text") -> Column:
        """A score from 0 to 1 for every text, ``CUT`` at the threshold; NULL counts as the empty text."""
        weights, shift = self.weights, np.log(CUT / (1 - CUT)) - self.cut

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            raw = np.array([features(text) @ weights for text in utf8(texts)], float) + shift
            return pa.array(1 / (1 + np.exp(-np.clip(raw, -500, 500))))

        return scored(F.col(text_col))


def pair_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """The labelled ``rows`` (quality, features, key) in groups of bounded size, one array of texts per group.

    Every row is in a group. When one kind is so rare that groups would lack it, its rows are in several.
    """
    rare = min(counts, key=counts.get)
    groups = -(-counts[1 - rare] // GROUP_ROWS)
    places = min(groups, -(-RARE_ROWS * groups // counts[rare]))
    shifts = F.sequence(F.lit(0), F.when(F.col("quality") == rare, places - 1).otherwise(0))
    dealt = rows.select(F.struct("quality", "features").alias("text"),
                        F.explode(F.transform(shifts, lambda k: F.pmod(F.pmod("key", F.lit(groups)) + k, F.lit(groups)))).alias("group"))
    return dealt.groupBy("group").agg(F.sort_array(F.collect_list("text")).alias("texts"))


def differences(texts: pa.StructArray) -> np.ndarray:
    """Features of a good text less those of a bad one, for pairs within a group.

    Every text takes part in about ``PAIRS_PER_TEXT`` pairs, whatever the ratio of good to bad.
    """
    marks = texts.field("quality").to_numpy(zero_copy_only=False)
    table = texts.field("features").flatten().to_numpy().reshape(len(marks), -1)
    good, bad = table[marks == 1], table[marks == 0]
    if not len(good) or not len(bad):
        return table[:0]
    rounds = np.random.default_rng(7)
    count = PAIRS_PER_TEXT * max(len(good), len(bad))
    better = np.resize(rounds.permutation(len(good)), count)
    return good[better] - bad[rounds.integers(0, len(bad), count)]


def fit_pairs(groups: DataFrame, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss over the pairs of all groups (Newton steps)."""
    size = len(features(b""))
    weights = np.zeros(size)
    for _ in range(25):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            count, slope, curve = 0, np.zeros(size), np.zeros((size, size))
            for difference in (differences(group.values) for batch in batches for group in batch["texts"]):
                lost = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
                count += len(difference)
                slope -= difference.T @ lost
                curve += (difference * (lost * (1 - lost))[:, None]).T @ difference
            yield pa.RecordBatch.from_pydict({"sums": [[count, *slope, *curve.ravel()]]})

        found = np.sum([row.sums for row in groups.select("texts").mapInArrow(sums, "sums array<double>").collect()], axis=0)
        slope = ridge * weights + found[1:size + 1] / found[0]
        curve = found[size + 1:].reshape(size, size) / found[0] + ridge * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 20)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    Rows with NULL in either column of ``labels`` are left out. Unless both kinds are present, all texts get the same
    score, just above the threshold.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    scratch = Scratch(docs.sparkSession, "quality")
    # Features are a few numbers a text, so the join moves no texts.
    described = docs.select("doc_id", text_features(F.col("text")).alias("features"))
    rows = scratch.keep(described.join(marked, "doc_id").select("quality", "features", F.xxhash64("doc_id").alias("key")))
    counts = {0: 0, 1: 0} | {row.quality: row["count"] for row in rows.groupBy("quality").count().collect()}
    if not counts[0] or not counts[1]:
        return QualityModel(np.zeros(len(features(b""))), -1e-9)
    weights = fit_pairs(scratch.keep(pair_groups(rows, counts)))

    @F.arrow_udf("double")
    def raw(found: pa.Array) -> pa.Array:
        return pa.array([np.array(row) @ weights for row in found.to_pylist()], pa.float64())

    ranked = renumber_rows(rows.select(raw("features").alias("score")), ["score"], "place")
    beside = ranked.where(F.col("place").between(counts[0] - 1, counts[0]))
    return QualityModel(weights, beside.agg(F.avg("score")).first()[0])


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the rows that fitting must not see."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def documents_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out()))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))
