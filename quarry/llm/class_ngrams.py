"""Scoring texts with a class-based bigram model.

Every word belongs to a class. A text's probability is the product, over its words, of the chance that one
class follows another and the chance of the word within its class. Classes come from exchange clustering:
words move to the class that makes the corpus likeliest, given the classes around them, until few move.
The frequent words move one by one; all others move in groups that share their last letters. So the tables
sent to every task have a fixed size, while the counts of all words stay in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.texts import LOWER, mix, utf8, word_bounds, word_hashes

CLASSES = 48
#: Words whose counts go to every task; the counts of the others are joined.
COMMON_WORDS = 200_000
#: Of those, the words that move between classes one by one.
MOVING_WORDS = 20_000
ENDINGS = 4096
ROUNDS = 8

#: Units are the moving words, then the endings, then the end of a text, which has the last class to itself.
_ENDING_UNITS = MOVING_WORDS
_END = MOVING_WORDS + ENDINGS


def endings(text: bytes) -> np.ndarray:
    """The group of each word by its last three bytes."""
    data, (starts, ends) = np.frombuffer(text, np.uint8), word_bounds(text)
    code = np.zeros(len(ends), np.uint64)
    for back in (1, 2, 3):
        code = code * np.uint64(257) + np.where(ends - back >= starts, data[np.maximum(ends - back, 0)] + 1, 0).astype(np.uint64)
    return (mix(code) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text in utf8(batch.column(0)):
            text = text.translate(LOWER)
            found[0].append(word_hashes(text))
            found[1].append(endings(text))
        words, first, counts = np.unique(np.concatenate(found[0]), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(np.concatenate(found[1])[first]),
                                          pa.array(counts)], ["word", "ending", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """Common words in order of their hash: counts, and units (their own number, or that of their ending)."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit and count of every word of ``text``, and the hashes of the words that are not common."""
        text = text.translate(LOWER)
        hashed, units = word_hashes(text), _ENDING_UNITS + endings(text)
        if not len(self.words):
            return units, np.zeros(len(units), np.int64), hashed
        place = np.minimum(np.searchsorted(self.words, hashed), len(self.words) - 1)
        common = self.words[place] == hashed
        return np.where(common, self.units[place], units), np.where(common, self.counts[place], 0), hashed[~common]


def _numbered(vocabulary: Vocabulary):
    """Per row: its units, what the common words add to the unigram sums, and the rare words."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            units, sums, known, rare = [], [], [], []
            for text in utf8(batch.column(1)):
                unit, counts, others = vocabulary.look_up(text)
                counts = counts[counts > 0]
                units.append(unit.astype(np.int32))
                sums.append(float(np.log10(counts + 0.5).sum()))
                known.append(len(counts))
                rare.append(others.astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(units)), pa.int64()), batch.column(0), batch.column(2),
                pa.array(units, pa.list_(pa.int32())), pa.array(sums, pa.float64()), pa.array(known, pa.int64()),
                pa.array(rare, pa.list_(pa.int64()))], ["row", "id", "held_out", "units", "common_sum", "n_common", "rare"])
            row += len(units)

    return number


def _sequences(column: pa.Array) -> np.ndarray:
    """All texts of a batch behind one another, each after an end and the last followed by one."""
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    return np.append(np.insert(values, offsets[:-1], _END), _END)


def _neighbours(classes: np.ndarray, count: int):
    """For every unit, how often each class stands before and after it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (_END + 1) * 2 * count
        table = np.zeros(size, np.int64)
        for batch in batches:
            units = _sequences(batch.column(0)).astype(np.int64)
            table += np.bincount(units[1:] * (2 * count) + classes[units[:-1]], minlength=size)
            table += np.bincount(units[:-1] * (2 * count) + count + classes[units[1:]], minlength=size)
        table = table.reshape(-1, 2 * count)
        unit, side = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(side), pa.array(table[unit, side])], ["unit", "side", "n"])

    return tally


def exchange(sides: np.ndarray, classes: np.ndarray, count: int, movable: np.ndarray) -> np.ndarray:
    """Move each unit to the class in which its neighbours make it likeliest, all other units staying.

    ``sides`` holds per unit how often each class stands before (first half) and after it. The last class is
    that of the text end, and nothing else may join it.
    """
    before, after = sides[:, :count].astype(float), sides[:, count:].astype(float)
    pairs = np.zeros((count, count))
    np.add.at(pairs, classes, after)
    pairs += 0.1
    joint = np.log(pairs / pairs.sum())
    gain = (before @ (joint - np.log(pairs.sum(axis=0) / pairs.sum())[None, :])
            + after @ (joint - np.log(pairs.sum(axis=1) / pairs.sum())[:, None]).T)
    best = gain[:, :-1].argmax(axis=1)
    better = movable & (gain[np.arange(len(gain)), best] > gain[np.arange(len(gain)), classes] + 1e-9)
    return np.where(better, best, classes)


def _tallied(units: DataFrame, classes: np.ndarray, count: int) -> np.ndarray:
    # At most one number per unit, side and class reaches the driver, whatever the size of the corpus.
    counted = units.mapInArrow(_neighbours(classes, count), "unit long, side long, n long")
    found = counted.groupBy("unit", "side").agg(F.sum("n").alias("n")).toArrow()
    sides = np.zeros((len(classes), 2 * count), np.int64)
    sides[found["unit"].to_numpy(), found["side"].to_numpy()] = found["n"].to_numpy()
    return sides


def cluster_units(units: DataFrame, totals: np.ndarray, count: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units and the final neighbour counts; ``units`` has one column, the units of each text.

    The most frequent units start in a class each and the rest together. In every round one half of the units
    may move, so that two units cannot keep swapping places.
    """
    classes = np.full(len(totals), count - 2)
    classes[np.argsort(-totals, kind="stable")[:count - 2]] = np.arange(count - 2)
    classes[_END] = count - 1
    for turn in range(rounds):
        half = (np.arange(len(totals)) + turn) % 2 == 0 if turn else np.ones(len(totals), bool)
        half[_END] = False
        classes = exchange(_tallied(units, classes, count), classes, count, half)
    return classes, _tallied(units, classes, count)


def _transitions(classes: np.ndarray, steps: np.ndarray, spread: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = [classes[np.concatenate([[_END], units, [_END]]).astype(np.int64)]
                    for units in (x.values.to_numpy(zero_copy_only=False) for x in batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(p) - 1 for p in path], pa.int64()),
                pa.array([float((steps[p[:-1], p[1:]] - spread[p[1:]]).sum()) for p in path], pa.float64())],
                ["row", "n_tokens", "class_sum"])

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    Returns a row per input row: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a unigram model with 0.5 added to every count) and ``score`` (the class
    model, with the same smoothing inside each class). Words are lower-cased from A to Z; one end token
    follows every text. NULL texts are empty and hold the end alone. Without training rows both scores
    still exist, with every token unseen.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "class-ngrams")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = texts.where(~F.col("held_out"))
    ends = train.count()
    counts = scratch.keep(train.select("text").mapInArrow(_count_words, "word long, ending long, n long")
                          .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    hashed, ending, often = (top[name].to_numpy() for name in ("word", "ending", "n"))
    units = np.where(np.arange(len(top)) < MOVING_WORDS, np.arange(len(top)), _ENDING_UNITS + ending)
    order = np.argsort(hashed.astype(np.uint64))
    vocabulary = Vocabulary(hashed.astype(np.uint64)[order], often[order], units[order])

    kind = texts.schema["id"].dataType.simpleString()
    numbered = scratch.keep(texts.select("id", "text", "held_out").mapInArrow(
        _numbered(vocabulary), f"row long, id {kind}, held_out boolean, units array<int>, common_sum double, n_common long, rare array<long>"))

    # Tokens and distinct words per unit: the common words that move on their own, then all others by ending.
    often, ending = often[:MOVING_WORDS], _ENDING_UNITS + ending[:MOVING_WORDS]
    tokens, kinds = np.zeros(_END + 1, np.int64), np.zeros(_END + 1, np.int64)
    tokens[:len(often)], kinds[:len(often)] = often, 1
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toLocalIterator():
        tokens[_ENDING_UNITS + row["ending"]], kinds[_ENDING_UNITS + row["ending"]] = row["n"], row["words"]
    np.subtract.at(tokens, ending, often)
    np.subtract.at(kinds, ending, 1)
    tokens[_END], kinds[_END] = ends, min(ends, 1)

    classes, sides = cluster_units(numbered.where(~F.col("held_out")).select("units"), tokens)
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, sides[:, CLASSES:].astype(float))
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    steps = np.log10((pairs + 5 * share) / (pairs.sum(axis=1, keepdims=True) + 5))
    spread = np.log10(np.bincount(classes, tokens, CLASSES) + 0.5 * (np.bincount(classes, kinds, CLASSES) + 1))
    scored = numbered.select("row", "units").mapInArrow(_transitions(classes, steps, spread), "row long, n_tokens long, class_sum double")

    rare = numbered.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 0.5)).alias("rare_sum"), F.count("*").alias("n_rare"))
    total, distinct = int(tokens.sum()), int(kinds.sum())
    base = float(np.log10(total + 0.5 * (distinct + 1)))
    unseen, end = float(np.log10(0.5)), float(np.log10(ends + 0.5))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)
    # What the counts of the tokens add to either score.
    weight = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + F.lit(end) + (
        F.col("n_tokens") - 1 - F.col("n_common") - F.coalesce("n_rare", F.lit(0))) * F.lit(unseen)
    return numbered.select("row", "id", "held_out", "common_sum", "n_common").join(scored, "row").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * F.lit(base)).alias("base_score"), (weight + F.col("class_sum")).alias("score"))


def documents_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of all documents, learned from four fifths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
