"""Removing repeated passages, found as runs of consecutive sentences or pieces of sentences.

Sentences of ``WINDOW`` words or more are split at words that their neighbourhood alone determines, so a passage is
split alike wherever it stands. Runs of pieces with at least twenty words are hashed. Runs found anywhere else
before, in the order of document ids, are cut out; the first place where a passage stands keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.texts import LOWER, mix, utf8, word_bounds, word_hashes

MIN_WORDS = 20
#: No piece is longer. A passage of MIN_WORDS + 2 * WINDOW - 1 words, here 51, holds a whole run wherever it stands.
WINDOW = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def sentence_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and first byte of each word.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, and at every line end.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(text)
    if not len(starts):
        return starts, starts
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    stops = np.isin(data[ends[:-1] - 1], list(b".!?")) | (lines[starts[1:]] > lines[ends[:-1]])
    return np.concatenate([[0], np.flatnonzero(stops) + 1]), starts


def pieces(text: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each piece, first word of each sentence, and first byte of each word.

    A piece starts with each sentence, and at the word with the least hash of every ``WINDOW`` words of one sentence.
    """
    first, starts = sentence_starts(text)
    if len(words) < WINDOW:
        return first, first, starts
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    windows = np.flatnonzero(sentence[:len(words) - WINDOW + 1] == sentence[WINDOW - 1:])
    least = windows + np.lib.stride_tricks.sliding_window_view(words, WINDOW)[windows].argmin(axis=1)
    return np.union1d(first, least), first, starts


def runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of the shortest long enough runs that start or end at each piece, in order.

    Both kinds together cover every piece of a repeated run, also when unlike text follows its last pieces.
    """
    bounds = np.append(first, len(words))
    numbers = np.arange(len(bounds))
    last = np.searchsorted(bounds, bounds + MIN_WORDS)
    start = np.searchsorted(bounds, bounds - MIN_WORDS, "right") - 1
    onward, back = last < len(bounds), start >= 0
    both = np.unique(np.concatenate([numbers[onward] * len(bounds) + last[onward], start[back] * len(bounds) + numbers[back]]))
    start, end = bounds[both // len(bounds)], bounds[both % len(bounds)]
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverses = np.cumprod(np.full(len(words), _INVERSE, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(mix(words) * powers))
    return mix((sums[end] - sums[start]) * inverses[start]), start, end


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, again = [np.empty(0, np.uint64)], [np.empty(0, bool)]
        for text in utf8(batch.column(1)):
            words = word_hashes(text.translate(LOWER))
            hashes, times = np.unique(runs(words, pieces(text, words)[0])[0], return_counts=True)
            found.append(hashes)
            again.append(times > 1)
        rows = np.repeat(np.arange(len(batch)), [len(hashes) for hashes in found[1:]])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(found).astype(np.int64)), batch.column(0).take(pa.array(rows)),
            pa.array(np.concatenate(again))], ["run", "id", "again"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, kept, removed = utf8(batch.column(1)), [], []
        for text, repeats in zip(texts, batch.column(2).to_pylist()):
            if not repeats:
                kept.append(text)
                removed.append((len(sentence_starts(text)[0]), 0))
                continue
            words = word_hashes(text.translate(LOWER))
            first, sentences, starts = pieces(text, words)
            hashes, one, end = runs(words, first)
            cut = np.zeros(len(words) + 1, int)
            # A run that only occurs again later in the same document stays where it comes first.
            known = {item["run"]: item["elsewhere"] for item in repeats}
            seen: dict[int, int] = {}
            for run, a, b in zip(hashes.astype(np.int64).tolist(), one.tolist(), end.tolist()):
                if run in known and (known[run] or a >= seen.setdefault(run, b)):
                    cut[a] += 1
                    cut[b] -= 1
            gone = np.cumsum(cut)[:-1] > 0
            bytes_at = [0, *starts[first[1:]].tolist(), len(text)]
            kept.append(b"".join(text[bytes_at[k]:bytes_at[k + 1]] for k in np.flatnonzero(~gone[first])))
            removed.append((len(sentences), int(np.logical_or.reduceat(gone, sentences).sum())))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array([n for n, _ in removed], pa.int64()),
            pa.array([n for _, n in removed], pa.int64())], ["id", "text", "n_sentences", "n_removed"])


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages that stand earlier in the same or in another document.

    Returns a row per input row: ``id_col``, ``text``, ``n_sentences`` and ``n_removed`` (sentences cut in whole or in
    part). The document with the smallest id keeps a passage. NULL texts become empty. Rows that repeat an id count as one document,
    so they keep each other's passages; rows with a NULL id come out unchanged.
    """
    scratch = Scratch(docs.sparkSession, "sentence-spans")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = scratch.keep(texts.where("id is not null").mapInArrow(_hashed_runs, f"run long, id {kind}, again boolean"))
    repeated = scratch.keep(found.groupBy("run").agg(F.count("*").alias("places"), F.max("again").alias("again"), F.min("id").alias("first_id"))
                            .where("places > 1 or again").select("run", "first_id"))
    later = found.join(repeated, "run").where("again or id > first_id")
    cuts = later.groupBy("id").agg(F.collect_set(F.struct("run", (F.col("id") > F.col("first_id")).alias("elsewhere"))).alias("repeats"))
    cut = texts.join(scratch.keep(cuts), "id", "left").select("id", "text", "repeats").mapInArrow(
        _cut, f"id {kind}, text string, n_sentences long, n_removed long")
    return cut.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return cut_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
