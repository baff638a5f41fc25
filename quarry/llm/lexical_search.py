"""Exact ranked search for words, with hashed maximum sketches that rule most documents out.

The index holds for every document its distinct terms, how often each occurs, and a sketch: terms are hashed to
places, and a place keeps the largest count among its terms. A score never falls when a count rises, so scoring
the places that a query's terms hash to gives an upper bound of the document's score for that query. A search
looks up all queries in a batch of sketches at once, then scores documents exactly in the order of falling
bounds, until the next bound cannot reach the best results found so far.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.texts import LOWER, utf8

#: Letters and digits of ASCII and everything beyond it; no byte below 128 is part of a longer character.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Places of a sketch for each distinct term; more places make bounds tighter and the index larger.
PLACES = 4
#: Text of all queries searched for in one pass, which bounds what is sent to every task.
PASS_BYTES = 1 << 20
#: Sketch cells and exact counts held at once by a task.
CELLS = 1 << 22
#: Documents scored exactly before the bounds are looked at again.
STEP = 64
#: A sketch keeps counts up to this one, which stands for any larger count.
MANY = 255


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, with A to Z in lower case."""
    return TERM.findall(text.translate(LOWER))


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for number, text in zip(batch.column(0), utf8(batch.column(1))):
            counted = Counter(terms(text))
            if not counted:
                continue
            counts = np.fromiter(counted.values(), np.int64, len(counted))
            width = 1 << (PLACES * len(counted) - 1).bit_length()
            sketch = np.zeros(width, np.uint8)
            np.maximum.at(sketch, np.fromiter(map(crc32, counted), np.int64, len(counted)) & (width - 1), np.minimum(counts, MANY).astype(np.uint8))
            for column, value in zip(columns, (number, int(counts.sum()), b" ".join(counted), counts.astype(np.uint32).tobytes(), sketch.tobytes())):
                column.append(value)
        yield pa.RecordBatch.from_arrays([
            pa.array([x.as_py() for x in columns[0]], batch.column(0).type), pa.array(columns[1], pa.int64()),
            *(pa.array(column, pa.binary()) for column in columns[2:])], ["id", "n_terms", "terms", "counts", "sketch"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A stored index of all texts that hold a term: ``id``, ``n_terms``, ``terms``, ``counts`` and ``sketch``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return Scratch(docs.sparkSession, "lexical-index").keep(
        rows.mapInArrow(_indexed, "id long, n_terms long, terms binary, counts binary, sketch binary"))


@dataclass(frozen=True)
class Queries:
    """The queries of a pass: their distinct terms, and all (query, term) entries behind one another."""

    vocabulary: dict[bytes, int]
    entries: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        found = [sorted({vocabulary.setdefault(term, len(vocabulary)) for term in query}) for query in texts]
        return cls(vocabulary, np.array([k for query in found for k in query], np.int64),
                   np.cumsum([0, *map(len, found)]))


def _frequencies(vocabulary: dict[bytes, int]):
    """In how many documents each term of the queries occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for held in batch.column(0).to_pylist():
                found[[vocabulary[term] for term in vocabulary.keys() & held.split(b" ")]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    return count


def impact(count: np.ndarray, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score: its weight, damped by its count and by the length of the document."""
    return weight * ((1_000_000_000 * count) // np.maximum(1, 1000 * count + 8 * length))


class _Best:
    """The best results so far, per query: scores and documents, best first."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries
        #: What a score must reach to enter; equal scores may still win by their id.
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = scores >= self.least[query]
        scores, ids = np.append(self.scores[query], scores[useful]), np.append(self.ids[query], ids[useful])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def _bounds(sketches: list[bytes], lengths: np.ndarray, queries: Queries, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The most that each document can score for each query."""
    bounds = np.empty((len(sketches), len(queries.starts) - 1), np.int64)
    widths = np.array([len(sketch) for sketch in sketches])
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        size = max(1, CELLS // (int(width) + 4 * len(queries.entries)))
        for start in range(0, len(same), size):
            part = same[start:start + size]
            sketch = np.frombuffer(b"".join([sketches[k] for k in part]), np.uint8).reshape(len(part), width)
            count = sketch[:, places & (width - 1)].astype(np.int64)
            # Counts without limit add a million times the weight at most.
            most = np.where(count < MANY, impact(count, weights, lengths[part, None]), 1_000_000 * weights)
            bounds[part] = np.add.reduceat(most[:, queries.entries], queries.starts[:-1], axis=1)
    return bounds


def _exact_counts(held: list[bytes], counts: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """How often each term of the queries occurs in each document."""
    table = np.zeros((len(held), len(vocabulary)), np.int32)
    for row, (words, numbers) in enumerate(zip(held, counts)):
        place = np.array([vocabulary.get(word, -1) for word in words.split(b" ")])
        known = place >= 0
        table[row, place[known]] = np.frombuffer(numbers, np.uint32)[known]
    return table


def _search(queries: Queries, weights: np.ndarray, documents: int, total: int, k: int):
    places = np.array([crc32(term) for term in queries.vocabulary], np.int64)
    size = max(STEP, CELLS // max(1, len(queries.vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.starts) - 1, k)
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                ids = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
                lengths = 10 + (90 * batch.column(1).to_numpy() * documents) // total
                bounds = _bounds(batch.column(4).to_pylist(), lengths, queries, places, weights)
                hopeful = np.flatnonzero((bounds >= best.least).any(axis=1))
                if not len(hopeful):
                    continue
                held = batch.take(pa.array(hopeful))
                ids, lengths, bounds = ids[hopeful], lengths[hopeful], bounds[hopeful]
                counts = _exact_counts(held.column(2).to_pylist(), held.column(3).to_pylist(), queries.vocabulary)
                for query, (first, end) in enumerate(zip(queries.starts, queries.starts[1:])):
                    used, bound = queries.entries[first:end], bounds[:, query]
                    waiting = np.flatnonzero(bound >= best.least[query])
                    waiting = waiting[np.argsort(-bound[waiting], kind="stable")]
                    for place in range(0, len(waiting), STEP):
                        rows = waiting[place:place + STEP]
                        if bound[rows[0]] < best.least[query]:
                            break
                        found = impact(counts[rows[:, None], used].astype(np.int64), weights[used], lengths[rows, None])
                        best.add(query, found.sum(axis=1), ids[rows])
        sizes = [len(ids) for ids in best.ids]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(best.ids)),
            pa.array(np.concatenate(best.scores))], ["query", "id", "score"])

    return search


def search(index: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text",
           id_name: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of an index for every query.

    Returns ``query_id``, ``rank`` (from 1), ``id_name`` and ``score``, for scores above 0 only. A term weighs more the
    fewer documents hold it, and counts once per query; its count in a document counts less and less, and
    less in long documents. Equal scores are ranked by document id, NULL ids last.

    Rows that repeat a query's id are one query with the terms of all of them. NULL or empty queries, and an empty
    index, give no rows. Documents that repeat an id are ranked one by one.
    """
    spark, scratch = index.sparkSession, Scratch(index.sparkSession, "lexical-search")
    documents, total = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).cast("string").alias("text"))
    length = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = length // PASS_BYTES + 1
    parts = []
    for turn in range(passes):
        taken = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).toArrow()
        grouped: dict = {}
        for item, text in zip(taken["item"].to_pylist(), utf8(taken["text"].combine_chunks())):
            if found := terms(text):
                grouped.setdefault(item, []).extend(found)
        if not grouped or not total:
            continue
        block = Queries.of(list(grouped.values()))
        frequency = np.zeros(len(block.vocabulary), np.int64)
        counted = index.select("terms").mapInArrow(_frequencies(block.vocabulary), "term long, n long")
        held = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        frequency[held["term"].to_numpy()] = held["n"].to_numpy()
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
        weights[frequency == 0] = 0
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = index.mapInArrow(_search(block, weights, documents, total, k), "query long, id long, score long").withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(grouped)), "item": pa.array(list(grouped), taken["item"].type)}))
        parts.append(scratch.keep(ranked.join(F.broadcast(names), "query").select(
            F.col("item").alias(query_id), F.col("rank").cast("int"),
            F.nullif("id", F.lit(int(np.iinfo(np.int64).max))).alias(id_name), "score")))
    if not parts:
        return asked.where("false").select(F.col("item").alias(query_id), F.lit(1).alias("rank"),
                                           F.lit(0).cast("long").alias(id_name), F.lit(0).cast("long").alias("score"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, the first places to look for leaked test questions."""
    return search(build_index(spark.read.parquet(f"{tables_dir}/documents.parquet")),
                  spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
