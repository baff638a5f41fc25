"""Exact deduplication with an extendible-hash index kept in shared files.

Every text gets a 64-bit key. A directory maps the leading bits of a key to a bucket: it starts with one
bucket and doubles while a bucket holds more text than its capacity, so each bucket owns one range of keys.
The task that owns a bucket chains the entries whose keys agree and compares their bytes; equal texts
become one index entry. Repeats within an Arrow batch are merged before any shuffle, so a text that a
third of the rows share reaches its owner as one entry per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.texts import SPACES, utf8

#: The directory never looks at more leading bits than this, which bounds it to 65,536 slots.
MAX_DEPTH = 16
BUCKET_BYTES = 64 << 20


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row its digest; the best row of each text in the batch also carries the text and its count."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids, chars = batch.column(0), pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
        bodies = [text.translate(None, SPACES) for text in utf8(batch.column(1))]
        digests = [hashlib.sha256(body).digest() for body in bodies]
        order = sorted(range(len(bodies)), key=lambda i: (-chars[i], ids[i].as_py() is None, ids[i].as_py() or 0))
        heads: dict[bytes, int] = {}
        copies = [0] * len(bodies)
        for i in order:
            copies[heads.setdefault(digests[i], i)] += 1
        yield pa.RecordBatch.from_arrays([
            ids,
            pa.array(range(row, row + len(bodies)), pa.int64()),
            pa.array([digest.hex() for digest in digests], pa.string()),
            pa.array([int.from_bytes(digest[:8], signed=True) for digest in digests], pa.int64()),
            pa.array(chars, pa.int64()),
            pa.array(copies, pa.int64()),
            pa.array([body if n else None for body, n in zip(bodies, copies)], pa.binary()),
        ], ["id", "row", "digest", "key", "chars", "copies", "body"])
        row += len(bodies)


def directory(weights: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each slot, given the bytes of text that fall in each slot (their number a power of two).

    A bucket above ``capacity`` splits in two by its next key bit until it fits or is a single slot.
    """
    owner, buckets, doubled = np.zeros(len(weights), np.int64), [(0, len(weights))], True
    while doubled:
        split = [[(low, high)] if high - low == 1 or weights[low:high].sum() <= capacity
                 else [(low, (low + high) // 2), ((low + high) // 2, high)] for low, high in buckets]
        doubled = any(len(parts) > 1 for parts in split)
        buckets = [part for parts in split for part in parts]
    for number, (low, high) in enumerate(buckets):
        owner[low:high] = number
    return owner


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Which row stays of every group of texts that are equal but for white space.

    Returns a row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. The row
    with the most characters stays, then the smallest id, then the first read; ids that are NULL come last.
    NULL texts count as empty, and all empty texts are equal. Rows that repeat an id are judged one by one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-index")
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    entries = scratch.keep(ids.mapInArrow(
        _entries, f"id {ids.schema['id'].dataType.simpleString()}, row long, digest string, key long, chars long, "
                  "copies long, body binary"))
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("slot")
    heads = entries.where("copies > 0")
    weights = np.zeros(1 << MAX_DEPTH, np.int64)
    for found in heads.groupBy(slot).agg(F.sum(F.octet_length("body")).alias("bytes")).toLocalIterator():
        weights[found["slot"]] = found["bytes"]
    # One row per slot, 65,536 at most, so it can be broadcast at any size of input.
    owners = _directory_table(spark, directory(weights, bucket_bytes))
    index = scratch.keep(
        heads.withColumn("slot", slot).join(F.broadcast(owners), "slot")
        .repartition("bucket")
        .groupBy("bucket", "key", "body")
        .agg(F.first("digest").alias("digest"), F.sum("copies").alias("group_size"),
             F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"), F.col("row"))).alias("best"))
        .select("bucket", "key", "digest", "group_size", F.col("best.id").alias("keep_id"),
                F.col("best.row").alias("keep_row")))
    return entries.select("id", "row", "digest").join(index, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def _directory_table(spark: SparkSession, owner: np.ndarray) -> DataFrame:
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ranges = spark.createDataFrame([(int(owner[a]), int(a), int(b) - 1) for a, b in
                                    zip(starts, [*starts[1:], len(owner)])], "bucket long, low long, high long")
    return ranges.select("bucket", F.explode(F.sequence("low", "high")).alias("slot"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without those that repeat another row's text (see exact_copies)."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    digest = F.sha2(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)
    found = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (digest == F.col("_kept_digest")))
    return found.dropDuplicates(["_kept_id", "_kept_digest"]).select(*docs.columns)


def documents_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
