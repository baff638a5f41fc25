"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A task cuts its texts into words by the tokenizer's pattern and encodes each new word once. All new words form one
table of tokens by position, at first one token per byte. A recursive query joins neighbouring tokens with the merge
table and contracts the pair of lowest rank in every word, the leftmost first, until no pair can merge. Decoding
joins token ids with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, letters, numbers, other signs, and white space; one space belongs to the word after it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a worker remembers before it starts afresh.
KNOWN_WORDS = 600_000
#: Bytes of new words, or tokens to decode, in one query. The recursion keeps the rows of all its rounds.
QUERY_ROWS = 100_000

# Equal pairs of one word merge together, as if one after the other: of pairs that overlap, every second one. That
# needs merges that cannot make an earlier pair possible; those that can ("alone") go one at a time.
MERGE = """
WITH RECURSIVE tokens AS (
  SELECT word, place, size, id, true AS open FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT t.word, t.place, t.size, t.id, next.size AS more, rank, alone
     FROM tokens t LEFT JOIN tokens next ON next.place = t.place + t.size AND next.open
     LEFT JOIN merges ON first = t.id AND second = next.id WHERE t.open),
   lowest AS (SELECT word, min((rank << 32) | place) AS best FROM pairs GROUP BY word),
   marked AS MATERIALIZED (
     SELECT pairs.*, best, rank = best >> 32 AND (NOT alone OR place = best & 4294967295) AS hit
     FROM pairs JOIN lowest USING (word)),
   hits AS (
     SELECT place, place + size AS other, row_number() OVER inorder AS n,
       coalesce(lag(place + size) OVER inorder = place, false) AS touches
     FROM marked WHERE hit WINDOW inorder AS (ORDER BY place)),
   turns AS (SELECT place, other, n - max(CASE WHEN NOT touches THEN n END) OVER (ORDER BY n) AS turn FROM hits),
   merged AS MATERIALIZED (SELECT place, other FROM turns WHERE turn % 2 = 0)
   SELECT word, place, CASE WHEN other IS NULL THEN size ELSE size + more END,
     CASE WHEN other IS NULL THEN id ELSE rank END, best IS NOT NULL
   FROM marked LEFT JOIN merged USING (place) WHERE place NOT IN (SELECT other FROM merged))
)
SELECT word, list(id ORDER BY place) AS ids FROM tokens WHERE NOT open GROUP BY word ORDER BY word
"""

JOIN_BYTES = """
SELECT row, string_agg(piece, '' ORDER BY place) AS text FROM tokens JOIN vocabulary USING (id) GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def stand_ins() -> dict[int, str]:
    """Characters that ``regex`` and the tokenizer library class differently, with one that both class as the latter does.

    Both follow Unicode, but not the same version of it.
    """
    everything = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, 0x110000)]))
    table = {}
    for kind, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        probe = tiktoken.Encoding("probe", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs, ours = set(bytes(probe.encode_ordinary(everything)).decode()), set(regex.findall(kind, everything))
        table |= {ord(c): "!" for c in ours - theirs if ord(c) not in table} | {ord(c): example for c in theirs - ours}
    return table


class Encoder:
    """Encodes texts by a vocabulary and remembers the tokens of words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, newer: dict[int, str]):
        self.ranks, self.pattern, self.newer = ranks, regex.compile(pattern), newer
        self.is_newer = np.zeros(0x110000, bool)
        self.is_newer[list(newer)] = True
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = np.array([(first, second, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                          if (first := ranks.get(token[:cut])) is not None and (second := ranks.get(token[cut:])) is not None],
                         np.int64).reshape(-1, 3)
        # Tokens that are part of a token of lower rank.
        early = np.concatenate([pairs[pairs[:, 2] < pairs[:, k], k] for k in (0, 1)])
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.register("pairs", pa.table({
            "first": pairs[:, 0], "second": pairs[:, 1], "rank": pairs[:, 2], "alone": np.isin(pairs[:, 2], early)}))
        self.database.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        self.forget()

    def forget(self) -> None:
        """Keep only the words that are a token themselves."""
        self.known: dict[str, int] = {}
        for token, rank in self.ranks.items():
            try:
                self.known[token.decode()] = len(self.known)
            except UnicodeDecodeError:
                continue
        self.ids = [np.array([self.ranks[word.encode()] for word in self.known], np.int32)]
        self.sizes = [np.ones(len(self.known), np.int64)]

    def words(self, text: str) -> list[str]:
        if not text.isascii() and self.is_newer[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return [text[slice(*found.span())] for found in self.pattern.finditer(text.translate(self.newer))]
        return self.pattern.findall(text)

    def learn(self, words: list[str]) -> None:
        """Find the tokens of new words, which stand last among the known ones."""
        encoded = [word.encode() for word in words]
        part = np.cumsum([len(word) for word in encoded]) // QUERY_ROWS
        for number in np.unique(part):
            start, end = np.searchsorted(part, [number, number + 1])
            sizes = np.array([len(word) for word in encoded[start:end]])
            word = np.repeat(np.arange(len(sizes)), sizes)
            self.database.register("symbols", pa.table({
                "word": word, "place": np.arange(len(word)) + word,  # a gap between words keeps them apart
                "size": np.ones(len(word), np.int64), "id": self.single[np.frombuffer(b"".join(encoded[start:end]), np.uint8)]}))
            found = self.database.sql(MERGE).to_arrow_table()["ids"].combine_chunks()
            self.ids.append(found.flatten().to_numpy().astype(np.int32))
            self.sizes.append(found.value_lengths().to_numpy().astype(np.int64))

    def encode(self, texts: list[str]) -> pa.Array:
        """The token ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        known, before = self.known, len(self.known)
        split = [np.array([known.setdefault(word, len(known)) for word in self.words(text)], np.int64) for text in texts]
        if len(known) > before:
            self.learn(list(islice(known, before, None)))
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        starts, lists = np.cumsum(self.sizes[0]) - self.sizes[0], []
        for place in split:
            sizes = self.sizes[0][place]
            lists.append(self.ids[0][np.repeat(starts[place] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())])
        return pa.array(lists, pa.list_(pa.int32()))


#: Of this worker process, by vocabulary and pattern; a worker runs many tasks.
_encoders: dict[tuple[int, str], Encoder] = {}


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """The token ids of every text: ``id_col`` and ``ids`` (array of int), a row per input row.

    ``ranks`` must hold all single bytes. No text is taken for a special token. NULL and empty texts have no
    tokens. A word of n bytes can take as many rounds as it has merges, so words of many thousand letters are slow.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    newer, key = stand_ins(), (hash(frozenset(ranks.items())), pattern)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(ranks, pattern, newer)
        for batch in batches:
            ids = _encoders[key].encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that lists of token ids stand for: ``id_col``, ``ids`` and ``decoded`` (binary), a row per input row.

    A cut list may end inside a character, so the result is bytes, not text. NULL and empty lists give no bytes;
    ids that are NULL or not in the vocabulary add none.
    """
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # Latin-1 has one character for each byte.
        database.register("pieces", pa.table({"id": list(ranks.values()), "piece": [token.decode("latin-1") for token in ranks]}))
        database.execute("CREATE TABLE vocabulary AS SELECT * FROM pieces")
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_numpy()
            texts, part = [b""] * len(sizes), np.cumsum(sizes) // QUERY_ROWS
            for number in np.unique(part):
                start, end = np.searchsorted(part, [number, number + 1])
                ids = batch.column(1).slice(start, end - start).flatten()
                database.register("tokens", pa.table({
                    "row": np.repeat(np.arange(start, end), sizes[start:end]), "place": np.arange(len(ids)), "id": ids}))
                found = database.sql(JOIN_BYTES).to_arrow_table()
                for row, text in zip(found["row"].to_pylist(), found["text"].to_pylist()):
                    texts[row] = text.encode("latin-1")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    return rows.mapInArrow(decoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary"
                           ).withColumnRenamed("id", id_col)


def documents_encoded(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids of all documents and of the texts that decoding gives back.

    The vocabulary is ``ranks_path`` or the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
