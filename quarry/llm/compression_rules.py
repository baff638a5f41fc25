"""Quality rules from compression ratios: repetitive text shrinks too well, noise hardly at all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.llm.texts import utf8, window_hashes, word_hashes

#: Lowest and highest ratio of plain to compressed bytes, from a number of bytes on, for texts of unknown kind: the
#: 0.5 % and 99.5 % quantiles of 34,000 good texts in four languages, less 10 % and plus 30 %, as other prose with a small
#: vocabulary shrinks more. Below 100 bytes a ratio says little. ``fit_bands`` finds closer limits for one corpus.
BANDS = [(0, 0.0, 4.0), (100, 0.86, 2.54), (200, 1.12, 2.52), (400, 1.29, 2.47), (800, 1.48, 2.67),
         (1600, 1.66, 2.81), (3200, 1.79, 2.96), (6400, 1.91, 3.08), (12800, 2.01, 3.21),
         (25600, 2.10, 3.29), (51200, 2.15, 3.31)]
#: Limits that are fitted to a corpus lie this share outside the same quantiles of its good texts.
MARGIN = 0.05
#: A band with fewer good texts keeps its limits for texts of unknown kind.
FITTING_TEXTS = 200
CHUNK_BYTES = 4096
#: A text fails when more than this share of its chunks lie outside the limits for their length.
CHUNK_SHARE = 0.25
SYMBOLS = b"#*$%&|<>"

_COUNTS, _RATIOS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], ["whole_ratio", "bad_chunks"]
_RESULT = StructType([*(StructField(name, LongType()) for name in _COUNTS),
                      *(StructField(name, DoubleType()) for name in _RATIOS)])


def band(size: int, bands: list[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """The lowest and highest ratio allowed for ``size`` bytes."""
    return next((low, high) for start, low, high in reversed(bands) if size >= start)


def ratio(text: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(text) / len(compressor.compress(text)) if text else 1.0


def measure(text: bytes, compressor: zstandard.ZstdCompressor, bands: list[tuple[int, float, float]] = BANDS) -> dict[str, float]:
    """Counts and compression ratios of one whole text (see judge_texts)."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = word_hashes(text)
    _, place, times = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
    repeated, covered = times[place] > 1, np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(repeated)] |= repeated
    lines = [line for line in text.split(b"\n") if line.strip()]
    # The last piece joins the chunk before it when it is less than half a chunk.
    starts = range(0, max(1, len(text) - CHUNK_BYTES // 2), CHUNK_BYTES)
    chunks = [text[a:a + CHUNK_BYTES] for a in starts[:-1]] + [text[starts[-1]:]]
    outside = [not low <= ratio(chunk, compressor) <= high for chunk in chunks for low, high in [band(len(chunk), bands)]]
    spaces = counts[9:14].sum() + counts[32]
    return {"n_words": len(words), "word_chars": len(text) - counts[128:192].sum() - spaces,
            "n_symbols": counts[list(SYMBOLS)].sum(), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": covered.sum(), "whole_ratio": ratio(text, compressor),
            "bad_chunks": sum(outside) / len(chunks)}


def text_measures(bands: list[tuple[int, float, float]]):
    @F.arrow_udf(_RESULT)
    def measures(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        return pa.array([measure(text, compressor, bands) for text in utf8(texts)], to_arrow_type(_RESULT))

    return measures


@F.arrow_udf(DoubleType())
def text_ratio(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=3)
    return pa.array([ratio(text, compressor) for text in utf8(texts)], pa.float64())


def fit_bands(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[int, float, float]]:
    """``BANDS`` with the limits that suit the good texts of ``docs``, whose ids ``good`` holds."""
    start = F.lit(0)
    for least, _, _ in BANDS:
        start = F.when(F.octet_length(text_col) >= least, least).otherwise(start)
    # Ratios are joined to the good ids, not texts, which would all be shuffled.
    ratios = docs.select(id_col, start.alias("start"), text_ratio(F.col(text_col)).alias("ratio"))
    found = ratios.join(good, id_col, "left_semi").where("start > 0").groupBy("start").agg(
        F.count("*").alias("texts"), F.percentile_approx("ratio", [0.005, 0.995]).alias("limits"))
    fitted = {row["start"]: row["limits"] for row in found.collect() if row["texts"] >= FITTING_TEXTS}
    return [(least, fitted[least][0] * (1 - MARGIN), fitted[least][1] * (1 + MARGIN)) if least in fitted else (least, low, high)
            for least, low, high in BANDS]


def _outside(ratio_col: Column, size: Column, bands: list[tuple[int, float, float]]) -> Column:
    verdict = F.lit(False)
    for start, low, high in bands:
        verdict = F.when(size >= start, ~ratio_col.between(low, high)).otherwise(verdict)
    return verdict


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bands: list[tuple[int, float, float]] = BANDS) -> DataFrame:
    """Counts, compression ratios and a verdict per row.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words inside three-word windows that occur again),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept`` and ``whole_ratio``,
    ``bad_chunks``. A text is kept if the base rules pass it, its ratio as a whole lies in the band for its
    length, and so do enough of its fixed chunks. NULL counts as the empty text, which fails.
    """
    measured = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).alias("_size"),
                           text_measures(bands)(F.col(text_col)).alias("_m"))
    failed = (F.col("_m.n_words") < 50) | (100 * F.col("_m.n_repeat_words") > 50 * F.col("_m.n_words"))
    passed = ~_outside(F.col("_m.whole_ratio"), F.col("_size"), bands) & (F.col("_m.bad_chunks") <= CHUNK_SHARE)
    return measured.select(id_col, "_m.n_words", "_m.word_chars", "_m.n_symbols", "_m.n_dup_lines",
                           "_m.n_repeat_words", failed.alias("base_failed"), (~failed & passed).alias("kept"),
                           "_m.whole_ratio", "_m.bad_chunks")


def documents_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compression rules over all documents, with limits from those labelled good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return judge_texts(docs, bands=fit_bands(docs, good))
