"""Finding credentials in text: a broad scan for key-like strings, then a random forest against false alarms.

The scan takes every long run of the characters that keys are made of. The forest judges a candidate by its
length, the changes between kinds of characters, how much of it consists of everyday word parts, the path
it comes from and the words before it. It learns from findings that somebody has labelled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
#: Frequent words and word parts of four languages, three letters or longer.
WORD_PARTS = ["the", "and", "ing", "tion", "that", "for", "with", "this", "from", "ent", "her", "ion", "ment", "ous",
              "der", "die", "und", "sch", "ein", "ung", "lich", "keit", "ver", "les", "des", "que", "eau", "aux", "elle",
              "por", "los", "las", "del", "ado", "ción", "mente", "est", "ter", "ers", "men", "con", "pro", "com"]
SECRET_WORDS = r"(?i)(?:key|token|secret|passw|pwd|auth|bearer|credential)"
DUMMY_WORDS = r"(?i)(?:example|sample|dummy|fake|test|mock|fixture|placeholder)"
FEATURES = ["length", "changes", "digits", "variety", "word_share", "dummy_path", "secret_near", "dummy_near", "assigned"]
#: Labelled findings used for fitting, at most.
SAMPLE_ROWS = 50_000


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: Column | None = None) -> DataFrame:
    """Every key-like string of every text with its features.

    Returns ``id_col``, ``word_no`` (the place of its word in the text), ``match_no`` (its place among such strings of
    the word), ``candidate``, ``path`` and the columns of ``FEATURES``. NULL and empty texts have no candidates; a NULL path
    counts as an empty one.
    """
    words = docs.select(F.col(id_col).alias("_id"), (F.lit(None) if path is None else path).cast("string").alias("path"),
                        F.split(F.col(text_col), r"[\x20\x09-\x0D]+").alias("_words"))
    place = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda k: F.regexp_like(F.get("_words", k), F.lit(KEY)))
    near = F.array_join(F.slice("_words", F.greatest(F.lit(1), F.col("word_no") - 2), F.least(F.lit(3), F.col("word_no"))), " ")
    found = words.where(F.size("_words") > 0).select("*", F.explode(place).alias("word_no")).select(
        "_id", "path", "word_no", F.get("_words", F.col("word_no")).alias("_word"),
        F.when(F.col("word_no") > 0, near).otherwise("").alias("_near")).select(
        "_id", "path", "word_no", "_near", F.regexp_extract_all("_word", F.lit(KEY), F.lit(0)).alias("_keys"), F.split("_word", KEY).alias("_gaps"))
    # Of its own word, a candidate sees what stands around it, back to the candidate before, which may be its name.
    around = F.transform("_keys", lambda key, k: F.struct(key.alias("candidate"), F.concat(
        F.coalesce(F.get("_keys", k - 1), F.lit("")), F.get("_gaps", k), key, F.get("_gaps", k + 1)).alias("_word")))
    found = found.select("_id", "path", "word_no", "_near", F.posexplode(around).alias("match_no", "_match")).select(
        "_id", "path", "word_no", "_near", "match_no", "_match.*")
    length, kinds = F.length("candidate"), F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.col("candidate"), "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    rest = F.regexp_replace(F.lower("candidate"), "|".join(sorted(WORD_PARTS, key=len, reverse=True)), "")
    measured = {
        "length": length, "changes": (F.length(kinds) - 1) / length,
        "digits": F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length,
        "variety": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "word_share": 1 - F.length(rest) / length,
        "dummy_path": F.regexp_like(F.coalesce("path", F.lit("")), F.lit(DUMMY_WORDS)),
        "secret_near": F.regexp_like(F.concat_ws(" ", "_near", "_word"), F.lit(SECRET_WORDS)),
        "dummy_near": F.regexp_like(F.col("_near"), F.lit(DUMMY_WORDS)),
        "assigned": F.regexp_like(F.concat_ws(" ", "_near", "_word"), F.lit(r"[=:]\s*[\"']?" + KEY))}
    return found.select(F.col("_id").alias(id_col), "word_no", "match_no", "candidate", "path", *[
        column.cast("double").alias(name) for name, column in measured.items()])


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 6, sample_rows: int = SAMPLE_ROWS) -> PipelineModel | None:
    """A random forest from ``findings``: rows of ``candidates`` with ``is_secret`` (boolean; NULL rows are left out).

    At most ``sample_rows`` findings of each kind are used, picked by hash, so that rare secrets count too.
    Without any finding there is no forest, and the result is None.
    """
    order = F.xxhash64("candidate", "word_no", "match_no")
    kinds = [findings.where(F.col("is_secret") == kind).orderBy(order).limit(sample_rows) for kind in (True, False)]
    rows = kinds[0].union(kinds[1]).select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, model: PipelineModel | None, id_col: str = "doc_id", text_col: str = "text",
                 path: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of every text with the forest's verdict.

    Returns ``id_col``, ``word_no``, ``match_no``, ``candidate``, ``probability`` and ``is_secret``. Rows that repeat are
    scanned each on their own. Without a forest nothing speaks against a candidate, so each has the probability 1.
    """
    found = candidates(docs, id_col, text_col, path)
    if model is None:
        scored, chance = found, F.lit(1.0)
    else:
        scored, chance = model.transform(found), F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select(id_col, "word_no", "match_no", "candidate", chance.alias("probability"), (chance >= threshold).alias("is_secret"))
