"""Ranked search against plain scoring of every document, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np

from quarry.llm import lexical_search
from quarry.llm.lexical_search import build_index, search

DOCS = "doc_id long, text string, score long, rank int, item_id string"


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(docs, items, k=10):
    counted = {number: Counter(plain_terms(text)) for number, text in docs if plain_terms(text)}
    n, total = len(counted), sum(sum(c.values()) for c in counted.values())
    frequency = Counter(term for c in counted.values() for term in c)
    result = set()
    for item, text in items:
        scores = []
        for number, c in counted.items():
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(plain_terms(text)) if c[t])
            if score > 0:
                scores.append((-score, number))
        result |= {(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:k], 1)}
    return result


def made_up():
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(900)] + ["Été", "日本", "A1", "x_y"]
    chances = 1 / np.arange(1, len(words) + 1)
    draw = lambda size: " ".join(rng.choice(words, size, p=chances / chances.sum()))
    docs = [(k, draw(int(rng.integers(1, 300)))) for k in range(400)]
    docs += [(400, None), (401, ""), (402, "- _ !"), (403, "w0 " * 3000 + "W1"), (404, docs[5][1]), (405, docs[5][1])]
    items = [(k, draw(int(rng.integers(1, 40)))) for k in range(30)]
    return docs, [*items, (30, None), (31, "?"), (32, "unheard"), (33, docs[5][1]), (34, "w0 W0 w0")]


def results(df):
    return [tuple(row) for row in df.select("item_id", "rank", "doc_id", "score").collect()]


def test_results_equal_plain_scoring_in_one_pass_or_many(spark, monkeypatch):
    docs, items = made_up()
    index = build_index(spark.createDataFrame([(*row, None, None, "x") for row in docs], DOCS).repartition(3))
    asked = spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, doc_id string")
    expected = plain(docs, items)
    found = results(search(index, asked))
    assert len(found) == len(expected) and set(found) == expected
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 900)
    monkeypatch.setattr(lexical_search, "CELLS", 5000)
    assert set(results(search(index, asked))) == expected


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (8, "c")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "a"), (1, "a"), (1, "c")], "item_id long, text string")
    found = results(search(build_index(docs), asked))
    assert [row[:3] for row in found if row[0] is None] == [(None, 1, 7), (None, 2, 7), (None, 3, None)]
    assert [row[2] for row in found if row[0] == 1] == [8, 7, 7, None]


def test_without_documents_or_queries_the_result_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(none), asked).count() == 0
    assert search(build_index(none.union(asked)), asked.where("false")).count() == 0


def test_a_sketch_never_bounds_a_score_too_low(spark):
    docs, items = made_up()
    rows = build_index(spark.createDataFrame(docs, "doc_id long, text string")).toArrow().combine_chunks()
    queries = lexical_search.Queries.of([plain for _, text in items if (plain := lexical_search.terms((text or "").encode()))])
    weights = np.arange(1, len(queries.vocabulary) + 1)
    lengths = rows["n_terms"].to_numpy()
    places = np.array([lexical_search.crc32(term) for term in queries.vocabulary])
    bounds = lexical_search._bounds(rows["sketch"].to_pylist(), lengths, queries, places, weights)
    counts = lexical_search._exact_counts(rows["terms"].to_pylist(), rows["counts"].to_pylist(), queries.vocabulary)
    exact = lexical_search.impact(counts.astype(np.int64), weights, lengths[:, None])
    for query, (a, b) in enumerate(zip(queries.starts, queries.starts[1:])):
        scores = exact[:, queries.entries[a:b]].sum(axis=1)
        assert (bounds[:, query] >= scores).all()
