"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import Block, mine_hard_negatives, top_in_windows

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score string, rank string"


def vectors(count=700, width=12):
    """Clustered vectors with ties, repeated vectors, a zero vector and rows that take no part."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, width))
    rows = []
    for k in range(count):
        label = int(rng.integers(0, 5))
        vector = np.round(centres[label] + rng.normal(size=width), 1) if k % 9 else np.round(centres[0], 1)
        rows.append((k, label, [float(x) for x in vector], None, "x", None))
    rows[20] = (20, 1, [0.0] * width, None, "x", None)
    rows[30] = (30, 1, rows[31][2][:5], None, "x", None)  # shorter than the others
    odd = [None, [math.nan] * width, [math.inf] * width, [None] * width]
    rows += [(count + k, 1, vector, None, None, None) for k, vector in enumerate(odd)]
    return [*rows, (None, 1, rows[0][2], None, None, None), (count + 9, None, rows[0][2], None, None, None), rows[40]]


def plain(rows, anchors, positives=5, negatives=10):
    known = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    result = set()
    for anchor in filter(anchors, known):
        label, vector = known[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, its) for k, (its, other) in known.items() if k != anchor)
        for ps, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fits = [(-ns, k) for ns, k, its in scored if its != label and 30 * -ps <= 100 * -ns <= 90 * -ps]
            result |= {(anchor, positive, rank, k, -ps, ns) for rank, (ns, k) in enumerate(fits[:negatives], 1)}
    return result


@pytest.mark.parametrize("per_pass", [4096, 9])
def test_hard_negatives_equal_a_search_over_all_pairs(spark, per_pass):
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, anchors_per_pass=per_pass)
    got = [tuple(row) for row in found.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == plain(rows, lambda k: k % 20 == 0)


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    block = Block.of(np.arange(5000), np.zeros(5000), rng.integers(-99, 99, (5000, 2)))
    anchor = np.array([3, -2])
    read = 0
    for fresh, _, most in block.scored(anchor):
        read += len(fresh)
        if read > 100:
            break
    assert read < 1000 and most < (block.vectors @ anchor).max()
    low, high = np.array([-10**9]), np.array([400])
    (rows, scores), = top_in_windows(block, anchor, np.ones(5000, bool), low, high, 7)
    every = block.vectors @ anchor
    best = sorted((-s, k) for k, s in enumerate(every.tolist()) if s <= 400)[:7]
    assert [(-s, k) for s, k in zip(scores.tolist(), rows.tolist())] == best


def test_without_anchors_or_rows_the_result_is_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(vectors(50), SCHEMA), F.lit(False)).count() == 0
