import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, slot string, anchor int"


def brute_force(rows, is_anchor, positives, negatives, window):
    """Every anchor against every row, in plain Python."""
    usable = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, v, label in usable:
        if not is_anchor(i):
            continue
        scored = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable]
        near = sorted({(s, j) for s, j, other in scored if other == label and j != i})[:positives]
        far = sorted({(s, j) for s, j, other in scored if other != label})
        for p, j in near:
            hits = [(s, k) for s, k in far if window[0] * -p <= 100 * -s <= window[1] * -p][:negatives]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(hits, 1)]
    return sorted(out)


def random_rows(rng, count, dims=6, labels=3):
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0, rng.random()]) for _ in range(dims)], rng.randrange(labels), 1, "x", 2)
            for i in range(count)]
    odd = [(1001, None, 1), (1002, [0.5, None], 1), (1003, [float("nan")] * dims, 0), (1004, [float("inf")] * dims, 0), (1010, [1.0] * dims, None),
           (None, [1.0] * dims, 1), (1020, [], 1), (1030, [0.5], 2), (1040, [1.0] * (dims + 2), 0), (1040, [1.0] * (dims + 2), 1)]
    return rows + [(*r, 1, "x", 2) for r in odd] + rows[:20]


@pytest.mark.parametrize("per_pass", [1000, 7])
def test_equals_brute_force(spark, per_pass):
    rows = random_rows(random.Random(5), 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, 4, 6, (30, 90), per_pass)
    got = sorted(tuple(r) for r in found.collect())
    assert got == brute_force(rows, lambda i: i % 10 == 0, 4, 6, (30, 90))
    assert len(got) > 300


def test_scores_beyond_floats_stay_exact():
    big = hard_negatives.scores(np.array([[2.0 ** 40, 1.0]]), np.array([[2.0 ** 20, 1.0], [2.0 ** 40, 0.0]]))
    assert big.tolist() == [[2 ** 60 + 1, 2 ** 63 - 1]]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect() == []


def test_one_label_holding_most_rows(spark):
    rows = [(i, [1.0, i / 900], 0 if i % 3 else 1, 1, "x", 2) for i in range(900)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda i: i % 100 == 0, 5, 10, (30, 90))
