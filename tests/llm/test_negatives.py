"""Hard negatives, against scores of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tideway.llm import negatives

SCHEMA = "vec_id long, label string, embedding array<float>, rank string"


def all_pairs(rows, is_anchor, positives=5, most=5, least=80):
    vectors = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, _, v, _ in rows}
    labels = {i: label for i, label, _, _ in rows}
    out = []
    for a in filter(is_anchor, vectors):
        score = {i: int(v @ vectors[a]) for i, v in vectors.items() if i != a and len(v) == len(vectors[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:most])]
    return sorted(out)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    rng = random.Random(5)
    rows = [(k - 50, rng.choice("abc"), [rng.gauss(0.5, 0.4) for _ in range(4)], "x") for k in range(300)]
    # Many equal vectors, so that ranks depend on ids alone; one label with a single row; another length.
    rows += [(1000 + k, rng.choice("ab"), [0.5, 0.5, 0.5, 0.5], "x") for k in range(80)]
    rows += [(2000, "alone", [1.0, 1.0, 1.0, 1.0], "x"), *((3000 + k, "ab"[k % 2], [1.0, 0.1 * k], "x") for k in range(8))]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0)
    few = negatives.hard_negatives(df, F.col("vec_id") == 1000, positives=2, negatives=1, least=95)
    assert sorted(map(tuple, few.collect())) == all_pairs(rows, lambda i: i == 1000, 2, 1, 95)


def test_odd_rows_take_no_part(spark):
    good = [(0, "a", [1.0, 0.0], "x"), (1, "a", [0.9, 0.0], "x"), (2, "b", [0.8, 0.0], "x")]
    inf = float("inf")
    bad = [(None, "b", [0.9, 0.0], "x"), (3, None, [0.9, 0.0], "x"), (4, "b", None, "x"), (5, "b", [None, 1.0], "x")]
    bad += [(6, "b", [inf, 1.0], "x"), (7, "b", [float("nan"), 1.0], "x"), (8, "b", [], "x"), good[1], good[2]]
    found = negatives.hard_negatives(spark.createDataFrame(good + bad, SCHEMA), F.lit(True))
    assert [tuple(r) for r in found.collect() if r["anchor_id"] == 0] == [(0, 1, 1, 2, 256 * 230, 256 * 204)]
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
