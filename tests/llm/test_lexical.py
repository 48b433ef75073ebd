"""Ranked search, against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tideway.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_counts(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def all_scores(docs, items, most):
    counts = [(k, word_counts(t)) for k, t in docs]
    n = sum(1 for _, c in counts if c)
    length, held = sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for k, c in counts:
            long = 50 + 50 * c.total() * n // max(length, 1)
            own = (w for w in word_counts(text) if w in c)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * long)) for w in own)
            scores += [(-score, k)] if score else []
        out += [(item, rank + 1, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most])]
    return sorted(out)


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS", 7)
    monkeypatch.setattr(lexical, "SLICE", 50)
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "é", "Über", "x1"]
    text = lambda most: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=rng.randint(0, most)))
    docs = [(k, text(80).title() if k % 2 else text(80)) for k in range(600)]
    docs += [(1000 + k, "w7 same W9!") for k in range(90)] + [(2000, "w3 " * 20_000), (2001, None), (2002, " .,")]
    items = [(k, text(12)) for k in range(20)] + [(50, "W9 w9 w7"), (51, None), (52, "..."), (53, "unheard")]
    found = lexical.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"), 9)
    assert sorted(map(tuple, found.collect())) == all_scores(docs, items, 9)


def test_no_score_exceeds_its_bound():
    rng = random.Random(4)
    counts = [Counter({b"w%d" % rng.randint(0, 60): rng.choice([1, 2, 3, 4, 8, 16, 40, 500]) for _ in range(30)}) for _ in range(200)]
    search = lexical.Search([(k, {b"w%d" % rng.randint(0, 60) for _ in range(9)}) for k in range(30)])
    search.weigh(200, sum(c.total() for c in counts), {k: sum(w in c for c in counts) for w, k in search.terms.items()})
    n, exact = np.array([c.total() for c in counts]), search.scores(counts)
    rows = lexical.signatures(counts, lexical.Hashes()).to_pylist()
    for size in {len(r) for r in rows}:
        at = [k for k, r in enumerate(rows) if len(r) == size]
        bounds = search.bounds(n[at], np.frombuffer(b"".join(rows[k] for k in at), np.uint8).reshape(len(at), size))
        assert (bounds >= exact[:, at]).all() and bounds.mean() < 2 * exact[:, at].mean()


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("i", "the cat", 1), ("i", "mat", 2), (None, "cat", 3), ("j", None, 4)], "item_id string, text string, rank int")
    found = lexical.ranked_documents(odd_docs, items)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [("i", 1, 5), ("i", 2, 6)]
    assert lexical.ranked_documents(no_docs, items).count() == 0
    assert lexical.ranked_documents(odd_docs, items.where("rank > 3")).count() == 0
