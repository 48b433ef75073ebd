"""Jobs over a few made-up records, with their results written out."""

from __future__ import annotations

import hashlib
import hmac
import math
import random
from datetime import datetime

import pytest

from tideway.operators.topk import top_k
from tideway.plans import  index, pulses
METER, PAY = "METER_READ", "PAY_TXN_20250301120000"
NOON = datetime(2025, 3, 3, 12, 0, 5)


def reading(source="S1", kwh="1.5", status="OK", last="x"):
    return f"7,{source},site,{kwh},230,{status},20250303120000,f,1,{last}"


def payment(card="c1", name="Ada", email="a@x", amount="2.50", currency="eur"):
    return f"9,S1,{card},{name},{email},{amount},{currency},DE,POS,20250303120000,a,1,1,m"


def values(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_best_matches_equal_scores_of_all_pairs(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(["north", "North", "river", "é1", "mill", "old", "bay"], [5, 1, 3, 1, 1, 2, 1], k=n))
    docs = [(k, text(rng.randint(1, 6))) for k in range(80)] + [(100, ""), (101, "...")]
    searches = [text(3) for _ in range(12)] + ["nothing", "river river mill"]
    terms = {k: t.lower().replace(".", "").split() for k, t in docs}
    mean = sum(map(len, terms.values())) / len(terms)
    want = []
    for search in set(searches):
        scores = {}
        for k, own in terms.items():
            for t in set(search.lower().split()) & set(own):
                n, f = sum(t in o for o in terms.values()), own.count(t)
                scores[k] = scores.get(k, 0) + math.log(1 + (len(terms) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean)
        best = sorted(scores, key=lambda k: (-round(scores[k], 6), k))[:10]
        want += [(search, rank + 1, k, pytest.approx(scores[k], abs=2e-6)) for rank, k in enumerate(best)]
    got = index.best_matches(spark.createDataFrame([(s,) for s in searches], "search string"), spark.createDataFrame(docs, "id long, text string"))
    assert values(got, "search", "rank") == sorted(want, key=lambda r: r[:2])


def test_best_matches_score_a_text_once_however_many_documents_have_it(spark, monkeypatch):
    ranked = []

    def counted(df, *args, **options):
        ranked.append(df.count())
        return top_k(df, *args, **options)

    monkeypatch.setattr(index, "top_k", counted)
    docs = [(k, ("Oslo bay", "oslo BAY", "Oslo", None, "...")[k % 5]) for k in range(5, 205)] + [(None, "Bay, Oslo"), (1, "Bay, Oslo")]
    searches = [f"Oslo {k}" for k in range(30)] + ["bay", "", None]
    got = index.best_matches(spark.createDataFrame([(s,) for s in searches], "search string"), spark.createDataFrame(docs, "id long, text string"))
    found = {}
    for r in got.orderBy("search", "rank").collect():
        found.setdefault(r.search, []).append(r.id)
    # "Oslo" alone is the shortest text; of the others, equal scores go by id and no id comes first.
    assert found == {f"Oslo {k}": [*range(7, 57, 5)] for k in range(30)} | {"bay": [None, 1, 5, 6, 10, 11, 15, 16, 20, 21]}
    assert ranked[0] <= 3 * len(searches)  # three texts have terms
