"""Groups of identical texts, against hashes of whole texts."""

from __future__ import annotations

import hashlib
import random

from tideway.llm import exact


def test_groups_equal_whole_text_hashes(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up texts that share lengths and starts, differ only at their end or in letter case, or aren't ASCII.
    same_start = ["x" * 300 + c for c in "aAbBcd"]
    texts = [None, "", " ", "Été", "été", "ÉTÉ", "éTé", "ab", "aB", "AB", "ba", *same_start, "w" * 100_000, "W" * 100_000]
    rows = [(k, rng.choice(texts), k % 3) for k in range(400)] + [(1000 + k, f"alone {k}", 0) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(5)
    groups: dict[str, list[int]] = {}
    digest = {k: hashlib.sha256((t or "").encode().lower()).hexdigest() for k, t, _ in rows}
    for k, key in digest.items():
        groups.setdefault(key, []).append(k)
    want = {(k, max(groups[key]), len(groups[key]), k == max(groups[key])) for k, key in digest.items()}
    columns = ("doc_id", "keep_id", "group_size", "kept")
    found = exact.duplicate_groups(docs)
    assert found.columns == list(columns)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_one_row_stays_where_ids_are_missing_or_repeated(spark, odd_docs, no_docs):
    rows = [(None, "a"), (None, "A"), (7, "b"), (7, "B"), (5, "b"), (None, "c"), (1, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["text"].lower(), r["doc_id"]) for r in exact.without_duplicates(docs).collect()) == [("a", None), ("b", 7), ("c", 1)]
    kept = exact.without_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert exact.duplicate_groups(no_docs).count() == 0
