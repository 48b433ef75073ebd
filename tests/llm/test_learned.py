"""Corpus operators that learn or approximate, by held-out accuracy and recall."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideway.llm import langid, neighbours, toxicity


def test_language_of_held_out_documents(spark, sf, odd_docs, no_docs):
    found = langid.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    known = langid.profiles(odd_docs)
    guesses = odd_docs.select("doc_id", langid.language(known).alias("g")).collect()
    assert {r["doc_id"] for r in guesses if r["g"]["lang_pred"] == "und"} == {0, 1, 2, 4}
    assert langid.in_known_language(odd_docs).columns == odd_docs.columns
    assert langid.profiles(no_docs) == {} and langid.in_known_language(no_docs).count() == 0


def test_toxicity_of_held_out_documents(spark, odd_docs):
    # Made-up words stand for insults here; every third document holds some.
    rng = np.random.default_rng(4)
    plain = ["".join(rng.choice(list("aeinrst"), 6)) for _ in range(400)]
    bad = ["grumblex", "vormquat", "zilchpod"]
    texts = [list(rng.choice(plain, 80)) for _ in range(900)]
    for k in range(0, 900, 3):
        texts[k][5::20] = rng.choice(bad, 4)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    found = docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity(model).alias("score")).collect()
    assert np.mean([(r["score"] >= toxicity.CUT) == (r["doc_id"] % 3 == 0) for r in found]) > 0.97
    kept = toxicity.without_toxic(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:140] = x[99]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, "vec_id", "embedding", F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        own = own.sort_values("rank")
        np.testing.assert_allclose(own["score"], far[own["id"]], rtol=1e-12)
        hits += len(set(best) & set(own["id"]))
        if query == 100:
            assert own["id"].tolist() == [99, *range(101, 110)]
    assert hits >= 0.9 * 600 and len(found) == 600


@pytest.mark.parametrize("kind, noise", [("float", 1e-3), ("float", 1e-4), ("double", 1e-9)])
def test_neighbours_within_a_large_group_of_near_copies(spark, kind, noise):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 64)) / 8
    x[:3000] = x[0] + noise * rng.normal(size=(3000, 64))
    x = x.astype(np.float32 if kind == "float" else np.float64).astype(float)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], f"vec_id long, embedding array<{kind}>")
    asks = (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < 3000)
    found = neighbours.nearest(frame, "vec_id", "embedding", asks).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = ((x - x[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:10]) & set(own["id"]))
    assert len(found) == 600 and hits >= 0.9 * 600


def test_fewer_vectors_than_asked_for(spark):
    few = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(4)], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(few, "vec_id", "embedding", F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["id"] for r in rows] == [1, 2, 3]
    # Rows without an id take no part, and repeated rows are one.
    nameless = few.limit(2).withColumn("vec_id", F.lit(None).cast("long"))
    odd = few.unionByName(few).unionByName(nameless)
    again = neighbours.nearest(odd, "vec_id", "embedding", F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]
    assert neighbours.nearest(few.where("vec_id > 9"), "vec_id", "embedding", F.lit(True)).count() == 0
