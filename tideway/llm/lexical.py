"""Rank documents for many short texts by the words they share, without reading most documents again.

Every document gets a signature: a Bloom filter of its words, with one more entry
each time a word's count passes a step. Signatures are cut into slices, one bitmap
over many documents for each bit. The slices of a search word tell which documents
may hold it, and how often at most. Weighted and added up, they bound each
document's score from above. Documents whose bound can't reach the last place of
any ranking are left out; all others are read and scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.decontaminate import words
from tideway.llm.membership import key_set, with_membership
from tideway.llm.storage import saved
from tideway.sources.tables import table

#: Counts of a word at which a document's signature gets one more entry for it.
STEPS = np.array([1, 2, 3, 5, 9, 17, 33])
#: Bits for each entry of a signature at least, and bits set for it.
ROOM, SET = 10, 5
#: Documents that are signed, bounded or scored at a time, and hashes of words that a task remembers.
SLICE, REMEMBERED = 1024, 1 << 20
#: Items that one search holds in memory, and characters of their texts. More items take several searches.
ITEMS, ITEM_TEXT = 1000, 1 << 22
#: How much a document's length counts, in percent, and how soon repeats of a word stop counting.
BY_LENGTH, SATURATION = 50, 20


class Hashes(dict):
    """Hashes of words, as they are asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def places(hashes: np.ndarray, step: int, bits: np.ndarray | int) -> list[np.ndarray]:
    """The bits, in signatures of ``bits`` bits (a power of two), of words whose count reached a step."""
    mixed = (hashes + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    start, stride = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return [((start + np.uint64(k) * stride) & np.asarray(bits - 1, np.uint64)).astype(np.int64) for k in range(SET)]


def signatures(counts: list[Counter], hashes: Hashes) -> pa.Array:
    """A signature for each document's word counts, as long as the document has entries."""
    sizes = np.array([len(c) for c in counts])
    of = np.repeat(np.arange(len(counts)), sizes)
    word = np.fromiter((hashes[w] for c in counts for w in c), np.uint64, len(of))
    times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(of))
    entries = np.bincount(of, np.searchsorted(STEPS, times, "right"), len(counts))
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, ROOM * entries)))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(bits)])
    flags = np.zeros(starts[-1], bool)
    for k, step in enumerate(STEPS):
        often = times >= step
        for at in places(word[often], k, bits[of[often]]):
            flags[starts[of[often]] + at] = True
    offsets = pa.py_buffer((starts // 8).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(np.packbits(flags))])


class Search:
    """Items to rank documents for: their words and, once known, the words' weights."""

    def __init__(self, items: list[tuple[object, set[bytes]]]):
        self.ids = [item for item, _ in items]
        self.terms = {w: k for k, w in enumerate(sorted(set().union(*(own for _, own in items))))}
        self.of_item = [np.array(sorted(self.terms[w] for w in own)) for _, own in items]
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.terms], np.uint64)
        pairs = np.array([(t, k) for k, own in enumerate(self.of_item) for t in own.tolist()])
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.items, self.uses = pairs[:, 1], np.bincount(pairs[:, 0], minlength=len(self.terms))
        self.starts = np.cumsum(self.uses) - self.uses

    def weigh(self, docs: int, length: int, held: dict[int, int]) -> None:
        """Take in how many documents have words, how many words they have, and how many hold each term."""
        self.docs, self.length = docs, length
        self.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(k, 0) + 1))) for k in range(len(self.terms))])

    def share(self, times: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a word that occurs ``times`` among ``n`` words adds to a score for each unit of its weight."""
        long = 100 - BY_LENGTH + BY_LENGTH * n * self.docs // self.length
        return 1_000_000_000 * times // (1000 * times + SATURATION * long)

    def bounds(self, n: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each item and document, a score that the document can't exceed. ``rows`` has equally long signatures."""
        slices = np.packbits(np.unpackbits(rows, axis=1).T, axis=1)
        out, before, held = np.zeros((len(self.ids), len(n))), 0, None
        for k in range(len(STEPS)):
            a, *rest = places(self.hashes, k, len(slices))
            own = slices[a]
            for at in rest:
                own &= slices[at]
            held = own if held is None else held & own
            some = held.any(axis=1)
            if not some.any():
                break
            most = np.minimum(n, STEPS[k + 1] - 1) if k + 1 < len(STEPS) else n
            share = self.share(most, n)
            for item, terms in enumerate(self.of_item):
                terms = terms[some[terms]]
                if len(terms):
                    out[item] += (share - before) * (self.weights[terms].astype(float) @ np.unpackbits(held[terms], axis=1, count=len(n)))
            before = share
        return out

    def scores(self, counts: list[Counter]) -> np.ndarray:
        """The exact score of each item and document."""
        n = np.array([c.total() for c in counts])
        found = [(d, t, c[w]) for d, c in enumerate(counts) for w in c.keys() & self.terms.keys() for t in (self.terms[w],)]
        doc, term, times = np.array(found, np.int64).reshape(-1, 3).T
        adds = self.weights[term] * self.share(times, n[doc])
        uses = self.uses[term]
        # Each found word counts for all items that hold it.
        at = np.repeat(self.starts[term] - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
        flat = np.bincount(self.items[at] * len(counts) + np.repeat(doc, uses), np.repeat(adds, uses), len(self.ids) * len(counts))
        return flat.reshape(len(self.ids), -1)


class Best:
    """The highest scores of each item so far, ties by smaller id."""

    def __init__(self, items: int, most: int):
        self.most, self.ids, self.scores = most, [np.zeros(0, np.int64)] * items, [np.zeros(0)] * items

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for k, own in enumerate(scores):
            least = self.scores[k][-1] if len(self.scores[k]) == self.most else 0
            new = np.flatnonzero((own >= least) & (own > 0))
            if len(new):
                every, all_scores = np.concatenate([self.ids[k], ids[new]]), np.concatenate([self.scores[k], own[new]])
                order = np.lexsort((every, -all_scores))[: self.most]
                self.ids[k], self.scores[k] = every[order], all_scores[order]

    def batch(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(x) for x in self.ids])
        return pa.record_batch([item, np.concatenate(self.ids), np.concatenate(self.scores).astype(np.int64)], ["item", "doc_id", "score"])


RANKED = "item int, doc_id long, score long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Counter]]]:
    """Some documents at a time, with their word counts."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            yield part, [Counter(words(text.as_py())) for text in part.column("text")]


def _signed(docs: DataFrame, search: Search) -> DataFrame:
    """``doc_id, n, bits`` of each document, and ``term, held``: how many of a task's documents hold each term."""
    known = docs.sparkSession.sparkContext.broadcast(search.terms)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("bits", pa.binary()), ("term", pa.int32()), ("held", pa.int64())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, hashes = known.value, Hashes()
        held = np.zeros(len(terms) + 1, np.int64)
        for part, counts in _counted(batches):
            own = np.fromiter((t for c in counts for t in map(terms.get, c, repeat(-1))), np.int64)
            held += np.bincount(own + 1, minlength=len(held))
            n = pa.array([c.total() for c in counts], pa.int64())
            none = (pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n, signatures(counts, hashes), *none], schema=schema)
        term = np.flatnonzero(held[1:])
        nulls = [pa.nulls(len(term), t) for t in (pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*nulls, pa.array(term, pa.int32()), pa.array(held[1:][term])], schema=schema)

    return docs.mapInArrow(sign, "doc_id long, n long, bits binary, term int, held long")


def _bounded(signed: DataFrame, search: Search, most: int, reach: np.ndarray | None = None) -> DataFrame:
    """``item, doc_id, score`` with bounds for scores: each task's ``most`` highest of each item, or
    one row for each document that can ``reach`` the given score of any item."""
    shared = signed.sparkSession.sparkContext.broadcast(search)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value
        best = Best(len(find.ids), most)
        for batch in batches:
            bits, n, ids = batch.column("bits"), batch.column("n").to_numpy(), batch.column("doc_id").to_numpy()
            sizes = np.diff(np.frombuffer(bits.buffers()[1], np.int32, len(bits) + 1, 4 * bits.offset))
            for size in np.unique(sizes).tolist():
                alike = np.flatnonzero(sizes == size)
                step = max(8, min(SLICE, (1 << 26) // (8 * size)))
                for at in (alike[k : k + step] for k in range(0, len(alike), step)):
                    rows = np.frombuffer(b"".join(bits.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), size)
                    found = find.bounds(n[at], rows)
                    if reach is None:
                        best.add(ids[at], found)
                        continue
                    can = np.flatnonzero((found >= reach[:, None]).any(axis=0))
                    yield pa.record_batch([np.zeros(len(can), np.int32), ids[at][can], np.zeros(len(can), np.int64)], ["item", "doc_id", "score"])
        if reach is None:
            yield best.batch()

    return signed.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "bits").mapInArrow(bound, RANKED)


def _rescored(docs: DataFrame, chosen: DataFrame, search: Search, most: int) -> DataFrame:
    """Each task's ``most`` best documents of each item by exact scores, among those ``chosen`` and a few more."""
    shared = docs.sparkSession.sparkContext.broadcast(search)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(shared.value.ids), most)
        for part, counts in _counted(batches):
            best.add(part.column("doc_id").to_numpy(), shared.value.scores(counts))
        yield best.batch()

    key = [F.col("doc_id")]
    near = with_membership(docs.where("doc_id IS NOT NULL"), key, key_set(chosen, key), "near").where("near")
    return near.select("doc_id", "text").mapInArrow(score, RANKED)


def _first(ranked: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _searches(items: DataFrame) -> Iterator[Search]:
    """The items with words, in parts of bounded size; rows with one ``item_id`` are one item."""
    part, size = [], 0
    rows = items.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("string")).orderBy("item_id")
    for item, own in groupby(rows.toLocalIterator(), lambda r: r["item_id"]):
        terms = set()
        for row in own:
            terms.update(words(row["text"]))
            size += len(row["text"] or "")
        if terms:
            part.append((item, terms))
        if len(part) >= ITEMS or size >= ITEM_TEXT:
            if part:
                yield Search(part)
            part, size = [], 0
    if part:
        yield Search(part)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns don't matter. Rare words weigh more, repeats count less and less, and
    so do words of long documents. Equal scores go by smaller ``doc_id``. A NULL text
    has no words. Documents without an id count as part of the corpus but aren't
    ranked; repeated rows are ranked each. Items without an id or words give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = items.schema["item_id"].dataType.simpleString()
    spark, out = docs.sparkSession, None
    for search in _searches(items):
        signed = saved(_signed(docs, search), "signatures")
        total = signed.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("length")).first()
        if not total["docs"]:
            break
        held = signed.where("term IS NOT NULL").groupBy("term").agg(F.sum("held").alias("held")).collect()
        search.weigh(total["docs"], total["length"], {r["term"]: r["held"] for r in held})
        # The documents with the highest bounds show what score the last place needs at least.
        likely = _first(_bounded(signed, search, most), most)
        last = _first(_rescored(docs, likely, search, most), most).where(F.col("rank") == most).collect()
        reach = np.ones(len(search.ids))
        reach[[r["item"] for r in last]] = [r["score"] for r in last]
        ranked = _first(_rescored(docs, _bounded(signed, search, most, reach), search, most), most)
        names = spark.createDataFrame(list(enumerate(search.ids)), f"item int, item_id {kind}")
        found = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long") if out is None else out


def benchmark_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the words they share."""
    return ranked_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
