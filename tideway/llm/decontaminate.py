"""Find and remove benchmark passages in a training corpus.

The benchmark's windows of 13 words are hashed into a set that every task
holds. Documents are scanned once, in place. A hit is checked word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.storage import saved
from tideway.sources.tables import table

#: Words of lower-cased UTF-8: letters, digits and everything beyond ASCII.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Consecutive words that count as a copied passage.
WINDOW = 13
#: Benchmark text that one scan holds in memory, in bytes. Larger benchmarks take several scans.
SCAN_BYTES = 16 << 20
#: What an item costs beside its text, in bytes.
ITEM_BYTES = 100
#: The multiplier of the rolling hash.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The words of a text; only A to Z are lower-cased. NULL has none."""
    return WORDS.findall(text.encode().lower()) if text else []


def hashed(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` ids from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = total * FACTOR + ids[starts + k]
    return total


def windows_at(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids from each start on, a row for each start."""
    return ids[starts[:, None] + np.arange(size)]


class Passages:
    """The windows of benchmark items.

    The items' words are kept once, as numbers in one array. A window is its hash
    and the place where it starts there, so it takes 12 bytes however long it is.
    """

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids: dict[bytes, int] = {}
        self.names: list[str | None] = []
        numbers = [np.zeros(0, np.uint32)]
        for item, text in items:
            own = words(text)
            if own:
                self.names.append(item)
                numbers.append(np.fromiter((self.ids.setdefault(w, len(self.ids) + 1) for w in own), np.uint32, len(own)))
        lengths = np.array([len(n) for n in numbers[1:]], np.int64)
        self.words = np.concatenate(numbers)
        self.starts = np.cumsum(lengths) - lengths
        sizes = np.minimum(lengths, WINDOW)
        self.windows = {int(size): self._sorted(int(size), sizes == size, lengths) for size in np.unique(sizes)}

    def _sorted(self, size: int, chosen: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of the chosen items' windows by hash; a window that recurs in an item is kept once."""
        many = lengths[chosen] - size + 1
        places = np.arange(many.sum()) + np.repeat(self.starts[chosen] - np.cumsum(many) + many, many)
        hashes = hashed(self.words, places, size)
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        again = again[self._item(places[again]) == self._item(places[again - 1])]
        for k in range(size):
            again = again[self.words[places[again] + k] == self.words[places[again - 1] + k]]
        return np.delete(hashes, again), np.delete(places, again).astype(np.uint32)

    def _item(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def scan(self, own: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words covered by windows, merged, and the items these windows belong to."""
        known = self.ids.get
        ids = np.fromiter((known(w, 0) for w in own), np.uint32, len(own))
        unknown = np.cumsum(np.concatenate([[0], ids == 0]))
        spans, items = [], set()
        for size, (hashes, places) in self.windows.items():
            if len(own) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            keys = hashed(ids, starts, size)
            first = np.searchsorted(hashes, keys)
            hit = hashes[np.minimum(first, len(hashes) - 1)] == keys
            last = np.searchsorted(hashes, keys[hit], side="right")
            seen: dict[bytes, bool] = {}
            for at, low, high in zip(starts[hit].tolist(), first[hit].tolist(), last.tolist()):
                window = ids[at : at + size]
                key = window.tobytes()
                if key not in seen:
                    near = places[low:high].astype(np.int64)
                    near = near[(windows_at(self.words, near, size) == window).all(axis=1)]
                    seen[key] = len(near) > 0
                    items.update(self.names[k] for k in self._item(near).tolist())
                if seen[key]:
                    spans.append((at, at + size))
        return merged(spans), {x for x in items if x is not None}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as spans that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the bytes from the first to the last word of each span."""
    data = text.encode()
    at = [m.span() for m in WORDS.finditer(data.lower())]
    kept, end = [], 0
    for start, stop in spans:
        kept.append(data[end : at[start][0]])
        end = at[stop - 1][1]
    return b"".join([*kept, data[end:]]).decode()


def _parts(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's windows, in parts of at most ``SCAN_BYTES`` of text or one longer item."""
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        length = len((row["text"] or "").encode()) + ITEM_BYTES
        if part and size + length > SCAN_BYTES:
            yield Passages(part)
            part, size = [], 0
        part.append((row["item_id"], row["text"]))
        size += length
    yield Passages(part)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add what each document shares with the benchmark: ``n_words, spans, items``.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. Spans are
    ranges of a document's words, in order and apart from each other. An item
    of fewer than 13 words is one window; one without words matches nothing; one
    with a NULL id marks words but isn't listed. NULL texts have no words.
    Existing columns of the three names are replaced.
    """
    found = docs.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "spans": F.array().cast("array<struct<start:int,stop:int>>"),
            "items": F.array().cast("array<string>"),
        }
    )
    for k, passages in enumerate(_parts(benchmark)):
        # One part's windows at a time, so that no worker holds those of two.
        found = _scan(saved(found, "passages") if k else found, passages)
    return found


def _scan(docs: DataFrame, passages: Passages) -> DataFrame:
    """Add the hits of ``passages`` to ``spans`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.scan
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old, seen in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                own = words(text.as_py())
                hit, of = find(own)
                counts.append(len(own))
                spans.append([{"start": a, "stop": b} for a, b in merged(hit + [(*s.values(),) for s in old.as_py()])])
                items.append(sorted(of.union(seen.as_py())))
            for name, values in (("n_words", counts), ("spans", spans), ("items", items)):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(scan, docs.schema)


def hit_words() -> Column:
    """How many of a document's words lie in spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def _with_all(docs: DataFrame) -> DataFrame:
    """``text`` beside a column ``all`` with the whole row, which no new column can clash with."""
    return docs.select("text", F.struct("*").alias("all"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    return find_passages(_with_all(docs), benchmark).where(~contaminated()).select("all.*")


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the benchmark's passages cut out of their texts."""

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        ranges = ([(s["start"], s["stop"]) for s in x] for x in spans)
        return pd.Series([without(t, x) if x else t for t, x in zip(text, ranges)], dtype=object)

    found = find_passages(_with_all(docs), benchmark)
    return found.select(F.col("all").withField("text", cut("text", "spans")).alias("all")).select("all.*")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
