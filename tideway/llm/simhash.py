"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints with at most three different bits differ by at most one
bit in one of their halves. So each fingerprint is indexed under both halves
with each single bit left out. Fingerprints that share such a signature meet,
and their full distance is checked.

Signatures that very many fingerprints share are cut further: the other half
again has at most three different bits, so its own halves are indexed the same
way, and once more after that. What is left free then allows for 2,048
fingerprints at most, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.components import connected_components
from tideway.llm.samples import spare_name
from tideway.llm.storage import saved
from tideway.sources.tables import table

#: The maximum distance that signatures with one free bit can find in two halves.
MAX_BITS = 3
#: Fingerprints with an equal half beyond which signatures are cut further.
DENSE = 1_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Only A to Z are lower-cased, and only ASCII white space parts words. A text
    of fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), "<u8")
    # Bits are counted in slices, so that a very long text needs little memory.
    counts = sum(
        np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
        for at in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *more: Column) -> DataFrame:
    """``doc_id, fp`` of whole texts, and ``more`` columns."""

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", fp(F.col("text").cast("string")).alias("fp"), *more)


def _halves(rows: DataFrame, width: int) -> DataFrame:
    """A row for each half of the ``2 * width`` bits still free; ``rest`` is where the other half begins."""
    mask = F.lit((1 << width) - 1).cast("long")
    at = [(F.col("rest"), F.col("rest") + width), (F.col("rest") + width, F.col("rest"))]
    half = F.explode(
        F.array(
            *(
                F.struct(
                    F.xxhash64("key", own).alias("key"),
                    F.call_function("shiftrightunsigned", "fp", own).bitwiseAND(mask).alias("value"),
                    other.alias("rest"),
                )
                for own, other in at
            )
        )
    )
    return rows.select("fp", half.alias("h")).select("fp", "h.*")


def _signatures(halves: DataFrame, width: int) -> DataFrame:
    """A row for each half and each bit left out of it."""
    bits = F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bit")
    left = F.expr("value & ~shiftleft(1L, bit)")
    return halves.select("*", bits).withColumn("key", F.xxhash64("key", "bit", left)).drop("value", "bit")


def _near(keys: np.ndarray, fps: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs that connect the fingerprints within reach of each other under each of the sorted ``keys``."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= 8, sizes)
    for gap in range(1, min(8, len(keys))):
        meet = (keys[gap:] == keys[:-gap]) & small[gap:]
        a, b = fps[gap:][meet], fps[:-gap][meet]
        yield np.column_stack([a, b])[np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        # One pair for each fingerprint and the first of its group is enough.
        own = np.unique(fps[start : start + size])
        near = np.bitwise_count((own[:, None] ^ own[None, :]).view(np.uint64)) <= MAX_BITS
        first, before = np.arange(len(own)), None
        while before is None or (first != before).any():
            before = first
            first = np.where(near, first[None, :], len(own)).min(axis=1)
        yield np.column_stack([own, own[first]])


def _links(signatures: DataFrame) -> DataFrame:
    """``a, b``: fingerprints that share a signature and lie within reach, enough to connect them all."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_fps = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column("key").to_numpy()])
            fps = np.concatenate([kept_fps, batch.column("fp").to_numpy()])
            # The last signature may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from _pairs(keys[:whole], fps[:whole])
            kept_keys, kept_fps = keys[whole:], fps[whole:]
        yield from _pairs(kept_keys, kept_fps)

    rows = signatures.select("key", "fp").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(link, "a long, b long")


def _pairs(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(keys) > 1:
        found = np.concatenate(list(_near(keys, fps)))
        found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def near_fingerprints(fps: DataFrame, dense: int = DENSE) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints ``fp`` within three bits of each other."""
    rows = fps.select("fp", F.lit(0).cast("long").alias("key"), F.lit(0).alias("rest"))
    found = None
    for width in (32, 16, 8):
        halves = _halves(rows, width)
        signatures = _signatures(halves, width)
        crowded = None
        if width > 8:
            full = halves.groupBy("key", "value", "rest").count().where(F.col("count") > dense)
            crowded = saved(_signatures(full.drop("count"), width).select("key").distinct(), "signatures")
            if crowded.isEmpty():
                crowded = None
        light = signatures if crowded is None else signatures.join(crowded, "key", "left_anti")
        found = _links(light) if found is None else found.unionByName(_links(light))
        if crowded is None:
            break
        rows = signatures.join(crowded, "key", "left_semi")
    return found


def _groups(own: DataFrame, order: Column) -> DataFrame:
    """``fp, least, root``: each fingerprint with its smallest ``order`` and one fingerprint that names its group."""
    fps = saved(own.groupBy("fp").agg(F.min(order).alias("least")), "distinct")
    roots = saved(connected_components(near_fingerprints(fps)), "roots")
    linked = fps.join(roots, fps["fp"] == roots["node"], "left")
    return linked.select("fp", "least", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` of all documents.

    Fingerprints within three bits link their documents, and so do equal ones.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Documents without words have the fingerprint 0 and
    are linked like any other. ``docs`` has ``doc_id`` and ``text``.
    """
    own = saved(fingerprints(docs, shingle), "fingerprints")
    grouped = _groups(own, F.col("doc_id"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of = grouped.join(least, "root").select("fp", "component_id")
    return own.join(of, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are documents of their own. One without a
    ``doc_id`` stays if no other in its group has any.
    """
    key = spare_name(docs, "key")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows with the same key are copies in both id and text.
    of_row = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), text))
    own = saved(fingerprints(docs, shingle, of_row.alias("key")), "fingerprints")
    grouped = _groups(own, F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    first = grouped.groupBy("root").agg(F.min("least").alias("first")).select(F.col("first.key").alias(key))
    return docs.withColumn(key, of_row).join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
