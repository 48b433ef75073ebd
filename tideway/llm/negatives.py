"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Vectors are scored in blocks. A block of rows and a block of anchors meet once to
find the positives and once to find the negatives near them, and only the few
rows that can matter go on. Each goes on as one key that sorts by anchor,
falling score and id. The sorted keys are read as a stream: a positive opens a
window, and the negatives that follow fall into the windows open at that time.
No anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tideway.llm.storage import saved

#: Components are rounded down to this fraction, so that scores are whole numbers.
SCALE = 256
#: Vectors in a block.
BLOCK = 2048
#: Anchor, falling score, 0 for a positive or 1 for a negative, id: all unsigned and big-endian, so bytes sort as numbers.
KEY = struct.Struct(">QQBQ")
#: What makes a signed 64-bit number unsigned.
BIAS = 1 << 63
BLOCKS = "size int, ids binary, labels binary, vectors binary, scores binary"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(rows: DataFrame) -> DataFrame:
    """One row of each ``vec_id`` with a label and finite components: ``vec_id, label, embedding``.

    Of rows with one ``vec_id``, the least by label and vector takes part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    least = F.min(F.struct("label", "embedding")).alias("row")
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least).select("vec_id", "row.*")


def packed(rows: DataFrame) -> DataFrame:
    """Rows in blocks of equally long vectors; ``scores`` are those of an anchor's positives, if known."""
    if "scores" not in rows.columns:
        rows = rows.withColumn("scores", F.array().cast("array<long>"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding"))
            for size in pc.unique(sizes).to_pylist():
                alike = batch.filter(pc.equal(sizes, size))
                for at in range(0, len(alike), BLOCK):
                    block = alike.slice(at, BLOCK)
                    vectors = block.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    own = {
                        "size": size,
                        "ids": block.column("vec_id").to_numpy().tobytes(),
                        "labels": block.column("label").to_numpy().tobytes(),
                        "vectors": np.floor(SCALE * vectors).tobytes(),
                        "scores": block.column("scores").flatten().to_numpy().tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([own], schema)

    schema = pa.schema([("size", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "scores"))])
    return rows.select("vec_id", F.xxhash64("label").alias("label"), "embedding", "scores").mapInArrow(pack, BLOCKS)


def meeting(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each block of rows with each block of anchors.

    Row blocks are dealt into lanes, and every lane gets all anchors, so a lane's
    work can move to any machine. There are as many lanes as shuffle partitions.
    """
    lanes = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    to_all = anchors.select(*(F.col(c).alias(f"of_{c}") for c in anchors.columns), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("of_lane"))
    return dealt.join(to_all, (F.col("lane") == F.col("of_lane")) & (F.col("size") == F.col("of_size"))).drop("lane", "of_lane")


def scored(pair: Row) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor of two blocks: its id, the other rows' ids and scores, which of them share its label, and its positives' scores."""
    ids, labels = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["labels"], np.int64)
    own, own_labels = np.frombuffer(pair["of_ids"], np.int64), np.frombuffer(pair["of_labels"], np.int64)
    rows = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
    anchors = np.frombuffer(pair["of_vectors"]).reshape(len(own), -1)
    known = np.frombuffer(pair["of_scores"], np.int64).reshape(len(own), -1)
    if pair["size"] * np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) >= 2.0**53:  # doubles would round
        rows, anchors = rows.astype(np.int64), anchors.astype(np.int64)
    scores = (anchors @ rows.T).astype(np.int64)
    for k, anchor in enumerate(own.tolist()):
        other = ids != anchor
        yield anchor, ids[other], scores[k][other], labels[other] == own_labels[k], known[k]


def first(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores are, highest first, ties by smaller id."""
    at = np.arange(len(ids))
    if len(ids) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def _key(anchor: int, score: int, negative: bool, row: int) -> bytes:
    return KEY.pack(anchor + BIAS, BIAS - 1 - score, negative, row + BIAS)


def mined(keys: Iterator[tuple[bytes, None]], most: int, least: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Negatives of each positive from sorted keys; holds the open windows of one anchor."""
    current, windows = None, []
    for key, _ in keys:
        anchor, score, negative, row = KEY.unpack(key)
        score, row = BIAS - 1 - score, row - BIAS
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, above, found = window
            if found < most and least * above <= 100 * score:
                window[2] = found + 1
                yield anchor - BIAS, positive, found + 1, row, above, score


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and positive, the ``negatives`` rows of other labels that score highest in its window.

    ``rows`` has ``vec_id, label, embedding``; ``anchors`` says which of them are
    anchors. A score is the inner product of two vectors whose components were
    multiplied by 256 and rounded down. An anchor's positives are the first
    ``positives`` other rows of its label; a positive's window reaches from its own
    score down to ``least`` percent of it. Higher scores come first, ties by
    smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, with fewer rows where fewer exist.

    Rows without an id, label or vector and vectors with a NULL, NaN or infinite
    component take no part (see :func:`usable` for repeated ids). Vectors of
    different lengths never meet. Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    vectors = saved(usable(rows), "vectors")
    blocks, chosen = saved(packed(vectors), "blocks"), vectors.where(anchors)

    def nearest(pairs: Iterator[Row]) -> Iterator[tuple[int, int, int]]:
        for pair in pairs:
            for anchor, ids, scores, same, _ in scored(pair):
                ids, scores = ids[same], scores[same]
                at = first(ids, scores, positives)
                yield from ((anchor, row, score) for row, score in zip(ids[at].tolist(), scores[at].tolist()))

    found = spark.createDataFrame(meeting(blocks, packed(chosen)).rdd.mapPartitions(nearest), "anchor long, row long, score long", verifySchema=False)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "row")
    own = saved(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives), "positives")

    # Anchors with fewer positives repeat their last score, which opens no new window.
    scores = F.sort_array(F.collect_list("score"), asc=False)
    filled = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.get("scores", F.least(k, F.size("scores")) - 1))
    windows = own.groupBy("anchor").agg(scores.alias("scores")).select("anchor", filled.alias("scores"))
    with_windows = chosen.join(windows, F.col("vec_id") == F.col("anchor")).drop("anchor")

    def near(pairs: Iterator[Row]) -> Iterator[tuple[bytes, None]]:
        for pair in pairs:
            for anchor, ids, scores, same, known in scored(pair):
                ids, scores = ids[~same], scores[~same]
                keys = set()
                for above in set(known.tolist()):
                    inside = np.flatnonzero((scores <= above) & (100 * scores >= least * above))
                    at = inside[first(ids[inside], scores[inside], negatives)]
                    keys.update(_key(anchor, s, True, r) for r, s in zip(ids[at].tolist(), scores[at].tolist()))
                yield from ((key, None) for key in keys)

    opening = own.rdd.map(lambda r: (_key(r["anchor"], r["score"], False, r["row"]), None))
    keys = meeting(blocks, packed(with_windows)).rdd.mapPartitions(near).union(opening)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(in_order.mapPartitions(lambda k: mined(k, negatives, least)), MINED, verifySchema=False)
