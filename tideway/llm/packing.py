"""Pack documents into few sequences of fixed length by fitted length patterns.

A pattern is a set of two or three document lengths that fill a sequence
exactly. Non-negative least squares finds how often to use each pattern so that
the patterns together hold the corpus's histogram of lengths. The counts are
rounded to whole sequences, and best fit packs what they leave.

All of this works on the histogram, which has no more entries than a sequence
has tokens. Spark counts the lengths, numbers the pieces of each length, and
looks every piece's place up in the finished plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.numbering import numbered
from tideway.llm.storage import saved
from tideway.llm.tokens import encoder, tokenizer_file
from tideway.sources.tables import table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Patterns to fit at most. Above it, the smallest lengths of the patterns lie wider apart.
MAX_PATTERNS = 400_000
#: Rounds of the least-squares fit.
FIT_ROUNDS = 150
#: Shares of the fitted counts to use, the whole fit first. A smaller share is taken only where it needs fewer sequences:
#: where few lengths add up, best fit fills more gaps if it is left pieces of every length.
PATTERN_SHARES = (1, 0.75, 0.25, 0.05)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; a NULL text is empty. All pieces of a
    cut document are full but the first, which holds the rest. Returns
    ``doc_id, piece, start, length, ids_crc32``.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        schema = pa.schema(
            [("doc_id", pa.int64()), ("piece", pa.int32())]
            + [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
        )
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for k, stop in enumerate(stops):
                    rows.append((doc, k, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema
            ) if rows else pa.RecordBatch.from_pylist([], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def patterns(capacity: int, most: int = MAX_PATTERNS) -> np.ndarray:
    """Rows of three lengths from long to short, 0 for none, that add up to ``capacity``.

    Lengths below a sixteenth of a sequence are left out: they fill gaps later.
    """
    total = capacity * capacity // 12 + capacity
    step = max(1, -(-total // most))
    found = [np.array([[capacity, 0, 0]])]
    for least in range(0, capacity // 3 + 1, step):
        middle = np.arange(max(least, 1), (capacity - least) // 2 + 1)
        found.append(np.column_stack([capacity - least - middle, middle, np.full(len(middle), least)]))
    rows = np.concatenate(found)
    return rows[np.all((rows == 0) | (rows >= capacity // 16), axis=1)]


def fitted(counts: np.ndarray, rows: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram.

    Each round spreads every length's deficit over the patterns that hold it,
    weighted by how many there are, and keeps the result from falling below 0.
    """
    size = len(counts)
    inside = rows > 0
    holders = np.maximum(np.bincount(rows[inside], minlength=size), 1)
    members = inside.sum(axis=1)
    usable = np.all((counts[rows] > 0) | ~inside, axis=1)
    times = np.zeros(len(rows))
    for _ in range(rounds):
        held = sum(np.bincount(rows[:, k], times * inside[:, k], minlength=size) for k in range(rows.shape[1]))
        deficit = (counts - held) / holders
        deficit[0] = 0
        times = np.maximum(times + 1.9 * deficit[rows].sum(axis=1) / members, 0) * usable
    return times


def whole(times: np.ndarray) -> np.ndarray:
    """Round to whole numbers so that the sum up to any pattern stays within 1 of the exact sum."""
    return np.diff(np.floor(np.cumsum(times) + 0.5), prepend=0).astype(np.int64)


class Plan:
    """Runs of pieces of one length, each piece in a sequence of its own."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.used = np.zeros_like(counts)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []

    def put(self, length: int, many: int, sequence: int, offset: int) -> None:
        """Place the next ``many`` pieces of ``length`` at ``offset`` in the sequences from ``sequence`` on."""
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += many
        self.left[length] -= many

    def follow(self, rows: np.ndarray, times: np.ndarray) -> None:
        """Use patterns as often as asked for, or as their lengths last."""
        for k in np.flatnonzero(times):
            lengths = [int(x) for x in rows[k] if x]
            many = min(int(times[k]), *(int(self.left[x]) // lengths.count(x) for x in lengths))
            if many:
                offset = 0
                for length in lengths:
                    self.put(length, many, self.sequences, offset)
                    offset += length
                self.sequences += many

    def best_fit(self, capacity: int) -> None:
        """Pack the rest, long pieces first, each into the fullest sequence that has room."""
        room: dict[int, list[tuple[int, int]]] = {}
        spaces: list[int] = []

        def leave(space: int, first: int, many: int) -> None:
            if space and many:
                if space not in room:
                    room[space] = []
                    insort(spaces, space)
                room[space].append((first, many))

        for length in range(capacity, 0, -1):
            while self.left[length]:
                at = bisect_left(spaces, length)
                if at < len(spaces):
                    space = spaces[at]
                    first, many = room[space].pop()
                    if not room[space]:
                        del room[space], spaces[at]
                    take = min(many, int(self.left[length]))
                    leave(space, first + take, many - take)
                    self.put(length, take, first, capacity - space)
                    leave(space - length, first, take)
                else:
                    new = -(-int(self.left[length]) // (capacity // length))
                    leave(capacity, self.sequences, new)
                    self.sequences += new

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the runs' first pieces, with their sequences and offsets."""
        runs = np.array(self.runs, np.int64).reshape(-1, 4)
        keys = piece_key(runs[:, 0], runs[:, 1])
        order = np.argsort(keys)
        return keys[order], runs[order, 2], runs[order, 3]


def piece_key(length, rank):
    """One sortable number for the ``rank``-th piece of ``length``."""
    return length * 2**44 + rank


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Where the pieces of each length go: the first plan with the fewest sequences among those of ``PATTERN_SHARES``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, many in histogram.items():
        counts[length] = many
    rows = patterns(capacity)
    times = fitted(np.r_[counts[:-1], 0].astype(float), rows)
    plans = []
    for share in PATTERN_SHARES:
        plan = Plan(counts)
        plan.follow(rows, whole(share * times))
        plan.best_fit(capacity)
        plans.append(plan)
    return min(plans, key=lambda plan: plan.sequences)


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``cut`` has ``doc_id``, ``piece`` and ``length`` and is read three times.
    Pieces in a sequence follow each other without gaps from 0. An empty table
    stays empty.
    """
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    keys, sequences, offsets = plan_packing(histogram, capacity).places()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = piece_key(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + key - keys[run], "offset": offsets[run]})

    ranked = numbered(cut, ["length"], ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_at", place("length", "_rank")).select(*cut.columns, "_at.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode, cut and pack documents; see ``pieces`` and ``pack``."""
    return pack(saved(pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
