"""Block-wise partition scans and spread top-k against brute force; drop-file line splitting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tideway.operators.scan import offset_gaps, running_max_before
from tideway.operators.topk import top_k
from tideway.sources.drop_files import file_lines


def _offsets(seed: int):
    rng = random.Random(seed)
    rows = []
    for topic in ("a", "b"):
        for part in range(3):
            off = rng.randint(0, 5)
            for _ in range(rng.randint(1, 60)):
                rows.append((topic, part, off, rng.randint(0, 1000)))
                off += rng.choice([1, 1, 1, 2, 5])
    return rows


def test_offset_gaps_equal_brute_force_for_any_block(spark):
    rows = _offsets(7)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v int")
    want = set()
    by = {}
    for t, p, o, _ in rows:
        by.setdefault((t, p), []).append(o)
    for (t, p), offs in by.items():
        offs.sort()
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add((t, p, a, b, b - a - 1))
    for block in (1, 3, 16, 1 << 20):
        got = {tuple(r) for r in offset_gaps(df, block).select(
            "topic", "partition", "after_offset", "before_offset", "missing").collect()}
        assert got == want, block


def test_running_max_before_equals_brute_force(spark):
    rows = _offsets(11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v int")
    want = {}
    by = {}
    for t, p, o, v in rows:
        by.setdefault((t, p), []).append((o, v))
    for (t, p), items in by.items():
        items.sort()
        best = None
        for o, v in items:
            want[(t, p, o)] = best
            best = v if best is None else max(best, v)
    for block in (1, 4, 1 << 20):
        got = {(r.topic, r.partition, r.offset): r.m for r in running_max_before(df, "v", "m", block).collect()}
        assert got == want, block


def test_spread_top_k_equals_plain_ranking(spark):
    rng = random.Random(3)
    rows = [(d, f"a{rng.randint(0, 40):02d}", rng.randint(0, 6)) for d in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "day int, actor string, n int").groupBy("day", "actor").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("actor").asc()]
    plain = {tuple(r) for r in top_k(df, ["day"], order, 10).select("day", "rank", "actor", "n").collect()}
    spread = {tuple(r) for r in top_k(df, ["day"], order, 10, spread_by="actor", buckets=4)
              .select("day", "rank", "actor", "n").collect()}
    assert plain == spread
    assert len(plain) == 30


def test_file_lines_header_and_line_ends(spark):
    # Made-up drop files: a header, CR line ends, a doubled CR, a final newline and no body.
    bodies = [
        (1, "A,B\r\n1,2\r\n3,4\r\r\n", "A,B"),
        (2, "A,B\nA,B\n", None),
        (3, "", "A,B"),
        (4, None, "A,B"),
        (5, "5,6\n\n7,8", "A,B"),
    ]
    files = spark.createDataFrame(bodies, "file_id int, body string, head string")
    got = sorted((r.file_id, r.line_no, r.line) for r in file_lines(files, F.col("head")).collect())
    assert got == [
        (1, 2, "1,2"), (1, 3, "3,4\r"),
        (2, 1, "A,B"), (2, 2, "A,B"),
        (5, 1, "5,6"), (5, 2, ""), (5, 3, "7,8"),
    ]
