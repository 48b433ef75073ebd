"""Block-wise scans, linked groups and merged tables, against plain versions on made-up rows."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tideway.operators.components import linked_groups
from tideway.operators.merged import CountedRows
from tideway.operators.scan import longest_gaps, retention_waits
from tideway.plans import index


@pytest.mark.parametrize(("block", "span"), [(3, 7), (1000, 1 << 20), (11, 1)])
def test_retention_equals_a_plain_loop(spark, block, span):
    rng, rows, want = random.Random(block), [], defaultdict(list)
    for partition, most in ((0, 50), (1, 0), (2, None), (3, 10_000)):
        sizes, clock = [rng.choice([0, 0, 1, 5, 20, 80]) for _ in range(60)], 0
        own = []
        for k, size in enumerate(sizes):
            clock += rng.choice([0, 1, 9])
            own.append((clock, size))
            rows.append(("t", partition, 3 * k + 5, clock, size, most))
        for r in range(60):
            total = 0
            for s in range(r, 60):
                total += own[s][1]
                if most is not None and total > most:
                    want[partition].append(own[s][0] - own[r][0])
                    break
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, clock long, size long, most long")
    got = defaultdict(list)
    for r in retention_waits(df, block, span).collect():
        got[r.partition].append(r.waited)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert set(want) == {0, 1}


def test_retention_of_many_small_records_takes_one_pass(spark):
    n, most = 80_000, 1000
    rows = spark.range(n).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.col("id").alias("clock"),
        F.lit(1).cast("long").alias("size"), F.lit(most).cast("long").alias("most"))
    start = time.monotonic()
    got = retention_waits(rows).agg(F.count("*"), F.min("waited"), F.max("waited")).first()
    assert tuple(got) == (n - most, most, most)
    # Comparing each record with all later ones takes minutes.
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("span", [1, 10, 10_000])
def test_longest_gaps_equal_a_plain_sort(spark, span):
    rng = random.Random(span)
    times = {g: [rng.randrange(300) for _ in range(n)] for g, n in (("hot", 400), ("few", 5), ("pair", 2), ("one", 1))} | {"even": [0, 50, 100, 100]}
    df = spark.createDataFrame([(g, t) for g, own in times.items() for t in own], "g string, at long")
    want = {}
    for g, own in times.items():
        own = sorted(own)
        gap, start = max(((b - a, -a) for a, b in zip(own, own[1:])), default=(None, None))
        want[g] = (len(own), own[-1], gap, None if start is None else -start)
    assert {r.g: (r.events, r.last, r.gap, r.gap_start) for r in longest_gaps(df, ["g"], span).collect()} == want


def test_linked_groups_of_chains_and_hubs(spark):
    rng = random.Random(1)
    names = [f"n{k:03}" for k in rng.sample(range(500), 500)]
    links = list(zip(names[:150], names[1:151]))  # a long chain
    links += [(names[200], n) for n in names[201:260]] + [(names[300], names[300]), (names[301], names[302]), (names[302], names[301])]
    links += [(rng.choice(names[400:]), rng.choice(names[400:])) for _ in range(45)]
    group = {n: {n} for pair in links for n in pair}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    got = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted((r.node, r.root) for r in got) == sorted((n, min(own)) for n, own in group.items())


def test_counted_rows_take_late_rows_and_repeats(spark, tmp_path):
    # Made-up readings: copies in one hour and in two, a differing note, no day.
    schema = "id int, note string, day_of date, partition_key string"
    row = lambda i, note, day, hour: (i, note, day, hour)
    from datetime import date

    one, two = date(2025, 3, 3), date(2025, 3, 4)
    first = [row(1, None, one, "03_01"), row(1, None, one, "03_01"), row(1, "a", one, "03_01"), row(2, "é", None, "03_01")]
    later = [row(1, None, one, "03_02"), row(3, "", two, "03_02"), row(2, "é", None, "03_02")]
    late = [row(1, "a", one, "03_01")]
    table = CountedRows(str(tmp_path), ["id", "note", "day_of"], F.col("day_of"))
    landed = spark.createDataFrame(later + first, schema)
    table.take_in(landed, ["03_02"])
    table.take_in(landed, ["03_01"])
    table.take_in(landed, ["03_01"])
    counts = lambda: {(r.id, r.note): (r.first_key, r.copies) for r in table.read(spark).collect()}
    want = {(1, None): ("03_01", 3), (1, "a"): ("03_01", 1), (2, "é"): ("03_01", 2), (3, ""): ("03_02", 1)}
    assert counts() == want
    untouched = {p.name for p in (tmp_path / "rows" / "day=2025-03-04").iterdir()}
    table.take_in(landed.unionByName(spark.createDataFrame(late, schema)), ["03_01"])
    assert counts() == want | {(1, "a"): ("03_01", 2)}
    assert untouched == {p.name for p in (tmp_path / "rows" / "day=2025-03-04").iterdir()}
    table.take_in(landed)
    assert counts() == want


def test_the_text_index_rewrites_only_touched_buckets(spark, tmp_path):
    text = index.TextIndex(str(tmp_path), buckets=8)
    schema = "event_id long, timestamp timestamp, partition int, offset long, source_code string, actor1_country string, event_code string, actor1_name string, geo_name string, missing string"
    from datetime import datetime

    def batch(rows):
        return spark.createDataFrame([(i, datetime(2025, 3, 3, hour), 0, hour, "S", "C", "E", name, "Ço Ço", missing) for i, hour, name, missing in rows], schema)

    text.take_in(batch([(9, 1, "gone", "geo_name")]), 0)  # nothing but a rejected record
    text.take_in(batch([(k, 1, f"old{k}", None) for k in range(40)]), 1)
    files = lambda: {p.relative_to(tmp_path) for p in tmp_path.glob("postings/*/part*")}
    before, second = files(), batch([(7, 2, "New name", None), (3, 0, "stale", None), (5, 9, "bad", "geo_name")])
    text.take_in(second, 2)
    kept = {p.parent for p in before & files()}
    assert len(kept) >= len({p.parent for p in before}) - 2
    text.take_in(second, 2)  # a repeated batch
    got = {(r.field, r.term, r.id, r.tf) for r in text.postings(spark).collect()}
    names = {k: [f"old{k}"] for k in range(40)} | {7: ["new", "name"]}
    want = {("actor1_name", t, k, 1) for k, own in names.items() for t in own} | {("geo_name", "ço", k, 2) for k in names}
    want |= {(f, v, k, 1) for k in names for f, v in (("source_code", "S"), ("actor1_country", "C"), ("event_code", "E"))}
    assert got == want
    assert {(r.event_id, r.missing) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == {(9, "geo_name"), (5, "geo_name")}


def test_the_text_index_decodes_each_record_of_a_batch_once(spark, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    def country(source):
        decoded.add(1)
        return source

    text = index.TextIndex(str(tmp_path), buckets=4)
    # Two records of one id, one without an id and one with a missing column.
    rows = [(1, 1, "old", None), (1, 2, "new", None), (None, 3, "none", None), (2, 4, "bad", "geo_name")]
    batch = spark.createDataFrame(rows, "event_id long, offset long, actor1_name string, missing string").withColumns({
        "timestamp": F.lit("2025-03-03").cast("timestamp"), "partition": F.lit(0), "source_code": F.lit("S"), "event_code": F.lit("E"),
        "geo_name": F.lit("Oslo"), "actor1_country": F.udf(country)("actor1_name")})
    text.take_in(batch, 0)
    assert decoded.value == len(rows)
    assert {(r.id, r.term) for r in text.postings(spark).where("field = 'actor1_name'").collect()} == {(1, "new"), (None, "none")}
    assert [r.event_id for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [2]
