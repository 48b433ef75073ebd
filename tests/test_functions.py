"""Tokens, text analysis, control characters, times and pulse formats."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from pyspark.sql import functions as F

from tideway.functions.pulses import count_pulse_value, plain_number, pulse_clock, pulse_fields, pulse_number
from tideway.functions.text import analyze, strip_control_chars
from tideway.functions.times import floor_seconds, format_compact_ts, hour_key, parse_compact_ts, seconds_text

# The key is made up for the test.
KEY = "fixture-key"


def test_analyze_terms(spark):
    df = spark.createDataFrame([("Café café, don't",), (None,), ("--- ...",), ("3.14 ÉTÉ",)], "t string")
    got = [r.terms for r in df.select(analyze(F.col("t")).alias("terms")).collect()]
    assert got == [["café", "café", "don", "t"], None, [], ["3", "14", "été"]]


def test_strip_control_chars_keeps_tab_and_high_controls(spark):
    raw = "".join(chr(c) for c in (0x61, 0x00, 0x09, 0x0A, 0x0D, 0x1A, 0x1B, 0x1F, 0x7F, 0x62))
    row = spark.createDataFrame([(raw,)], "t string").select(strip_control_chars(F.col("t")).alias("c")).first()
    assert row.c == "".join(chr(c) for c in (0x61, 0x09, 0x1B, 0x1F, 0x7F, 0x62))


def test_compact_timestamps(spark):
    df = spark.createDataFrame([("20240101000007",), ("20240230000000",), ("2024",), ("",), (None,)], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_compact_ts(F.col("t")).alias("ts")).collect()}
    assert got["20240101000007"] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert got["20240230000000"] is None and got["2024"] is None and got[""] is None and got[None] is None


def test_time_texts(spark):
    ts = [dt.datetime(2025, 3, 3, 0, 59, 59, 120000), dt.datetime(2025, 3, 3, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp").select(
        seconds_text(F.col("ts")).alias("s"), format_compact_ts(F.col("ts")).alias("c"), hour_key(F.col("ts")).alias("h"),
        floor_seconds(F.col("ts"), 20).alias("f"),
    )
    rows = df.collect()
    assert [r.s for r in rows] == ["2025-03-03 00:59:59.12", "2025-03-03 01:00:00"]
    assert [r.c for r in rows] == ["20250303005959", "20250303010000"]
    assert [r.h for r in rows] == ["2025-03-03_00", "2025-03-03_01"]
    assert [r.f for r in rows] == [dt.datetime(2025, 3, 3, 0, 59, 40), dt.datetime(2025, 3, 3, 1, 0, 0)]


def test_batch_spanning_two_hours_sends_two_equal_pulses(spark):
    clock = dt.datetime(2024, 1, 1, 1, 0, 20)
    rows = [(dt.datetime(2024, 1, 1, 0, 59, 59),), (dt.datetime(2024, 1, 1, 1, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp").withColumn("sps_ts", F.lit(clock))
    counts = df.groupBy("sps_ts", hour_key(F.col("ts")).alias("pk")).count()
    got = sorted(r.v for r in counts.select(count_pulse_value("demo", F.col("sps_ts"), F.col("count")).alias("v")).collect())
    assert got == ["demo|C01|2024-01-01 01:00:20|1|", "demo|C01|2024-01-01 01:00:20|1|"]


def test_pulse_parsing(spark):
    vals = ["S|C01|2025-03-03 10:21:30.981|274|", "S|C02|2025-03-09 15:12:06.455|28.222|OK|x", "S|C01|bad||", "S|C01"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select("v", pulse_fields(F.col("v")).alias("p"))
    rows = {r.v: r for r in df.select(
        "v", F.get("p", 2).alias("clock_text"), pulse_clock(F.get("p", 2)).alias("clock"),
        pulse_number(F.get("p", 3)).alias("n"), F.get("p", 4).alias("text")).collect()}
    assert rows[vals[0]].clock == dt.datetime(2025, 3, 3, 10, 21, 30, 981000) and rows[vals[0]].n == 274
    assert rows[vals[1]].text == "OK|x"
    assert rows[vals[2]].clock is None and rows[vals[2]].n is None
    assert rows[vals[3]].clock is None and rows[vals[3]].text is None


def test_plain_number(spark):
    df = spark.createDataFrame([(1.5,), (100.0,), (0.0,), (-0.25,)], "d double")
    got = [r.s for r in df.select(plain_number(F.col("d")).alias("s")).collect()]
    assert got == ["1.5", "100", "0", "-0.25"]


def test_terms_keep_letters_whose_lower_case_has_a_mark(spark):
    df = spark.createDataFrame([("İstanbul x",)], "t string")
    assert df.select(analyze(F.col("t"))).first()[0] == ["i\u0307stanbul", "x"]


def test_numbers_end_where_the_text_ends(spark):
    from tideway.functions.values import legacy_int, typed_value

    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    for kind in ("INTEGER", "BIGINT", "DECIMAL"):
        assert [r[0] is None for r in df.select(typed_value(F.col("t"), kind)[0]).collect()] == [False, True, True]
    long = spark.createDataFrame([("1." + "9" * 19,), ("-1.9",), ("+5.",), ("99999999999",)], "t string")
    assert [r[0] for r in long.select(legacy_int(F.col("t"))).collect()] == [1, -1, 5, None]
