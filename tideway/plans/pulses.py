"""Pulse jobs in batch form: counts, encoding, decoding, custom metrics,
event-time windows, reconciliation and the return-table feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.pulses import pulse_clock, pulse_fields, pulse_number
from tideway.functions.times import floor_seconds, hour_key
from tideway.operators import pulses as P
from tideway.plans import inputs as I
from tideway.plans.reports import decoded
from tideway.session import fresh_folder
from tideway.sources.tables import table
from tideway.sources.topics import RECORD_KEY, FileTopic, distinct_records, return_topic, stream_of_topic, topic_name
from tideway.streaming.pulse import start_pulses


def _clocked(spark: SparkSession, tables_dir: str, stream: str) -> DataFrame:
    records = I.live(I.forward(spark, tables_dir, stream))
    return distinct_records(
        records.select(
            *RECORD_KEY,
            floor_seconds(F.col("timestamp"), P.PULSE_SECONDS).alias("sps_ts"),
            hour_key(F.col("timestamp")).alias("partition_key"),
        )
    )


def pulse_count_per_batch(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """C01 counts with the batch clock taken as the record time floored to 20 s."""
    return P.pulse_count(_clocked(spark, tables_dir, stream))


def pulse_encode(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """C01 counts formatted as return messages."""
    counts = pulse_count_per_batch(spark, tables_dir, stream)
    return P.encode_counts(counts, stream).select("sps_ts", "partition_key", "key", "value")


def pulse_publish(spark: SparkSession, tables_dir: str, stream: str = "METER_READ",
                  generation: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Send the stream's pulses to its return topic, and return the messages that it holds then.

    The sending query has a checkpoint of its own. By default it sends what there
    is and ends; ``{"processingTime": PULSE_TRIGGER}`` would keep it sending.
    """
    configs = table(spark, tables_dir, "stream_configs")
    row = configs.where(F.upper("stream_name") == stream.upper()).select("topic_is_unique").first()
    unique = row is not None and (row.topic_is_unique or "").strip().upper() == "YES"
    topic, root = return_topic(topic_name(stream, unique, generation)), fresh_folder(spark, "pulses")
    pulses = P.encode_counts(pulse_count_per_batch(spark, tables_dir, stream), stream)
    pulses.write.parquet(f"{root}/counted")
    counted, topics = spark.readStream.schema(pulses.schema).parquet(f"{root}/counted"), FileTopic(f"{root}/topics")
    start_pulses(counted, topics.path(topic), f"{root}/checkpoint", topic, trigger=trigger or {"availableNow": True}).awaitTermination()
    return topics.read(spark, topic).select("topic", "key", "value")


def pulse_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return-topic pulses split into stream, metric, clock, number and text."""
    rows = distinct_records(
        I.returns(spark, tables_dir).select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("col_key"), F.col("value").cast("string").alias("col_value"),
        )
    )
    parts = pulse_fields(F.col("col_value"))
    return rows.select(
        "topic",
        "offset",
        "col_key",
        "col_value",
        F.get(parts, 0).alias("stream"),
        F.get(parts, 1).alias("metric_id"),
        pulse_clock(F.get(parts, 2)).alias("clock"),
        pulse_number(F.get(parts, 3)).alias("number"),
        F.get(parts, 4).alias("text"),
    )


def return_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pulse as a return-table row ``KEY, VALUE`` with its source record."""
    return distinct_records(
        I.returns(spark, tables_dir).select(
            F.col("key").cast("string").alias("KEY"), F.col("value").cast("string").alias("VALUE"),
            "topic", "partition", "offset",
        )
    ).drop("partition")


def pulse_window_counts(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """Records per 20-second event-time window, every window closed."""
    rows = distinct_records(I.live(I.forward(spark, tables_dir, stream)).select(*RECORD_KEY, "timestamp"))
    return P.pulse_window(rows, "timestamp")


def custom_pulses(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """Energy (C02) and distinct sources (C03) per 20-second window and status."""
    rows = distinct_records(
        decoded(spark, tables_dir, stream).select(*RECORD_KEY, "timestamp", "kwh", "status", "source_code")
    )
    metrics = {
        "C02": F.coalesce(F.sum("kwh"), F.lit(0)),
        "C03": F.countDistinct("source_code"),
    }
    return P.custom_pulses(rows, stream, "timestamp", "status", metrics)


def pulse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C01 pulse counts against forward records per stream and hour."""
    parts = pulse_fields(F.col("value").cast("string"))
    number = F.get(parts, 3)
    # A pulse that ends before its number is as bad as one with an empty number.
    good = F.coalesce(number.rlike("^-?[0-9]+\\z") & number.try_cast("bigint").isNotNull(), F.lit(False))
    pulses = distinct_records(
        I.returns(spark, tables_dir).select(
            *RECORD_KEY,
            F.get(parts, 0).alias("stream"),
            F.get(parts, 1).alias("metric_id"),
            F.date_trunc("hour", pulse_clock(F.get(parts, 2))).alias("hour"),
            F.when(good, number.try_cast("bigint")).otherwise(F.lit(0)).alias("n"),
            (~good).alias("bad"),
        )
    ).where(F.col("metric_id") == "C01")
    pulsed = pulses.groupBy("stream", "hour").agg(
        F.sum("n").cast("bigint").alias("pulsed"), F.sum(F.col("bad").cast("bigint")).alias("bad_pulses")
    )
    fwd = distinct_records(
        I.live(I.forward(spark, tables_dir)).select(
            *RECORD_KEY, stream_of_topic(F.col("topic")).alias("stream"), F.date_trunc("hour", "timestamp").alias("hour")
        )
    )
    forwarded = fwd.groupBy("stream", "hour").agg(F.count(F.lit(1)).alias("forwarded"))
    both = pulsed.join(forwarded, ["stream", "hour"], "full_outer")
    return both.select(
        "stream",
        "hour",
        F.coalesce("pulsed", F.lit(0)).alias("pulsed"),
        F.coalesce("bad_pulses", F.lit(0)).alias("bad_pulses"),
        F.coalesce("forwarded", F.lit(0)).alias("forwarded"),
    ).withColumn("diff", F.col("pulsed") - F.col("forwarded"))


# Reference SQL (DuckDB, tables registered as views by name).

PULSE_COUNT_PER_BATCH_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts
           FROM forward_messages WHERE topic = 'METER_READ' AND value IS NOT NULL)
SELECT time_bucket(INTERVAL 20 SECOND, ts) AS sps_ts, strftime(ts, '%Y-%m-%d_%H') AS partition_key,
       count(*) AS count
FROM r GROUP BY ALL
"""

PULSE_ENCODE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts
           FROM forward_messages WHERE topic = 'METER_READ' AND value IS NOT NULL),
     c AS (SELECT time_bucket(INTERVAL 20 SECOND, ts) AS sps_ts, strftime(ts, '%Y-%m-%d_%H') AS partition_key,
                  count(*) AS n FROM r GROUP BY ALL)
SELECT sps_ts, partition_key, 'METER_READ' AS key,
       'METER_READ|C01|' || strftime(sps_ts, '%Y-%m-%d %H:%M:%S') || '|' || CAST(n AS VARCHAR) || '|' AS value
FROM c
"""

PULSE_PUBLISH_SQL = f"""
SELECT 'METER_READ_RETURN' AS topic, encode(key) AS key, encode(value) AS value FROM ({PULSE_ENCODE_SQL})
"""

PULSE_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), '|') AS p
           FROM return_messages),
     c AS (SELECT p[1] AS stream, p[2] AS metric_id,
                  CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                       THEN date_trunc('hour', try_strptime(p[3], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']))
                  END AS hour,
                  regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL AS good,
                  TRY_CAST(p[4] AS BIGINT) AS num
           FROM r),
     pulsed AS (SELECT stream, hour, CAST(sum(CASE WHEN good THEN num ELSE 0 END) AS BIGINT) AS pulsed,
                       sum(CAST(NOT good AS BIGINT)) AS bad_pulses
                FROM c WHERE metric_id = 'C01' GROUP BY ALL),
     f AS (SELECT DISTINCT topic, "partition", "offset",
                  regexp_replace(regexp_replace(topic, '_RETURN$', ''), '_[0-9]{14}$', '') AS stream,
                  date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour
           FROM forward_messages WHERE value IS NOT NULL),
     forwarded AS (SELECT stream, hour, count(*) AS forwarded FROM f GROUP BY ALL)
SELECT stream, hour, coalesce(pulsed, 0) AS pulsed, coalesce(bad_pulses, 0) AS bad_pulses,
       coalesce(forwarded, 0) AS forwarded, coalesce(pulsed, 0) - coalesce(forwarded, 0) AS diff
FROM pulsed FULL OUTER JOIN forwarded USING (stream, hour)
"""

PULSE_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts
           FROM forward_messages WHERE topic = 'METER_READ' AND value IS NOT NULL)
SELECT time_bucket(INTERVAL 20 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 20 SECOND, ts) + INTERVAL 20 SECOND AS window_end, count(*) AS count
FROM r GROUP BY ALL
"""

RETURN_TABLE_LOAD_SQL = """
SELECT DISTINCT decode(key) AS "KEY", decode(value) AS "VALUE", topic, "offset" FROM return_messages
"""

PULSE_DECODE_SQL = """
WITH r AS (SELECT DISTINCT topic, "offset", decode(key) AS col_key, decode(value) AS col_value,
                  string_split(decode(value), '|') AS p FROM return_messages)
SELECT topic, "offset", col_key, col_value,
       p[1] AS stream,
       CASE WHEN len(p) >= 2 THEN p[2] END AS metric_id,
       CASE WHEN len(p) >= 3 AND regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN try_strptime(p[3], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS clock,
       CASE WHEN len(p) >= 4 AND regexp_full_match(p[4], '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(p[4] AS DECIMAL(38, 10)) END AS number,
       CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], '|') END AS text
FROM r
"""
