"""The pulse job: count decoded rows per micro-batch and hour, send C01 pulses back.

Rows are stamped with the batch clock ``sps_ts``; a watermark of 20 s on
it lets each ``(sps_ts, partition_key)`` group be emitted once, in append
mode, after the clock has moved on, and then frees its state. A batch that
spans two hours sends two pulses with the same time; equal pulses are all
kept.

Tombstones are not counted but still move the clock, so a later tombstone
(or any later record) flushes the last open groups. Update mode emits each
batch's counts at once, so short runs still send pulses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideway.functions.pulses import count_pulse_value
from tideway.functions.times import HOUR_KEY_FORMAT, hour_key
from tideway.operators.records import decode_typed
from tideway.sources.catalog import CatalogColumn
from tideway.sources.topics import kafka_sink_options

PULSE_DELAY = "20 seconds"
PULSE_TRIGGER = "20 seconds"
#: Offsets for each clock of a return topic: more than there are hours in a century.
HOURS = 1 << 20


def pulse_counts(envelopes: DataFrame, cols: list[CatalogColumn] | None, stream: str,
                 delay: str = PULSE_DELAY) -> DataFrame:
    """C01 pulses of a topic stream: ``key, value, sps_ts, partition_key, count``.

    With ``cols`` the payload is decoded first, as the landing job does; the
    count is over decoded rows, one per record with a payload.
    """
    stamped = envelopes.withColumn("sps_ts", F.current_timestamp()).withColumn(
        "partition_key", hour_key(F.col("timestamp"))
    )
    watermarked = stamped.withWatermark("sps_ts", delay)
    if cols is not None:
        watermarked = decode_typed(watermarked, cols, keep=["sps_ts", "partition_key", "value"])
    counts = watermarked.groupBy("sps_ts", "partition_key").agg(
        F.count(F.when(F.col("value").isNotNull(), F.lit(1))).alias("count")
    )
    live = counts.where(F.col("count") > 0)
    return live.select(
        F.lit(stream).alias("key"),
        count_pulse_value(stream, F.col("sps_ts"), F.col("count")).alias("value"),
        "sps_ts",
        "partition_key",
        "count",
    )


def start_pulses(pulses: DataFrame, sink_dir: str, checkpoint: str, topic: str, name: str | None = None,
                 trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Publish pulses to a file topic folder on a processing-time trigger: the
    whole envelope, then the readable columns.

    A return topic has one partition. A pulse's offset follows from its clock and
    hour, so offsets rise, and a replayed batch gives a pulse the same one again.
    """
    hour = F.unix_timestamp("partition_key", HOUR_KEY_FORMAT) / 3600
    out = pulses.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.unix_millis("sps_ts") * HOURS + hour.cast("long") % HOURS).alias("offset"),
        F.col("sps_ts").alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "sps_ts",
        "partition_key",
        "count",
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": PULSE_TRIGGER}))
    return writer.start(sink_dir)


def start_pulses_kafka(pulses: DataFrame, servers: str, topic: str, checkpoint: str, name: str | None = None,
                       output_mode: str = "append") -> StreamingQuery:
    """Publish pulses to a Kafka return topic every 20 seconds."""
    out = pulses.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = (
        out.writeStream.format("kafka")
        .options(**kafka_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(processingTime=PULSE_TRIGGER)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_pulses_update(pulses: DataFrame, sink, checkpoint: str, name: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Update mode: each batch's counts leave straight away through ``sink``,
    a ``foreachBatch`` function ``(batch_df, batch_id)``."""
    writer = pulses.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def window_counts(envelopes: DataFrame, width: str = PULSE_DELAY, delay: str = PULSE_DELAY) -> DataFrame:
    """Event-time tumbling windows with a watermark on the record time.

    In append mode each window is emitted once, after the watermark passes
    its end, and its state is dropped; rows arriving later for a closed
    window are dropped (Spark reports them in ``numRowsDroppedByWatermark``).
    Tombstones are not counted but move the watermark.
    """
    counts = envelopes.withWatermark("timestamp", delay).groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count("value").alias("count")
    )
    return counts.where("count > 0").select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def start_parquet_sink(df: DataFrame, sink_dir: str, checkpoint: str, output_mode: str = "append",
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(sink_dir)
