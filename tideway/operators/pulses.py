"""Pulse aggregates: counts and further metrics sent back to the source.

The functions take decoded rows (batch or streaming) and return grouped
DataFrames; Spark plans each as a partial aggregation before the shuffle,
so a batch that is all one hour or one status costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.pulses import count_pulse_value, plain_number, pulse_value

PULSE_SECONDS = 20


def pulse_count(df: DataFrame, clock: str = "sps_ts", key: str = "partition_key") -> DataFrame:
    """Metric C01: rows per batch clock and record hour."""
    return df.groupBy(clock, key).agg(F.count(F.lit(1)).alias("count"))


def encode_counts(counts: DataFrame, stream: str, clock: str = "sps_ts") -> DataFrame:
    """Counts as return messages: key = stream, value = ``stream|C01|clock|count|``."""
    return counts.withColumn("key", F.lit(stream)).withColumn(
        "value", count_pulse_value(stream, F.col(clock), F.col("count"))
    )


def pulse_window(df: DataFrame, ts: str, width: str = f"{PULSE_SECONDS} seconds") -> DataFrame:
    """Rows per event-time tumbling window ``[start, start + width)``."""
    return df.groupBy(F.window(F.col(ts), width).alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"
    )


def custom_pulses(df: DataFrame, stream: str, ts: str, by: str, metrics: dict[str, Column],
                  width: str = f"{PULSE_SECONDS} seconds") -> DataFrame:
    """Further aggregates per window and ``by`` value, one pulse row per metric.

    ``metrics`` maps metric ids to aggregate columns. The output has
    ``metric_id, ts (window start), text (the by value), number, value``.
    """
    agg = df.groupBy(F.window(F.col(ts), width).alias("w"), F.col(by).alias("text")).agg(
        *[m.cast("decimal(38,10)").alias(f"m_{mid}") for mid, m in metrics.items()]
    )
    stacked = agg.select(
        F.col("w.start").alias("ts"),
        "text",
        F.explode(
            F.array(*[F.struct(F.lit(mid).alias("metric_id"), F.col(f"m_{mid}").alias("number")) for mid in metrics])
        ).alias("m"),
    ).select("m.metric_id", "ts", "text", "m.number")
    value = pulse_value(
        F.lit(stream), F.col("metric_id"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), plain_number(F.col("number")),
        F.col("text"),
    )
    return stacked.withColumn("value", value)
