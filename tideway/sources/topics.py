"""Message topics: the record envelope, topic dumps and topic transports.

A topic record has the envelope of Spark's Kafka source::

    topic string, partition int, offset bigint, timestamp timestamp,
    timestamp_type int, key binary, value binary

Three ways to reach topic records are offered:

* a **dump** -- a Parquet table of records exported from the broker. A dump
  may hold the same record more than once; :func:`distinct_records`
  keeps one row per ``(topic, partition, offset)``;
* a **file topic** -- a folder of Parquet envelope files, one sub-folder per
  topic, read and written with Spark's own file source and sink, so a
  stream can run where no broker is reachable;
* **Kafka** -- option builders for Spark's Kafka source and sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]


def stream_of_topic(topic: Column) -> Column:
    """Stream name of a topic: the topic without a trailing ``_`` + 14-digit stamp
    and without a ``_RETURN`` suffix."""
    return F.regexp_replace(F.regexp_replace(topic, "_RETURN$", ""), "_[0-9]{14}$", "")


def return_topic(forward_topic: str) -> str:
    return forward_topic + "_RETURN"


def topic_name(stream: str, unique: bool, generation: str | None) -> str:
    """Forward topic of a stream; a unique topic carries its generation stamp."""
    if unique:
        if not generation:
            raise ValueError(f"stream {stream} has a unique topic and needs a generation stamp")
        return f"{stream}_{generation}"
    return stream


def read_dump(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Records of a topic dump, optionally only some topics.

    The topic filter reaches the Parquet scan as a pushed filter.
    """
    df = spark.read.parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies in a dump are identical rows, and every column a caller derives
    from a record is a function of that record, so a plain ``distinct``
    over the narrowed columns keeps one row per record. It runs as a hash
    aggregate with map-side combining; callers narrow the columns first, so
    the shuffle carries only what later steps need, not whole payloads.
    """
    return df.distinct()


def payload_text(df: DataFrame) -> Column:
    return F.col("value").cast("string")


def with_offsets(messages: DataFrame) -> DataFrame:
    """Give streamed messages the next offsets of their topic and partition, without gaps, as a broker does.

    ``messages`` has the envelope's columns but for ``offset``. The next offset of
    each partition is streaming state, so a replayed batch gets the same range again.
    """

    def number(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at = state.get[0] if state.exists else 0
        for part in parts:
            yield part.assign(offset=range(at, at + len(part)))[ENVELOPE.names]
            at += len(part)
        state.update((at,))

    named = messages.select([F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields if f.name != "offset"])
    return named.groupBy("topic", "partition").applyInPandasWithState(number, ENVELOPE, "next long", "append", GroupStateTimeout.NoTimeout)


class FileTopic:
    """Topics kept as Parquet envelope files under ``root/name=<topic>/``.

    A topic is written either by batch jobs (:meth:`publish`, at least once: a
    rerun may repeat records) or by one streaming query (:meth:`start_publishing`,
    exactly once). Subscribers take all files that are there in one micro-batch.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, topic: str) -> str:
        return f"{self.root}/name={topic}"

    def publish(self, records: DataFrame, topic: str | None = None, headers: tuple[str, ...] = ()) -> None:
        """Append envelope rows (columns as in :data:`ENVELOPE`) to ``topic``, or each to its own.

        Columns named in ``headers`` are written beside the envelope.
        """
        rows = records if topic is None else records.withColumn("topic", F.lit(topic))
        rows = rows.select([F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields] + [F.col(h) for h in headers])
        rows.withColumn("name", F.col("topic")).write.mode("append").partitionBy("name").parquet(self.root)

    def start_publishing(self, messages: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None,
                         name: str | None = None) -> StreamingQuery:
        """Publish streamed messages to ``topic`` with offsets of its own; a restart repeats none."""
        out = with_offsets(messages.withColumn("topic", F.lit(topic)))
        writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).queryName(name or f"publish_{topic}")
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start(self.path(topic))

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.readStream.schema(ENVELOPE).parquet(self.path(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.schema(ENVELOPE).parquet(self.path(topic))


def kafka_subscribe_options(servers: str, topic: str, fail_on_data_loss: bool = True,
                            max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading from the start.

    Data loss (expired or missing offsets) fails the query unless
    ``fail_on_data_loss`` is turned off explicitly.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_subscribe(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    return spark.readStream.format("kafka").options(**kafka_subscribe_options(servers, topic, **kwargs)).load()


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for writing to one topic with ``format("kafka")``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
