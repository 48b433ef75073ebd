"""The return path: count every forward topic, send the counts back, store them at the source.

Each pulse becomes one ``KEY, VALUE`` row of a table that all streams share, with
``topic`` and ``offset`` kept so that a replayed batch is recognized: rows whose
``(topic, offset)`` the table already holds are not inserted again. The table here is
a Parquet folder with a sub-folder for each topic; a JDBC table takes the same rows
through ``jdbc_append``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideway.functions.pulses import pulse_fields
from tideway.sources.tables import table_so_far
from tideway.sources.topics import FileTopic, return_topic, stream_of_topic
from tideway.streaming.pulse import pulse_counts, start_pulses

RETURN_TABLE = "KEY string, VALUE string, offset long, topic string"


def return_rows(pulses: DataFrame) -> DataFrame:
    """Return-topic records as ``KEY, VALUE, topic, offset`` text rows, unparsed."""
    return pulses.select(
        F.col("key").cast("string").alias("KEY"), F.col("value").cast("string").alias("VALUE"), "topic", "offset"
    )


def read_return_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(RETURN_TABLE).parquet(table_path)


def append_new(rows: DataFrame, table_path: str) -> None:
    """Append rows whose ``(topic, offset)`` is not in the table yet.

    Only the topics and the range of offsets that ``rows`` has are looked up; the
    other files of the table aren't read. Rows without an offset can't be told
    apart from replays, so all are appended.
    """
    spark = rows.sparkSession
    spans = rows.groupBy("topic").agg(F.min("offset").alias("least"), F.max("offset").alias("most")).collect()
    if not spans:
        return
    fresh = rows.where("offset IS NOT NULL").dropDuplicates(["topic", "offset"])
    near = reduce(lambda a, b: a | b, [(F.col("topic") == s.topic) & F.col("offset").between(s.least, s.most) for s in spans])
    have = table_so_far(spark, table_path, RETURN_TABLE).where(near).select("topic", "offset")
    fresh = fresh.join(have, ["topic", "offset"], "left_anti")
    fresh.unionByName(rows.where("offset IS NULL")).write.mode("append").partitionBy("topic").parquet(table_path)


def jdbc_append(url: str, table: str, properties: dict[str, str], batch_size: int = 10000,
                partitions: int = 6) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink inserting ``KEY, VALUE`` rows over JDBC in batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("KEY", "VALUE").coalesce(partitions).write.mode("append")
         .option("batchsize", batch_size).jdbc(url, table, properties=properties))

    return write


def start_return_load(pulses: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Stream return-topic records into the return table, at most once per record. A table has one loading query."""

    def load(batch: DataFrame, batch_id: int) -> None:
        kept = return_rows(batch).persist()  # looked up, then written
        try:
            append_new(kept, table_path)
        finally:
            kept.unpersist()

    writer = pulses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_counting(spark: SparkSession, topics: FileTopic, names: list[str], root: str,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Start one pulse query for each forward topic; each sends to its own return topic."""
    started = []
    for name in names:
        stream = spark.range(1).select(stream_of_topic(F.lit(name))).first()[0]
        pulses = pulse_counts(topics.subscribe(spark, name), None, stream)
        back = return_topic(name)
        started.append(start_pulses(pulses, topics.path(back), f"{root}/pulse_checkpoints/{name}", back, f"count_{name}", trigger))
    return started


def start_storing(spark: SparkSession, topics: FileTopic, names: list[str], root: str, trigger: dict | None = None) -> StreamingQuery:
    """Load the return topics of all forward topics into the table that they share."""
    pulses = reduce(DataFrame.unionByName, [topics.subscribe(spark, return_topic(name)) for name in names])
    return start_return_load(pulses, f"{root}/return_table", f"{root}/return_checkpoint", trigger, "return_table")


def confirmed_records(records: DataFrame, return_table: DataFrame) -> DataFrame:
    """For each forward topic, its records beside those that the stored pulses confirm.

    ``records`` has one row per forward record; tombstones are not counted.
    Returns ``topic, stream, records, pulses, confirmed``.
    """
    sent = records.where("value IS NOT NULL").groupBy("topic").agg(F.count("*").alias("records"))
    number = F.get(pulse_fields(F.col("VALUE")), 3).try_cast("long")
    stored = return_table.groupBy(F.regexp_replace("topic", "_RETURN$", "").alias("topic")).agg(
        F.count("*").alias("pulses"), F.sum(number).alias("confirmed")
    )
    none = F.lit(0).cast("long")
    return sent.join(stored, "topic", "left").select(
        "topic", stream_of_topic(F.col("topic")).alias("stream"), "records",
        F.coalesce("pulses", none).alias("pulses"), F.coalesce("confirmed", none).alias("confirmed"),
    )
