"""Start one stream: the landing and pulse queries on one decoded stream.

Both queries read the stream's forward topic from the earliest offset with
their own checkpoints; the landing folder and both checkpoints are per
topic generation, so a fresh generation (new topic name, new checkpoints)
never reuses a folder that another checkpoint owns, and starting again with
the same settings continues where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideway.operators.records import merge_streams
from tideway.operators.scan import renumbered
from tideway.sources.catalog import CatalogColumn, StreamDefinitionError, StreamSpec
from tideway.sources.topics import FileTopic
from tideway.streaming.landing import decoded_stream, read_landed, start_landing
from tideway.streaming.pulse import pulse_counts, start_pulses


@dataclass(frozen=True)
class StreamPaths:
    landing_dir: str
    landing_checkpoint: str
    pulse_checkpoint: str
    return_dir: str
    topic: str


def stream_paths(spec: StreamSpec, root: str, generation: str | None = None) -> StreamPaths:
    """Folders of one stream generation under ``root``; rejects a pulse
    checkpoint equal to the landing checkpoint."""
    topic = spec.topic(generation)
    gen = generation or "current"
    paths = StreamPaths(
        landing_dir=f"{root}/{spec.landing_dir}/{gen}",
        landing_checkpoint=f"{root}/{spec.checkpoint_dir}/{gen}",
        pulse_checkpoint=f"{root}/{spec.return_checkpoint_dir}/{gen}",
        return_dir=FileTopic(f"{root}/topics").path(f"{topic}_RETURN"),
        topic=topic,
    )
    if paths.landing_checkpoint == paths.pulse_checkpoint:
        raise StreamDefinitionError(f"stream {spec.name}: landing and pulse checkpoints are the same path")
    return paths


@dataclass
class RunningStream:
    landing: StreamingQuery
    pulses: StreamingQuery

    def queries(self) -> list[StreamingQuery]:
        return [self.landing, self.pulses]

    def await_termination(self) -> None:
        """Wait until both queries end; stop everything as soon as one fails."""
        await_all(self.queries())

    def stop(self) -> None:
        stop_all(self.queries())


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries end; when one fails, stop the others and raise its failure."""
    waiting = list(queries)
    while waiting:
        for q in list(waiting):
            try:
                if q.awaitTermination(1):
                    waiting.remove(q)
            except Exception as err:
                stop_all(queries)
                raise RuntimeError(f"query {q.name} failed: {err}") from err


def start_stream(spark: SparkSession, spec: StreamSpec, cols: list[CatalogColumn],
                 subscribe: Callable[[str], DataFrame], root: str, generation: str | None = None,
                 landing_trigger: dict | None = None, pulse_trigger: dict | None = None) -> tuple[RunningStream, StreamPaths]:
    """Start the named landing and pulse queries of ``spec``.

    ``subscribe(topic)`` returns the topic as an envelope stream (a Kafka
    or file-topic source reading from the earliest offset).
    """
    paths = stream_paths(spec, root, generation)
    envelopes = subscribe(paths.topic)
    landing = start_landing(
        decoded_stream(envelopes, cols), paths.landing_dir, paths.landing_checkpoint, spec.output_sep,
        name=f"Q_{spec.name}_01_{generation or 'current'}", trigger=landing_trigger,
    )
    try:
        pulses = start_pulses(
            pulse_counts(subscribe(paths.topic), None, spec.name), paths.return_dir, paths.pulse_checkpoint,
            topic=f"{paths.topic}_RETURN", name=f"Q_{spec.name}_RETURN_B_{generation or 'current'}",
            trigger=pulse_trigger,
        )
    except Exception:
        landing.stop()
        raise
    return RunningStream(landing, pulses), paths


def daily_generations(records: DataFrame, stream: str) -> DataFrame:
    """Records readdressed to the topic generation of their record day, with new offsets in the old order."""
    topic = F.concat(F.lit(f"{stream}_"), F.date_format("timestamp", "yyyyMMdd"), F.lit("000000"))
    return renumbered(records.withColumn("topic", topic))


def land_generations(spark: SparkSession, spec: StreamSpec, cols: list[CatalogColumn], subscribe: Callable[[str], DataFrame],
                     root: str, generations: list[str], trigger: dict | None = None) -> None:
    """Land each topic generation from its earliest offset, with a folder and a checkpoint of its own."""
    started = []
    for generation in generations:
        paths = stream_paths(spec, root, generation)
        decoded = decoded_stream(subscribe(paths.topic), cols)
        started.append(start_landing(decoded, paths.landing_dir, paths.landing_checkpoint, spec.output_sep, f"land_{paths.topic}", trigger))
    await_all(started)


def read_generations(spark: SparkSession, spec: StreamSpec, cols: list[CatalogColumn], root: str, generations: list[str]) -> DataFrame:
    """The landings of several generations as one dataset, each row with its ``topic``."""
    landed = []
    for generation in generations:
        paths = stream_paths(spec, root, generation)
        landed.append(read_landed(spark, paths.landing_dir, cols, spec.output_sep).select(F.lit(paths.topic).alias("topic"), "*"))
    return merge_streams(*landed)
