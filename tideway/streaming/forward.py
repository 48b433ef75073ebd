"""The whole forward path: drop files to a forward topic to hour-partitioned landing files.

Four steps run one after the other, each a stream with its own checkpoint that
takes all that the step before has finished:

1. **intake** reads the dropped lines into a table on the trusted side, removes
   the files, and marks lines with an unterminated quote, which go no further;
2. **vault** adds the tokens that the vault lacks;
3. **publish** sends the lines, tokenized, to the forward topic, with the time of
   their file as record time;
4. **land** decodes what the topic holds and lands it by hour.

As no step runs beside another, a token is in the vault before it is published.
Spark's file sinks commit each batch, so a run that broke off at any point is
continued by the next one, which neither loses nor repeats a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideway.functions.fields import split_plain, split_quoted
from tideway.operators.records import evaluated_once
from tideway.operators.tokens import token_pairs, tokenized_line, unseen_pairs
from tideway.sources.catalog import CatalogColumn, StreamSpec
from tideway.sources.drop_files import file_lines, header_line
from tideway.sources.topics import FileTopic
from tideway.streaming.landing import decoded_stream, read_landed, start_landing

ALL_THERE_IS = {"availableNow": True}
TAKEN = "file_name string, modified_at timestamp, line_no int, fields array<string>, well_quoted boolean"


@dataclass(frozen=True)
class ForwardPath:
    """One stream's way from drop files to landing.

    ``vault`` is the token vault's folder, ``domains`` maps the positions of
    tokenized columns to their domains, ``key`` is the token key.
    """

    spec: StreamSpec
    cols: list[CatalogColumn]
    domains: dict[int, str]
    key: str
    vault: str
    root: str
    generation: str | None = None

    @property
    def topic(self) -> str:
        return self.spec.topic(self.generation)

    @property
    def landing_dir(self) -> str:
        return f"{self.root}/{self.spec.landing_dir}/{self.generation or 'current'}"

    @property
    def topics(self) -> FileTopic:
        return FileTopic(f"{self.root}/topics")

    def _folder(self, step: str) -> str:
        return f"{self.root}/{step}/{self.topic}"

    def start_intake(self, files: DataFrame) -> StreamingQuery:
        """Read dropped files (``file_name, modified_at, body``) into the intake table, line by line."""
        sep = self.spec.input_sep
        named = files.withColumn("file_id", F.col("file_name"))
        lines = file_lines(named, header_line(self.cols, sep), keep=["file_name", "modified_at"])
        split = split_quoted(F.col("line"), sep) if sep == "," else F.struct(
            split_plain(F.col("line"), sep).alias("fields"), F.lit(True).alias("well_quoted"))
        taken = evaluated_once(lines, [split.alias("split")]).select("file_name", "modified_at", "line_no", "split.*")
        writer = taken.writeStream.format("parquet").queryName(f"intake_{self.topic}").trigger(**ALL_THERE_IS)
        return writer.option("checkpointLocation", self._folder("intake_checkpoints")).start(self._folder("intake"))

    def _taken(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(TAKEN).parquet(self._folder("intake")).where("well_quoted")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """The lines with an unterminated quote, which never leave the trusted side."""
        return spark.read.schema(TAKEN).parquet(self._folder("intake")).where("NOT well_quoted")

    def start_vault(self, spark: SparkSession) -> StreamingQuery:
        """Add the tokens of new lines to the vault. A repeated batch finds them there and adds none."""

        def add(batch: DataFrame, _: int) -> None:
            pairs = batch.select(F.inline(token_pairs(F.col("fields"), self.domains, self.key)))
            new = unseen_pairs(pairs, batch.sparkSession.read.parquet(self.vault))
            new.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(self.vault)

        writer = self._taken(spark).writeStream.foreachBatch(add).queryName(f"vault_{self.topic}").trigger(**ALL_THERE_IS)
        return writer.option("checkpointLocation", self._folder("vault_checkpoints")).start()

    def start_publishing(self, spark: SparkSession) -> StreamingQuery:
        """Publish the tokenized lines without a key; a file's lines share a partition."""
        messages = self._taken(spark).select(
            F.pmod(F.xxhash64("file_name"), F.lit(self.spec.partitions)).cast("int").alias("partition"),
            F.col("modified_at").alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("key"),
            F.encode(tokenized_line(F.col("fields"), self.domains, self.key), "UTF-8").alias("value"),
        )
        return self.topics.start_publishing(messages, self.topic, self._folder("publish_checkpoints"), ALL_THERE_IS)

    def start_landing(self, spark: SparkSession) -> StreamingQuery:
        decoded = decoded_stream(self.topics.subscribe(spark, self.topic), self.cols)
        checkpoint = f"{self.root}/{self.spec.checkpoint_dir}/{self.generation or 'current'}"
        return start_landing(decoded, self.landing_dir, checkpoint, self.spec.output_sep, f"land_{self.topic}", ALL_THERE_IS)

    def run(self, spark: SparkSession, files: DataFrame) -> None:
        """Take everything that has been dropped all the way; call it again for what is dropped later."""
        self.start_intake(files).awaitTermination()
        self.start_vault(spark).awaitTermination()
        self.start_publishing(spark).awaitTermination()
        self.start_landing(spark).awaitTermination()

    def landed(self, spark: SparkSession) -> DataFrame:
        return read_landed(spark, self.landing_dir, self.cols, self.spec.output_sep)
