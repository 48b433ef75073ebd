"""Shared inputs of the jobs: the tables of one deployment, read by name.

Every job takes ``(spark, tables_dir)``: a folder holding one Parquet table
per name (``forward_messages``, ``return_messages``, ``catalog_columns``,
``stream_configs``, ``token_rules``, ``token_vault``, ``drop_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.values import SPARK_TYPES
from tideway.session import use_utc
from tideway.sources.catalog import STREAM_SCHEMA, CatalogColumn, stream_columns, streams_columns
from tideway.sources.tables import table
from tideway.sources.topics import stream_of_topic


def start(spark: SparkSession) -> None:
    use_utc(spark)


def forward(spark: SparkSession, tables_dir: str, stream: str | None = None) -> DataFrame:
    """Forward topic records, optionally of one stream (any generation).

    A stream's topics all start with its name, so the filter reaches the
    Parquet scan as a pushed ``StringStartsWith``; the exact stream check
    follows.
    """
    start(spark)
    df = table(spark, tables_dir, "forward_messages")
    if stream is not None:
        df = df.where(F.col("topic").startswith(stream)).where(stream_of_topic(F.col("topic")) == stream)
    return df


def published_streams(spark: SparkSession, tables_dir: str) -> list[str]:
    """The streams that have forward topics, from the topics' names alone."""
    names = forward(spark, tables_dir).select(stream_of_topic(F.col("topic")).alias("stream")).distinct()
    return sorted(r["stream"] for r in names.collect())


def defined_streams(spark: SparkSession, tables_dir: str) -> list[str]:
    """The streams whose catalog tables have supported types only."""
    own = catalog(spark, tables_dir).where(F.col("schema_name") == STREAM_SCHEMA)
    supported = F.every(F.upper("data_type_name").isin(*SPARK_TYPES)).alias("supported")
    names = own.groupBy(F.upper("table_name").alias("stream")).agg(supported).where("supported")
    return sorted(r["stream"] for r in names.collect())


def live(df: DataFrame) -> DataFrame:
    """Records with a payload; NULL values are tombstones."""
    return df.where(F.col("value").isNotNull())


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    start(spark)
    return table(spark, tables_dir, "return_messages")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "catalog_columns")


def columns(spark: SparkSession, tables_dir: str, stream: str) -> list[CatalogColumn]:
    return stream_columns(catalog(spark, tables_dir), stream)


def columns_of(spark: SparkSession, tables_dir: str,
               streams: tuple[str, ...] | list[str]) -> dict[str, list[CatalogColumn]]:
    """Columns of several streams from one read of the catalog."""
    return streams_columns(catalog(spark, tables_dir), list(streams))


def position_of(cols: list[CatalogColumn], name: str) -> int:
    for c in cols:
        if c.name == name.lower():
            return c.position
    raise KeyError(f"no column {name}")
