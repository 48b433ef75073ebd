"""Landed data as tables: hourly compaction to Parquet and a SQL table over
the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.fields import NULL_MARKER
from tideway.sources.catalog import CatalogColumn
from tideway.streaming.landing import LANDED_TS_FORMAT, landed_schema, read_landed


def to_day_hour(landed: DataFrame) -> DataFrame:
    """Replace ``partition_key`` (``yyyy-MM-dd_HH``) by ``day`` and ``hour``."""
    key = F.col("partition_key")
    return landed.withColumn("day", F.to_date(F.substring(key, 1, 10))).withColumn(
        "hour", F.substring(key, 12, 2).cast("int")
    ).drop("partition_key")


def compact_hours(spark: SparkSession, landing_dir: str, cols: list[CatalogColumn], dest: str, sep: str = ",",
                  hours: list[str] | None = None) -> None:
    """Rewrite landed hours as Parquet partitioned by ``day`` and ``hour``.

    Landed rows are read from the landing root through the sink's commit
    log (partition pruning picks the hours); only the compacted hours are
    overwritten, each rebuilt whole, and the landed CSV stays. The
    ``rebalance`` hint lets adaptive execution split a very large hour into
    several files and merge small ones.
    """
    landed = read_landed(spark, landing_dir, cols, sep)
    if hours is not None:
        landed = landed.where(F.col("partition_key").isin(hours))
    out = to_day_hour(landed).hint("rebalance", "day", "hour")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "hour")
        .parquet(dest)
    )


def read_compacted(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.parquet(dest)


def landed_table(spark: SparkSession, name: str, landing_dir: str, cols: list[CatalogColumn], sep: str = ",") -> str:
    """Create or replace an external SQL table over a landing folder.

    The table reads an empty text as NULL; :func:`~tideway.streaming.landing.read_landed` tells them apart.
    """
    schema = landed_schema(cols)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "multiLine": "true", "timestampFormat": LANDED_TS_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items()).replace("\\", "\\\\")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING csv OPTIONS ({opts}) PARTITIONED BY (partition_key) "
        f"LOCATION '{landing_dir}'"
    )
    return name


def refresh_landed_table(spark: SparkSession, name: str) -> None:
    """Make newly landed hours visible to queries on the table."""
    spark.catalog.refreshTable(name)


def rows_per_hour(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).groupBy("partition_key").agg(F.count(F.lit(1)).alias("rows"))
