"""Tables that stay right while late rows, repeats and new keys arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CountedRows:
    """A table in which equal rows of many hours stand once, with how often they came.

    For each hour taken in, ``hours/`` keeps its distinct rows and their number.
    The table itself, ``rows/``, adds these up. Equal rows are of one ``day``, so
    taking in an hour rewrites only the days that it has rows of. Taking it in
    again replaces its share, so nothing is counted twice.

    ``columns`` make rows equal: NULL equals NULL and text counts exactly.
    ``day`` gives a row's day from these columns; rows without one share a folder.
    """

    root: str
    columns: list[str]
    day: Column

    def take_in(self, landed: DataFrame, hours: list[str] | None = None) -> None:
        """Take in whole hours of landed rows (``partition_key``): the given ones, or all."""
        if hours is not None:
            landed = landed.where(F.col("partition_key").isin(hours))
        counted = landed.groupBy(*self.columns, "partition_key").agg(F.count("*").alias("copies"))
        self._replace(counted.withColumn("day", self.day), "hours", "partition_key", "day")

        spark = landed.sparkSession
        shares = spark.read.schema(self._schema(landed)).parquet(f"{self.root}/hours")
        taken = shares if hours is None else shares.where(F.col("partition_key").isin(hours))
        days = [r.day for r in taken.select("day").distinct().collect()]
        changed = F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() if None in days else F.lit(False))
        merged = shares.where(changed).groupBy(*self.columns, "day").agg(
            F.min("partition_key").alias("first_key"), F.sum("copies").alias("copies"))
        self._replace(merged, "rows", "day")

    def _schema(self, landed: DataFrame) -> str:
        kinds = {f.name: f.dataType.simpleString() for f in landed.schema.fields}
        own = [f"`{c}` {kinds[c]}" for c in self.columns]
        return ", ".join([*own, "copies long", "partition_key string", "day date"])

    def _replace(self, rows: DataFrame, name: str, *folders: str) -> None:
        """Write the folders that ``rows`` has, each whole."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*folders).parquet(f"{self.root}/{name}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/rows").select(*self.columns, "first_key", "copies")


@dataclass(frozen=True)
class VersionedTables:
    """Several tables that change together.

    A version is written whole; then one small file makes it the current one. A
    reader asks once for the current version and reads all tables from it, so it
    sees all old tables or all new ones.
    """

    root: str

    def publish(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write a version and switch to it. One that broke off before the switch is written anew."""
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/v={version}/{name}")
        spark = next(iter(tables.values())).sparkSession
        spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{self.root}/current")

    def current(self, spark: SparkSession) -> int:
        return spark.read.parquet(f"{self.root}/current").agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, version: int, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/v={version}/{name}")
