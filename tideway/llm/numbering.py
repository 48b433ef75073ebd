"""Gapless numbers for the rows of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: list[str], order: list[str], out: str, buckets: int = 64) -> DataFrame:
    """Add ``out``: a number from 0, without gaps, within each ``group``.

    Each group is dealt into ``buckets`` by a hash of the ``order`` columns, and
    rows are numbered inside a bucket, after all rows of the buckets before it.
    So a group that holds a third of all rows is still sorted by many tasks.
    ``df`` is read twice, the first time for ``group`` and ``order`` only.
    Rows equal in ``order`` are numbered in no particular order. An existing
    column ``out`` is replaced.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    keys = [*group, "_bucket"]
    sizes = df.select(*group, bucket.alias("_bucket")).groupBy(*keys).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *(F.col(g).alias(f"_of_{g}") for g in group),
        F.col("_bucket").alias("_of_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    rows = df.withColumn("_bucket", bucket).withColumn("_row", F.row_number().over(within).cast("long") - 1)
    same = F.col("_bucket") == F.col("_of_bucket")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return rows.join(starts, same).select(*(c for c in df.columns if c != out), (F.col("_start") + F.col("_row")).alias(out))
