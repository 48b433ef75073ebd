"""Top-k rows per group without gathering a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank",
          spread_by: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be total),
    numbered 1..k in ``rank``.

    With ``spread_by``, rows are first ranked inside ``buckets`` hash buckets
    of that column and only each bucket's first ``k`` go on, so a huge group
    is cut down in parallel before the final ranking.
    """
    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        local = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k).drop("_local")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
