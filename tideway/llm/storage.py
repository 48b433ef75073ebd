"""Intermediate tables that outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideway.session import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The result has no lineage: a lost executor costs a file read, not a rerun
    of what came before, and several readers share one computation.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
