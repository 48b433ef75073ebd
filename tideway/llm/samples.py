"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_fold(folds: int) -> Column:
    """The fold, from 0, of a document by its ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer.

    Rows are picked by a hash of ``doc_id``, so the same table gives the same
    sample however it is stored, and no row moves. Rows without a label are left
    out. Labels are the few classes of a classifier; their counts go through the
    driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(label).count().collect()
    if not sizes:
        return rows
    size = F.create_map(*(F.lit(x) for row in sizes for x in row))[F.col(label)]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw * size < most)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
