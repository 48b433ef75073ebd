"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.storage import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    The large variant moves neighbours above the node, the small one those
    below it and the node itself. ``links`` has ``a > b``.
    """
    near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        near = near.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = near.join(least, "u")
    moved = moved.where("v > u") if large else moved
    out = moved.select(F.col("v").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node that isn't the smallest of its component.

    ``links`` has two columns of numbers, in any order and with repeats. Large
    and small stars take turns until nothing changes. That takes a few rounds
    even for long chains. A hub's neighbours are joined, never gathered.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs, before = saved(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        pairs = saved(_stars(_stars(pairs, large=True), large=False), "links")
