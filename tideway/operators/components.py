"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.sources.tables import written


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node with the least node of its group.

    ``links`` has two columns of one type, in any order and with repeats. In each
    round a node's neighbours are pointed to the least of them, first those above
    the node, then those below it. A chain shrinks to a fraction of its length each
    time, so a few rounds do even for very long ones. A node with very many links
    is joined with its neighbours, which are never gathered.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    nodes = written(pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct(), "nodes")
    pairs, before = written(pairs.where("high > low").distinct(), "pairs"), None
    while (now := pairs.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()) != before:
        before = now
        both = pairs.select(F.col("high").alias("at"), F.col("low").alias("to")).union(pairs.select("low", "high"))
        upward = both.join(both.groupBy("at").agg(F.least("at", F.min("to")).alias("root")), "at").where("to > at")
        raised = upward.select(F.col("to").alias("high"), F.col("root").alias("low")).where("high > low").distinct()
        roots = raised.groupBy("high").agg(F.min("low").alias("root"))
        lowered = raised.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = written(lowered.union(roots).where("high > low").distinct(), "pairs")
    return nodes.join(pairs, F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("root"))
