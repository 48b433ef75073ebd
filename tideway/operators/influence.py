"""How much weight each member of a network has, by who is linked to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.sources.tables import written

#: Rounds between two written tables.
ROUNDS = 8


def network_influence(links: DataFrame, damping: float = 0.85, close: float = 1e-7) -> DataFrame:
    """``node, influence, links_out, links_in`` for every value of ``source`` or ``target``.

    A node hands ``damping`` of its influence on along its outgoing links, each
    link alike. What is not handed on, all influence of nodes without outgoing
    links included, is dealt out evenly, and the total is 1. Repeated links
    count each time. The search ends when ``ROUNDS`` rounds change no node by more
    than the share ``close`` of its influence.

    Links are first counted for each pair, so a round moves pairs, not links, and
    only totals go through the driver. What is dealt out evenly only scales the
    result, so rounds leave it out and need no total; the end makes up for it.
    Nodes without incoming links never change and stay out of the rounds as well.
    """
    pairs = written(links.groupBy("source", "target").agg(F.count("*").alias("links")), "pairs")
    given = pairs.groupBy(F.col("source").alias("node")).agg(F.sum("links").alias("links_out"))
    taken = pairs.groupBy(F.col("target").alias("node")).agg(F.sum("links").alias("links_in"))
    nodes = written(given.join(taken, "node", "full").na.fill(0, ["links_out", "links_in"]), "nodes")
    part = F.col("links") / F.col("links_out")
    shares = written(pairs.join(given, F.col("source") == F.col("node")).select("source", "target", part.alias("share")), "shares")
    size = max(nodes.count(), 1)
    least = F.lit((1 - damping) / size)
    now, change = nodes.where("links_in > 0").select("node", F.lit(1 / size).alias("influence")), 1.0
    while change > close:
        new = now
        for _ in range(ROUNDS):
            held = F.coalesce("influence", least) * F.col("share")
            new = shares.join(new, F.col("source") == F.col("node"), "left").groupBy(F.col("target").alias("node")).agg(
                (least + damping * F.sum(held)).alias("influence"))
        step = written(new.join(now.withColumnRenamed("influence", "before"), "node"), "influence")
        change = step.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0] or 0.0
        now = step.select("node", "influence")
    found = nodes.join(now, "node", "left").withColumn("influence", F.coalesce("influence", least))
    total = found.agg(F.sum("influence")).first()[0]
    return found.select("node", (F.col("influence") / F.lit(total)).alias("influence"), "links_out", "links_in")
