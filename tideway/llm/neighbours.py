"""Approximate nearest neighbours with a graph built by NN-descent.

Every vector starts with random neighbours. In each round, the neighbours of a
vector, in both directions, are compared with each other, because neighbours of
neighbours are likely neighbours. Queries then walk the finished graph greedily
towards the nearest vectors.

A round is a few Spark joins. Vectors are dealt into parts, and each part gets
one copy of every vector that its members' neighbour lists name. A task's memory
is bounded by the size of a part, whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.storage import saved
from tideway.sources.tables import table

#: Neighbours that the graph keeps of each vector.
DEGREE = 32
#: Neighbours of each kind (new or old, outgoing or incoming) that one round compares with each other.
SAMPLE = 12
#: Rounds at most, and the share of new neighbours at which to stop before.
ROUNDS = 10
SETTLED = 0.12
#: Vectors in a part, and queries in a part. Small tables have parts enough for many cores.
PART, QUERY_PART, LEAST_PARTS = 4096, 64, 16
#: Nearest vectors that a query keeps on its way. More find better neighbours and take longer.
BEAM = 180
#: Better neighbours that one part reports for a node in one round.
REPORTED = 10
EDGE = "node long, near long, distance float, fresh boolean"
POOL = "query long, node long, distance float, open boolean"


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared: no NULL id, no NULL, zero or non-finite vector or component.

    Vectors of another length than most are left out too. Of several vectors with
    one id, the least takes part.
    """
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alike = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    return alike.groupBy("id").agg(F.min("vector").alias("vector"))


def _stacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and their vectors."""
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()) if len(rows) else np.zeros((0, 1), np.float32)


def _part(node: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(parts)).cast("int")


def _spread(vectors: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each vector once for every part that wants it, the part as ``to``. ``wanted`` has ``part, node``."""
    return wanted.select(F.col("part").alias("to"), F.col("node").alias("id")).distinct().join(vectors, "id")


def _sampled(center: np.ndarray, member: np.ndarray, rng: np.random.Generator, size: int) -> np.ndarray:
    """A row for each of ``size`` centers with up to ``SAMPLE`` of its members at random, -1 for none."""
    order = np.lexsort((rng.random(len(center)), center))
    center, member = center[order], member[order]
    place = np.arange(len(center)) - np.searchsorted(center, center)
    kept = place < SAMPLE
    out = np.full((size, SAMPLE), -1)
    out[center[kept], place[kept]] = member[kept]
    return out


def _best(node: np.ndarray, near: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` nearest of each node, each pair once."""
    order = np.lexsort((near, node))
    order = order[np.r_[True, (np.diff(node[order]) != 0) | (np.diff(near[order]) != 0)]] if len(order) else order
    order = order[np.lexsort((near[order], distance[order], node[order]))]
    own = node[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < most]


def _compare(edges: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """One part's round: neighbours of each center that are nearer to each other than what they have.

    Also returns the new outgoing edges that took part, which are old from now on.
    """
    if edges.empty:
        return pd.DataFrame({"node": [], "near": [], "distance": [], "fresh": []})
    nodes, x = _stacked(vectors)
    worst = vectors.sort_values("id")["worst"].to_numpy(np.float32)
    centers, center = np.unique(edges["center"].to_numpy(), return_inverse=True)
    member = np.searchsorted(nodes, edges["member"].to_numpy())
    fresh, out = edges["fresh"].to_numpy(bool), edges["out"].to_numpy(bool)
    rng = np.random.default_rng(len(edges))
    kinds = [
        _sampled(center[k], member[k], rng, len(centers))
        for k in (fresh & out, fresh & ~out, ~fresh & out, ~fresh & ~out)
    ]
    new, every = np.hstack(kinds[:2]), np.hstack(kinds)
    mine = np.searchsorted(nodes, centers)
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)]
    for at in range(0, len(centers), 512):
        a, b = new[at : at + 512], every[at : at + 512]
        # Seen from their center, near copies are as far apart as their lengths, so that no digits cancel out.
        origin = x[mine[at : at + 512], None, :]
        p, q = x[a] - origin, x[b] - origin
        far = (p * p).sum(axis=2)[:, :, None] + (q * q).sum(axis=2)[:, None, :] - 2 * (p @ q.transpose(0, 2, 1))
        one, two = np.broadcast_to(a[:, :, None], far.shape), np.broadcast_to(b[:, None, :], far.shape)
        real = (one >= 0) & (two >= 0) & (one != two)
        for u, v in ((one, two), (two, one)):
            better = real & (far < worst[u])
            found = [np.concatenate([old, more[better]]) for old, more in zip(found, (u, v, far))]
        best = _best(*found, REPORTED)
        found = [column[best] for column in found]
    row, place = np.nonzero(kinds[0] >= 0)
    u, v = mine[row], kinds[0][row, place]
    used = ((x[u] - x[v]) ** 2).sum(axis=1)
    return pd.DataFrame(
        {
            "node": nodes[np.concatenate([found[0], u])],
            "near": nodes[np.concatenate([found[1], v])],
            "distance": np.concatenate([np.maximum(found[2], 0), used]),
            "fresh": np.repeat([True, False], [len(found[0]), len(u)]),
        }
    )


def _keep_nearest(own: pd.DataFrame) -> pd.DataFrame:
    """The ``DEGREE`` nearest of each node, each once. An edge known as old stays old."""
    own = own.sort_values("fresh", kind="stable")
    best = _best(own["node"].to_numpy(), own["near"].to_numpy(), own["distance"].to_numpy(), DEGREE)
    return own.iloc[best][["node", "near", "distance", "fresh"]]


def _random_edges(nodes: DataFrame, parts: int) -> DataFrame:
    """Four neighbours of each node in each of eight random orders, at no known distance."""
    turns = nodes.select("node", F.explode(F.sequence(F.lit(1), F.lit(DEGREE // 4))).alias("turn"))
    draw = turns.withColumn("draw", F.xxhash64("turn", "node"))
    order = Window.partitionBy("turn", F.pmod("draw", F.lit(parts))).orderBy("draw", "node")
    ahead = draw.select("node", F.array(*(F.lead("node", k).over(order) for k in range(1, 5))).alias("ahead"))
    edges = ahead.select("node", F.explode("ahead").alias("near")).where("near IS NOT NULL").distinct()
    return edges.select("node", "near", F.lit(3e38).cast("float").alias("distance"), F.lit(True).alias("fresh"))


def build_graph(vectors: DataFrame) -> DataFrame:
    """``node, near, distance, fresh``: about the nearest neighbours of every node, by squared distance.

    ``vectors`` has ``id, vector`` and should hold no vector twice: copies would
    fill each other's lists. It is read once a round.
    """
    size = vectors.count()
    parts = max(LEAST_PARTS, -(-size // PART))
    edges = saved(_random_edges(vectors.select(F.col("id").alias("node")), max(1, size // PART)), "graph")
    for _ in range(ROUNDS):
        both = [
            edges.select(_part(F.col(c), parts).alias("part"), F.col(c).alias("center"), F.col(m).alias("member"), "fresh", F.lit(c == "node").alias("out"))
            for c, m in (("node", "near"), ("near", "node"))
        ]
        around = both[0].unionByName(both[1])
        members = around.select("part", F.explode(F.array("center", "member")).alias("node"))
        worst = edges.groupBy(F.col("node").alias("id")).agg(
            F.when(F.count("*") >= DEGREE, F.max("distance")).otherwise(F.lit(3e38)).cast("float").alias("worst")
        )
        spread = _spread(vectors.join(worst, "id", "left").na.fill(3e38, ["worst"]), members)
        found = around.groupBy("part").cogroup(spread.groupBy("to")).applyInPandas(_compare, EDGE)
        merged = edges.unionByName(found).groupBy(_part(F.col("node"), parts)).applyInPandas(_keep_nearest, EDGE)
        edges = saved(merged, "graph")
        share = edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0]
        if share is None or share < SETTLED:
            break
    return edges


def _step(pool: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The nearest nodes of each query in a part, after its new candidates are measured."""
    if pool.empty:
        return pd.DataFrame({"query": [], "node": [], "distance": [], "open": []})
    nodes, x = _stacked(vectors[~vectors["asks"]])
    queries, q = _stacked(vectors[vectors["asks"]])
    known = pool["distance"].notna().to_numpy()
    pool = pool.iloc[np.argsort(~known, kind="stable")].drop_duplicates(["query", "node"])
    distance = pool["distance"].to_numpy(np.float32).copy()
    new = np.flatnonzero(np.isnan(distance))
    for at in range(0, len(new), 65536):
        k = new[at : at + 65536]
        a = q[np.searchsorted(queries, pool["query"].to_numpy()[k])]
        b = x[np.searchsorted(nodes, pool["node"].to_numpy()[k])]
        distance[k] = ((a - b) ** 2).sum(axis=1)
    pool = pool.assign(distance=distance, open=pool["distance"].isna())
    best = _best(pool["query"].to_numpy(), pool["node"].to_numpy(), distance, BEAM)
    return pool.iloc[best][["query", "node", "distance", "open"]]


def search_graph(queries: DataFrame, starts: DataFrame, vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """``query, node, distance``: the nearest nodes that a greedy walk finds for each query.

    ``queries`` and ``vectors`` have ``id, vector``, and ``starts`` has ``query, node``:
    where each query begins, for instance at itself. In each step a query looks
    at the neighbours, in both directions, of all near nodes that it hasn't
    looked from yet. It ends when none of its ``BEAM`` nearest is left.
    """
    parts = max(1, -(-queries.count() // QUERY_PART))
    links = graph.select("node", "near").unionByName(graph.select(F.col("near").alias("node"), F.col("node").alias("near")))
    links = saved(links.distinct(), "links")
    asked = queries.select(_part(F.col("id"), parts).alias("to"), "id", "vector", F.lit(True).alias("asks"))
    fresh = starts.select("query", "node", F.lit(None).cast("float").alias("distance"))
    pool = None
    while True:
        rows = fresh if pool is None else fresh.unionByName(pool.select("query", "node", "distance"))
        rows = rows.withColumn("part", _part(F.col("query"), parts))
        spread = _spread(vectors, rows.where("distance IS NULL").select("part", "node")).withColumn("asks", F.lit(False))
        both = spread.unionByName(asked)
        pool = saved(rows.groupBy("part").cogroup(both.groupBy("to")).applyInPandas(_step, POOL), "pool")
        if pool.where("open").isEmpty():
            return pool.select("query", "node", "distance")
        ahead = pool.where("open").select("query", "node").join(links, "node")
        fresh = ahead.select("query", F.col("near").alias("node"), F.lit(None).cast("float").alias("distance")).distinct()


def nearest(rows: DataFrame, key: str, vector: str, asks: Column, most: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: the ``most`` nearest other rows of each row for which ``asks`` holds.

    Nearness is the Euclidean distance of the original vectors in double
    precision, measured for all that the walk ends with; ties go to the smaller id. Rows that ``usable`` leaves out take no
    part. Equal vectors are one node of the graph, and all of them can be found.
    """
    own = saved(usable(rows, key, vector), "vectors")
    # No answer needs more than the first of many equal vectors.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = own.withColumn("place", rank).where(F.col("place") <= most + 1)
    equal = saved(first.withColumn("node", F.min("id").over(Window.partitionBy("vector"))), "equal")
    nodes = equal.where("place = 1").select("node", "vector")
    # Components keep their own precision on the way: rounded ones would shuffle near copies.
    kind = "array<float>" if rows.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
    compared = saved(nodes.select(F.col("node").alias("id"), F.col("vector").cast(kind)), "nodes")
    asking = own.join(rows.where(asks).select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    asking = saved(asking.join(nodes, "vector").select("id", "vector", "node"), "queries")
    # Queries with equal vectors walk the graph as one.
    walking = compared.join(asking.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    found = search_graph(walking, walking.select(F.col("id").alias("query"), F.col("id").alias("node")), compared, build_graph(compared))
    pairs = found.select("query", "node").join(equal.select("node", F.col("id").alias("other"), F.col("vector").alias("v")), "node")
    pairs = pairs.drop("node").join(asking, F.col("query") == F.col("node")).where("id != other")
    score = F.sqrt(F.aggregate(F.zip_with("vector", "v", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d))
    ranked = pairs.select(F.col("id").alias("query_id"), F.col("other").alias("id"), score.alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    found = nearest(table(spark, sf_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")
