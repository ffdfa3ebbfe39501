"""Approximate nearest neighbours in a graph built by NN-descent.

A neighbour of a neighbour is probably a neighbour.  Starting from random
groups, each round joins the neighbour lists of every vector, compares what
meets there, and keeps the nearest.  Queries walk the finished graph greedily.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import saved, small

DEGREE = 24
ROUNDS = 6
BEAM = 200
HOPS = 8
GROUP = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _meetings(table: pa.Table) -> pa.Table:
    """Pairs that meet in one place and are nearer than what either has so far."""
    order = np.argsort(np.asarray(table["place"]), kind="stable")
    place, node, limit = (np.asarray(table[c])[order] for c in ("place", "node", "worst"))
    vectors = _matrix(table["vector"])[order].astype(np.float32)
    new = np.concatenate([[True], place[1:] != place[:-1]])
    group = np.cumsum(new) - 1
    inside = np.arange(len(place)) - np.flatnonzero(new)[group]
    most, out = int(inside.max()) + 1, []
    for a in range(0, int(group[-1]) + 1, 2000):
        rows = np.flatnonzero((group >= a) & (group < a + 2000))
        g, i = group[rows] - a, inside[rows]
        cube = np.zeros((g.max() + 1, most, vectors.shape[1]), np.float32)
        names, worst = np.full(cube.shape[:2], -1), np.full(cube.shape[:2], -1.0)
        cube[g, i], names[g, i], worst[g, i] = vectors[rows], node[rows], limit[rows]
        norm = (cube ** 2).sum(2)
        apart = np.maximum(norm[:, :, None] + norm[:, None, :] - 2 * cube @ cube.transpose(0, 2, 1), 0)
        real = (names[:, :, None] >= 0) & (names[:, None, :] >= 0) & (names[:, :, None] != names[:, None, :])
        x, y, z = np.nonzero(real & (apart < worst[:, :, None]))
        out.append((names[x, y], names[x, z], apart[x, y, z].astype(np.float64)))
    u, v, d = (np.concatenate(c) for c in zip(*out))
    order = np.lexsort((v, d, u))
    u, v, d = u[order], v[order], d[order]
    keep = np.ones(len(u), bool)
    keep[1:] = (u[1:] != u[:-1]) | (v[1:] != v[:-1])
    u, v, d = u[keep], v[keep], d[keep]
    first = np.searchsorted(u, u)
    keep = np.arange(len(u)) - first < DEGREE
    return pa.table({"u": u[keep], "v": v[keep], "d": d[keep]})


def _nearest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest ``v`` of each ``u``, and ``worst``: how near a further one must be to enter the list.

    All steps share one shuffle by ``u``.  ``known`` tells which links ``edges`` had marked so.
    """
    best = edges.repartition("u").groupBy("u", "v").agg(F.min("d").alias("d"), F.max("known").alias("known"))
    rank = F.row_number().over(Window.partitionBy("u").orderBy("d", "v"))
    full = F.max(F.when(F.col("rank") == most, F.col("d"))).over(Window.partitionBy("u"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).withColumn(
        "worst", F.coalesce(full, F.lit(float("inf"))))


def neighbour_graph(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """``(u, v, d, rank)`` and more: about ``DEGREE`` near neighbours of each row of ``vectors (node, vector)``.

    Nodes are distinct vectors of one length; ``d`` is the squared distance.
    Lists of popular nodes are cut to ``DEGREE`` incoming links a round, chosen
    by hash.  Rounds end early when fewer than one link in a hundred changes.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compare = lambda met: met.withColumn("bucket", F.pmod(F.xxhash64("place"), F.lit(buckets))).groupBy(
        "bucket").applyInArrow(_meetings, "u long, v long, d double")
    start = vectors.withColumn("worst", F.lit(float("inf")))
    groups = [start.withColumn("place", F.pmod(F.xxhash64("node", F.lit(seed + i)), F.lit(max(1, n // GROUP))) * 2 + i)
              for i in (0, 1)]
    edges = saved(_nearest(compare(groups[0].union(groups[1])).withColumn("known", F.lit(0)), DEGREE), "graph")
    for i in range(ROUNDS):
        worst = edges.where("rank = 1").select(F.col("u").alias("node"), "worst")
        ready = vectors.join(worst, "node", "left").fillna(float("inf"), ["worst"])
        mixed = F.row_number().over(Window.partitionBy("v").orderBy(F.xxhash64("u", F.lit(i))))
        back = edges.withColumn("r", mixed).where(F.col("r") <= DEGREE).select(F.col("v").alias("place"), F.col("u").alias("node"))
        met = edges.select(F.col("u").alias("place"), F.col("v").alias("node")).union(back).union(
            vectors.select(F.col("node").alias("place"), "node")).repartition("node").distinct()
        found = compare(met.join(ready, "node"))
        edges = saved(_nearest(edges.select("u", "v", "d", F.lit(1).alias("known")).union(
            found.withColumn("known", F.lit(0))), DEGREE), "graph")
        kept, links = edges.agg(F.sum("known"), F.count("*")).first()
        if (kept or 0) >= 0.99 * links:
            break
    return edges


def distance(a: str, b: str) -> F.Column:
    """Euclidean distance of two list columns in double precision."""
    @F.arrow_udf("double")
    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.float64())
        return pa.array(np.sqrt(((_matrix(x).astype(float) - _matrix(y).astype(float)) ** 2).sum(1)))
    return of(a, b)


def greedy_search(graph: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, node, d)``: the ``BEAM`` nearest nodes met from ``queries (query_id, start, target)``.

    A walk begins at node ``start``.  Each hop follows the links of all nodes
    in the beam not followed before, until no new node enters it.
    """
    queries = saved(queries, "queries")
    targets = small(queries.select("query_id", "target"))

    def measured(pairs: DataFrame) -> DataFrame:
        return (pairs.join(targets, "query_id").join(vectors, "node")
                .select("query_id", "node", distance("vector", "target").alias("d")))

    beam = saved(measured(queries.select("query_id", F.col("start").alias("node"))).withColumn("hop", F.lit(0)), "beam")
    for hop in range(1, HOPS + 1):
        met = beam.where(F.col("hop") == hop - 1).join(graph.select(F.col("u").alias("node"), "v"), "node").select(
            "query_id", F.col("v").alias("node"), F.lit(0).alias("known"))
        step = (met.union(beam.select("query_id", "node", F.lit(1))).groupBy("query_id", "node")
                .agg(F.max("known").alias("known")).where("known = 0").drop("known"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "node"))
        beam = saved(beam.union(measured(step).withColumn("hop", F.lit(hop)))
                     .withColumn("rank", rank).where(F.col("rank") <= BEAM).drop("rank"), "beam")
        if beam.where(F.col("hop") == hop).isEmpty():
            break
    return beam.drop("hop")


def nearest_neighbours(table: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each row of ``table (vec_id, embedding)`` whose id is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score`` with Euclidean distances, ties by
    smaller id.  Vectors that are null, zero, or have null or non-finite
    components take no part, nor do rows without id or with a length other than
    the most frequent one.  Equal vectors are one node of the graph; each
    brings its ``k + 1`` smallest ids, which is all that can be returned.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), good.alias("good")).where(
        "vec_id IS NOT NULL AND good").where(F.exists("vector", lambda x: x != 0)).drop("good")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0)).select(
        "vec_id", F.transform("vector", lambda x: x + 0.0).alias("vector")).distinct()
    nodes = saved(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "vectors")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = saved(rows.join(nodes, "vector").select("vec_id", "node").withColumn("copy", rank), "members")
    asked = members.where(F.col("vec_id") % every == 0).join(nodes, "node").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("start"), F.col("vector").alias("target"))
    found = greedy_search(neighbour_graph(nodes), nodes, asked)
    near = found.join(members.where(F.col("copy") <= k + 1), "node").where("vec_id != query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("d").alias("score"))
