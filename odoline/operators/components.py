"""Connected components of a graph given as pairs of nodes.

Edges are rewired round by round until every node points at the smallest of
its component: first each node's larger neighbours, then its smaller ones,
are attached to the smallest node near it.  Each round at least halves long
chains, so the number of rounds grows with the logarithm of their length.
Every step is a grouped minimum and a lookup; no neighbourhood is ever
gathered in one place, not even that of a node with most of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoline.operators.lookup import look_up
from odoline.sources.tables import write_scratch


def _with_least(edges: DataFrame, total: int) -> DataFrame:
    """Edges (a, b), at most ``total``, with ``least``: the smallest b of each a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    return look_up(edges, least, "a", "n", total)


def _attach_larger(edges: DataFrame, total: int) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    near = _with_least(both, total).withColumn("least", F.least("a", "least"))
    return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _attach_smaller(edges: DataFrame, total: int) -> DataFrame:
    near = _with_least(edges, total)
    moved = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(near.select("a", F.col("least").alias("b"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """True when every node that points elsewhere does so once, at a node that points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("back")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    loose = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("back").alias("back"))
    return loose.where("out > 1 OR (out = 1 AND back = 1)").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``pairs``.

    ``pairs`` is a written table with two columns of one orderable type, in
    any direction and with repeats.  Pairs with a NULL are left out; a pair of
    equal nodes makes that node known.
    """
    a, b = (F.col(f"`{c}`") for c in pairs.columns)
    known = pairs.select(a.alias("x"), b.alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    edges = known.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    total = 2 * pairs.count()
    while True:
        edges = write_scratch(_attach_smaller(_attach_larger(edges, total), total), "edges")
        if _settled(edges):
            break
        total = 2 * edges.count()
    nodes = known.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
