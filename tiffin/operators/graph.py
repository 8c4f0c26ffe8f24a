"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep one row per node and one per edge as DataFrames, so the
graph never has to fit on one machine.  Each iteration is a join plus an
aggregate; lineage is cut with a reliable checkpoint to the shared checkpoint
folder every few iterations, so a lost executor recomputes at most those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import shared_root

CHECKPOINT_EVERY = 5
#: Ranks, 16 bytes each, that are sent to every executor; beyond that, they meet the links by a shuffle.
BROADCAST_NODES = 5_000_000


def _both_ways(edges: DataFrame) -> DataFrame:
    # ``edges`` hold each undirected edge once as (smaller, larger), so the
    # two directions together repeat nothing.
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _normalised(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (smaller, larger), without self loops or repeats."""
    return pairs.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node hands its larger neighbours to the smallest node it sees.
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _normalised(d.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    d = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _normalised(linked.union(m.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph, each labelled by its
    smallest node (byte order).  Returns (node, component) for every node on
    an edge.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the edge set stops changing, at which point every component is a
    star around its smallest node.  The number of rounds grows with the log
    of the graph size, not with its diameter, so a long chain costs no more
    rounds than a dense cluster.  Each step is a map-side-combined minimum
    per node and a join; the edge set is checkpointed every round.
    """
    spark = edges.sparkSession
    shared_root(spark)
    e = _normalised(
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(F.col(left).alias("a"), F.col(right).alias("b"))
    ).checkpoint(eager=True)
    size = e.count()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        nxt_size = nxt.count()
        same = nxt_size == size and nxt.exceptAll(e).limit(1).count() == 0
        e, size = nxt, nxt_size
        if same:
            break
    d = _both_ways(e)
    return d.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph given as (left, right)
    edges, each labelled by the smallest ``right`` node in it.

    Node ids are prefixed so that right nodes sort before left nodes; the
    smallest node of any component is then its smallest right node.  Returns
    (left node, component) and (right node, component) DataFrames."""
    tagged = edges.select(
        F.concat(F.lit("1"), F.col(left)).alias("l"), F.concat(F.lit("0"), F.col(right)).alias("r")
    )
    comp = connected_components(tagged, "l", "r").select(
        F.substring("node", 1, 1).alias("side"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(component, 2)").alias("component"),
    )
    lefts = comp.where(F.col("side") == "1").select(F.col("node").alias(left), "component")
    rights = comp.where(F.col("side") == "0").select(F.col("node").alias(right), "component")
    return lefts, rights


def pagerank(
    edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000
) -> DataFrame:
    """Weighted PageRank to its fixed point (L1 change below ``tol``).

    Nodes are those on some edge.  Dangling nodes (no out-edges) spread their
    rank evenly over all nodes; ranks sum to 1.  The iteration is a power
    iteration with damping, so the error shrinks by ``damping`` per step.
    Returns (node, rank).

    The links stay where they are, dealt by the node they lead to; a step
    sends only the ranks to them.
    """
    spark = edges.sparkSession
    shared_root(spark)
    ends = edges.select(F.col(src).alias("node"), F.lit(False).alias("dangling")).union(edges.select(dst, F.lit(True)))
    nodes = ends.groupBy("node").agg(F.min("dangling").alias("dangling")).withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    number = lambda end, name: nodes.select(F.col("node").alias(end), F.col("number").alias(name))
    out = edges.groupBy(src).agg(F.sum(weight).alias("__out")).join(number(src, "from"), src)
    links = edges.join(out, src).join(number(dst, "to"), dst).select("from", "to", (F.col(weight) / F.col("__out")).alias("share"), F.lit(None).cast("boolean").alias("dangling"))
    # Every node has one more row, which brings its own rank along.
    links = links.union(nodes.select("number", "number", F.lit(0.0), "dangling")).repartition("to").cache()
    ranks = nodes.select("number", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.agg(F.count_if("dangling")).collect()[0][0] / n
    for i in range(1, max_iter + 1):
        known = ranks.select(F.col("number").alias("from"), "rank")
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            links.join(F.broadcast(known) if n <= BROADCAST_NODES else known, "from")
            .groupBy(F.col("to").alias("number"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))).alias("rank"),
                 F.sum(F.when(F.col("dangling").isNotNull(), F.col("rank"))).alias("before"),
                 F.max("dangling").alias("dangling"))
        )
        new = new.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else new.cache()
        # One pass gives both the change since the last step and the rank
        # held by dangling nodes, which the next step spreads evenly.
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("before"))).alias("delta"), F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling")).collect()[0]
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            found = nodes.join(ranks, "number").select("node", "rank").checkpoint(eager=True)
            links.unpersist()
            ranks.unpersist()
            return found
    raise RuntimeError(f"pagerank did not reach tolerance {tol} in {max_iter} iterations")
