"""Iterative graph operators built from joins and aggregations.

Each iteration is a few shuffles over edge and label tables; the loop stops when an
iteration changes nothing. Intermediate tables are checkpointed to the session's
checkpoint folder so the plan (lineage) does not grow with the number of iterations
and a lost executor only costs the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.session import checkpoint_root, staged, unstage

# Stand-in node for a null source: all null sources are one node, which is neither a
# site nor an output.
NULL_NODE = "\u0000null"


def _persist_step(df: DataFrame) -> DataFrame:
    """Materialise one iteration reliably and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as links of two columns.

    Returns (node, component) for every node that some link joins to another one; the
    component is its smallest node. Alternating "star" steps hang each node's larger
    neighbours, then its smaller ones, on its smallest neighbour. Chains halve with
    each round, so the rounds grow with the logarithm of a component's diameter, and
    no node pairs beyond the links are ever listed. Links with a null end are ignored.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns)
    edges = staged(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                   .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "edges")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("_least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.least("node", "_least").alias("other")).distinct())
        least = larger.groupBy("node").agg(F.min("other").alias("_least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("_least").alias("other")),
                                             F.struct(F.col("other").alias("node"), F.col("_least").alias("other"))))
                           .alias("e")).select("e.*").where("node != other").distinct())
        fresh = staged(smaller, "edges")
        unstage(edges)
        edges = fresh
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)


def bipartite_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Connected components of members linked through shared groups.

    ``memberships`` has one row per (member, group). Two members are linked when they
    share a group; the component label is the smallest member id. Each group links its
    members to its smallest one, so no member pairs are listed.
    Returns (member, component).
    """
    pairs = memberships.select(member, group).distinct()
    first = pairs.groupBy(group).agg(F.min(member).alias("_first"))
    found = connected_components(pairs.join(first, group).select(member, "_first"))
    return (pairs.select(member).distinct()
            .join(found.withColumnRenamed("node", member), member, "left")
            .select(member, F.coalesce("component", member).alias("component")))


def reachability(edges: DataFrame, src: str = "output_id", dst: str = "source_id") -> DataFrame:
    """All nodes reachable from each source node, with the fewest edges to each.

    ``edges`` has (src, dst); a null dst becomes the single ``NULL_NODE``. Paths go
    through any node that is itself a source. Each round doubles the length of the paths
    known: a pair up to twice as far apart has a node on its shortest path that lies
    exactly ``hops`` edges from the source, so only those pairs are extended. Pairs
    already reached are dropped, so cycles end, and the rounds grow with the logarithm of
    the deepest lineage.
    Returns (src, node, depth).
    """
    reached = _persist_step(
        edges.select(F.col(src), F.coalesce(F.col(dst), F.lit(NULL_NODE)).alias("node"), F.lit(1).alias("depth"))
        .filter(F.col(src).isNotNull()).distinct())
    hops = 1
    while True:
        far = reached.filter(F.col("depth") == hops).select(src, F.col("node").alias("_middle"))
        onward = reached.select(F.col(src).alias("_middle"), "node", (F.col("depth") + hops).alias("depth"))
        extended = far.join(onward, "_middle").groupBy(src, "node").agg(F.min("depth").alias("depth"))
        fresh = _persist_step(extended.join(reached, [src, "node"], "left_anti"))
        if fresh.isEmpty():
            return reached
        reached = reached.unionByName(fresh)
        hops *= 2
