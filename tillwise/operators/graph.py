"""Walking parent pointers, closing a parent relation and grouping linked nodes, as iterative joins.

Each round is one join of the current frontier with the edge table; the
frontier is checkpointed into the cluster's checkpoint folder so the lineage
(and the plan) stays one round deep however many rounds there are.  A round
ends the loop when its frontier is empty (a cheap ``isEmpty`` action).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir


def walk_to_root(nodes: DataFrame, node_col: str, parent_col: str, max_rounds: int = 10_000) -> DataFrame:
    """Follow ``parent_col`` from every node up to its root.

    A root is a node whose parent is null or not a node.  Returns one row per
    node: ``root`` (null on or behind a cycle), ``chain`` (ids from the node up
    to the root) and ``level`` (length of the chain).
    """
    checkpoint_dir(nodes.sparkSession)
    parents = nodes.select(F.col(node_col).alias("_p_id"), F.col(parent_col).alias("_p_parent"))
    active = nodes.select(F.col(node_col).alias("node"), F.col(node_col).alias("cur"),
                          F.array(F.col(node_col)).alias("chain"), F.col(parent_col).alias("nxt"))
    finished = []
    for _ in range(max_rounds):
        j = active.join(parents, active["nxt"] == parents["_p_id"], "left")
        at_root = F.col("nxt").isNull() | F.col("_p_id").isNull()
        on_cycle = ~at_root & F.array_contains("chain", F.col("nxt"))
        finished.append(j.filter(at_root).select("node", F.col("cur").alias("root"), "chain"))
        finished.append(j.filter(on_cycle).select("node", F.lit(None).cast("long").alias("root"),
                                                   F.lit(None).cast("array<bigint>").alias("chain")))
        active = j.filter(~at_root & ~on_cycle).select(
            "node", F.col("nxt").alias("cur"), F.concat("chain", F.array("nxt")).alias("chain"),
            F.col("_p_parent").alias("nxt")).checkpoint(eager=True)
        finished = [f.checkpoint(eager=True) for f in finished]
        if active.isEmpty():
            break
    else:
        raise RuntimeError(f"a chain is longer than max_rounds={max_rounds}")
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.withColumn("level", F.when(F.col("root").isNotNull(), F.size("chain")))


def descendants(edges: DataFrame, parent_col: str, child_col: str, max_rounds: int = 10_000) -> DataFrame:
    """All (ancestor, descendant, distance) pairs of a parent relation, shortest distance.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge and keeps the pairs not seen before, so every
    pair is produced once, at its shortest distance.  A node is never its own
    descendant, even on a cycle.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.filter(F.col(parent_col).isNotNull()).select(
        F.col(parent_col).alias("_e_parent"), F.col(child_col).alias("_e_child"))
    closure = (e.filter(F.col("_e_parent") != F.col("_e_child"))
                .select(F.col("_e_parent").alias("ancestor"), F.col("_e_child").alias("descendant"))
                .distinct().withColumn("distance", F.lit(1)).checkpoint(eager=True))
    frontier = closure
    for _ in range(max_rounds):
        step = frontier.join(e, frontier["descendant"] == e["_e_parent"]).select(
            "ancestor", F.col("_e_child").alias("descendant"), (F.col("distance") + 1).alias("distance"))
        step = step.filter(F.col("ancestor") != F.col("descendant"))
        step = step.join(closure, ["ancestor", "descendant"], "left_anti")
        new = step.groupBy("ancestor", "descendant").agg(F.min("distance").alias("distance")).checkpoint(eager=True)
        if new.isEmpty():
            break
        closure = closure.unionByName(new).checkpoint(eager=True)
        frontier = new
    else:
        raise RuntimeError(f"a path is longer than max_rounds={max_rounds}")
    return closure


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, neighbour) with the smallest of the node and its neighbours."""
    least = edges.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    return edges.join(least, edges["a"] == least["_node"]).select("a", "b", F.least("a", "_least").alias("least"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, and an edge with a null end is no edge.  No edges give no rows.

    Each round sends every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to the smallest of them, until only stars are
    left.  A round is joins and minima over the edges alone, so no task holds the
    neighbours of a node together, and no edge reaches the driver.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        # the node itself joins its smallest neighbour too
        pairs = F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))
        edges = small.select(F.explode(pairs).alias("p")).select("p.*").filter("a != b").distinct().checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
