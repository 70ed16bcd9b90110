"""Walks over parent links (category trees) as iterated joins.

``root_paths`` finds how each node is reached from its root. Every round doubles
how far up a node has looked, so the rounds grow with the logarithm of the depth.
``descendants`` walks down from given nodes and touches nothing outside their
subtrees.

``ancestor_walk`` follows each node's parent link one step per round. A round
is one join of the walks still open against the edge table; the rounds stop
when no walk is open, so their number is the depth of the deepest chain, not
the size of the table. Each walk carries the nodes it has met, which ends it on
a cycle; a walk that comes back to its own start node proves that node lies
on a cycle. Every round is checkpointed to the shared checkpoint folder, so
the plan stays flat and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def root_paths(table: DataFrame, node: str = "category_id", parent: str = "parent_id",
               label: str = "category_name") -> DataFrame:
    """``node`` and ``labels``, those from its root down to itself, for every node
    whose parents lead to a root: one without a parent. Nodes under a cycle or an
    unknown parent get none."""
    # labels: those below ``up``; without ``up``, the labels start at the root
    state = cut_lineage(table.where(F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.col(parent).alias("up"), F.array(label).alias("labels")))
    done, before = state.where("up IS NULL"), -1
    while (arrived := done.count()) > before:  # a deeper node has all lesser depths above it: if none got to a root, none will
        before = arrived
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("labels").alias("first"))
        state = cut_lineage(state.where("up IS NOT NULL").join(above, "up").select(
            "node", F.col("next").alias("up"), F.concat("first", "labels").alias("labels")).unionByName(done))
        done = state.where("up IS NULL")
    return done.select("node", "labels")


def descendants(table: DataFrame, roots: DataFrame, node: str = "category_id", parent: str = "parent_id") -> DataFrame:
    """``root``, ``node`` and ``distance`` of every node under each of ``roots`` (column
    ``node``), the root included, by the fewest steps. Each round goes one level down
    from the nodes that the last one found; a cycle ends where it meets itself."""
    children = table.select(F.col(parent).alias("above"), F.col(node).alias("node")).where("above IS NOT NULL AND node IS NOT NULL")
    level = cut_lineage(roots.select(F.col(node).alias("root"), F.col(node).alias("node"), F.lit(0).alias("distance")).distinct())
    met = level
    while not level.isEmpty():
        below = level.select("root", F.col("node").alias("above"), (F.col("distance") + 1).alias("distance")).join(children, "above")
        level = cut_lineage(below.select("root", "node", "distance").distinct().join(met.select("root", "node"), ["root", "node"], "left_anti"))
        met = met.unionByName(level)
    return met


@dataclass
class AncestorWalk:
    # node, ancestor, distance: every node met walking up from ``node``
    # (the node itself at distance 0); each pair occurs once.
    closure: DataFrame
    # node, cycle: nodes whose walk returned to themselves, with the cycle's members.
    cycles: DataFrame


def ancestor_walk(table: DataFrame, node: str = "category_id", parent: str = "parent_id") -> AncestorWalk:
    """Walk every node's parents until a null parent, a parent missing from
    ``table`` or a node already met."""
    nodes = table.select(F.col(node).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    edges = (table.select(F.col(node).alias("_child"), F.col(parent).alias("_parent"))
             .where(F.col("_child").isNotNull() & F.col("_parent").isNotNull())
             .distinct()
             .join(nodes.withColumnRenamed("_id", "_parent"), "_parent", "left_semi"))
    edges = cut_lineage(edges)

    level = cut_lineage(nodes.select(
        F.col("_id").alias("node"), F.col("_id").alias("ancestor"),
        F.lit(0).alias("distance"), F.array(F.col("_id")).alias("_met")))
    levels = [level.drop("_met")]
    cycle_parts = []
    while True:
        step = (level.join(edges, level["ancestor"] == edges["_child"])
                .select("node", F.col("_parent").alias("ancestor"),
                        (F.col("distance") + 1).alias("distance"),
                        F.array_contains("_met", F.col("_parent")).alias("_seen"),
                        F.array_append("_met", F.col("_parent")).alias("_met")))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        cycle_parts.append(step.where(F.col("_seen") & (F.col("ancestor") == F.col("node")))
                           .select("node", F.slice("_met", 1, F.size("_met") - 1).alias("cycle")))
        level = step.where(~F.col("_seen")).select("node", "ancestor", "distance", "_met")
        levels.append(level.drop("_met"))

    closure = levels[0]
    for part in levels[1:]:
        closure = closure.unionByName(part)
    spark = table.sparkSession
    cycles = spark.createDataFrame([], "node bigint, cycle array<bigint>")
    for part in cycle_parts:
        cycles = cycles.unionByName(part)
    return AncestorWalk(closure=closure, cycles=cycles)
