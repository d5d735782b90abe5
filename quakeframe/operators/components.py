"""Connected components of a graph held as a DataFrame of edges.

Each pass gives the nodes a new random order, points every node at the first node that is at most two
edges away, and then replaces both ends of every edge by what they point at. Only the targets stay in
the graph. Two edges are looked at because a hub's neighbours then all meet in one pass, whatever the
order; so even large graphs end after a few passes, and each pass costs the driver plans and tasks. The
labels are then read back through the saved pointers, smallest graph first.
Hub nodes are no problem: their edges are reduced by a partial aggregation, and the joins are plain
equi-joins, whose hot keys adaptive execution splits. Each pass is written to the shared folder, on
the way back too, so every plan holds two joins at most. All joins are merge joins: a broadcast would
bring the graph together in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeframe.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``src``, ``dst``).

    ``root`` is one node of the component, the same for all its nodes. A node whose only edges lead to
    itself is its own root; edges with a null end are ignored.
    """
    edges = materialize(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct(), "edges")
    passes: list[DataFrame] = []
    while not passes or not edges.isEmpty():
        def ranked(node: str, salt: int = len(passes)):
            return F.struct(F.xxhash64(F.lit(salt), node).alias("order"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = materialize(both.groupBy("src").agg(F.min(ranked("dst")).alias("first")).select(
            F.col("src").alias("dst"), F.least("first", ranked("src")).alias("first")), "nearest")
        points = materialize(both.join(nearest.hint("merge"), "dst").groupBy("src").agg(F.min("first").alias("first")).select(
            F.col("src").alias("node"), F.col("first.node").alias("to")), "pointers")
        passes.append(points)
        edges = materialize(
            edges.join(points.toDF("src", "a").hint("merge"), "src").join(points.toDF("dst", "b").hint("merge"), "dst").where("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    roots = passes.pop().toDF("node", "root")
    for points in reversed(passes):
        found = points.join(roots.toDF("to", "root").hint("merge"), "to", "left")
        roots = materialize(found.select("node", F.coalesce("root", "to").alias("root")), "roots")
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, as in ``component_roots``.

    ``component`` is the smallest node that can be reached.
    """
    roots = component_roots(edges)
    smallest = materialize(roots.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return materialize(roots.join(smallest.hint("merge"), "root").select("node", "component"), "components")
