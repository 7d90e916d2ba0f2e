"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.checkpoints import materialize


def _roots(parents: DataFrame) -> DataFrame:
    """``node, root`` of a forest given as ``node, root`` with each node's parent.

    Every node takes its parent's parent until none changes, which halves the depth
    each time."""
    while True:
        up = parents.select(F.col("node").alias("via"), F.col("root").alias("further"))
        parents = materialize(parents.join(up, F.col("root") == F.col("via")).select(
            "node", F.col("further").alias("root"), (F.col("further") < F.col("root")).alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b), where the component
    is the smallest node that can be reached.

    Each round hangs every node below its smallest neighbour, follows those steps down
    to nodes without a smaller one, and shrinks each such tree to its root.  Links
    within a tree vanish, so a group in which many are linked to many is gone after a
    round or two; what is left shrinks until no link remains.  Links with a NULL end are
    ignored.  Every round is stored in the checkpoint folder.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links, found = materialize(links.distinct()), None
    while found is None or not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        trees = _roots(ends.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        of_a, of_b = (trees.select(F.col("node").alias(f"node_{x}"), F.col("root").alias(f"root_{x}")) for x in "ab")
        if found is None:
            found = trees.select("node", F.col("root").alias("component"))
        else:
            found = materialize(found.join(of_a, F.col("component") == F.col("node_a"), "left")
                                .select("node", F.coalesce("root_a", "component").alias("component")))
        links = materialize(
            links.join(of_a, F.col("a") == F.col("node_a")).join(of_b, F.col("b") == F.col("node_b"))
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    return found
