"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import saved


def _thinned(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, but few of them inside dense groups.

    Each node is tied to its smallest neighbour, and each link (a, b) becomes
    one between the smallest neighbours of a and b. In a group where all
    nodes are linked, all those links become one.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(links.select("b", "a"))
    nearest = saved(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest")), "component-nearest")
    of = lambda side: nearest.select(F.col("node").alias(side), F.col("smallest").alias(f"{side}_smallest"))
    moved = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_smallest").alias("a"), F.col("b_smallest").alias("b"))
    return moved.unionAll(nearest.select("node", "smallest")).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has a and b, in any order and repeated or not. They are thinned
    first, so a dense group costs about as much as a sparse one. Each round
    takes the smallest label among a node and its neighbours, then the
    label of that label, so labels travel exponentially growing distances.
    Every table that is joined comes from files, which lets Spark split a
    node or label that holds many rows.
    """
    links = saved(links.select("a", "b").distinct(), "component-links")
    thin = _thinned(links)
    both = saved(thin.unionAll(thin.select("b", "a")).distinct(), "component-thinned")
    labels = saved(links.select("a").unionAll(links.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("component")), "component-labels")
    while True:
        near = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "component")
        nearest = saved(
            near.unionAll(labels.select("node", "component")).groupBy("node").agg(F.min("component").alias("component")), "component-near"
        )
        onward = nearest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = nearest.join(onward, "component").select("node", F.least("component", "further").alias("component"))
        following = saved(jumped, "component-labels")
        changed = following.join(labels.withColumnRenamed("component", "was"), "node").where("component <> was")
        if changed.isEmpty():
            return following
        labels = following
