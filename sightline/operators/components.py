"""Connected components of a set of links, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import materialise


def _follow(roots: DataFrame) -> DataFrame:
    """Shorten all paths from nodes (node, root) to their last root; each pass halves them."""
    while True:
        jumped = roots.alias("n").join(roots.select(F.col("node").alias("at"), F.col("root").alias("next")).alias("r"),
                                       F.col("n.root") == F.col("r.at"), "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.coalesce(F.col("next") != F.col("root"), F.lit(False)).alias("moved"))
        jumped = materialise(jumped, "component_roots")
        roots = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return roots


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: long) the least node that links reach: columns node and component.

    Every node points to its least neighbour, paths are shortened, and links
    between different roots go on to the next round. Links may repeat, point
    either way or join a node with itself; without links there are no rows.
    """
    found = None
    open_links = links
    while True:
        both = open_links.select("a", "b").union(open_links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        roots = _follow(materialise(least.select("node", F.least("node", "b").alias("root")), "component_roots"))
        if found is None:
            found = roots
        else:
            found = materialise(found.alias("f").join(
                roots.select(F.col("node").alias("at"), F.col("root").alias("next")), F.col("f.root") == F.col("at"), "left")
                .select("node", F.coalesce("next", "root").alias("root")), "component_roots")
        root_of = roots.select(F.col("node"), F.col("root"))
        open_links = materialise(
            open_links.join(root_of.toDF("a", "root_a"), "a").join(root_of.toDF("b", "root_b"), "b")
            .filter("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "component_links")
        if open_links.isEmpty():
            return found.withColumnRenamed("root", "component")
