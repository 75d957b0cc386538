"""Connected components of a graph given as a table of edges.

Each round links every node to the smallest node it can see, first for larger
neighbours, then for smaller ones ("large star" and "small star").  This ends in
one star per component, however long its chains are, in a number of rounds that
grows with the logarithm of their length.  Each round is checkpointed, which cuts
the lineage: a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import checkpoint_root


def connected_components(edges: DataFrame, one: str = "src", two: str = "dst") -> DataFrame:
    """Per node that has an edge: `node`, and `component`, the smallest node linked to it.

    Loops and repeated edges change nothing.  Edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    larger, smaller = F.greatest(one, two), F.least(one, two)
    links = (edges.where(F.col(one).isNotNull() & F.col(two).isNotNull())
             .select(larger.alias("node"), smaller.alias("near")).distinct().checkpoint())
    nodes = links.select(F.explode(F.array("node", "near")).alias("node")).distinct()
    links = links.where("node > near")
    count = links.count()
    while True:
        after = _small_star(_large_star(links)).checkpoint()
        count_after = after.count()
        if count_after == count and after.join(links, ["node", "near"], "left_anti").isEmpty():
            break
        links, count = after, count_after
    return nodes.join(after, "node", "left").select("node", F.coalesce("near", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = links.union(links.select("near", "node"))
    smallest = both.groupBy("node").agg(F.min("near").alias("seen"))
    smallest = smallest.select("node", F.least("node", "seen").alias("seen"))
    return (both.where("near > node").join(smallest, "node")
            .select(F.col("near").alias("node"), F.col("seen").alias("near")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("near").alias("seen"))
    others = links.join(smallest, "node").where("near > seen").select(F.col("near").alias("node"), F.col("seen").alias("near"))
    return smallest.select("node", F.col("seen").alias("near")).union(others).distinct()
