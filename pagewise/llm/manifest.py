"""Merkle manifests: one digest that vouches for every row of a dataset.

Each row is a leaf.  Leaves of one tree (say, a language) stand in a fixed order; every
two neighbours become their parent, a last one without a partner becomes a parent
alone, and so on up to a single subroot.  The subroots of all trees, in the order of
their names, make the root the same way.  A row's proof is the list of siblings on its
way to the root: who knows the root can check the row without any other row.

A tree is built by aligned blocks of `BLOCK` nodes.  A block keeps each of its levels as
one string of hexadecimal digests, 64 characters each, so parents are hashes of fixed-width
substrings, and the substrings beside a node are its siblings.  The blocks' roots are the
nodes of the next round, so a tree of any size is built by tasks of bounded size.

Equal rows are leaves of their own.  A null tree name comes first.  No rows, no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.storage import stored

#: Nodes of a block: a power of two, so that blocks end where subtrees do.
BLOCK = 256
WIDTH = 64


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the given values as text, each with its length in front, or `-` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with their position within their `tree`, from 0, and the tree's `total`.

    Rows are dealt into ranges of similar size, so that a tree with most of the rows is
    numbered by many tasks.  `rows` is read twice: pass a stored table.
    """
    ranged = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("total"))
    own = Window.partitionBy("tree", "range").orderBy(*order)
    return (ranged.join(starts, ["tree", "range"])
            .withColumn("position", F.col("start") + F.row_number().over(own) - 1).drop("range", "start"))


def _parents(level: Column) -> Column:
    """The level above one: a hash for every two digests, or for a last single one."""
    run = 2 * WIDTH
    hashes = F.transform(F.sequence(F.lit(1), F.length(level), F.lit(run)),
                         lambda at: F.sha2(F.substr(level, at, F.lit(run)), 256))
    return F.array_join(hashes, "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a block's node `place` in its run, level by level."""
    def beside(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        odd = own % 2 == 1
        other = F.substr(level, F.when(odd, own - 1).otherwise(own + 1) * WIDTH + 1, F.lit(WIDTH)).cast("string")
        return F.struct(F.when(odd, other).otherwise("").alias("before"), F.when(odd, "").otherwise(other).alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, and the one node left of each tree.

    `nodes` has tree, total, position, digest and item, which is whatever a node carries.
    """
    rounds = []
    while True:
        block = F.floor(F.col("position") / BLOCK).alias("block")
        blocks = nodes.groupBy("tree", "total", block).agg(
            F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes"))
        # A tree of several blocks needs all levels of each, even of a last one that is nearly empty.
        size = F.least("total", F.lit(BLOCK))
        height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
        bottom = F.array_join(F.col("nodes.digest"), "").cast("binary")
        levels = F.aggregate(F.array_repeat(F.lit(0), height), F.array(bottom),
                             lambda below, _: F.array_append(below, _parents(F.element_at(below, -1))))
        rounds.append(stored(blocks.withColumn("levels", levels), "tree-blocks"))
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("position"),
            F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("string").alias("item"))
        if nodes.where("total > 1").isEmpty():
            return rounds, nodes


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the first round, with the siblings on its way up.

    `tops` has tree, position, siblings and known, which is passed down to all nodes of the tree.
    """
    for blocks in reversed(rounds):
        above = tops.select("tree", F.col("position").alias("block"), F.col("siblings").alias("above"), "known")
        nodes = F.transform("nodes", lambda node, place: F.struct(
            node["position"].alias("position"), node["digest"].alias("digest"), node["item"].alias("item"),
            F.concat(_siblings(F.col("levels"), place), F.col("above")).alias("siblings")))
        tops = blocks.join(above, ["tree", "block"]).select("tree", "known", F.inline(nodes))
    return tops


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Per leaf: item, leaf, subroot, root and siblings, an array of (before, after) from the leaf up.

    `leaves` has tree (text), item (anything that can be ordered) and leaf, a hexadecimal
    digest.  The leaves of a tree are ordered by item, then by digest.
    """
    # A mark before each name lets a null one take part in joins, still as the first.
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree")
    rows = stored(leaves.select(named, "item", F.col("leaf").alias("digest")), "leaves")
    rounds, subroots = _climb(numbered(rows, "item", "digest"))

    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    upper, root = _climb(numbered(stored(names, "subroots"), "item"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    top = root.select("tree", "position", none.alias("siblings"), F.col("digest").alias("known"))
    tops = _descend(upper, top).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("position"), "siblings",
        F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known"))
    return _descend(rounds, tops).select("item", F.col("digest").alias("leaf"), "known.subroot", "known.root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to; the right one only if none was changed."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_text(siblings: Column) -> Column:
    """All digests of a proof, from the leaf up, as one text."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "")
