"""Linking user idents that shared a web visit into identity groups.

The idents of a visit are each linked to the smallest of them, which keeps a visit
with many idents to one link per ident; the groups are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators.components import connected_components


def visit_edges(clicks: DataFrame) -> DataFrame:
    """Distinct (user_ident, visit_id) pairs with both present."""
    return (
        clicks.where(F.col("user_ident").isNotNull() & F.col("visit_id").isNotNull())
        .select("user_ident", "visit_id")
        .distinct()
    )


def user_identity_components(clicks: DataFrame) -> DataFrame:
    """Idents whose component holds at least two idents: user_ident,
    component (its smallest ident) and size (its number of idents)."""
    pairs = visit_edges(clicks)
    first = pairs.groupBy("visit_id").agg(F.min("user_ident").alias("first_ident"))
    links = pairs.join(first, "visit_id").where("user_ident <> first_ident")
    groups = connected_components(links, "user_ident", "first_ident")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_ident"), "component", "size")
