"""Approximate answers with stated error bounds, for dashboards over the
full history: distinct readers (HyperLogLog++), per-brochure quantiles
(Greenwald-Khanna via `percentile_approx`) and heavy-hitter click sessions
(frequent-items sketches merged across tasks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import page_weight
from pagewise.operators.events import UUID

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five sigma.
READERS_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_readers_per_brochure(clicks: DataFrame) -> DataFrame:
    """Estimated distinct non-null readers per brochure_id (null one group).
    Every row feeds the sketch; nothing is sampled."""
    return clicks.groupBy("brochure_id").agg(
        F.approx_count_distinct("user_ident", rsd=READERS_RSD).cast("long").alias("readers_estimate")
    )


def views_per_click(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Per distinct non-null click uuid: its brochure (the smallest id among
    its click rows) and weighted page-turn views (0 without turns)."""
    per_click = (
        clicks.where(F.col(UUID).isNotNull())
        .groupBy(UUID)
        .agg(F.min("brochure_id").alias("brochure_id"))
    )
    per_uuid = (
        turns.where(F.col(UUID).isNotNull())
        .groupBy(UUID)
        .agg(F.sum(page_weight()).cast("long").alias("views"))
    )
    return per_click.join(per_uuid, UUID, "left").select(
        UUID, "brochure_id", F.coalesce("views", F.lit(0)).cast("long").alias("views")
    )


def approx_views_per_click_quantiles(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of views per click, per brochure."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        views_per_click(clicks, turns)
        .groupBy("brochure_id")
        .agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
        .select(
            "brochure_id",
            "clicks",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def heavy_hitter_clicks(turns: DataFrame, report_share: float = 0.00075, tracked: int = 100_000) -> DataFrame:
    """Click sessions holding an outsized share of all page turns, in one pass.

    Each task keeps a frequent-items sketch of at most `tracked` uuids, and the sketches
    are merged, so the memory doesn't grow with the number of uuids.  With the defaults
    each uuid of at least 0.1% of the turns is reported and none below 0.05% is.
    """
    most = int(1 / report_share) + 1  # no more uuids can hold such a share
    found = turns.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({UUID}, {most}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * report_share))
            .select(F.col("item").alias(UUID), F.col("count").alias("turns_estimate")))
