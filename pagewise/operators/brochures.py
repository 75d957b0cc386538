"""Brochure-level reports for publishers: clicks, readers and weighted
reading per brochure, day, origin and postal code; top lists; co-readers.

Every report starts from the per-uuid weighted totals of the three logs (one
aggregate, combined map-side) joined to the clicks, so event rows are never
paired with clicks one by one.  Distinct-reader counts are two-level
aggregates that Spark shuffles on (group, user), so the three promoted
brochures that carry a third of all clicks still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.columns import click_day, page_weight
from pagewise.operators.events import UUID, click_uuid_stats
from pagewise.session import checkpoint_root

READER_BLOCK = 1000


def _with_weights(clicks: DataFrame, logs: Mapping[str, DataFrame], keep: list) -> DataFrame:
    stats = click_uuid_stats(logs).select(UUID, *[f"w_{n}" for n in logs])
    cols = list(dict.fromkeys([UUID, *keep]))
    return clicks.select(*cols).join(stats, UUID, "left")


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _readers() -> F.Column:
    return F.countDistinct("user_ident").alias("readers")


def brochure_engagement(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per brochure_id of the clicks (null one group): clicks, distinct
    readers, and weighted views, enters and exits through its clicks."""
    base = _with_weights(clicks, logs, ["brochure_id", "user_ident"])
    return base.groupBy("brochure_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        _readers(),
        _sum0("w_page_turns").alias("views"),
        _sum0("w_page_enters").alias("enters"),
        _sum0("w_page_exits").alias("exits"),
    )


def brochure_daily_engagement(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Per (brochure_id, click_day): clicks, readers and weighted views; an
    event counts on its click's day whatever its own time."""
    base = _with_weights(
        clicks.withColumn("click_day", click_day()), {"page_turns": turns}, ["brochure_id", "click_day", "user_ident"]
    )
    return base.groupBy("brochure_id", "click_day").agg(
        F.count(F.lit(1)).alias("clicks"), _readers(), _sum0("w_page_turns").alias("views")
    )


RANK_BUCKETS = 256


def top_brochures_per_day(clicks: DataFrame, turns: DataFrame, n: int = 10, buckets: int = RANK_BUCKETS) -> DataFrame:
    """The `n` most-viewed non-null brochures of each click day, ranked by
    views (descending) then brochure_id.

    Exact in two stages: the best `n` per (day, brochure-hash bucket), then
    the best `n` of those survivors per day.  A day's ranking window thus
    sees at most `n * buckets` rows, however many brochures the catalogue
    holds, and the first stage is spread over `buckets` tasks per day.
    """
    daily = brochure_daily_engagement(clicks, turns).where(F.col("brochure_id").isNotNull())
    order = [F.col("views").desc(), F.col("brochure_id").asc()]
    bucket = F.pmod(F.xxhash64("brochure_id"), F.lit(buckets))
    first = Window.partitionBy("click_day", "bucket").orderBy(*order)
    survivors = (
        daily.select("click_day", "brochure_id", "views", bucket.alias("bucket"))
        .withColumn("r", F.row_number().over(first))
        .where(F.col("r") <= n)
    )
    final = Window.partitionBy("click_day").orderBy(*order)
    ranked = survivors.select("click_day", "brochure_id", "views", F.row_number().over(final).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("click_day", F.col("rank").cast("int"), "brochure_id", "views")


def top_users_by_views(summary: DataFrame, n: int = 100) -> DataFrame:
    """The `n` users (null excluded) with the most weighted views, ties by
    user_ident in byte order.  A top-k sort (each task keeps its own best
    `n`), then ranks over those `n` rows only."""
    top = (
        summary.where(F.col("user_ident").isNotNull())
        .orderBy(F.col("total_views").desc(), F.col("user_ident").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("total_views").desc(), F.col("user_ident").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_ident", "total_views")


def engagement_by_origin(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Clicks and weighted views per (visit origin, traffic source), with a
    subtotal per origin and a grand total (`level` both, origin, all).  Null
    values are groups of their own, told apart from subtotals by
    `grouping()`."""
    base = _with_weights(clicks, {"page_turns": turns}, ["visit_origin_type", "traffic_source_type"])
    rolled = base.rollup("visit_origin_type", "traffic_source_type").agg(
        F.count(F.lit(1)).alias("clicks"),
        _sum0("w_page_turns").alias("views"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "both").when(F.col("gid") == 1, "origin").otherwise("all")
    return rolled.select(
        level.alias("level"), "visit_origin_type", "traffic_source_type", "clicks", "views"
    )


def mode_share_by_brochure(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Per brochure of the clicks that have page turns: attributed turn rows
    read in single, double or any other mode (null included)."""
    w = page_weight()
    per_uuid = (
        turns.where(F.col(UUID).isNotNull())
        .groupBy(UUID)
        .agg(
            F.count(F.when(w == 1, 1)).alias("s"),
            F.count(F.when(w == 2, 1)).alias("d"),
            F.count(F.when(w == 0, 1)).alias("o"),
        )
    )
    paired = clicks.select(UUID, "brochure_id").join(per_uuid, UUID, "inner")
    return paired.groupBy("brochure_id").agg(
        F.sum("s").cast("long").alias("single_rows"),
        F.sum("d").cast("long").alias("double_rows"),
        F.sum("o").cast("long").alias("other_rows"),
    )


def zip_engagement(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Clicks, readers and weighted views per reader postal code (blanks
    trimmed; empty is null, one group; text, so leading zeros stay)."""
    trimmed = F.regexp_replace(F.col("user_zip"), r"^\s+|\s+$", "")
    zip_col = F.when(trimmed != "", trimmed)
    base = _with_weights(clicks.withColumn("zip", zip_col), {"page_turns": turns}, ["zip", "user_ident"])
    return base.groupBy("zip").agg(
        F.count(F.lit(1)).alias("clicks"), _readers(), _sum0("w_page_turns").alias("views")
    )


def brochure_co_readers(clicks: DataFrame, min_shared: int = 2, block: int = READER_BLOCK) -> DataFrame:
    """Pairs of brochures (a < b) read by at least `min_shared` same users.

    Counting shared readers means counting, per user, the pairs of brochures
    the user read.  A user who read d brochures contributes d*(d-1)/2 pairs;
    a placeholder ident that read nearly everything would put all of those in
    one join task.  Each user's brochures are therefore cut into
    ceil(d / block) blocks and the self-join runs per pair of blocks, so no
    task handles more than block*block pairs; the pair counts are then summed
    with map-side combining.
    """
    reads = (
        clicks.where(F.col("user_ident").isNotNull() & F.col("brochure_id").isNotNull())
        .select("user_ident", "brochure_id")
        .distinct()
    )
    # A brochure with fewer readers than a pair must share is in no pair.
    shared = reads.groupBy("brochure_id").agg(F.count(F.lit(1)).alias("readers")).where(F.col("readers") >= min_shared)
    reads = reads.join(shared, "brochure_id", "left_semi")
    degree = reads.groupBy("user_ident").agg(F.count(F.lit(1)).alias("d"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(block))).cast("int")
    # Both sides of the self-join read the same blocked reads, checkpointed
    # once to the shared folder rather than derived twice from the clicks.
    checkpoint_root(clicks.sparkSession)
    tagged = reads.join(degree, "user_ident").select(
        "user_ident",
        "brochure_id",
        blocks.alias("k"),
        F.pmod(F.xxhash64("brochure_id"), blocks).cast("int").alias("own"),
    ).checkpoint()
    fan = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    left = tagged.select("user_ident", F.col("own").alias("ba"), fan.alias("bb"), F.col("brochure_id").alias("a"))
    right = tagged.select("user_ident", fan.alias("ba"), F.col("own").alias("bb"), F.col("brochure_id").alias("b"))
    pairs = left.join(right, ["user_ident", "ba", "bb"]).where(F.col("a") < F.col("b"))
    return (
        pairs.groupBy(F.col("a").alias("brochure_a"), F.col("b").alias("brochure_b"))
        .agg(F.count(F.lit(1)).alias("shared_readers"))
        .where(F.col("shared_readers") >= min_shared)
    )


def daily_user_engagement(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per (click_day, user): weighted views, enters and exits; an event
    counts on its click's day.  Summed over days it gives the user summary."""
    base = _with_weights(clicks.withColumn("click_day", click_day()), logs, ["click_day", "user_ident"])
    return base.groupBy("click_day", "user_ident").agg(
        _sum0("w_page_turns").alias("total_views"),
        _sum0("w_page_enters").alias("total_enters"),
        _sum0("w_page_exits").alias("total_exits"),
    )


# Reference SQL (DuckDB over views named after the tables).

CLICK_WEIGHTS_SQL = """
SELECT c.*, COALESCE(t.v, 0) AS w_turns, COALESCE(e.v, 0) AS w_enters, COALESCE(x.v, 0) AS w_exits,
       TRY_CAST(substr(c.date_time, 1, 10) AS DATE) AS click_day
FROM brochure_clicks c
LEFT JOIN (SELECT brochure_click_uuid, SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
             WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS v FROM page_turns GROUP BY 1) t
  ON c.brochure_click_uuid = t.brochure_click_uuid
LEFT JOIN (SELECT brochure_click_uuid, SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
             WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS v FROM page_enters GROUP BY 1) e
  ON c.brochure_click_uuid = e.brochure_click_uuid
LEFT JOIN (SELECT brochure_click_uuid, SUM(CASE page_view_mode WHEN 'DOUBLE_PAGE_MODE' THEN 2
             WHEN 'SINGLE_PAGE_MODE' THEN 1 ELSE 0 END) AS v FROM page_exits GROUP BY 1) x
  ON c.brochure_click_uuid = x.brochure_click_uuid
"""

BROCHURE_ENGAGEMENT_SQL = f"""
SELECT brochure_id, COUNT(*) AS clicks, COUNT(DISTINCT user_ident) AS readers,
       CAST(SUM(w_turns) AS BIGINT) AS views, CAST(SUM(w_enters) AS BIGINT) AS enters,
       CAST(SUM(w_exits) AS BIGINT) AS exits
FROM ({CLICK_WEIGHTS_SQL}) GROUP BY brochure_id
"""

BROCHURE_DAILY_ENGAGEMENT_SQL = f"""
SELECT brochure_id, click_day, COUNT(*) AS clicks, COUNT(DISTINCT user_ident) AS readers,
       CAST(SUM(w_turns) AS BIGINT) AS views
FROM ({CLICK_WEIGHTS_SQL}) GROUP BY brochure_id, click_day
"""

TOP_BROCHURES_PER_DAY_SQL = f"""
SELECT click_day, CAST(rank AS INTEGER) AS rank, brochure_id, views FROM (
  SELECT click_day, brochure_id, views,
         ROW_NUMBER() OVER (PARTITION BY click_day ORDER BY views DESC, brochure_id ASC) AS rank
  FROM ({BROCHURE_DAILY_ENGAGEMENT_SQL}) WHERE brochure_id IS NOT NULL
) WHERE rank <= 10
"""

DAILY_USER_ENGAGEMENT_SQL = f"""
SELECT click_day, user_ident, CAST(SUM(w_turns) AS BIGINT) AS total_views,
       CAST(SUM(w_enters) AS BIGINT) AS total_enters, CAST(SUM(w_exits) AS BIGINT) AS total_exits
FROM ({CLICK_WEIGHTS_SQL}) GROUP BY click_day, user_ident
"""

ENGAGEMENT_BY_ORIGIN_SQL = f"""
WITH b AS ({CLICK_WEIGHTS_SQL})
SELECT 'both' AS level, visit_origin_type, traffic_source_type, COUNT(*) AS clicks,
       CAST(SUM(w_turns) AS BIGINT) AS views FROM b GROUP BY visit_origin_type, traffic_source_type
UNION ALL
SELECT 'origin', visit_origin_type, NULL, COUNT(*), CAST(SUM(w_turns) AS BIGINT) FROM b GROUP BY visit_origin_type
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), CAST(SUM(w_turns) AS BIGINT) FROM b
"""

MODE_SHARE_BY_BROCHURE_SQL = """
SELECT c.brochure_id,
       COUNT(*) FILTER (WHERE t.page_view_mode = 'SINGLE_PAGE_MODE') AS single_rows,
       COUNT(*) FILTER (WHERE t.page_view_mode = 'DOUBLE_PAGE_MODE') AS double_rows,
       COUNT(*) FILTER (WHERE t.page_view_mode IS NULL
                          OR t.page_view_mode NOT IN ('SINGLE_PAGE_MODE', 'DOUBLE_PAGE_MODE')) AS other_rows
FROM brochure_clicks c JOIN page_turns t ON c.brochure_click_uuid = t.brochure_click_uuid
GROUP BY c.brochure_id
"""

ZIP_ENGAGEMENT_SQL = f"""
SELECT NULLIF(regexp_replace(user_zip, '^\\s+|\\s+$', '', 'g'), '') AS zip, COUNT(*) AS clicks,
       COUNT(DISTINCT user_ident) AS readers, CAST(SUM(w_turns) AS BIGINT) AS views
FROM ({CLICK_WEIGHTS_SQL}) GROUP BY 1
"""

BROCHURE_CO_READERS_SQL = """
WITH r AS (SELECT DISTINCT user_ident, brochure_id FROM brochure_clicks
           WHERE user_ident IS NOT NULL AND brochure_id IS NOT NULL)
SELECT a.brochure_id AS brochure_a, b.brochure_id AS brochure_b, COUNT(*) AS shared_readers
FROM r a JOIN r b ON a.user_ident = b.user_ident AND a.brochure_id < b.brochure_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
